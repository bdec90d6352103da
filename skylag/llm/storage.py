"""Tables written to cut lineage, under the session's checkpoint folder.

A written table survives lost executors and is computed once however many
later steps read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylag.sources.tables import read_table
from skylag.workspace import new_work_dir

DOCUMENTS = "documents"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: ``doc_id, text, lang, source, n_chars``."""
    return read_table(spark, data_dir, DOCUMENTS)


class StoredTable:
    """``rows`` written as Parquet under the checkpoint folder and read back."""

    def __init__(self, rows: DataFrame, name: str):
        self._spark = rows.sparkSession
        self._path = new_work_dir(self._spark, name)
        rows.write.parquet(self._path)
        self.rows = self._spark.read.schema(rows.schema).parquet(self._path)

    def drop(self) -> None:
        """Delete the folder this object wrote; nothing may read it afterwards."""
        jvm = self._spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once and read back, for results that stay in use."""
    return StoredTable(rows, name).rows
