"""CSV files of flights that land over time.

Each micro-batch holds whole files (all lines of a file arrive together), so
every line meets its own header in the same batch.  A batch is parsed like a
batch ingest (:func:`skylag.sources.csv_lines.parse_lines`) and written to
the typed table and the quarantine under a ``batch_id`` partition with
dynamic overwrite: a replayed batch rewrites its own partition, so a restart
neither duplicates nor loses a file, and the file source's checkpoint keeps
every file from being read twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.operators.cleaning import cast_int_columns
from skylag.workspace import new_work_dir, persisted
from skylag.sources import csv_lines
from skylag.sources.tables import ONTIME_LINES, stream_path
from skylag.spec import DEFAULT_SPEC, FlightSpec
from skylag.streaming.common import run_available, write_partitions


class CsvIngestStream:
    """Typed flights and quarantined lines from a stream of CSV lines."""

    def __init__(self, root: str, spec: FlightSpec = DEFAULT_SPEC):
        self.root = root
        self.spec = spec
        self.flights = os.path.join(root, "flights")
        self.quarantine = os.path.join(root, "quarantine")
        self.rejected = os.path.join(root, "rejected_files")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = csv_lines.parse_lines(batch, self.spec)
        tag = F.lit(int(batch_id)).cast("long").alias("batch_id")
        with persisted(parsed.split) as split:
            rows = cast_int_columns(csv_lines.accepted_lines(split, self.spec), self.spec)
            write_partitions(rows.select("*", tag), self.flights, "batch_id")
            write_partitions(csv_lines.malformed_lines(split).select("*", tag), self.quarantine, "batch_id")
        write_partitions(parsed.headers.where(~F.col("has_all")).select("file_name", "names", tag),
                         self.rejected, "batch_id")

    def run(self, lines: DataFrame, checkpoint: str | None = None) -> "CsvIngestStream":
        """Process every file the stream has now, then stop."""
        run_available(lines.writeStream.foreachBatch(self.process), checkpoint or os.path.join(self.root, "_checkpoint"))
        return self

    def run_files(self, paths: DataFrame, checkpoint: str | None = None) -> "CsvIngestStream":
        """Process every CSV file that a stream of paths has now, then stop.  Each
        batch reads its files in blocks, so a file may be larger than memory."""
        def process(batch: DataFrame, batch_id: int) -> None:
            found = [r.path for r in batch.collect()]
            if found:
                self.process(csv_lines.lines_from_files(batch.sparkSession, found), batch_id)

        run_available(paths.writeStream.foreachBatch(process), checkpoint or os.path.join(self.root, "_checkpoint"))
        return self

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.flights).drop("batch_id")


def line_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored line tables (``file_name, line_no, line`` Parquet files) as a
    stream; each Parquet file must hold whole CSV files."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def csv_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Paths of the CSV files landing under ``path``, as a stream for
    :meth:`CsvIngestStream.run_files`.  Only the names are read here."""
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select("path")


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stored CSV lines as a stream into the typed flight table."""
    job = CsvIngestStream(new_work_dir(spark, "csv-stream"))
    return job.run(line_table_stream(spark, stream_path(data_dir, ONTIME_LINES))).table(spark)


def ingest_landing_folder(spark: SparkSession, folder: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the CSV files that have landed in ``folder`` since the last run with
    the same ``root`` and return the typed flight table of all runs."""
    job = CsvIngestStream(root or new_work_dir(spark, "csv-files"))
    return job.run_files(csv_file_stream(spark, folder, max_files_per_trigger)).table(spark)
