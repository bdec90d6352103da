"""Access to the flight tables stored as Parquet under one folder.

A data folder holds one Parquet table per name: ``ontime`` (historical flights,
29 text columns), ``ontime_lines`` (raw lines of newer CSV files) and
``flight_updates`` (the live status feed).  Reading only names the table;
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ONTIME = "ontime"
ONTIME_LINES = "ontime_lines"
FLIGHT_UPDATES = "flight_updates"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def stream_path(data_dir: str, name: str) -> str:
    """Pattern that matches the Parquet table ``name`` under ``data_dir`` as a
    file stream source: a table stored as one file is matched by a pattern, and
    a table stored as a folder by the folder's files."""
    path = table_path(data_dir, name)
    if os.path.isdir(path):
        return path
    return os.path.join(data_dir, f"[{name[0]}]{name[1:]}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_ontime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical flights, all 29 fields as exported text."""
    return read_table(spark, data_dir, ONTIME)


def read_ontime_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV lines: ``file_name``, ``line_no`` (1 is the header) and ``line``."""
    return read_table(spark, data_dir, ONTIME_LINES)


def read_flight_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the live flight-status feed."""
    return read_table(spark, data_dir, FLIGHT_UPDATES)
