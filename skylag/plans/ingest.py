"""Jobs over raw CSV lines of newer flight files: scanning, header checks,
quarantine of malformed lines and the typed ingest table.

Lines are matched to their file's header with a join on ``file_name``; the
header side has one row per file, which adaptive execution broadcasts when it
measures it small and shuffles otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.operators.cleaning import cast_int_columns
from skylag.workspace import new_work_dir, persisted
from skylag.sources import csv_lines
from skylag.sources.tables import read_ontime_lines
from skylag.spec import DEFAULT_SPEC, FlightSpec


def csv_scan(spark: SparkSession, data_dir: str, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Accepted data lines of the CSV files as text, by header name:
    ``file_name, line_no`` and the 29 fields (``NA`` and empty are null)."""
    return csv_lines.parse_lines(read_ontime_lines(spark, data_dir), spec).rows


def csv_header_check(spark: SparkSession, data_dir: str, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Per file: line count, and whether its header has the standard names in
    the standard order (``header_ok``) or in any order (``same_names``)."""
    return csv_lines.file_headers(read_ontime_lines(spark, data_dir), spec).select(
        "file_name", "n_lines", "header_ok", "same_names")


def malformed_line_quarantine(spark: SparkSession, data_dir: str, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Data lines whose field count differs from their header's, with file,
    line number, field counts and the stored text."""
    return csv_lines.parse_lines(read_ontime_lines(spark, data_dir), spec).malformed


@dataclass
class IngestResult:
    """Folders written by an ingest run and the typed rows."""

    rows: DataFrame
    table: str
    quarantine: str
    rejected: str


def ingest_lines(lines: DataFrame, output: str, spec: FlightSpec = DEFAULT_SPEC, mode: str = "overwrite") -> IngestResult:
    """Parse CSV lines and write three tables under ``output``: ``flights``
    (typed accepted lines), ``quarantine`` (malformed lines with file name,
    line number and field counts) and ``rejected_files`` (files whose header
    lacks one of the expected names)."""
    parsed = csv_lines.parse_lines(lines, spec)
    table, quarantine, rejected = f"{output}/flights", f"{output}/quarantine", f"{output}/rejected_files"
    with persisted(parsed.split) as split:
        cast_int_columns(csv_lines.accepted_lines(split, spec), spec).write.mode(mode).parquet(table)
        csv_lines.malformed_lines(split).write.mode(mode).parquet(quarantine)
    parsed.headers.where(~F.col("has_all")).select("file_name", "names").write.mode(mode).parquet(rejected)
    spark = lines.sparkSession
    return IngestResult(spark.read.parquet(table), table, quarantine, rejected)


def csv_ingest_job(spark: SparkSession, data_dir: str, output: str | None = None,
                   spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Load the raw CSV lines into a typed flight table, setting malformed
    lines and files with an incomplete header aside; returns the typed table."""
    out = output or new_work_dir(spark, "csv-ingest")
    return ingest_lines(read_ontime_lines(spark, data_dir), out, spec).rows


def ingest_csv_files(spark: SparkSession, path: str, output: str, spec: FlightSpec = DEFAULT_SPEC) -> IngestResult:
    """The same ingest for CSV files on storage rather than a line table."""
    return ingest_lines(csv_lines.lines_from_files(spark, path), output, spec)


# Reference SQL (DuckDB) over a view ``ontime_lines``.
def _ingest_sql() -> tuple[str, str, str, str]:
    from skylag.plans.history import LENIENT_INT_SQL

    cols = DEFAULT_SPEC.columns
    expected = "[" + ", ".join(f"'{c}'" for c in cols) + "]"

    def fields(text: str) -> str:
        """Parts between double quotes; only commas in every other one separate."""
        parts = f"list_transform(string_split({text}, '\"'), lambda part, i: CASE WHEN i % 2 = 1 THEN replace(part, ',', chr(10)) ELSE part END)"
        return f"string_split(array_to_string({parts}, ''), chr(10))"

    lines = f"""
WITH l AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS text FROM ontime_lines),
h AS (
  SELECT file_name, count(*) AS n_lines,
         {fields("regexp_replace(max(CASE WHEN line_no = 1 THEN text END), '^' || chr(65279), '')")} AS names
  FROM l GROUP BY file_name)"""
    base = f"""{lines},
d AS (
  SELECT l.file_name, l.line_no, l.line, h.names, {fields("l.text")} AS fields, len(h.names) AS expected,
         list_bool_and(list_transform({expected}, lambda c: list_contains(h.names, c))) AS has_all
  FROM l JOIN h USING (file_name)
  WHERE l.line_no > 1 AND l.text <> '')"""
    values = []
    for c in cols:
        v = f"fields[list_position(names, '{c}')]"
        values.append(f"CASE WHEN {v} IN ('', 'NA') THEN NULL ELSE {v} END AS {c}")
    scan = base + f"""
SELECT file_name, line_no, {', '.join(values)}
FROM d WHERE len(fields) = expected AND has_all"""
    malformed = base + """
SELECT file_name, line_no, CAST(len(fields) AS INTEGER) AS n_fields, CAST(expected AS INTEGER) AS expected, line
FROM d WHERE len(fields) <> expected"""
    header = f"""{lines}
SELECT file_name, n_lines, coalesce(names = {expected}, false) AS header_ok,
       coalesce(list_sort(names) = list_sort({expected}), false) AS same_names
FROM h"""
    typed = ", ".join(
        (LENIENT_INT_SQL.format(c=c) + f" AS {c}") if c in DEFAULT_SPEC.int_columns else c for c in cols)
    ingest = f"SELECT file_name, line_no, {typed} FROM ({scan}) s"
    return scan, malformed, header, ingest


CSV_SCAN_SQL, MALFORMED_LINES_SQL, CSV_HEADER_CHECK_SQL, CSV_INGEST_SQL = _ingest_sql()
