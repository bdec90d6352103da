"""Headered CSV files of flights, parsed from their lines.

Files arrive from several exporters: some reorder the columns, quote names and
codes, start with a byte-order mark, end lines with a carriage return or hold
lines with a field too few or too many.  A positional CSV reader would swap
the columns of reordered files and silently drop or keep malformed lines
depending on which columns a query reads.  Here every file is a set of
``(file_name, line_no, line)`` rows; each data line is matched to its own
file's header and values go to columns by header name.

The same shape comes from stored line tables or from raw files
(:func:`lines_from_files`), so batch and streaming ingestion share one parser.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.functions.text import NA_TOKEN
from skylag.operators.partitioning import spread
from skylag.spec import DEFAULT_SPEC, FlightSpec
from skylag.workspace import written_table

_BOM = "﻿"


@dataclass
class ParsedLines:
    """Result of parsing CSV lines.

    ``split``: every data line with its raw fields; ``rows`` and ``malformed``
    are drawn from it, so a job that needs both persists it.  ``rows``: one row per accepted data line, ``file_name``, ``line_no`` and the
    fields as text in the spec's column order.  ``malformed``: data lines whose
    field count differs from their header's.  ``headers``: one row per file with
    its column names and whether they are complete.
    """

    split: DataFrame
    rows: DataFrame
    malformed: DataFrame
    headers: DataFrame


def lines_from_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of the text files under ``path`` (one path or several) as ``(file_name, line_no, line)``.

    A large file is read by several tasks, each a block of it.  Lines are
    numbered within their block and shifted by the line counts of the blocks
    before, one small row per block.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    blocks = lines.groupBy("file_name", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = blocks.select("file_name", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return lines.join(written_table(shifts, "csv-blocks"), ["file_name", "block"]).select(
        "file_name", (F.col("at") + F.col("shift")).alias("line_no"), "line")


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(text: Column) -> Column:
    """The fields of a line, without double quotes.  Quotes pair up from the left;
    commas within a pair don't separate, and an unclosed quote runs to the end of
    the line.  Of the parts between quotes, every second one is thus quoted."""
    # A line holds no line feed, so one can stand for the commas that separate.
    parts = F.transform(F.split(text, '"', -1), lambda part, i: F.when(i % 2 == 0, F.translate(part, ",", "\n")).otherwise(part))
    return F.when(text.contains('"'), F.split(F.array_join(parts, ""), "\n", -1)).otherwise(F.split(text, ",", -1))


def header_names(line: Column) -> Column:
    """Names of a header line, without byte-order mark, carriage return or quotes."""
    text = F.regexp_replace(_strip_cr(line), "^" + _BOM, "")
    return split_fields(text)


def file_headers(lines: DataFrame, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per file: its header names, line count and header checks.

    ``header_ok``: the names are exactly the spec's columns in order.
    ``same_names``: the same names in any order (read by name, never by position).
    ``has_all``: every spec column is named, so the file can be read by name.
    """
    expected = F.array(*[F.lit(c) for c in spec.columns])
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"))
    names = header_names(F.col("header"))
    return per_file.select(
        "file_name", "n_lines",
        names.alias("names"),
        F.coalesce(names == expected, F.lit(False)).alias("header_ok"),
        F.coalesce(F.array_sort(names) == F.array_sort(expected), F.lit(False)).alias("same_names"),
        F.coalesce(F.forall(expected, lambda c: F.array_contains(names, c)), F.lit(False)).alias("has_all"),
    )


def header_positions(lines: DataFrame, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per file from its line 1: the header's names and field count,
    whether it names every spec column, and the position of each spec column."""
    names = header_names(F.col("line"))
    return lines.where(F.col("line_no") == 1).select("file_name", names.alias("names")).select(
        "file_name", "names", F.size("names").alias("expected"),
        F.forall(F.array(*[F.lit(c) for c in spec.columns]), lambda c: F.array_contains("names", c)).alias("has_all"),
        *[(F.array_position("names", c) - 1).cast("int").alias(f"_p{i}") for i, c in enumerate(spec.columns)])


def split_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Non-empty data lines with their fields (``_fields``) and what their
    file's header says."""
    data = spread(lines).where(F.col("line_no") > 1).select(
        "file_name", "line_no", "line", _strip_cr(F.col("line")).alias("text")).where(F.col("text") != "")
    return data.join(headers.drop("names"), "file_name").withColumn("_fields", split_fields(F.col("text"))).drop("text")


def malformed_lines(split: DataFrame) -> DataFrame:
    """Lines of :func:`split_lines` whose field count isn't their header's."""
    return split.where(F.size("_fields") != F.col("expected")).select(
        "file_name", "line_no", F.size("_fields").alias("n_fields"), "expected", "line")


def accepted_lines(split: DataFrame, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Well-formed lines of :func:`split_lines`, values in columns by name."""
    cols = []
    for i, c in enumerate(spec.columns):
        v = F.get(F.col("_fields"), F.col(f"_p{i}"))
        cols.append(F.when((v != F.lit("")) & (v != F.lit(NA_TOKEN)), v).alias(c))
    good = split.where((F.size("_fields") == F.col("expected")) & F.col("has_all"))
    return good.select("file_name", "line_no", *cols)


def parse_lines(lines: DataFrame, spec: FlightSpec = DEFAULT_SPEC) -> ParsedLines:
    """Parse ``(file_name, line_no, line)`` rows of headered CSV files.

    Line 1 of a file is its header.  Empty data lines are skipped.  A data line
    is accepted when its field count equals the header's, else it is
    malformed.  Accepted values go to columns by the file's header names; double
    quotes are never part of a value; ``NA`` (quoted or not) and empty
    fields are null; other text is kept exactly.  Files whose header does not
    name every spec column are rejected: none of their lines is accepted.

    The header rows, one per file, are written out first, so Spark knows their
    size when it chooses how to join the lines to them.
    """
    headers = written_table(header_positions(lines, spec), "csv-headers")
    split = split_lines(lines, headers)
    return ParsedLines(split=split, rows=accepted_lines(split, spec), malformed=malformed_lines(split), headers=headers)
