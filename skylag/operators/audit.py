"""Data-quality reports over raw and clean flights.

All reports are aggregations with map-side partial aggregation; the only
rows that reach the driver are the small reports themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.text import clock_minutes, is_missing_text, lenient_int
from skylag.operators.cleaning import has_all_features, operated
from skylag.spec import DEFAULT_SPEC, FlightSpec
from skylag.workspace import written_table

# Repeated hashes that are sent to every task, at most: about 100 MB.
BROADCAST_HASHES = 4_000_000


def null_label_rows(typed: DataFrame, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Typed flights neither diverted nor cancelled that lack the label."""
    return operated(typed, spec).where(F.col(spec.label).isNull())


def null_label_count(typed: DataFrame, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """One row ``n``: flights neither diverted nor cancelled without a label."""
    return typed.agg(F.count_if((F.col(spec.diverted) == 0) & (F.col(spec.cancelled) == 0)
                                & F.col(spec.label).isNull()).alias("n"))


def null_label_preview(typed: DataFrame, n: int = 20, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Up to ``n`` of the unlabelled flights, with the clean columns and the
    departure time still as text.  Ordered by all columns so that the same
    rows come back on every run; Spark keeps a top-n per partition, so no
    shuffle of the candidates is needed.
    """
    rows = null_label_rows(typed, spec).select(*spec.clean_columns)
    return rows.orderBy(*[F.col(c).asc_nulls_last() for c in spec.clean_columns]).limit(n)


def row_filter_breakdown(typed: DataFrame, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows left after each cleaning filter, in the order they are applied."""
    nd = F.col(spec.diverted) == 0
    nc = nd & (F.col(spec.cancelled) == 0)
    cl = nc & F.col(spec.label).isNotNull()
    return typed.agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(nd).alias("n_not_diverted"),
        F.count_if(nc).alias("n_not_cancelled"),
        F.count_if(cl).alias("n_clean"),
    )


def _unreadable(c: str, spec: FlightSpec):
    """Condition: a present cell that the typing turns into null, or None."""
    if c in spec.int_columns:
        return ~is_missing_text(c) & lenient_int(c).isNull()
    if c == spec.clock_column:
        return ~is_missing_text(c) & clock_minutes(c).isNull()
    return None


def column_null_audit(raw: DataFrame, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Per column of the raw table: missing cells (null, empty or ``NA``) and
    present cells that typing turns into null.  One pass over the table."""
    aggs = []
    for i, c in enumerate(spec.columns):
        aggs.append(F.count_if(is_missing_text(c)).alias(f"m{i}"))
        cond = _unreadable(c, spec)
        aggs.append((F.count_if(cond) if cond is not None else F.lit(0).cast("long")).alias(f"u{i}"))
    wide = raw.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"m{i}").alias("n_missing"),
                              F.col(f"u{i}").alias("n_unreadable")) for i, c in enumerate(spec.columns)])
    return wide.select(F.inline(rows))


def cast_failure_report(raw: DataFrame, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct present values that typing turns into null, per column, with counts.

    Only failing cells are emitted before the aggregation, so the shuffle
    carries just the rare bad values.
    """
    checked = [c for c in spec.columns if _unreadable(c, spec) is not None]
    bad = F.filter(F.array(*[F.when(_unreadable(c, spec), F.struct(F.lit(c).alias("column"), F.col(c).alias("value")))
                             for c in checked]), lambda x: x.isNotNull())
    return (raw.select(bad.alias("bad")).where(F.size("bad") > 0)
            .select(F.explode("bad").alias("b")).select("b.column", "b.value")
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))


def with_fingerprint(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Add ``_fp1`` and ``_fp2``, two independent 64-bit hashes of the listed
    columns, a 128-bit fingerprint of a row's content.  Hashing passes over
    nulls, so where they are is hashed as well.

    The columns are hashed as one struct, which gives the same hashes as one by one
    but far less generated code.  Java does not compile very long methods, and rows
    that are typed in the same step would then take three times as long."""
    nulls = sum((F.isnull(c).cast("long") * F.lit(1 << i) for i, c in enumerate(columns)), F.lit(0).cast("long"))
    content = [F.struct(*columns), F.nullif(nulls, F.lit(0).cast("long"))]
    return df.withColumns({"_fp1": F.xxhash64(*content), "_fp2": F.xxhash64(F.lit("fingerprint"), *content)})


def repeated_row_report(raw: DataFrame, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct row contents that occur more than once, with their counts.

    First only a 64-bit hash of each row is shuffled, and the repeated ones are
    written out.  Their number is then known: up to ``BROADCAST_HASHES`` go to every
    task, so that no other row is shuffled.  Rows with a repeated hash are grouped by
    their full content, so hashes that are equal by chance don't matter.  Null
    equals null and text compares exactly.
    """
    cols = list(spec.columns)
    hashed = with_fingerprint(raw.select(*cols), cols).drop("_fp2")
    repeated = written_table(hashed.groupBy("_fp1").count().where(F.col("count") > 1).select("_fp1"), "repeated")
    if repeated.count() <= BROADCAST_HASHES:
        repeated = F.broadcast(repeated)
    # Grouped by the hash too, rows that a join has shuffled by it stay where they are.
    return (hashed.join(repeated, "_fp1", "left_semi").groupBy("_fp1", *cols).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1).drop("_fp1"))


def null_feature_rows(clean: DataFrame, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Clean flights with a missing numeric feature: the rows that fail the
    feature assembler unless they are skipped."""
    return clean.where(~has_all_features(spec))


__all__ = [
    "cast_failure_report", "column_null_audit", "null_feature_rows", "null_label_count",
    "null_label_preview", "null_label_rows", "repeated_row_report", "row_filter_breakdown", "with_fingerprint",
]
