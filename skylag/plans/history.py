"""Jobs over the historical flight table: typing, cleaning and data-quality
reports.  Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.text import clock_minutes, na_to_null
from skylag.operators import audit
from skylag.operators import cleaning
from skylag.workspace import new_work_dir
from skylag.sources.tables import read_ontime
from skylag.spec import DEFAULT_SPEC, FlightSpec


def typed_ontime(spark: SparkSession, data_dir: str, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Historical flights typed: ``NA`` null, eleven lenient integer columns."""
    return cleaning.cast_int_columns(read_ontime(spark, data_dir), spec)


def clean_ontime(spark: SparkSession, data_dir: str, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """The twelve-column clean historical flights."""
    return cleaning.clean_flights(typed_ontime(spark, data_dir, spec), spec)


def departure_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight's departure clock text and its minutes after midnight."""
    raw = read_ontime(spark, data_dir)
    return raw.select(na_to_null("DepTime").alias("DepTime"), clock_minutes("DepTime").alias("minutes"))


def null_label_audit(typed: DataFrame, spec: FlightSpec = DEFAULT_SPEC, show: int = 20) -> int:
    """Count unlabelled flights that were neither diverted nor cancelled and
    print up to ``show`` of them, as the cleaning step reports them."""
    n = audit.null_label_count(typed, spec).first()["n"]
    if n:
        print(f"[INFO] {n} flights neither diverted nor cancelled have no {spec.label}; they are removed")
        audit.null_label_preview(typed, show, spec).show(show, truncate=False)
    return int(n)


def clean_flights_job(spark: SparkSession, data_dir: str, output: str | None = None,
                      spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Raw historical flights to the clean table the delay models train on.

    Reads the 29 text columns (``NA`` as null), audits flights without a
    label, and writes the clean table as Parquet to ``output`` (by default a
    new folder under the session's checkpoint folder).  Returns the written
    table.
    """
    typed = typed_ontime(spark, data_dir, spec)
    null_label_audit(typed, spec)
    path = output or new_work_dir(spark, "clean-flights")
    cleaning.clean_flights(typed, spec).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def null_label_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: flights neither diverted nor cancelled without arrival delay."""
    return audit.null_label_count(typed_ontime(spark, data_dir))


def null_label_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to twenty unlabelled flights, departure time still as text."""
    return audit.null_label_preview(typed_ontime(spark, data_dir))


def row_filter_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each cleaning filter."""
    return audit.row_filter_breakdown(typed_ontime(spark, data_dir))


def column_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: missing cells and cells typing turns into null."""
    return audit.column_null_audit(read_ontime(spark, data_dir))


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bad values per typed column, with counts."""
    return audit.cast_failure_report(read_ontime(spark, data_dir))


def repeated_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records loaded more than once, with their counts."""
    return audit.repeated_row_report(read_ontime(spark, data_dir))


def null_feature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flights with a missing numeric feature."""
    return audit.null_feature_rows(clean_ontime(spark, data_dir))


# Reference SQL (DuckDB) for the reports above, over a view ``ontime``.
LENIENT_INT_SQL = "TRY_CAST(NULLIF(regexp_extract({c}, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1), '') AS INTEGER)"
CLOCK_MINUTES_SQL = ("CASE WHEN regexp_full_match({c}, '[0-9]{{1,4}}') THEN "
                     "CAST(CAST({c} AS INTEGER) // 100 * 60 + CAST({c} AS INTEGER) % 100 AS INTEGER) END")


def _typed_select_sql() -> str:
    out = []
    for c in DEFAULT_SPEC.columns:
        if c in DEFAULT_SPEC.int_columns:
            out.append(LENIENT_INT_SQL.format(c=c) + f" AS {c}")
        else:
            out.append(f"NULLIF({c}, 'NA') AS {c}")
    return ",\n  ".join(out)


TYPED_ONTIME_SQL = f"SELECT\n  {_typed_select_sql()}\nFROM ontime"

CLEAN_FLIGHTS_SQL = f"""
SELECT Year, Month, DayofMonth, DayOfWeek, {CLOCK_MINUTES_SQL.format(c='DepTime')} AS DepTime,
       UniqueCarrier, FlightNum, ArrDelay, DepDelay, Origin, Dest, TaxiOut
FROM ({TYPED_ONTIME_SQL}) t
WHERE Diverted = 0 AND Cancelled = 0 AND ArrDelay IS NOT NULL
"""

NULL_LABEL_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE Diverted = 0 AND Cancelled = 0 AND ArrDelay IS NULL) AS n
FROM ({TYPED_ONTIME_SQL}) t
"""

ROW_FILTER_BREAKDOWN_SQL = f"""
SELECT count(*) AS n_raw,
       count(*) FILTER (WHERE Diverted = 0) AS n_not_diverted,
       count(*) FILTER (WHERE Diverted = 0 AND Cancelled = 0) AS n_not_cancelled,
       count(*) FILTER (WHERE Diverted = 0 AND Cancelled = 0 AND ArrDelay IS NOT NULL) AS n_clean
FROM ({TYPED_ONTIME_SQL}) t
"""

DEPARTURE_MINUTES_SQL = f"""
SELECT NULLIF(DepTime, 'NA') AS DepTime, {CLOCK_MINUTES_SQL.format(c='DepTime')} AS minutes FROM ontime
"""

NULL_FEATURE_ROWS_SQL = f"""
SELECT * FROM ({CLEAN_FLIGHTS_SQL}) c
WHERE Year IS NULL OR Month IS NULL OR DayofMonth IS NULL OR DayOfWeek IS NULL
   OR DepTime IS NULL OR DepDelay IS NULL OR TaxiOut IS NULL
"""


def _audit_sql() -> str:
    parts = []
    for c in DEFAULT_SPEC.columns:
        missing = f"({c} IS NULL OR {c} = '' OR {c} = 'NA')"
        if c in DEFAULT_SPEC.int_columns:
            bad = f"count(*) FILTER (WHERE NOT {missing} AND {LENIENT_INT_SQL.format(c=c)} IS NULL)"
        elif c == DEFAULT_SPEC.clock_column:
            bad = f"count(*) FILTER (WHERE NOT {missing} AND ({CLOCK_MINUTES_SQL.format(c=c)}) IS NULL)"
        else:
            bad = "CAST(0 AS BIGINT)"
        parts.append(f"SELECT '{c}' AS column, count(*) FILTER (WHERE {missing}) AS n_missing, {bad} AS n_unreadable FROM ontime")
    return "\nUNION ALL\n".join(parts)


COLUMN_NULL_AUDIT_SQL = _audit_sql()


def _cast_failure_sql() -> str:
    parts = []
    for c in DEFAULT_SPEC.columns:
        missing = f"({c} IS NULL OR {c} = '' OR {c} = 'NA')"
        if c in DEFAULT_SPEC.int_columns:
            test = f"{LENIENT_INT_SQL.format(c=c)} IS NULL"
        elif c == DEFAULT_SPEC.clock_column:
            test = f"({CLOCK_MINUTES_SQL.format(c=c)}) IS NULL"
        else:
            continue
        parts.append(f"SELECT '{c}' AS column, {c} AS value, count(*) AS n FROM ontime "
                     f"WHERE NOT {missing} AND {test} GROUP BY {c}")
    return "\nUNION ALL\n".join(parts)


CAST_FAILURE_REPORT_SQL = _cast_failure_sql()

REPEATED_ROW_REPORT_SQL = (f"SELECT {', '.join(DEFAULT_SPEC.columns)}, count(*) AS n FROM ontime "
                           f"GROUP BY ALL HAVING count(*) > 1")
