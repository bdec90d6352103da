"""Comparisons of Spark results with DuckDB over the same tables."""

from __future__ import annotations

import math
import os


def duck(data_dir: str, sql: str):
    """Run ``sql`` in DuckDB over the tables of ``data_dir`` as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("ontime", "ontime_lines", "flight_updates"):
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    return v


def rows_of(df, digits: int = 6):
    """Rows of a Spark DataFrame as sorted tuples, floats rounded."""
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=repr)


def same_rows(spark_rows, duck_rows, digits: int = 6):
    a = sorted((tuple(_norm(v, digits) for v in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in duck_rows), key=repr)
    return a, b
