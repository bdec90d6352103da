"""Keeping the model current: one training table from history, delivered files
and landed live flights, and a comparison of the retrained with the current model.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.text import is_missing_text
from skylag.operators import cleaning, models
from skylag.operators.evaluation import rmse_table
from skylag.operators.partitioning import spread
from skylag.plans import history
from skylag.plans.ingest import CSV_SCAN_SQL, csv_scan
from skylag.plans.training import fit_chain
from skylag.sources.sinks import save_model
from skylag.sources.tables import read_flight_updates, read_ontime
from skylag.spec import DEFAULT_SPEC, FLIGHT_KEY, FlightSpec
from skylag.streaming.feed import kind_rank
from skylag.workspace import new_work_dir, persisted, written_table

CURRENT, RETRAINED = "current", "retrained"


def missing_as_null(flights: DataFrame, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """The flight fields as text, with ``NA`` and empty text as null."""
    return flights.select(*[F.when(~is_missing_text(c), F.col(c)).alias(c) for c in spec.columns])


def current_messages(updates: DataFrame, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """The raw fields of each flight's current feed message: the highest kind,
    then the latest, then the largest ``update_id``."""
    fields = F.struct(*spec.columns)
    newest = F.max_by(fields, F.struct(kind_rank(), "received_at", "update_id"))
    return updates.groupBy(*[F.col(c).alias(f"key_{c}") for c in FLIGHT_KEY]).agg(newest.alias("m")).select("m.*")


def training_table(history_rows: DataFrame, delivered: DataFrame, live: DataFrame, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Clean flights of three raw tables, none counted twice.

    A live flight gives way to a record of the same flight in the other two.  Of
    rows equal in every raw field one is kept, whatever table it is from.
    """
    records = missing_as_null(history_rows, spec).unionByName(missing_as_null(delivered, spec))
    live = written_table(missing_as_null(live, spec), "live-flights")
    # Only records of live flights are looked for, so the long side isn't shuffled
    # as long as the live side is small.
    same = F.lit(True)
    for c in FLIGHT_KEY:
        same = same & F.col(f"r.{c}").eqNullSafe(F.col(f"l.{c}"))
    recorded = written_table(records.select(*FLIGHT_KEY).alias("r").join(live.select(*FLIGHT_KEY).alias("l"), same, "left_semi")
                             .distinct(), "recorded-flights")
    remaining = live.alias("r").join(recorded.alias("l"), same, "left_anti")
    return cleaning.clean_flights(cleaning.cast_int_columns(records.unionByName(remaining).distinct(), spec), spec)


def refresh_training_table_job(spark: SparkSession, data_dir: str, output: str | None = None,
                               spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Write the training table of history, delivered files and the live feed to
    ``output`` (by default under the checkpoint folder) and return it."""
    rows = training_table(read_ontime(spark, data_dir), csv_scan(spark, data_dir, spec),
                          current_messages(read_flight_updates(spark, data_dir), spec), spec)
    path = output or new_work_dir(spark, "training-table")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def retrain_compare_job(spark: SparkSession, data_dir: str, export: str | None = None, reg_param: float = 0.1,
                        spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Fit the ridge model with and without the newly delivered flights and choose
    the one with the lower error on the latest landed flights of the feed.

    One row per model: ``model, n_train, n_test, rmse, chosen``; the current model
    stays on a tie or without any test flight.  With ``export`` the chosen chain is
    saved to ``<export>/GLM_<epoch seconds>``.
    """
    def clean(raw: DataFrame) -> DataFrame:
        return cleaning.clean_flights(cleaning.cast_int_columns(raw, spec), spec)

    complete = cleaning.has_all_features(spec)
    old = history.clean_ontime(spark, data_dir, spec).withColumn("new", F.lit(False))
    new = clean(csv_scan(spark, data_dir, spec)).withColumn("new", F.lit(True))
    landed = clean(current_messages(read_flight_updates(spark, data_dir), spec)).where(complete)
    results = []
    with persisted(spread(old).unionByName(new)) as rows, persisted(landed) as test:
        for name, fitted in ((CURRENT, rows.where("not new")), (RETRAINED, rows)):
            model = fit_chain(fitted, models.glm(reg_param, spec), spec)
            error = rmse_table(model.transform(test), name, spec).first()
            results.append((model, (name, fitted.where(complete).count(), error["n"], error["rmse"])))
    (_, (*_, before)), (_, (*_, after)) = results
    best = int(before is not None and after < before)
    if export:
        save_model(results[best][0], f"{export.rstrip('/')}/GLM_{int(time.time())}")
    return spark.createDataFrame([(*row, i == best) for i, (_, row) in enumerate(results)],
                                 "model string, n_train long, n_test long, rmse double, chosen boolean")


# Reference SQL (DuckDB) of the training table.
def _training_table_sql() -> str:
    fields = ", ".join(f"CASE WHEN {c} NOT IN ('', 'NA') THEN {c} END AS {c}" for c in DEFAULT_SPEC.columns)
    key = ", ".join(FLIGHT_KEY)
    same = " AND ".join(f"r.{c} IS NOT DISTINCT FROM l.{c}" for c in FLIGHT_KEY)
    return f"""
WITH records AS (
  SELECT {fields} FROM ontime UNION ALL SELECT {", ".join(DEFAULT_SPEC.columns)} FROM ({CSV_SCAN_SQL}) s),
live AS (
  SELECT {fields} FROM (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY
      CASE kind WHEN 'correction' THEN 3 WHEN 'departure' THEN 1 ELSE 2 END DESC, received_at DESC, update_id DESC) AS place
    FROM flight_updates) u
  WHERE place = 1),
flights AS (
  SELECT * FROM records UNION SELECT * FROM live l WHERE NOT EXISTS (SELECT 1 FROM records r WHERE {same}))
{history.CLEAN_FLIGHTS_SQL.replace("FROM ontime", "FROM flights")}"""


TRAINING_TABLE_SQL = _training_table_sql()
