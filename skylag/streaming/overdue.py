"""Alerts on flights that took off and should have landed long ago.

A flight falls due by the clock of the feed, the latest ``received_at`` so far, so an
alert needs no further message of that flight.  Three tables are kept under the root
folder beside the messages:

* ``takeoffs``: one row per flight under way, with the moment it falls due and the
  first report after take-off; rewritten for the flight dates that a batch touches;
* ``alerts``: the take-offs for which an alert was raised, each once;
* ``clock``: the latest ``received_at``, one row per day.

A batch looks for new alerts among the flights it touches and those that fell due
since the last batch.  The clock moves on last, so a batch that is run again after a
failure finds the same flights, and skips those whose alert is already written.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.sources.tables import FLIGHT_UPDATES, stream_path
from skylag.spec import FLIGHT_KEY
from skylag.streaming.common import path_exists, write_partitions
from skylag.streaming.feed import KEY, FeedPipeline, updates_stream
from skylag.workspace import new_work_dir

# Minutes after the scheduled duration of the flight.
GRACE_MINUTES = 120

_SCHEMAS = {
    "takeoffs": ", ".join(f"{c} string" for c in FLIGHT_KEY) + ", update_id long, departed_at timestamp, due_at timestamp, "
                "reported_at timestamp, flight_date date",
    "alerts": "update_id long, due_at timestamp, raised_at timestamp",
    "clock": "latest timestamp, day date",
}


def takeoffs(messages: DataFrame, grace_minutes: int = GRACE_MINUTES) -> DataFrame:
    """One row per flight of typed ``messages`` with a take-off: its first departure
    message, when the flight falls due and the first message of another kind.
    Flights without a scheduled duration never fall due (``due_at`` is null)."""
    is_departure = F.col("kind") == "departure"
    first = F.min(F.when(is_departure, F.struct("received_at", "update_id", "CRSElapsedTime"))).alias("first")
    flights = messages.groupBy(*KEY, "flight_date").agg(first, F.min(F.when(~is_departure, F.col("received_at"))).alias("reported_at"))
    minutes = F.col("first.CRSElapsedTime").cast("long") + grace_minutes
    due = F.timestamp_micros(F.unix_micros("first.received_at") + minutes * 60_000_000)
    return flights.where("first is not null").select(
        *[F.col(k).alias(c) for k, c in zip(KEY, FLIGHT_KEY)], "first.update_id", F.col("first.received_at").alias("departed_at"),
        due.alias("due_at"), "reported_at", "flight_date")


def _moment(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def is_overdue(now: int) -> Column:
    """Whether a row of :func:`takeoffs` fell due before ``now``, in microseconds since
    1970, without a report."""
    return (F.col("due_at") < _moment(now)) & (F.col("reported_at").isNull() | (F.col("reported_at") > F.col("due_at")))


class OverdueFlights(FeedPipeline):
    """The feed's messages with take-offs, alerts and clock."""

    def __init__(self, root: str, grace_minutes: int = GRACE_MINUTES):
        super().__init__(root, ("takeoffs",))
        self.grace_minutes = grace_minutes
        self.paths |= {name: os.path.join(root, name) for name in _SCHEMAS}

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        if name not in _SCHEMAS:
            return super().table(spark, name)
        if not path_exists(spark, self.paths[name]):
            return spark.createDataFrame([], _SCHEMAS[name])
        return spark.read.schema(_SCHEMAS[name]).parquet(self.paths[name])

    def now(self, spark: SparkSession) -> int | None:
        """The feed's clock in microseconds since 1970; None before the first message."""
        return self.table(spark, "clock").agg(F.unix_micros(F.max("latest"))).first()[0]

    def _refresh_takeoffs(self, spark: SparkSession, touched: Column) -> None:
        messages = self._messages(spark, touched)
        write_partitions(takeoffs(messages, self.grace_minutes).hint("rebalance", "flight_date"), self.paths["takeoffs"], "flight_date")
        before, latest = self.now(spark), messages.agg(F.unix_micros(F.max("received_at"))).first()[0]
        now = latest if before is None else max(before, latest)
        self._raise_alerts(spark, touched if before is None else touched | (F.col("due_at") >= _moment(before)), now)
        clock = spark.range(1).select(_moment(now).alias("latest"), F.to_date(_moment(now)).alias("day"))
        write_partitions(clock, self.paths["clock"], "day")

    def _raise_alerts(self, spark: SparkSession, candidates: Column, now: int) -> None:
        raised = self.table(spark, "alerts").select("update_id")
        new = self.table(spark, "takeoffs").where(candidates & is_overdue(now)).join(raised, "update_id", "left_anti")
        new.select("update_id", "due_at", _moment(now).alias("raised_at")).hint("rebalance").write.mode("append").parquet(self.paths["alerts"])

    def overdue(self, spark: SparkSession) -> DataFrame:
        """Flights with an alert that still holds.  A report that arrives late but was
        received in time, or an earlier take-off, can make one void."""
        now = self.now(spark)
        flights = self.table(spark, "takeoffs")
        flights = flights.where(F.lit(False) if now is None else is_overdue(now))
        return (flights.join(self.table(spark, "alerts").select("update_id"), "update_id", "left_semi")
                .select(*FLIGHT_KEY, "departed_at", "due_at", "reported_at"))


def stream_overdue_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights of the live feed that took off and did not report in time."""
    pipeline = OverdueFlights(new_work_dir(spark, "overdue"))
    return pipeline.run(updates_stream(spark, stream_path(data_dir, FLIGHT_UPDATES))).overdue(spark)


# Reference SQL (DuckDB) over a view ``flight_updates``.
OVERDUE_FLIGHTS_SQL = f"""
WITH d AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(CRSElapsedTime, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1), '') AS INTEGER) AS minutes,
                  row_number() OVER (PARTITION BY {', '.join(FLIGHT_KEY)} ORDER BY received_at, update_id) AS nth
           FROM flight_updates WHERE kind = 'departure'),
t AS (SELECT {', '.join(FLIGHT_KEY)}, received_at AS departed_at, received_at + to_minutes(minutes + {GRACE_MINUTES}) AS due_at FROM d WHERE nth = 1),
o AS (SELECT {', '.join(FLIGHT_KEY)}, min(received_at) AS reported_at FROM flight_updates WHERE kind <> 'departure' GROUP BY ALL)
SELECT {', '.join(FLIGHT_KEY)}, departed_at, due_at, reported_at FROM t LEFT JOIN o USING ({', '.join(FLIGHT_KEY)})
WHERE due_at < (SELECT max(received_at) FROM flight_updates) AND (reported_at IS NULL OR reported_at > due_at)"""
