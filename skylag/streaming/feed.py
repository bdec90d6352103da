"""The live flight-status feed.

Messages (``departure``, ``arrival``, ``diversion``, ``cancellation``,
``correction``) arrive about twice per flight, with jitter, redeliveries
(same ``update_id``, identical values) and some days late.

:class:`FeedPipeline` handles each micro-batch with ``foreachBatch``:

1. type the messages and drop copies within the batch;
2. drop messages whose ``update_id`` is already in the message table, reading
   only the flight-date partitions the batch touches (a copy has the same
   flight date), and append the rest, partitioned by flight date;
3. refresh the derived tables for the touched flight dates from the message
   table: the current status per flight, daily audits and accuracy, and the
   take-off predictions.  Daily tables hold one row per touched date (a
   calendar-bounded count), so each batch writes them as one file.

Every step is idempotent for a replayed batch (the append keeps only unseen
ids, the refreshes overwrite whole partitions from the message table), and
the query's checkpoint records the source offsets, so a stopped stream
resumes without loss or double counting.  No streaming state grows with the
feed: deduplication lives in the partitioned table, not in memory.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.functions.text import clock_minutes, flight_date, lenient_int, na_to_null
from skylag.operators.cleaning import has_all_features
from skylag.workspace import new_work_dir
from skylag.sources.sinks import load_model
from skylag.sources.tables import FLIGHT_UPDATES, read_flight_updates, stream_path
from skylag.spec import DEFAULT_SPEC, FLIGHT_KEY, FlightSpec
from skylag.streaming.common import path_exists, run_available, write_partitions

# Kinds that carry the arrival delay.
LANDING_KINDS = ("arrival", "correction")
# Precedence of message kinds when choosing a flight's current message.
KIND_RANK = {"departure": 1, "arrival": 2, "diversion": 2, "cancellation": 2, "correction": 3}
# Raw-text copies of the flight key, as stored in the message table.
KEY = tuple(f"key_{c}" for c in FLIGHT_KEY)

INGEST_COLUMNS = ("update_id", "received_at", "kind", "feed", "Year", "Month", "DayofMonth", "UniqueCarrier",
                  "FlightNum", "Origin", "Dest", "DepTime", "DepDelay", "TaxiOut", "ArrDelay", "Cancelled",
                  "Diverted")

_KEY_FIELDS = "Year string, Month string, DayofMonth string, UniqueCarrier string, FlightNum string, Origin string"
VIEW_SCHEMAS = {
    "status": f"{_KEY_FIELDS}, status string, received_at timestamp, update_id long, DepDelay int, ArrDelay int, "
              "n_messages long, flight_date date",
    "null_label_daily": "n_landed long, n_null_label long, flight_date date",
    "scores": "update_id long, FlightNum string, prediction double, received_at timestamp, key_Year string, key_Month string, "
              "key_DayofMonth string, key_UniqueCarrier string, key_FlightNum string, key_Origin string, flight_date date",
    "landed_rmse_daily": "n long, rmse double, flight_date date",
    "departure_accuracy": "n long, rmse double, mae double, flight_date date",
}


def typed_updates(df: DataFrame) -> DataFrame:
    """Type feed messages: ``NA`` null, lenient integers, departure clock in
    minutes, the raw flight key kept as ``key_*`` and the flight date."""
    ints = ("Year", "Month", "DayofMonth", "DayOfWeek", "CRSElapsedTime", "DepDelay", "TaxiOut", "ArrDelay", "Cancelled", "Diverted")
    texts = ("UniqueCarrier", "FlightNum", "Origin", "Dest")
    return df.select(
        "update_id", "received_at", "kind", "feed",
        *[lenient_int(c).alias(c) for c in ints],
        *[na_to_null(c).alias(c) for c in texts],
        clock_minutes("DepTime").alias("DepTime"),
        *[F.col(c).alias(k) for c, k in zip(FLIGHT_KEY, KEY)],
    ).withColumn("flight_date", flight_date("Year", "Month", "DayofMonth"))


def late_after_days(days: int = 2) -> Column:
    """True for a message received more than ``days`` days after the end of its
    flight date (midnight UTC starting the next day)."""
    limit = (F.unix_date(F.col("flight_date")) + F.lit(1 + days)).cast("long") * F.lit(86_400_000_000)
    return F.coalesce(F.unix_micros(F.col("received_at")) > limit, F.lit(False))


def kind_rank() -> Column:
    expr = None
    for kind, rank in KIND_RANK.items():
        expr = (F.when(F.col("kind") == kind, F.lit(rank)) if expr is None
                else expr.when(F.col("kind") == kind, F.lit(rank)))
    return expr.otherwise(F.lit(0))


def feed_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (feed, kind): messages including copies, distinct messages, and
    distinct messages received more than two days after their flight date.

    Copies are first collapsed per ``update_id`` (a partial aggregation), then
    counted per (feed, kind)."""
    msgs = typed_updates(read_flight_updates(spark, data_dir))
    per_id = msgs.groupBy("feed", "kind", "update_id").agg(
        F.count(F.lit(1)).alias("c"), F.max(late_after_days(2)).alias("late"))
    return per_id.groupBy("feed", "kind").agg(
        F.sum("c").alias("n_messages"), F.count(F.lit(1)).alias("n_distinct"), F.count_if("late").alias("n_late"))


def feed_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every status message of each flight in sequence, and how much a correction
    restates the arrival delay.  Late messages take their proper place."""
    msgs = typed_updates(read_flight_updates(spark, data_dir)).dropDuplicates(["update_id"])
    order = Window.partitionBy(*KEY).orderBy(kind_rank(), "received_at", "update_id")
    previous = F.lag("ArrDelay").over(order)
    return msgs.select(
        *[F.col(k).alias(c) for k, c in zip(KEY, FLIGHT_KEY)], F.row_number().over(order).cast("long").alias("step"),
        "update_id", "received_at", F.col("kind").alias("status"), "ArrDelay", previous.alias("previous_delay"),
        F.when(F.col("kind") == "correction", F.col("ArrDelay").cast("long") - previous).alias("restated_by"))


def _eligible_to_score() -> Column:
    return (F.col("Diverted") == 0) & (F.col("Cancelled") == 0)


class FeedPipeline:
    """Tables kept up to date from the feed under one root folder.

    ``views`` selects the derived tables: ``status``, ``null_label_daily``,
    ``scores``, ``landed_rmse_daily``, ``departure_accuracy``.  Scoring views
    need a fitted ``model``.
    """

    def __init__(self, root: str, views: tuple[str, ...] = (), model: PipelineModel | None = None,
                 spec: FlightSpec = DEFAULT_SPEC):
        self.root = root
        self.views = views
        self.model = model
        self.spec = spec
        self.messages = os.path.join(root, "messages")
        self.paths = {v: os.path.join(root, v) for v in
                      ("status", "null_label_daily", "scores", "landed_rmse_daily", "departure_accuracy")}

    # ------------------------------------------------------------------ batches
    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        typed = typed_updates(batch).dropDuplicates(["update_id"]).persist()
        try:
            dates = [r[0] for r in typed.select("flight_date").distinct().collect()]
            if not dates:
                return
            touched = self._date_filter(dates)
            new = typed
            if path_exists(spark, self.messages):
                seen = spark.read.parquet(self.messages).where(touched).select("update_id")
                new = typed.join(seen, "update_id", "left_anti")
            new.hint("rebalance", "flight_date").write.mode("append").partitionBy("flight_date").parquet(self.messages)
            for view in self.views:
                getattr(self, f"_refresh_{view}")(spark, touched)
        finally:
            typed.unpersist()

    @staticmethod
    def _date_filter(dates: list) -> Column:
        valid = [d for d in dates if d is not None]
        cond = F.col("flight_date").isin(valid) if valid else F.lit(False)
        return cond | F.col("flight_date").isNull() if None in dates else cond

    def _messages(self, spark: SparkSession, touched: Column) -> DataFrame:
        return spark.read.parquet(self.messages).where(touched)

    def _complete(self, rows: DataFrame) -> DataFrame:
        """Rows with all features; the others have no prediction."""
        return rows.where(has_all_features(self.spec))

    # ------------------------------------------------------------------ views
    def _refresh_status(self, spark: SparkSession, touched: Column) -> None:
        msgs = self._messages(spark, touched)
        cur = F.max(F.struct(kind_rank().alias("r"), "received_at", "update_id", "kind", "DepDelay", "ArrDelay"))
        status = msgs.groupBy(*KEY, "flight_date").agg(cur.alias("cur"), F.count(F.lit(1)).alias("n_messages"))
        current = status.select(
            *[F.col(k).alias(c) for k, c in zip(KEY, FLIGHT_KEY)],
            F.col("cur.kind").alias("status"), "cur.received_at", "cur.update_id", "cur.DepDelay", "cur.ArrDelay",
            "n_messages", "flight_date")
        write_partitions(current.hint("rebalance", "flight_date"), self.paths["status"], "flight_date")

    def _refresh_null_label_daily(self, spark: SparkSession, touched: Column) -> None:
        msgs = self._messages(spark, touched).where(F.col("kind").isin(*LANDING_KINDS) & F.col("flight_date").isNotNull())
        daily = msgs.groupBy("flight_date").agg(
            F.count(F.lit(1)).alias("n_landed"),
            F.count_if((F.col("Diverted") == 0) & (F.col("Cancelled") == 0) & F.col("ArrDelay").isNull())
            .alias("n_null_label"))
        write_partitions(daily.hint("rebalance"), self.paths["null_label_daily"], "flight_date")

    def _refresh_scores(self, spark: SparkSession, touched: Column) -> None:
        departures = self._messages(spark, touched).where((F.col("kind") == "departure") & _eligible_to_score())
        path = self.paths["scores"]
        if path_exists(spark, path):
            done = spark.read.parquet(path).where(touched).select("update_id")
            departures = departures.join(done, "update_id", "left_anti")
        scored = self.model.transform(self._complete(departures)).select(
            "update_id", "FlightNum", self.spec.prediction, "received_at", *KEY, "flight_date")
        scored.hint("rebalance", "flight_date").write.mode("append").partitionBy("flight_date").parquet(path)

    def _refresh_landed_rmse_daily(self, spark: SparkSession, touched: Column) -> None:
        arrivals = self._messages(spark, touched).where(
            (F.col("kind") == "arrival") & _eligible_to_score() & F.col("ArrDelay").isNotNull()
            & F.col("flight_date").isNotNull())
        err = F.col("ArrDelay").cast("double") - F.col(self.spec.prediction)
        daily = self.model.transform(self._complete(arrivals)).groupBy("flight_date").agg(
            F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))
        write_partitions(daily.hint("rebalance"), self.paths["landed_rmse_daily"], "flight_date")

    def _refresh_departure_accuracy(self, spark: SparkSession, touched: Column) -> None:
        status = self.table(spark, "status").where(touched).where(
            F.col("status").isin(*LANDING_KINDS) & F.col("ArrDelay").isNotNull() & F.col("flight_date").isNotNull())
        scores = self.table(spark, "scores").where(touched)
        latest = scores.groupBy(*KEY).agg(
            F.max(F.struct("received_at", "update_id", self.spec.prediction)).alias("s"))
        latest = latest.select(*[F.col(k).alias(c) for k, c in zip(KEY, FLIGHT_KEY)],
                               F.col(f"s.{self.spec.prediction}").alias("predicted"))
        joined = status.join(latest, list(FLIGHT_KEY))
        err = F.col("ArrDelay").cast("double") - F.col("predicted")
        daily = joined.groupBy("flight_date").agg(
            F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"))
        # A correction can take a date's last flight away; its old result is
        # then replaced by a count of zero.
        dates = self._messages(spark, touched).where(F.col("flight_date").isNotNull()).select("flight_date").distinct()
        daily = dates.join(daily, "flight_date", "left").fillna(0, ["n"])
        write_partitions(daily.hint("rebalance"), self.paths["departure_accuracy"], "flight_date")

    # ------------------------------------------------------------------ running
    def run(self, stream: DataFrame, checkpoint: str | None = None) -> "FeedPipeline":
        """Process everything the stream has now, then stop."""
        run_available(stream.writeStream.foreachBatch(self.process), checkpoint or os.path.join(self.root, "_checkpoint"))
        return self

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """A maintained table: ``messages`` or one of the views; empty before its
        first rows."""
        path = self.messages if name == "messages" else self.paths[name]
        schema = self._message_schema(spark) if name == "messages" else VIEW_SCHEMAS[name]
        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(schema).parquet(path)
        return rows.where("n > 0") if name == "departure_accuracy" else rows

    def _message_schema(self, spark: SparkSession):
        fields = ", ".join(f"{c} string" for c in self.spec.columns)
        return typed_updates(spark.createDataFrame([], f"update_id long, received_at timestamp, kind string, feed string, {fields}")).schema


def updates_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed messages stored as Parquet files under ``path``, as a stream."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(spark: SparkSession, data_dir: str, views: tuple[str, ...], model_path: str | None = None) -> FeedPipeline:
    model = None
    if any(v in views for v in ("scores", "landed_rmse_daily", "departure_accuracy")):
        from skylag.plans.scoring import train_and_save

        model = load_model(model_path or train_and_save(spark, data_dir))
    pipeline = FeedPipeline(new_work_dir(spark, "feed"), views, model)
    return pipeline.run(updates_stream(spark, stream_path(data_dir, FLIGHT_UPDATES)))


def stream_ingest_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed messages, each ``update_id`` once."""
    return _run(spark, data_dir, ()).table(spark, "messages").select(*INGEST_COLUMNS)


def stream_latest_flight_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per flight, upserted as messages arrive."""
    return _run(spark, data_dir, ("status",)).table(spark, "status").drop("flight_date")


def stream_null_label_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight date: landing messages and those without an arrival delay."""
    return _run(spark, data_dir, ("null_label_daily",)).table(spark, "null_label_daily").select(
        "flight_date", "n_landed", "n_null_label")


def stream_score_updates(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Take-off predictions of arrival delay, one per departure message."""
    return _run(spark, data_dir, ("scores",), model_path).table(spark, "scores").select(
        "update_id", "FlightNum", "prediction")


def stream_landed_rmse_daily(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Per flight date: the model's RMSE on landed flights' arrival messages."""
    return _run(spark, data_dir, ("landed_rmse_daily",), model_path).table(spark, "landed_rmse_daily").select(
        "flight_date", "n", "rmse")


def departure_prediction_accuracy(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Per flight date: RMSE and MAE of the take-off predictions against the
    arrival delays reported later."""
    views = ("status", "scores", "departure_accuracy")
    return _run(spark, data_dir, views, model_path).table(spark, "departure_accuracy").select(
        "flight_date", "n", "rmse", "mae")
