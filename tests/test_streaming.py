"""Streaming jobs: typed feed, deduplication, current flight status, daily
audits and resuming after a stop."""

import os

from pyspark.sql import functions as F

from table_checks import duck, same_rows
from skylag.streaming import feed, files
from skylag.sources.tables import read_flight_updates, read_ontime_lines


def _split_into_files(df, folder, parts):
    """Write a table as several Parquet files, one per slice of rows, so that a
    file stream sees them as separate arrivals."""
    ordered = df.withColumn("_slice", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(*df.columns[:2])))
    for i in range(1, parts + 1):
        ordered.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def test_feed_resumes_without_duplicates(spark, small_dir, tmp_path):
    updates = read_flight_updates(spark, small_dir)
    landing = str(tmp_path / "landing")
    _split_into_files(updates, landing, 3)
    root = str(tmp_path / "feed")
    pipeline = feed.FeedPipeline(root, ("status", "null_label_daily"))
    pattern = os.path.join(landing, "part*")
    # first run sees two files, the second run (a restart) the rest
    spark.read.parquet(os.path.join(landing, "part1")).count()
    first = feed.updates_stream(spark, os.path.join(landing, "part[12]"), max_files_per_trigger=1)
    pipeline.run(first, os.path.join(root, "_checkpoint_a"))
    n_first = pipeline.table(spark, "messages").count()
    # replay: running the same files again through a fresh checkpoint adds nothing new
    pipeline.run(feed.updates_stream(spark, os.path.join(landing, "part[12]")), os.path.join(root, "_checkpoint_b"))
    assert pipeline.table(spark, "messages").count() == n_first
    pipeline.run(feed.updates_stream(spark, pattern, max_files_per_trigger=1), os.path.join(root, "_checkpoint_c"))
    msgs = pipeline.table(spark, "messages")
    assert msgs.count() == msgs.select("update_id").distinct().count() == updates.select("update_id").distinct().count()
    status = pipeline.table(spark, "status")
    assert status.agg(F.sum("n_messages")).first()[0] == msgs.count()


STATUS_SQL = """
WITH u AS (SELECT DISTINCT * FROM flight_updates),
r AS (SELECT *, CASE kind WHEN 'departure' THEN 1 WHEN 'correction' THEN 3 ELSE 2 END AS rk FROM u),
o AS (SELECT *, row_number() OVER (PARTITION BY Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin
                                    ORDER BY rk DESC, received_at DESC, update_id DESC) AS rn,
             count(*) OVER (PARTITION BY Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin) AS n FROM r)
SELECT Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, kind, update_id,
       TRY_CAST(NULLIF(regexp_extract(DepDelay, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1), '') AS INTEGER),
       TRY_CAST(NULLIF(regexp_extract(ArrDelay, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1), '') AS INTEGER), n
FROM o WHERE rn = 1
"""


def test_latest_state_matches_sql(spark, mid_dir):
    got = feed.stream_latest_flight_state(spark, mid_dir).select(
        "Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "status", "update_id",
        "DepDelay", "ArrDelay", "n_messages").collect()
    a, b = same_rows(got, duck(mid_dir, STATUS_SQL))
    assert a == b


def test_ingest_and_daily_audit(spark, mid_dir):
    ing = feed.stream_ingest_updates(spark, mid_dir)
    assert ing.count() == ing.select("update_id").distinct().count()
    assert ing.count() == read_flight_updates(spark, mid_dir).select("update_id").distinct().count()
    daily = feed.stream_null_label_count(spark, mid_dir)
    landed = ing.where(F.col("kind").isin("arrival", "correction"))
    assert daily.agg(F.sum("n_landed")).first()[0] <= landed.count()
    rep = feed.feed_lateness_report(spark, mid_dir)
    assert rep.agg(F.sum("n_distinct")).first()[0] == ing.count()


def test_csv_stream_equals_batch_ingest(spark, small_dir, tmp_path):
    from skylag.plans import ingest
    lines = read_ontime_lines(spark, small_dir)
    landing = str(tmp_path / "lines")
    for i, name in enumerate(sorted(r[0] for r in lines.select("file_name").distinct().collect())):
        lines.where(F.col("file_name") == name).coalesce(1).write.parquet(os.path.join(landing, f"f{i}"))
    job = files.CsvIngestStream(str(tmp_path / "out"))
    source = os.path.join(landing, "f*")
    job.run(files.line_table_stream(spark, source, max_files_per_trigger=1))
    job.run(files.line_table_stream(spark, source, max_files_per_trigger=1))  # restart: nothing new
    a = sorted(map(tuple, job.table(spark).collect()))
    b = sorted(map(tuple, ingest.csv_ingest_job(spark, small_dir).collect()))
    assert a == b
