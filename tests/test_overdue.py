"""Overdue flights: against SQL, and alerts over several runs of a stream."""

import datetime as dt
import os

from pyspark.sql import functions as F

from skylag.sources.tables import read_flight_updates
from skylag.streaming import feed, overdue
from table_checks import duck


def _texts(rows):
    """Rows with moments as microseconds since 1970, whatever their time zone."""
    def plain(v):
        if not isinstance(v, dt.datetime):
            return v
        return round((v.astimezone(dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds() * 1e6)
    return sorted((tuple(map(plain, r)) for r in rows), key=repr)


def test_overdue_flights_match_sql(spark, small_dir, mid_dir, odd_dir):
    for folder in (small_dir, mid_dir, odd_dir):
        got = _texts(overdue.stream_overdue_flights(spark, folder).collect())
        assert got == _texts(duck(folder, overdue.OVERDUE_FLIGHTS_SQL)) and got


def test_alerts_are_raised_once_and_without_news_of_the_flight(spark, small_dir, tmp_path):
    template = read_flight_updates(spark, small_dir).where("kind = 'departure'").limit(1)
    start = dt.datetime(2025, 4, 1, 8, tzinfo=dt.timezone.utc)

    def land(part, messages):
        """Store made-up messages ``(id, flight, kind, minutes after start)`` as a new file."""
        rows = spark.createDataFrame([(i, n, k, start + dt.timedelta(minutes=m)) for i, n, k, m in messages], "i long, n string, k string, at timestamp")
        made = template.crossJoin(rows).withColumns({"update_id": F.col("i"), "FlightNum": F.col("n"), "kind": F.col("k"), "received_at": F.col("at"),
                                                     "CRSElapsedTime": F.when(F.col("n") != "4", F.lit("60"))})
        made.drop("i", "n", "k", "at").coalesce(1).write.parquet(str(tmp_path / f"landing/part{part}"))

    pipeline = overdue.OverdueFlights(str(tmp_path / "out"))

    def run():
        pipeline.run(feed.updates_stream(spark, os.path.join(str(tmp_path), "landing/part*")))
        alerts = [r.update_id for r in pipeline.table(spark, "alerts").collect()]
        return sorted(alerts), sorted(r.FlightNum for r in pipeline.overdue(spark).collect())

    land(1, [(1, "1", "departure", 0), (2, "2", "departure", 5), (3, "3", "departure", 10), (4, "4", "departure", 0)])
    assert run() == ([], [])
    land(2, [(5, "2", "arrival", 80), (6, "9", "departure", 180)])  # exactly when flight 1 falls due
    assert run() == ([], [])
    land(3, [(7, "9", "arrival", 181), (6, "9", "departure", 180)])
    assert run() == ([1], ["1"])
    assert run() == ([1], ["1"])
    land(4, [(8, "1", "arrival", 400), (9, "8", "departure", 390)])
    assert run() == ([1, 3], ["1", "3"])
    assert pipeline.overdue(spark).where("FlightNum = '1' and reported_at is not null").count() == 1
    land(5, [(10, "3", "diversion", 100)])  # received in time, delivered late
    assert run() == ([1, 3], ["1"])
    # The same files again, as after a lost checkpoint: nothing is raised twice.
    pipeline.run(feed.updates_stream(spark, os.path.join(str(tmp_path), "landing/part*")), str(tmp_path / "again"))
    assert pipeline.table(spark, "alerts").count() == 2
