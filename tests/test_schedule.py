"""What is known before departure, against SQL that compares all pairs of flights."""

import pytest
from pyspark.sql import functions as F

from skylag.operators.asof import last_before
from skylag.plans import punctuality, schedule
from table_checks import duck, same_rows


@pytest.mark.parametrize("job, sql", [
    (schedule.inbound_aircraft_delay, schedule.INBOUND_DELAY_SQL),
    (schedule.airport_congestion, schedule.CONGESTION_SQL),
    (schedule.route_target_encoding, schedule.ROUTE_ENCODING_SQL),
    (punctuality.on_time_performance_job, punctuality.ON_TIME_PERFORMANCE_SQL),
])
def test_jobs_match_sql(spark, small_dir, odd_dir, job, sql):
    for d in (small_dir, odd_dir):
        got, want = same_rows(job(spark, d).collect(), duck(d, sql))
        assert got == want and got


def test_inbound_delay_types_each_flight_once(spark, small_dir, capsys):
    schedule.inbound_aircraft_delay(spark, small_dir).explain()
    assert "regexp_extract" not in capsys.readouterr().out


def test_last_event_before_each_row(spark):
    rows = spark.createDataFrame([("a", 0, 1), ("a", 5, 2), ("a", 25, 3), ("a", 95, 4), ("b", 5, 5), (None, 5, 6), ("a", None, 7), ("a", 25, 3)],
                                 "key string, at long, id int")
    events = spark.createDataFrame([("a", 0, 1, "x"), ("a", 5, 9, "y"), ("a", 20, 1, "y"), ("a", 20, 2, "a"), ("c", 0, 1, "z"), (None, 0, 1, "n")],
                                   "key string, at long, size int, name string")
    for length in (1, 10, 1000):
        found = last_before(rows, events, ["key"], "at", ["size", "name"], length).select("id", "size", "name").collect()
        assert sorted(map(tuple, found), key=str) == sorted(
            [(1, None, None), (2, 1, "x"), (3, 2, "a"), (3, 2, "a"), (4, 2, "a"), (5, None, None), (6, None, None), (7, None, None)], key=str)


def test_encoding_ignores_the_delays_of_its_date(spark, small_dir):
    from skylag.plans.history import clean_ontime

    clean = clean_ontime(spark, small_dir)
    last = clean.agg(F.max(F.struct("Year", "Month", "DayofMonth"))).first()[0]
    is_last = (F.col("Year") == last.Year) & (F.col("Month") == last.Month) & (F.col("DayofMonth") == last.DayofMonth)
    changed = clean.withColumn("ArrDelay", F.when(is_last, 9999).otherwise(F.col("ArrDelay")))
    got, want = same_rows(schedule.route_encoding(changed).collect(), schedule.route_encoding(clean).collect())
    assert got == want
