"""Change points, the worth of features and the model of what is known early."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skylag.operators import models
from skylag.operators.cleaning import has_all_features
from skylag.operators.segments import cheapest_segments, noise_price
from skylag.plans import accuracy, early, history, scoring
from skylag.plans.training import fit_chain
from skylag.sources.sinks import latest_model_path, load_model


def plain_segments(values, price):
    """The cheapest of all ways to cut, by trying each."""
    n = len(values)
    ways = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            parts = list(zip((0, *cuts), (*cuts, n)))
            ways.append((round(sum(np.sum((values[a:b] - values[a:b].mean()) ** 2) + price for a, b in parts), 9), len(parts), parts))
    return min(ways)


@pytest.mark.parametrize("seed", range(12))
def test_segments_equal_trying_all_cuts(seed):
    rng = random.Random(seed)
    values = np.array([rng.choice([0, 5]) * (i > 4) + rng.gauss(0, 1) for i in range(10)])
    for price in (noise_price(values), 0.3, 4.0):
        cost, n, parts = plain_segments(values, price)
        assert cheapest_segments(values, price) == parts
    assert cheapest_segments(np.full(6, 0.1), noise_price(np.full(6, 0.1))) == [(0, 6)]
    assert cheapest_segments(np.array([3.0]), 0.0) == [(0, 1)] and cheapest_segments(np.zeros(0), 1.0) == []


def test_a_shift_is_found_per_carrier(spark):
    flights = [(2024, 1, d, carrier, delay, 0.0) for carrier in ("AA", None) for d in range(1, 31)
               for delay in (d % 3 + (40 if carrier and d > 20 else 0), d % 3 + 2)]
    flights += [(2024, 2, 31, "AA", 900, 0.0), (2024, 1, 5, "ZZ", 7, 0.0)]
    rows = spark.createDataFrame(flights, "Year int, Month int, DayofMonth int, UniqueCarrier string, ArrDelay int, prediction double")
    found = {(r.UniqueCarrier, str(r.first_date), str(r.last_date), r.n_days) for r in accuracy.steady_periods(rows).collect()}
    assert found == {("AA", "2024-01-01", "2024-01-20", 20), ("AA", "2024-01-21", "2024-01-30", 10),
                     (None, "2024-01-01", "2024-01-30", 30), ("ZZ", "2024-01-05", "2024-01-05", 1)}
    assert accuracy.steady_periods(rows.limit(0)).count() == 0


def test_periods_hold_each_day_once(spark, small_dir):
    periods = accuracy.accuracy_change_points(spark, small_dir).collect()
    days = (scoring.new_flights(spark, small_dir).where(has_all_features())
            .select("UniqueCarrier", "Year", "Month", "DayofMonth").distinct().groupBy("UniqueCarrier").count())
    found = {}
    for r in periods:
        found[r.UniqueCarrier] = found.get(r.UniqueCarrier, 0) + r.n_days
    assert found == dict(map(tuple, days.collect()))


def test_worth_of_features_equals_refitting(spark, small_dir):
    rows = {r.left_out: r for r in accuracy.feature_ablation_job(spark, small_dir).collect()}
    clean, new = history.clean_ontime(spark, small_dir), scoring.new_flights(spark, small_dir).where(has_all_features())
    features = early.DEFAULT_SPEC.features
    assert set(rows) == {"none", *features}
    for left_out in ("none", "DepDelay", "OriginEnc"):
        kept = tuple(c for c in features if c != left_out)
        model = fit_chain(clean.where(has_all_features()), models.glm(0.1), feature_columns=kept)
        n, rmse = model.transform(new).agg(F.count("*"), F.sqrt(F.avg((F.col("ArrDelay") - F.col("prediction")) ** 2))).first()
        assert rows[left_out].n_test == n and rows[left_out].rmse == pytest.approx(rmse, rel=1e-5)
    assert rows["none"].rmse_ratio == 1 and rows["DepDelay"].rmse_ratio > 1.2


def test_early_model_beats_the_mean_and_is_saved(spark, small_dir, tmp_path):
    rows = {r.model: r for r in early.before_departure_model_job(spark, small_dir, export=str(tmp_path)).collect()}
    assert set(rows) == {"take_off", "before_departure"}
    take_off, before = rows["take_off"], rows["before_departure"]
    assert (take_off.n_train, take_off.n_test, take_off.baseline_rmse) == (before.n_train, before.n_test, before.baseline_rmse)
    assert take_off.rmse < before.rmse < 1.1 * before.baseline_rmse
    table = early.with_early_features(early.read_ontime(spark, small_dir))
    assert table.count() == history.clean_ontime(spark, small_dir).count()
    saved = load_model(latest_model_path(spark, str(tmp_path), "before_departure"))
    assert saved.transform(table.dropna().where("Year = 2024")).count() == before.n_test


def test_early_features_carry_only_needed_columns(spark, small_dir, monkeypatch):
    from skylag.plans import schedule

    written, write = [], schedule.written_table
    monkeypatch.setattr(schedule, "written_table", lambda df, name: written.append(df.columns) or write(df, name))
    early.with_early_features(early.read_ontime(spark, small_dir))
    assert len(written) == 1 and "TailNum" in written[0] and "WeatherDelay" not in written[0]
