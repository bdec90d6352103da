"""Ranges beside predictions, and the exact quantiles behind them."""

import random

import pytest
from pyspark.sql import functions as F

from skylag.operators.quantiles import conformal_quantile
from skylag.plans import intervals, scoring


@pytest.mark.parametrize("percent", [50, 90])
def test_quantiles_equal_sorting(spark, percent):
    rng = random.Random(percent)
    groups = {"many": [rng.gauss(0, 3) for _ in range(999)], "ties": [1.0] * 30 + [2.0] * 5, "few": [5.0, 7.0], "one": [3.0]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [(None, 1.0), ("many", None)]
    found = {r.g: (r.n, r.quantile) for r in conformal_quantile(spark.createDataFrame(rows, "g string, v double"), "g", "v", percent).collect()}
    want = {}
    for g, values in groups.items():
        k = -(-percent * (len(values) + 1) // 100)
        want[g] = (len(values), sorted(values)[k - 1] if k <= len(values) else None)
    assert found == want


def test_ranges_hold_most_delays(spark, small_dir, capsys):
    rows = intervals.delay_prediction_intervals(spark, small_dir)
    assert rows.columns == ["file_name", "line_no", "FlightNum", "prediction", "lower", "upper"]
    keyed = scoring.predict_keyed_job(spark, small_dir)
    assert rows.count() == keyed.count() > 0
    assert rows.where(F.abs(F.col("upper") + F.col("lower") - 2 * F.col("prediction")) > 1e-6).count() == 0
    assert 0.8 < float(capsys.readouterr().out.split("within the range: ")[1].split()[0]) < 0.98


def test_a_history_of_one_year_fails(spark, small_dir, monkeypatch):
    clean = intervals.history.clean_ontime(spark, small_dir).where("Year = 2023")
    monkeypatch.setattr(intervals.history, "clean_ontime", lambda *_: clean)
    with pytest.raises(intervals.SingleYearError):
        intervals.delay_prediction_intervals(spark, small_dir)
