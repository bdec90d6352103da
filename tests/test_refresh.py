"""Jobs that keep the model current, against plain refits and reference SQL."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import duck, rows_of
from skylag.operators import models
from skylag.operators.cleaning import has_all_features
from skylag.plans import backtest, history, refresh, training
from skylag.sources.csv_lines import parse_lines
from skylag.sources.sinks import latest_model_path, load_model
from skylag.sources.tables import read_ontime_lines
from skylag.streaming.files import ingest_landing_folder


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_training_table_counts_no_record_twice(spark, folder, request):
    folder = request.getfixturevalue(folder)
    want = duck(folder, refresh.TRAINING_TABLE_SQL)
    assert rows_of(refresh.refresh_training_table_job(spark, folder)) == sorted(want, key=repr)


def test_walk_forward_equals_refitting_each_month(spark, small_dir):
    clean = history.clean_ontime(spark, small_dir).where("Year is not null and Month is not null").persist()
    got = {(r.Year, r.Month): r for r in backtest.walk_forward(clean).collect()}
    months = sorted(map(tuple, clean.select("Year", "Month").distinct().collect()))
    assert sorted(got) == months[1:]
    for year, month in (months[1], months[2], months[13], months[-1]):
        at = F.col("Year") * 12 + F.col("Month")
        earlier, own = clean.where(at < year * 12 + month), clean.where((at == year * 12 + month) & has_all_features())
        scored = training.fit_chain(earlier, models.glm(0.1)).transform(own).toPandas()
        fitted = earlier.where(has_all_features()).toPandas().ArrDelay
        r = got[year, month]
        assert (r.n_train, r.n_test) == (len(fitted), len(scored))
        assert r.rmse == pytest.approx(np.sqrt(((scored.ArrDelay - scored.prediction) ** 2).mean()), abs=1e-3)
        assert r.baseline_rmse == pytest.approx(np.sqrt(((scored.ArrDelay - fitted.mean()) ** 2).mean()))


def test_walk_forward_of_odd_rows(spark, small_dir):
    clean = history.clean_ontime(spark, small_dir)
    assert backtest.walk_forward(clean.limit(0)).count() == 0
    two = clean.where("Year = 2023 and Month in (1, 2)")
    (row,) = backtest.walk_forward(two.withColumn("Origin", F.lit(None).cast("string"))).collect()
    assert row.n_train > 0 and row.rmse < row.baseline_rmse
    untrained = two.withColumn("DepDelay", F.when(F.col("Month") == 2, F.col("DepDelay")))
    (row,) = backtest.walk_forward(untrained).collect()
    assert (row.n_train, row.rmse, row.baseline_rmse) == (0, None, None) and row.n_test > 0


def test_retrained_model_is_chosen_if_better(spark, small_dir, tmp_path):
    rows = {r.model: r for r in refresh.retrain_compare_job(spark, small_dir, str(tmp_path)).collect()}
    current, retrained = rows["current"], rows["retrained"]
    assert current.n_train < retrained.n_train and current.n_test == retrained.n_test > 0
    assert (current.chosen, retrained.chosen) == (current.rmse <= retrained.rmse, retrained.rmse < current.rmse)
    assert load_model(latest_model_path(spark, str(tmp_path))).stages


def _write(folder, names, lines):
    for name in names:
        (folder / name).write_bytes("".join(r.line + "\n" for r in lines if r.file_name == name).encode())


def test_csv_files_land_between_runs(spark, small_dir, tmp_path):
    lines = read_ontime_lines(spark, small_dir).orderBy("file_name", "line_no").collect()
    names = sorted({r.file_name for r in lines})
    landing, root = tmp_path / "landing", str(tmp_path / "table")
    landing.mkdir()
    _write(landing, names[1:], lines)
    first = ingest_landing_folder(spark, str(landing), root, max_files_per_trigger=1).count()
    _write(landing, names[:1], lines)
    both = ingest_landing_folder(spark, str(landing), root)
    assert 0 < first < both.count()
    want = parse_lines(read_ontime_lines(spark, small_dir)).rows
    assert rows_of(both.groupBy("file_name").count()) == rows_of(want.groupBy("file_name").count())
    trained = training.train_on_csv_files(spark, str(landing)).first()
    assert trained.n_read == want.count() and trained.n_train + trained.n_test <= trained.n_read
    assert trained.n_malformed == parse_lines(read_ontime_lines(spark, small_dir)).malformed.count()
