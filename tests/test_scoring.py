"""Predict jobs, prediction files, saved models and category checks."""

import os

from skylag.operators import features
from skylag.plans import history, scoring


def test_predict_jobs(spark, small_dir, tmp_path):
    model_path = scoring.train_and_save(spark, small_dir, path=str(tmp_path / "model"))
    plain = scoring.predict_job(spark, small_dir, model_path)
    assert plain.columns == ["FlightNum", "prediction"]
    out = str(tmp_path / "out")
    written = scoring.predict_job(spark, small_dir, model_path, output=out)
    uid = scoring.load_model(model_path).uid
    assert os.path.isdir(os.path.join(out, f"{uid}_pred"))
    a = sorted((r.FlightNum, round(r.prediction, 9)) for r in plain.collect())
    b = sorted((r.FlightNum, round(r.prediction, 9)) for r in written.collect())
    assert a == b and len(a) > 0
    # a second run overwrites the folder instead of adding to it
    assert scoring.predict_job(spark, small_dir, model_path, output=out).count() == len(a)
    unl = {r.FlightNum for r in scoring.predict_unlabelled_job(spark, small_dir, model_path).collect()}
    assert {f for f, _ in a} <= unl
    keyed = scoring.predict_keyed_job(spark, small_dir, model_path)
    assert keyed.select("file_name", "line_no").distinct().count() == keyed.count() == len(a)
    ev = scoring.predict_evaluate_job(spark, small_dir, model_path, output=str(tmp_path / "ev"))
    assert ev.columns == ["FlightNum", "ArrDelay", "prediction"] and ev.where("ArrDelay IS NULL").count() == 0
    rmse = scoring.evaluate_rmse_job(spark, small_dir, model_path).first()
    base = scoring.constant_baseline_rmse(spark, small_dir).first()
    assert rmse.n == base.n == ev.count()
    assert rmse.rmse < base.rmse
