"""From training to scoring new files, and reports on the scored flights."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skylag.operators.audit import with_fingerprint
from skylag.plans import scoring, training
from skylag.sources.sinks import latest_model_path, load_model, read_predictions_csv, write_predictions_csv
from skylag.sources.tables import read_ontime, read_ontime_lines
from skylag.streaming import feed
from skylag.streaming.feed import FeedPipeline


@pytest.fixture(scope="module")
def export(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("export"))
    training.train_job(spark, small_dir, export=folder, flights=read_ontime(spark, small_dir))
    return folder


def test_exported_model_scores_new_files(spark, mid_dir, export, tmp_path):
    got = scoring.predict_saved_model_job(spark, mid_dir, export, str(tmp_path))
    path = latest_model_path(spark, export)
    keyed = scoring.predict_keyed_job(spark, mid_dir, path)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, keyed.select(got.columns).collect()))
    written = read_predictions_csv(spark, str(tmp_path / f"{load_model(path).uid}_pred"), "FlightNum string, prediction double")
    assert written.count() == got.count() > 0
    with pytest.raises(Exception, match="null"):
        scoring.predict_job(spark, mid_dir, path, skip_missing=False).collect()


def test_jobs_read_csv_files_of_the_caller(spark, small_dir, export, tmp_path):
    lines = read_ontime_lines(spark, small_dir)
    folder = tmp_path / "csv"
    folder.mkdir()
    for name in [r[0] for r in lines.select("file_name").distinct().collect()]:
        rows = lines.where(F.col("file_name") == name).orderBy("line_no").collect()
        (folder / name).write_bytes("".join(r.line + "\n" for r in rows).encode())
    path = latest_model_path(spark, export)
    of_files = scoring.predict_job(spark, small_dir, path, lines=str(folder))
    assert sorted(map(tuple, of_files.collect())) == sorted(map(tuple, scoring.predict_job(spark, small_dir, path).collect()))
    raw = training.history_flights(spark, small_dir, str(folder))
    assert raw.columns == list(training.DEFAULT_SPEC.columns) and raw.count() > of_files.count()


def test_predictions_keep_text_exactly(spark, tmp_path):
    texts = [" 12", "12 ", '"q', 'a"b"', "a,b", "\\", 'x\\"y', None]  # made up: text that CSV files tend to change
    rows = spark.createDataFrame([(t, float(i)) for i, t in enumerate(texts)], "FlightNum string, prediction double")
    back = read_predictions_csv(spark, write_predictions_csv(rows, str(tmp_path), "m"), "FlightNum string, prediction double")
    assert [r.FlightNum for r in back.orderBy("prediction").collect()] == texts


def test_error_breakdown_adds_up(spark, small_dir, export):
    path = latest_model_path(spark, export)
    total = scoring.evaluate_rmse_job(spark, small_dir, path).first()
    rows = scoring.prediction_error_breakdown(spark, small_dir, path).toPandas()
    assert set(rows.column) == set(scoring.BREAKDOWN_COLUMNS)
    for _, g in rows.groupby("column"):
        assert g.n.sum() == total.n
        assert np.average(g.rmse ** 2, weights=g.n) == pytest.approx(total.rmse ** 2)


def test_drift_equals_comparing_distributions(spark, small_dir):
    got = scoring.feature_drift_report(spark, small_dir).toPandas().set_index("feature")
    old = scoring.history.clean_ontime(spark, small_dir).toPandas()
    new = scoring.new_flights(spark, small_dir).toPandas()
    for c in scoring.DRIFT_NUMBERS:
        a, b = old[c].dropna().values, new[c].dropna().values
        at = np.union1d(a, b)
        gap = max(abs(np.mean(a <= x) - np.mean(b <= x)) for x in at)
        assert tuple(got.loc[c]) == pytest.approx((len(a), len(b), a.mean(), b.mean(), gap))
    for c in scoring.DRIFT_CODES:
        shares = [t[c].value_counts(normalize=True) for t in (old, new)]
        assert got.distance[c] == pytest.approx(shares[0].subtract(shares[1], fill_value=0).abs().sum() / 2)


def test_fingerprints_tell_where_nulls_are(spark):
    rows = spark.createDataFrame([("x", None), (None, "x"), (None, None)], "a string, b string")
    assert with_fingerprint(rows, ["a", "b"]).select("_fp1", "_fp2").distinct().count() == 3


def _messages(spark, small_dir, *changes):
    """One made-up flight's messages, from a real departure of the feed."""
    base = feed.read_flight_updates(spark, small_dir).where("kind = 'departure' and DepTime rlike '^[0-9]+$' and TaxiOut rlike '^[0-9]+$'"
                                                            " and DepDelay rlike '^-?[0-9]+$'").orderBy("update_id").limit(1)
    rows = [base.withColumn("kind", F.lit(kind)).withColumn("update_id", F.lit(-i).cast("long")).withColumn("ArrDelay", F.lit(delay))
            for i, kind, delay in changes]
    return rows


def test_feed_accuracy_follows_corrections(spark, small_dir, export, tmp_path):
    pipeline = FeedPipeline(str(tmp_path), ("status", "scores", "departure_accuracy"), load_model(latest_model_path(spark, export)))
    for name in ("messages", *pipeline.paths):
        assert pipeline.table(spark, name).count() == 0
    departure, arrival, correction = _messages(spark, small_dir, (1, "departure", "NA"), (2, "arrival", "7"), (3, "correction", "NA"))
    pipeline.process(departure.unionByName(arrival), 0)
    assert [r.n for r in pipeline.table(spark, "departure_accuracy").collect()] == [1]
    pipeline.process(correction, 1)
    assert pipeline.table(spark, "departure_accuracy").count() == 0
    pipeline.process(correction, 1)
    assert pipeline.table(spark, "messages").count() == 3


def test_scores_of_the_feed(spark, small_dir, export):
    path = latest_model_path(spark, export)
    scores = feed.stream_score_updates(spark, small_dir, path)
    departures = feed.typed_updates(feed.read_flight_updates(spark, small_dir)).where("kind = 'departure'").select("update_id").distinct()
    assert 0.9 * departures.count() < scores.count() == scores.select("update_id").distinct().count() <= departures.count()
    daily = feed.stream_landed_rmse_daily(spark, small_dir, path).toPandas()
    accuracy = feed.departure_prediction_accuracy(spark, small_dir, path).toPandas()
    delays = feed.stream_latest_flight_state(spark, small_dir).agg(F.stddev_pop("ArrDelay")).first()[0]
    for table in (daily, accuracy):
        assert table.flight_date.is_unique and np.sqrt(np.average(table.rmse ** 2, weights=table.n)) < delays / 2
    assert (accuracy.mae <= accuracy.rmse + 1e-9).all()


def test_status_history_ends_in_the_current_status(spark, small_dir):
    steps = feed.feed_status_history(spark, small_dir).toPandas()
    flight = ["Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin"]
    last = steps.sort_values("step").groupby(flight).tail(1)
    state = feed.stream_latest_flight_state(spark, small_dir).toPandas()
    assert sorted(zip(last.update_id, last.step)) == sorted(zip(state.update_id, state.n_messages))
    restated = steps[steps.restated_by.notna()]
    assert (restated.status == "correction").all() and (restated.restated_by == restated.ArrDelay - restated.previous_delay).all()
