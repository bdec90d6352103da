"""Feature chain, regressors and tuning, checked against closed forms."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from skylag.operators import features, models
from skylag.operators.partitioning import spread
from skylag.plans import training


def test_string_index_and_one_hot(spark):
    train = spark.createDataFrame([(v,) for v in ["b", "b", "a", "a", "c", "c", "c", None]], "UniqueCarrier string")
    train = train.withColumn("Origin", F.lit("X")).withColumn("Dest", F.lit("Y"))
    from pyspark.ml import Pipeline
    chain = Pipeline(stages=[features.string_indexer(), features.one_hot_encoder()]).fit(train)
    new = spark.createDataFrame([(v,) for v in ["a", "b", "c", "z", None]], "UniqueCarrier string") \
        .withColumn("Origin", F.lit("X")).withColumn("Dest", F.lit("Y"))
    out = chain.transform(new).select("UniqueCarrierEnc", "UniqueCarrierVec").collect()
    assert [r[0] for r in out] == [1.0, 2.0, 0.0, 3.0, 3.0]
    assert [list(r[1].toArray()) for r in out] == [[0, 1, 0], [0, 0, 1], [1, 0, 0], [0, 0, 0], [0, 0, 0]]
    vocab = {(r.value, r["index"]) for r in features.vocabulary(train, columns=("UniqueCarrier",)).collect()}
    assert vocab == {("c", 0), ("a", 1), ("b", 2)}


def test_scaler_divides_by_sample_std(spark):
    df = spark.createDataFrame([(2008.0, 2.0), (2008.0, 4.0), (2008.0, 6.0)], "a double, b double")
    from pyspark.ml import Pipeline
    chain = Pipeline(stages=[features.assembler(["a", "b"]), features.scaler()]).fit(df)
    got = [list(r[0].toArray()) for r in chain.transform(df).select("features").collect()]
    assert got == [[0.0, 1.0], [0.0, 2.0], [0.0, 3.0]]


def test_null_feature_fails_unless_skipped(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 3.0)], "a double, ArrDelay double")
    with pytest.raises(Exception):
        features.assembler(["a"]).transform(df).collect()
    assert features.assembler(["a"], "skip").transform(df).count() == 1


def test_glm_small_case(spark):
    df = spark.createDataFrame([(float(x), 2.0 * x) for x in (1, 2, 3, 4)], "x double, ArrDelay double")
    from pyspark.ml import Pipeline
    model = Pipeline(stages=[features.assembler(["x"]), features.scaler(), models.glm(0.3)]).fit(df)
    got = [round(r.prediction, 4) for r in model.transform(df).collect()]
    assert got == [2.3549, 4.1183, 5.8817, 7.6451]


def _ridge(X, y, lam):
    mx, my, sx, sy = X.mean(0), y.mean(), X.std(0), y.std()
    C = np.cov(X.T, bias=True)
    c = ((X - mx) * (y - my)[:, None]).mean(0)
    w = np.linalg.solve(C + lam / sy * np.diag(sx ** 2), c)
    return my - w @ mx, w


def test_split_laws(spark, mid_dir):
    from skylag.sources.tables import read_ontime
    raw = read_ontime(spark, mid_dir)
    a = training.split_flights(raw).select("is_test", "fold", *training.DEFAULT_SPEC.clean_columns)
    b = training.split_flights(raw.repartition(7).orderBy(F.rand(3))).select(
        "is_test", "fold", *training.DEFAULT_SPEC.clean_columns)
    rows_a = sorted(map(repr, a.collect()))
    assert rows_a == sorted(map(repr, b.collect()))
    n = len(rows_a)
    n_test = a.where("is_test").count()
    assert abs(n_test - 0.2 * n) <= 3 * np.sqrt(0.16 * n)
    folds = {r.fold: r["count"] for r in a.where("NOT is_test").groupBy("fold").count().collect()}
    t = n - n_test
    assert sorted(folds) == [0, 1, 2, 3, 4]
    assert all(abs(v - t / 5) <= 3 * np.sqrt(0.16 * t) for v in folds.values())


def _ridge_of_spread(X, y, lam):
    """:func:`_ridge` without the columns that never vary."""
    used = X.std(0) > 0
    w = np.zeros(X.shape[1])
    b, w[used] = _ridge(X[:, used], y, lam)
    return b, w


def test_rows_to_fit_on_are_dealt_evenly(spark, small_dir):
    with training.persisted_split(training.read_ontime(spark, small_dir)) as rows:
        sizes = [len(p) for p in rows.select("fold").rdd.glom().collect()]
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) < 1.2 * min(sizes)


def test_typing_and_hashing_stay_short_enough_to_compile(spark, small_dir, capsys, monkeypatch):
    monkeypatch.setattr(training, "spread", lambda df: df)
    rows = training._fingerprinted(training.read_ontime(spark, small_dir), training.DEFAULT_SPEC)
    rows.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # Java's own limit, above which it interprets a method.
    assert sizes and max(sizes) <= 8000


def test_only_tables_that_leave_half_the_cores_idle_are_spread(spark):
    cores = spark.sparkContext.defaultParallelism
    parts = {n: spread(spark.range(0, 100, 1, n)).rdd.getNumPartitions() for n in (1, cores // 2, cores - 1, cores + 1)}
    assert parts == {1: cores, cores // 2: cores, cores - 1: cores - 1, cores + 1: cores + 1}


def test_candidates_share_the_features_of_each_fold(spark, small_dir, monkeypatch):
    fits, fit = [], features.StandardScaler.fit
    monkeypatch.setattr(features.StandardScaler, "fit", lambda self, *a: fits.append(a) or fit(self, *a))
    candidates = [models.lm_candidate(), models.glm_candidate()]
    results = training.tune_candidates(spark, training.read_ontime(spark, small_dir), candidates, audit=False)
    assert len(results) == 2 and len(fits) == training.FOLDS + 1


def test_training_can_fail_on_missing_features(spark, small_dir):
    with pytest.raises(training.MissingFeatureError):
        training.train_job(spark, small_dir, skip_missing=False)


def test_split_by_a_rule_of_the_caller(spark, small_dir):
    from skylag.sources.tables import read_ontime

    number = F.crc32(F.coalesce(F.concat_ws("|", "Origin", "FlightNum"), F.lit("")).cast("binary"))
    rows = training.split_flights(read_ontime(spark, small_dir), split=number).withColumn("number", number)
    wrong = rows.where("is_test <> (number % 100 < 20) or fold <> floor(number / 100) % 5")
    assert wrong.count() == 0 and rows.where("is_test").count() > 0


def test_split_by_chance_keeps_every_flight(spark, small_dir):
    from skylag.sources.tables import read_ontime

    raw = read_ontime(spark, small_dir)
    rows = training.split_flights(raw, split=training.BY_CHANCE)
    n = rows.count()
    assert n == training.split_flights(raw).count()
    assert abs(rows.where("is_test").count() / n - 0.2) < 4 * (0.16 / n) ** 0.5
    assert rows.where("not is_test").select("fold").distinct().count() == 5
