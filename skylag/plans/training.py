"""Fitting, tuning and reporting the delay models.

The model chain is a stock ``Pipeline``: one multi-column ``StringIndexer``,
a ``VectorAssembler``, a ``StandardScaler`` (no centring) and a regressor.
Tuning refits the whole chain per fold (:func:`cross_validate`), so
validation rows never reach the vocabularies or the scales.  Rows are split and folded by :mod:`skylag.operators.splitting`, which
does not depend on partitioning.

The prepared rows of a job are persisted once and released in ``finally``;
only fitted parameters and metric rows come back to the driver.
"""

from __future__ import annotations

import math
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from skylag.operators import cleaning, features, models, splitting
from skylag.operators.audit import with_fingerprint
from skylag.operators.partitioning import ROWS_PER_TASK, evenly_dealt, spread
from skylag.operators.evaluation import evaluate_rmse
from skylag.plans.history import null_label_audit
from skylag.sources.csv_lines import lines_from_files, parse_lines
from skylag.sources.sinks import save_model
from skylag.sources.tables import read_ontime
from skylag.spec import DEFAULT_SPEC, FlightSpec
from skylag.workspace import persisted

SEED = 42
FOLDS = 5
# Folds tuned at once; each holds its featurised rows in memory.
PARALLEL_FOLDS = 2
# Regressors fitted at once within a fold of a small table.
FITS_AT_ONCE = 4
TEST_FRACTION = 0.2


class MissingFeatureError(ValueError):
    """Flights to train on lack a feature."""


# --------------------------------------------------------------------------- rows

def history_flights(spark: SparkSession, data_dir: str, flights: DataFrame | str | None = None,
                    spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Raw flights to train on: ``flights``, a table or the path of headered CSV
    files, or else the history table under ``data_dir``."""
    if flights is None:
        return read_ontime(spark, data_dir)
    if isinstance(flights, str):
        return parse_lines(lines_from_files(spark, flights), spec).rows.drop("file_name", "line_no")
    return flights


# How rows are split: by a hash of their content, by Spark's ``randomSplit``, or by
# a whole number per row that the caller's own expression gives.
BY_CONTENT, BY_CHANCE = "content", "chance"


def split_flights(raw: DataFrame, spec: FlightSpec = DEFAULT_SPEC, seed: int = SEED,
                  test_fraction: float = TEST_FRACTION, num_folds: int = FOLDS, split: str | Column = BY_CONTENT) -> DataFrame:
    """Clean flights with ``is_test`` (hold-out side) and ``fold`` (for the
    training side).  By default both are drawn from the raw row's content, so copies
    of a record are separate rows with independent draws.  A Column as ``split`` is
    computed on the clean flights; see :func:`splitting.split_by_bucket`."""
    return _split(_fingerprinted(raw, spec), spec, seed, test_fraction, num_folds, split)


def _split(clean: DataFrame, spec: FlightSpec, seed: int, test_fraction: float, num_folds: int, split: str | Column) -> DataFrame:
    if isinstance(split, Column):
        return splitting.split_by_bucket(clean.drop(*splitting.FP), split, test_fraction, num_folds)
    if split == BY_CHANCE:
        return splitting.split_by_chance(clean.drop(*splitting.FP), test_fraction, num_folds, seed)
    if split != BY_CONTENT:
        raise ValueError(f"unknown way to split: {split}")
    return splitting.prepare_split(clean, spec.columns, test_fraction, num_folds, seed)


def _fingerprinted(raw: DataFrame, spec: FlightSpec) -> DataFrame:
    """Clean flights with the fingerprints of their raw rows."""
    typed = cleaning.cast_int_columns(with_fingerprint(spread(raw), list(spec.columns)), spec)
    return cleaning.clean_flights(typed, spec, keep=("_fp1", "_fp2"))


@contextmanager
def persisted_split(raw: DataFrame, spec: FlightSpec = DEFAULT_SPEC, seed: int = SEED, skip_missing: bool = True,
                    split: str | Column = BY_CONTENT) -> Iterator[DataFrame]:
    """The rows of :func:`split_flights` with all features, persisted.  The split
    reads the clean flights several times, so they are held until it is done.
    Flights with a missing feature are left out, or with ``skip_missing=False``
    fail the job before anything is fitted."""
    with persisted(_fingerprinted(raw, spec)) as clean:
        if not skip_missing:
            missing = clean.where(~cleaning.has_all_features(spec)).count()
            if missing:
                raise MissingFeatureError(f"{missing} clean flights lack a feature; see null_feature_check, or skip them")
        rows = model_rows(_split(clean, spec, seed, TEST_FRACTION, FOLDS, split), spec)
        rows = evenly_dealt(rows, clean.count()).persist(StorageLevel.MEMORY_AND_DISK)
        rows.count()
    try:
        yield rows
    finally:
        rows.unpersist()


def model_rows(clean: DataFrame, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Clean rows whose numeric features are all present (the skip option)."""
    return clean.where(cleaning.has_all_features(spec))


# --------------------------------------------------------------------------- chains

def regression_pipeline(regressor, spec: FlightSpec = DEFAULT_SPEC, feature_columns: tuple[str, ...] | None = None,
                        handle_invalid: str = "error", one_hot: bool = False) -> Pipeline:
    """Indexer, (encoder,) assembler, scaler and regressor as one estimator."""
    return Pipeline(stages=features.feature_stages(spec, feature_columns, handle_invalid, one_hot) + [regressor])


def fit_chain(rows: DataFrame, regressor, spec: FlightSpec = DEFAULT_SPEC,
              feature_columns: tuple[str, ...] | None = None, handle_invalid: str = "skip",
              one_hot: bool = False) -> PipelineModel:
    """Fit the whole chain on ``rows``.  With ``handle_invalid="skip"`` the
    vocabularies see every row while rows with a missing feature are left out
    of the scales and the regressor."""
    return regression_pipeline(regressor, spec, feature_columns, handle_invalid, one_hot).fit(rows)


def scaler_std(model: PipelineModel) -> list[float]:
    """The fitted feature scales (sample standard deviations)."""
    stage = next(s for s in model.stages if s.__class__.__name__ == "StandardScalerModel")
    return [float(s) for s in stage.std.toArray()]


def raw_scale_weights(model: PipelineModel) -> tuple[float, list[float]]:
    """Intercept and weights per unit of the raw (unscaled) features.  A
    feature with zero spread gets weight 0."""
    reg = model.stages[-1]
    coef = [float(c) for c in reg.coefficients.toArray()]
    std = scaler_std(model)
    return float(reg.intercept), [c / s if s > 0 else 0.0 for c, s in zip(coef, std)]


def feature_names(model: PipelineModel, spec: FlightSpec = DEFAULT_SPEC) -> list[str]:
    """Names of the assembled features, indicator vectors expanded as
    ``<column>=<value>``."""
    stages = model.stages
    assembler = next(s for s in stages if s.__class__.__name__ == "VectorAssembler")
    indexer = stages[0]
    labels = dict(zip(indexer.getInputCols(), indexer.labelsArray))
    names = []
    for col in assembler.getInputCols():
        if col.endswith("Vec"):
            base = col[:-3]
            names += [f"{base}={v}" for v in labels[base]]
        else:
            names.append(col)
    return names


# --------------------------------------------------------------------------- tuning

def evaluator(spec: FlightSpec = DEFAULT_SPEC) -> RegressionEvaluator:
    return RegressionEvaluator(labelCol=spec.label, predictionCol=spec.prediction, metricName="rmse")


@dataclass
class CrossValidation:
    """Result of a grid search: mean validation RMSE per grid point (in grid
    order), per-fold values, and the best point's chain refit on all rows, if
    asked for."""

    avgMetrics: list[float]
    foldMetrics: list[list[float]]
    bestIndex: int
    bestModel: PipelineModel | None


def _fold_metrics(train: DataFrame, fold: int, candidates: list[models.Candidate], spec: FlightSpec, fold_col: str,
                  feature_columns: tuple[str, ...] | None, fits_at_once: int) -> list[list[float]]:
    """Fit the feature chain on the other folds, then every grid point of every
    candidate on the same cached features, and score each on the held-out fold."""
    fit_rows = train.where(F.col(fold_col) != fold)
    held_out = train.where(F.col(fold_col) == fold)
    chain = Pipeline(stages=features.feature_stages(spec, feature_columns)).fit(fit_rows)
    cols = [features.FEATURES, spec.label]
    with persisted(chain.transform(fit_rows).select(*cols)) as fit_x, \
            persisted(chain.transform(held_out).select(*cols)) as held_x, ThreadPoolExecutor(fits_at_once) as pool:
        fit_x.count()
        boosted = {i: pool.submit(_boosted_metrics, c, fit_x, held_x)
                   for i, c in enumerate(candidates) if isinstance(c.estimator, GBTRegressor)}
        fits = {(i, j): pool.submit(c.estimator.fit, fit_x, pm)
                for i, c in enumerate(candidates) if i not in boosted for j, pm in enumerate(c.grid)}
        errors = dict(zip(fits, _errors([f.result() for f in fits.values()], held_x, spec)))
        return [boosted[i].result() if i in boosted else [errors[i, j] for j in range(len(c.grid))]
                for i, c in enumerate(candidates)]


def _errors(fitted: list, held_x: DataFrame, spec: FlightSpec) -> list[float]:
    """RMSE of each fitted regressor on ``held_x``, in one pass over it."""
    if not fitted:
        return []
    scored, squares = held_x, []
    for i, model in enumerate(fitted):
        scored = model.setPredictionCol(f"_prediction{i}").transform(scored)
        error = F.col(spec.label).cast("double") - F.col(f"_prediction{i}")
        squares.append(F.sqrt(F.avg(error * error)))
    return [float(e) for e in scored.agg(*squares).first()]


def _boosted_metrics(candidate: models.Candidate, fit_x: DataFrame, held_x: DataFrame) -> list[float]:
    """RMSE on ``held_x`` per grid point of boosted trees.  Boosting for fewer
    iterations gives the first trees of a longer run, so of grid points that differ
    in ``maxIter`` only the longest is fitted, and judged after each iteration."""
    est = candidate.estimator
    rounds = [pm.get(est.maxIter, est.getMaxIter()) for pm in candidate.grid]
    others = [frozenset((p.name, v) for p, v in pm.items() if p != est.maxIter) for pm in candidate.grid]
    errors = {}
    for key in dict.fromkeys(others):
        longest = max((i for i, o in enumerate(others) if o == key), key=lambda i: rounds[i])
        errors[key] = est.fit(fit_x, candidate.grid[longest]).evaluateEachIteration(held_x, "squared")
    return [math.sqrt(errors[key][n - 1]) for key, n in zip(others, rounds)]


def cross_validate(train: DataFrame, candidate: models.Candidate, spec: FlightSpec = DEFAULT_SPEC,
                   fold_col: str = "fold", num_folds: int = FOLDS, parallelism: int = PARALLEL_FOLDS, seed: int = SEED,
                   feature_columns: tuple[str, ...] | None = None, refit: bool = True) -> CrossValidation:
    """:func:`cross_validate_all` for one candidate."""
    return cross_validate_all(train, [candidate], spec, fold_col, num_folds, parallelism, feature_columns, refit)[0]


def cross_validate_all(train: DataFrame, candidates: list[models.Candidate], spec: FlightSpec = DEFAULT_SPEC,
                       fold_col: str = "fold", num_folds: int = FOLDS, parallelism: int = PARALLEL_FOLDS,
                       feature_columns: tuple[str, ...] | None = None, refit: bool = True) -> list[CrossValidation]:
    """Grid search with k-fold cross-validation over the whole chain, one result
    per candidate.

    For each fold the vocabularies and scales are fitted on the other folds
    only, so validation rows never shape the features.  They do not depend on
    the regressor or its parameters, so one feature fit serves every grid point
    of all candidates, and the fold's featurised rows are cached meanwhile.  Up
    to ``parallelism`` folds run at once; each holds its featurised rows in
    memory (spilling to disk) while it runs.  A candidate's point with the
    lowest mean RMSE (first in grid order on ties) is refit on all of
    ``train``, unless ``refit`` is off.
    """
    fits_at_once = _fits_at_once(train)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        per_fold = list(pool.map(
            lambda f: _fold_metrics(train, f, candidates, spec, fold_col, feature_columns, fits_at_once), range(num_folds)))
    metrics = [[fold[i] for fold in per_fold] for i in range(len(candidates))]
    avg = [[sum(m[j] for m in folds) / num_folds for j in range(len(c.grid))] for c, folds in zip(candidates, metrics)]
    best = [best_index(a) for a in avg]
    refitted = [None] * len(candidates)
    if refit:
        chain = Pipeline(stages=features.feature_stages(spec, feature_columns)).fit(train)
        with ThreadPoolExecutor(fits_at_once) as pool:
            refitted = list(pool.map(
                lambda c, b: Pipeline(stages=[*chain.stages, c.estimator.copy(c.grid[b])]).fit(train), candidates, best))
    return [CrossValidation(*result) for result in zip(avg, metrics, best, refitted)]


def _fits_at_once(train: DataFrame) -> int:
    """How many regressors to fit at once on the same features.  Passes over a small
    table leave cores idle, so several run side by side.  A large one fills the cores
    by itself, and each tree fit holds a copy of its rows."""
    fill = ROWS_PER_TASK * train.sparkSession.sparkContext.defaultParallelism
    return max(1, min(FITS_AT_ONCE, fill // max(1, train.count())))


def best_index(metrics: list[float]) -> int:
    """Lowest metric, the first in grid order on ties."""
    return min(range(len(metrics)), key=lambda i: (metrics[i], i))


def grid_report(spark: SparkSession, candidate: models.Candidate, metrics: list[float]) -> DataFrame:
    """One row per grid point: its parameter values, ``mean_cv_rmse`` and ``is_best``."""
    best = best_index(metrics)
    rows, fields = [], []
    for name, param in candidate.grid_params:
        kind = "double" if isinstance(candidate.grid[0][param], float) else "int"
        fields.append(f"{name} {kind}")
    for i, pm in enumerate(candidate.grid):
        rows.append(tuple(pm[p] for _, p in candidate.grid_params) + (float(metrics[i]), i == best))
    schema = ", ".join(fields + ["mean_cv_rmse double", "is_best boolean"])
    return spark.createDataFrame(rows, schema)


# --------------------------------------------------------------------------- jobs

def tune_candidates(spark: SparkSession, raw: DataFrame, candidates: list[models.Candidate],
                    spec: FlightSpec = DEFAULT_SPEC, seed: int = SEED, export: str | None = None,
                    parallelism: int = PARALLEL_FOLDS, audit: bool = True, skip_missing: bool = True,
                    split: str | Column = BY_CONTENT) -> list[tuple]:
    """Clean, split once, tune every candidate by cross-validation on the
    training side, score the hold-out side and report each model's RMSE.

    No overall winner is picked.  When ``export`` is given, each refit chain is
    saved to ``<export>/<name>_<epoch seconds>``, one timestamp for all.
    Returns one tuple per candidate: ``(candidate, n_train, n_test, cv_rmse,
    test_rmse, best_param_map)``.
    """
    if audit:
        null_label_audit(cleaning.cast_int_columns(raw, spec), spec)
    results = []
    with persisted_split(raw, spec, seed, skip_missing, split) as rows:
        train = rows.where(~F.col("is_test"))
        test = rows.where(F.col("is_test"))
        counts = rows.groupBy("is_test").count().collect()
        n = {r["is_test"]: int(r["count"]) for r in counts}
        fitted = list(zip(candidates, cross_validate_all(train, candidates, spec, parallelism=parallelism)))
        for cand, cvm in fitted:
            metrics = list(cvm.avgMetrics)
            best = best_index(metrics)
            _, test_rmse = evaluate_rmse(cvm.bestModel.transform(test), cand.name, spec)
            results.append((cand, n.get(False, 0), n.get(True, 0), float(metrics[best]), test_rmse,
                            cand.grid[best]))
        if export:
            stamp = int(time.time())
            for cand, cvm in fitted:
                save_model(cvm.bestModel, f"{export.rstrip('/')}/{cand.name}_{stamp}")
    return results


def train_job(spark: SparkSession, data_dir: str, export: str | None = None, seed: int = SEED,
              spec: FlightSpec = DEFAULT_SPEC, parallelism: int = PARALLEL_FOLDS,
              flights: DataFrame | str | None = None, skip_missing: bool = True, split: str | Column = BY_CONTENT) -> DataFrame:
    """The train command: clean historical flights, split 80/20, tune the ridge
    model over regParam {0.3, 0.1} by 5-fold cross-validation, report the
    hold-out RMSE and optionally save the refit chain.  ``flights`` is a table or
    the path of CSV files to train on instead of the history table.  Flights with a
    missing feature are skipped, or with ``skip_missing=False`` fail the job.
    ``split`` is explained at :func:`split_flights`.

    One row: ``model, n_train, n_test, best_reg_param, cv_rmse, test_rmse``.
    """
    cand = models.glm_candidate(spec)
    res = tune_candidates(spark, history_flights(spark, data_dir, flights, spec), [cand], spec, seed, export, parallelism,
                          skip_missing=skip_missing, split=split)
    c, n_train, n_test, cv_rmse, test_rmse, best = res[0]
    return spark.createDataFrame(
        [(c.name, n_train, n_test, float(best[c.estimator.regParam]), cv_rmse, test_rmse)],
        "model string, n_train bigint, n_test bigint, best_reg_param double, cv_rmse double, test_rmse double")


def train_on_csv_files(spark: SparkSession, path: str, export: str | None = None, seed: int = SEED,
                       spec: FlightSpec = DEFAULT_SPEC, parallelism: int = PARALLEL_FOLDS) -> DataFrame:
    """The train command on headered CSV files under ``path``, with the numbers of
    accepted (``n_read``) and malformed lines after the model's name."""
    parsed = parse_lines(lines_from_files(spark, path), spec)
    fits = F.size("_fields") == F.col("expected")
    lines = parsed.split.agg(F.count_if(fits & F.col("has_all")).alias("n_read"), F.count_if(~fits).alias("n_malformed"))
    result = train_job(spark, "", export, seed, spec, parallelism, parsed.rows.drop("file_name", "line_no"))
    n_read, n_malformed = lines.first()
    return result.select("model", F.lit(n_read).cast("long").alias("n_read"), F.lit(n_malformed).cast("long").alias("n_malformed"),
                         *result.columns[1:])


def train_all_candidates_job(spark: SparkSession, data_dir: str, export: str | None = None, seed: int = SEED,
                             spec: FlightSpec = DEFAULT_SPEC, parallelism: int = PARALLEL_FOLDS,
                             flights: DataFrame | str | None = None) -> DataFrame:
    """Tune all four candidates (LM, GLM, RF, GB) on one shared split and
    report each one's cross-validation and hold-out RMSE."""
    res = tune_candidates(spark, history_flights(spark, data_dir, flights, spec), models.all_candidates(spec, seed), spec, seed,
                          export, parallelism)
    return spark.createDataFrame(
        [(c.name, n_train, n_test, cv_rmse, test_rmse) for c, n_train, n_test, cv_rmse, test_rmse, _ in res],
        "model string, n_train bigint, n_test bigint, cv_rmse double, test_rmse double")


def _cv_report(spark: SparkSession, data_dir: str, candidate: models.Candidate, spec: FlightSpec, seed: int,
               parallelism: int) -> DataFrame:
    with persisted_split(read_ontime(spark, data_dir), spec, seed) as rows:
        cvm = cross_validate(rows.where(~F.col("is_test")), candidate, spec, parallelism=parallelism, seed=seed, refit=False)
        return grid_report(spark, candidate, list(cvm.avgMetrics))


def cross_validate_glm(spark: SparkSession, data_dir: str, seed: int = SEED, spec: FlightSpec = DEFAULT_SPEC,
                       parallelism: int = PARALLEL_FOLDS) -> DataFrame:
    """Mean 5-fold validation RMSE of the ridge model per regParam."""
    return _cv_report(spark, data_dir, models.glm_candidate(spec), spec, seed, parallelism)


def cv_linear_regression(spark: SparkSession, data_dir: str, seed: int = SEED, spec: FlightSpec = DEFAULT_SPEC,
                         parallelism: int = PARALLEL_FOLDS) -> DataFrame:
    """Mean 5-fold validation RMSE of the elastic net per grid point."""
    return _cv_report(spark, data_dir, models.lm_candidate(spec), spec, seed, parallelism)


def cv_random_forest(spark: SparkSession, data_dir: str, seed: int = SEED, spec: FlightSpec = DEFAULT_SPEC,
                     parallelism: int = PARALLEL_FOLDS) -> DataFrame:
    """Mean 5-fold validation RMSE of the random forest per grid point."""
    return _cv_report(spark, data_dir, models.rf_candidate(spec, seed), spec, seed, parallelism)


def cv_gbt(spark: SparkSession, data_dir: str, seed: int = SEED, spec: FlightSpec = DEFAULT_SPEC,
           parallelism: int = PARALLEL_FOLDS) -> DataFrame:
    """Mean 5-fold validation RMSE of the boosted trees per grid point."""
    return _cv_report(spark, data_dir, models.gbt_candidate(spec, seed), spec, seed, parallelism)


def train_test_split(spark: SparkSession, data_dir: str, seed: int = SEED, spec: FlightSpec = DEFAULT_SPEC,
                     split: str | Column = BY_CONTENT) -> DataFrame:
    """Number of clean flights on each side of the 80/20 split."""
    rows = split_flights(read_ontime(spark, data_dir), spec, seed, split=split)
    return (rows.groupBy("is_test").agg(F.count(F.lit(1)).alias("n"))
            .select(F.when(F.col("is_test"), "test").otherwise("train").alias("split"), "n"))


def cv_fold_assignment(spark: SparkSession, data_dir: str, seed: int = SEED, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Number of training-side clean flights in each of the five folds."""
    rows = split_flights(read_ontime(spark, data_dir), spec, seed)
    return rows.where(~F.col("is_test")).groupBy("fold").agg(F.count(F.lit(1)).alias("n"))
