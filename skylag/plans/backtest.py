"""Backtesting the ridge model through time.

Fitting one model per month on all earlier flights would read the history once
per month.  The ridge solution needs only sums of products of features, so the
flights are aggregated once, per month and pair of category codes, and running
totals of these sums give every month's model and its error.  The codes' indices
change from month to month; they are put in after the aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.operators.cleaning import has_all_features
from skylag.plans import history
from skylag.spec import DEFAULT_SPEC, FlightSpec
from skylag.workspace import written_table

REG_PARAM = 0.1


def ridge_from_sums(sums: np.ndarray, reg_param: float) -> tuple[float, np.ndarray]:
    """Intercept and weights from the sums of products of (1, features, label).

    The sums are whole numbers, and covariances are taken in exact arithmetic, so
    a constant feature has a variance of exactly 0, and gets weight 0."""
    whole = np.array([[int(v) for v in row] for row in sums], object)
    sums = whole.astype(float)
    n = whole[0, 0]
    cov = ((n * whole - np.outer(whole[0], whole[0])) / n ** 2).astype(float)[1:, 1:]
    mean = sums[0, 1:] / n
    weights = np.zeros(len(mean) - 1)
    used = np.flatnonzero(np.diag(cov)[:-1] > 0)
    if cov[-1, -1] > 0 and len(used):
        x = cov[np.ix_(used, used)]
        penalty = reg_param / np.sqrt(cov[-1, -1]) * np.diag(np.diag(x))
        weights[used] = np.linalg.solve(x + penalty, cov[used, -1])
    return float(mean[-1] - weights @ mean[:-1]), weights


def rmse_from_sums(sums: np.ndarray, intercept: float, weights: np.ndarray) -> float:
    """Root mean squared error of a linear model on the rows behind ``sums``."""
    error = np.concatenate([[-intercept], -weights, [1.0]])
    return float(np.sqrt(max(0.0, error @ sums.astype(float) @ error) / float(sums[0, 0])))


def _cells(clean: DataFrame, codes: list[str], spec: FlightSpec) -> tuple[DataFrame, list[str]]:
    """Per month and pair of codes: ``n_all`` rows, and over its rows with all
    features the sums of products of (1, numeric features, label), as exact whole
    numbers at any number of flights."""
    parts = [F.lit(1).cast("decimal(10,0)"), *[F.col(c).cast("decimal(10,0)") for c in (*spec.numeric_features, spec.label)]]
    complete = has_all_features(spec)
    sums = {f"s{i}_{j}": F.coalesce(F.sum(F.when(complete, parts[i] * parts[j])), F.lit(0)).cast("decimal(38,0)")
            for i in range(len(parts)) for j in range(i, len(parts))}
    cells = clean.groupBy("Year", "Month", *codes).agg(
        F.count(F.lit(1)).alias("n_all"), *[s.alias(name) for name, s in sums.items()])
    return cells, list(sums)


def _earlier_and_own(cells: DataFrame, codes: list[str], sums: list[str]) -> DataFrame:
    """For every month (``at``, its place in time), the totals of each pair of
    codes over all earlier months (``own`` false) and in the month itself."""
    pair = Window.partitionBy(*codes).orderBy("at")
    last = F.lit(cells.agg(F.max("at")).first()[0]).cast("int")
    totals = cells.select(*codes, F.col("at").alias("from"), F.coalesce(F.lead("at").over(pair), last).alias("until"),
                          *[F.sum(c).over(pair).alias(c) for c in ("n_all", *sums)])
    earlier = totals.where(F.col("from") < F.col("until")).withColumn("at", F.explode(F.expr("sequence(`from` + 1, until)")))
    columns = ["at", *codes, "n_all", *sums]
    return earlier.select(*columns, F.lit(False).alias("own")).unionByName(cells.select(*columns, F.lit(True).alias("own")))


def _with_index(rows: DataFrame, code: str) -> DataFrame:
    """Add ``<code>_index``: the frequency rank among the earlier months' values;
    null and unseen values get the number of values."""
    counts = rows.where(~F.col("own") & F.col(code).isNotNull()).groupBy("at", code).agg(F.sum("n_all").alias("n"))
    rank = F.row_number().over(Window.partitionBy("at").orderBy(F.desc("n"), code)) - 1
    sizes = counts.groupBy("at").agg(F.count(F.lit(1)).alias("size"))
    return (rows.join(counts.select("at", code, rank.alias("rank")), ["at", code], "left").join(sizes, "at", "left")
            .withColumn(f"{code}_index", F.coalesce("rank", "size", F.lit(0)).cast("decimal(10,0)")).drop("rank", "size"))


def walk_forward(clean: DataFrame, reg_param: float = REG_PARAM, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """For each month of ``clean`` but the earliest, the error of the ridge model
    fitted on all earlier months, and of predicting their mean delay.

    Columns ``Year, Month, n_train, n_test, rmse, baseline_rmse``.  Flights
    without year or month are left out; those with another feature missing count
    for the vocabularies only.  Errors are null if no earlier flight can be fitted.
    """
    codes = [c for c in spec.categories if spec.encoded(c) in spec.features]
    cells, sums = _cells(clean.where("Year is not null and Month is not null"), codes, spec)
    cells = written_table(cells, "months")
    months = cells.select("Year", "Month").distinct().withColumn("at", F.row_number().over(Window.orderBy("Year", "Month")))
    rows = written_table(_earlier_and_own(cells.join(months, ["Year", "Month"]), codes, sums), "running-totals")
    for code in codes:
        rows = _with_index(rows, code)

    # Sums of products over (1, numeric features, code indices, label).
    numbers = len(spec.numeric_features)
    old = {0: 0, **{i: i for i in range(1, numbers + 1)}, numbers + len(codes) + 1: numbers + 1}
    index = {numbers + 1 + i: F.col(f"{code}_index") for i, code in enumerate(codes)}
    size = numbers + len(codes) + 2

    def product(i: int, j: int) -> Column:
        a, b = sorted((old.get(i, 0), old.get(j, 0)))
        one = F.lit(1).cast("decimal(10,0)")
        return F.col(f"s{a}_{b}") * index.get(i, one) * index.get(j, one)

    places = [(i, j) for i in range(size) for j in range(i, size)]
    moments = rows.groupBy("at", "own").agg(F.array(*[F.sum(product(i, j)) for i, j in places]).alias("sums"))
    pairs = moments.groupBy("at").agg(F.max(F.when(~F.col("own"), F.col("sums"))).alias("train"),
                                      F.max(F.when(F.col("own"), F.col("sums"))).alias("test"))

    def matrix(flat: np.ndarray) -> np.ndarray:
        out = np.zeros((size, size), object)
        for (i, j), v in zip(places, flat):
            out[i, j] = out[j, i] = v
        return out

    def evaluate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for year, month, train, test in zip(batch.Year, batch.Month, map(matrix, batch.train), map(matrix, batch.test)):
                rmse = baseline = None
                if train[0, 0]:
                    rmse = rmse_from_sums(test, *ridge_from_sums(train, reg_param))
                    baseline = rmse_from_sums(test, float(train[0, -1] / train[0, 0]), np.zeros(size - 2))
                found.append((year, month, int(train[0, 0]), int(test[0, 0]), rmse, baseline))
            yield pd.DataFrame(found, columns=["Year", "Month", "n_train", "n_test", "rmse", "baseline_rmse"])

    return (pairs.where("train is not null and test[0] > 0").join(months, "at").select("Year", "Month", "train", "test")
            .mapInPandas(evaluate, "Year int, Month int, n_train long, n_test long, rmse double, baseline_rmse double"))


def walk_forward_backtest_job(spark: SparkSession, data_dir: str, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Monthly errors of models fitted on all earlier historical flights."""
    return walk_forward(history.clean_ontime(spark, data_dir, spec), spec=spec)
