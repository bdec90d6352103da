"""The four regression candidates and their parameter grids.

All predict the arrival delay into ``prediction`` from the scaled feature
vector.  Tree models are seeded so that a rerun gives the same model.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.param import Param
from pyspark.ml.regression import (
    GBTRegressor,
    GeneralizedLinearRegression,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.ml.tuning import ParamGridBuilder

from skylag.operators.features import FEATURES
from skylag.spec import DEFAULT_SPEC, FlightSpec

DEFAULT_SEED = 42


@dataclass
class Candidate:
    """A named regressor with the grid of parameters to tune."""

    name: str
    estimator: object
    grid: list = field(default_factory=list)
    # (output column, estimator param) for each tuned parameter, in grid order
    grid_params: list[tuple[str, Param]] = field(default_factory=list)


def _io(spec: FlightSpec) -> dict:
    return {"featuresCol": FEATURES, "labelCol": spec.label, "predictionCol": spec.prediction}


def glm(reg_param: float = 0.1, spec: FlightSpec = DEFAULT_SPEC) -> GeneralizedLinearRegression:
    """Ridge regression: Gaussian family, identity link, solved from the
    normal equations in one pass over the data."""
    return GeneralizedLinearRegression(family="gaussian", link="identity", maxIter=20, regParam=reg_param, **_io(spec))


def linear_regression(reg_param: float = 0.1, elastic_net_param: float = 0.5, max_iter: int = 20,
                      spec: FlightSpec = DEFAULT_SPEC) -> LinearRegression:
    """Elastic-net linear regression.

    The ``normal`` solver aggregates the Gram matrix in one pass over the data
    and runs the quasi-Newton iterations for the L1 term on that small
    matrix, instead of one pass over the data per iteration.
    """
    return LinearRegression(maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net_param,
                            solver="normal", **_io(spec))


def random_forest(num_trees: int = 10, max_depth: int = 5, seed: int = DEFAULT_SEED,
                  spec: FlightSpec = DEFAULT_SPEC) -> RandomForestRegressor:
    """Random forest of regression trees on bootstrap samples."""
    return RandomForestRegressor(numTrees=num_trees, maxDepth=max_depth, seed=seed, **_io(spec))


def gbt(max_iter: int = 2, max_depth: int = 5, seed: int = DEFAULT_SEED, spec: FlightSpec = DEFAULT_SPEC) -> GBTRegressor:
    """Gradient-boosted regression trees under squared loss."""
    return GBTRegressor(maxIter=max_iter, maxDepth=max_depth, seed=seed, **_io(spec))


def glm_candidate(spec: FlightSpec = DEFAULT_SPEC) -> Candidate:
    est = glm(spec=spec)
    grid = ParamGridBuilder().addGrid(est.regParam, [0.3, 0.1]).build()
    return Candidate("GLM", est, grid, [("reg_param", est.regParam)])


def lm_candidate(spec: FlightSpec = DEFAULT_SPEC) -> Candidate:
    est = linear_regression(spec=spec)
    grid = (ParamGridBuilder().addGrid(est.regParam, [0.3, 0.1])
            .addGrid(est.elasticNetParam, [0.1, 0.5]).build())
    return Candidate("LM", est, grid, [("reg_param", est.regParam), ("elastic_net_param", est.elasticNetParam)])


def rf_candidate(spec: FlightSpec = DEFAULT_SPEC, seed: int = DEFAULT_SEED) -> Candidate:
    est = random_forest(seed=seed, spec=spec)
    grid = ParamGridBuilder().addGrid(est.numTrees, [5, 10]).addGrid(est.maxDepth, [5, 10]).build()
    return Candidate("RF", est, grid, [("num_trees", est.numTrees), ("max_depth", est.maxDepth)])


def gbt_candidate(spec: FlightSpec = DEFAULT_SPEC, seed: int = DEFAULT_SEED) -> Candidate:
    est = gbt(seed=seed, spec=spec)
    grid = ParamGridBuilder().addGrid(est.maxIter, [1, 2]).addGrid(est.maxDepth, [5, 10]).build()
    return Candidate("GB", est, grid, [("max_iter", est.maxIter), ("max_depth", est.maxDepth)])


def all_candidates(spec: FlightSpec = DEFAULT_SPEC, seed: int = DEFAULT_SEED) -> list[Candidate]:
    """The four shipped candidates in their usual order: LM, GLM, RF, GB."""
    return [lm_candidate(spec), glm_candidate(spec), rf_candidate(spec, seed), gbt_candidate(spec, seed)]
