"""Model error on scored flights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.spec import DEFAULT_SPEC, FlightSpec


class NoLabelledRowsError(ValueError):
    """Raised when an error metric is asked for over no labelled rows."""


def rmse_table(scored: DataFrame, model: str, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """One row ``(model, n, rmse)`` over rows with both label and prediction."""
    err = F.col(spec.label).cast("double") - F.col(spec.prediction)
    ok = scored.where(F.col(spec.label).isNotNull() & F.col(spec.prediction).isNotNull())
    return ok.agg(F.lit(model).alias("model"), F.count(F.lit(1)).alias("n"),
                  F.sqrt(F.avg(err * err)).alias("rmse"))


def evaluate_rmse(scored: DataFrame, model: str = "", spec: FlightSpec = DEFAULT_SPEC,
                  report: bool = True) -> tuple[int, float]:
    """Root mean squared error of labelled scored rows, printed as
    ``<model> RMSE: <value>``.  Fails clearly when there is no labelled row."""
    row = rmse_table(scored, model, spec).first()
    if row is None or row["n"] == 0:
        raise NoLabelledRowsError(f"cannot evaluate {model or 'model'}: no scored rows with a label")
    if report:
        print(f"{model} RMSE: {row['rmse']}")
    return int(row["n"]), float(row["rmse"])
