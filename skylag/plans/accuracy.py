"""When the model's accuracy shifted, and what each of its features is worth."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.text import flight_date
from skylag.operators.cleaning import has_all_features
from skylag.operators.evaluation import NoLabelledRowsError
from skylag.operators.features import string_indexer
from skylag.operators.segments import cheapest_segments, noise_price
from skylag.plans import history
from skylag.plans.backtest import REG_PARAM, ridge_from_sums, rmse_from_sums
from skylag.plans.scoring import new_flights, score, train_and_save
from skylag.sources.sinks import load_model
from skylag.spec import DEFAULT_SPEC, FlightSpec

# --------------------------------------------------------------------------- change points

def _segments_of_carrier(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("flight_date")
    errors, dates = days["error"].to_numpy(), days["flight_date"].to_numpy()
    found = cheapest_segments(errors, noise_price(errors))
    return pd.DataFrame({
        "UniqueCarrier": [days["UniqueCarrier"].iloc[0]] * len(found), "first_date": [dates[a] for a, _ in found],
        "last_date": [dates[b - 1] for _, b in found], "n_days": [b - a for a, b in found],
        "mean_error": [float(errors[a:b].mean()) for a, b in found]})


def steady_periods(scored: DataFrame, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Periods of steady accuracy per carrier: ``UniqueCarrier, first_date, last_date,
    n_days, mean_error``.

    ``scored`` are flights with their date, carrier, delay and prediction; those
    without a valid date are left out.  A null carrier is one of its own.  Flights are
    averaged per day first, so a task gets one small row per day of a carrier.
    """
    error = F.abs(F.col(spec.label) - F.col(spec.prediction))
    days = (scored.select("UniqueCarrier", flight_date("Year", "Month", "DayofMonth").alias("flight_date"), error.alias("error"))
            .where("flight_date is not null and error is not null").groupBy("UniqueCarrier", "flight_date").agg(F.avg("error").alias("error")))
    return days.groupBy("UniqueCarrier").applyInPandas(
        _segments_of_carrier, "UniqueCarrier string, first_date date, last_date date, n_days long, mean_error double")


def accuracy_change_points(spark: SparkSession, data_dir: str, model_path: str | None = None, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """The days on which the model's accuracy on new flights shifted, per carrier."""
    model = load_model(model_path or train_and_save(spark, data_dir, spec))
    columns = ["Year", "Month", "DayofMonth", "UniqueCarrier", spec.label]
    return steady_periods(score(model, new_flights(spark, data_dir, spec), columns, spec), spec)


# --------------------------------------------------------------------------- worth of features

def _product_sums(rows: DataFrame, columns: list[str]) -> np.ndarray:
    """Sums of products of (1, *columns), whole numbers all, exact at any size."""
    parts = [F.lit(1).cast("decimal(10,0)"), *[F.col(c).cast("decimal(10,0)") for c in columns]]
    places = [(i, j) for i in range(len(parts)) for j in range(i, len(parts))]
    sums = rows.agg(*[F.coalesce(F.sum(parts[i] * parts[j]), F.lit(0)).cast("decimal(38,0)") for i, j in places]).first()
    out = np.zeros((len(parts), len(parts)), object)
    for (i, j), value in zip(places, sums):
        out[i, j] = out[j, i] = int(value)
    return out


def feature_worth(train: DataFrame, test: DataFrame, reg_param: float = REG_PARAM, spec: FlightSpec = DEFAULT_SPEC) -> list[tuple]:
    """``(left_out, n_train, n_test, rmse, rmse_ratio)`` of the ridge model with all
    features (``none``) and without each one.

    Both tables are clean flights.  Each is read once: every model and its error
    follow from the same sums of products.  Flights with a missing number are left
    out of all models.
    """
    indexer = string_indexer(spec).fit(train)
    columns = [*spec.features, spec.label]
    fitted, tested = (_product_sums(indexer.transform(rows).where(has_all_features(spec)), columns) for rows in (train, test))
    n_train, n_test = int(fitted[0, 0]), int(tested[0, 0])
    if not n_train or not n_test:
        raise NoLabelledRowsError(f"cannot compare features: {n_train} flights to fit and {n_test} to test")

    def rmse(left_out: str | None) -> float:
        kept = np.array([0, *[i for i, c in enumerate(columns, 1) if c != left_out]])
        at = np.ix_(kept, kept)
        return rmse_from_sums(tested[at], *ridge_from_sums(fitted[at], reg_param))

    whole = rmse(None)
    errors = {"none": whole, **{c: rmse(c) for c in spec.features}}
    return [(c, n_train, n_test, e, e / whole if whole else None) for c, e in errors.items()]


def feature_ablation_job(spark: SparkSession, data_dir: str, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """How much worse the model predicts new flights without each of its features."""
    rows = feature_worth(history.clean_ontime(spark, data_dir, spec), new_flights(spark, data_dir, spec), spec=spec)
    return spark.createDataFrame(rows, "left_out string, n_train long, n_test long, rmse double, rmse_ratio double")
