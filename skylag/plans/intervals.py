"""Predictions with a range that holds the actual delay nine times in ten.

The model is fitted on all years but the last.  How far it is off in the last
year, per carrier, says how wide the range around a new prediction must be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.operators import models
from skylag.operators.quantiles import conformal_quantile
from skylag.plans import history
from skylag.plans.scoring import SOURCE, new_flights, score
from skylag.plans.training import fit_chain
from skylag.spec import DEFAULT_SPEC, FlightSpec
from skylag.workspace import persisted, written_table

PERCENT = 90
_ALL = "*"


class SingleYearError(ValueError):
    """The history has no earlier year to fit on."""


def _carrier() -> Column:
    """A carrier's name as a key that differs from the one for all flights."""
    return F.concat(F.lit("="), "UniqueCarrier")


def prediction_margins(errors: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``carrier, margin``: what ``percent`` of the absolute ``error`` of each
    ``UniqueCarrier`` stay within, and of all flights under the name ``*``."""
    scopes = errors.select("error", F.explode(F.array(_carrier(), F.lit(_ALL))).alias("carrier"))
    return conformal_quantile(scopes, "carrier", "error", percent).select("carrier", F.col("quantile").alias("margin"))


def delay_prediction_intervals(spark: SparkSession, data_dir: str, percent: int = PERCENT, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """New flights with ``prediction, lower, upper``; prints the share of them whose
    delay lies within the range.

    A carrier with too few flights in the last year of the history gets the range
    of all.  A history of a single year fails the job.
    """
    clean = history.clean_ontime(spark, data_dir, spec)
    first, last = clean.agg(F.min("Year"), F.max("Year")).first()
    if first == last:
        raise SingleYearError("intervals need a history of two years or more: one to fit on, the last to calibrate on")
    with persisted(clean.where(F.col("Year") < last)) as earlier:
        model = fit_chain(earlier, models.glm(0.1, spec), spec)
    calibration = score(model, clean.where(F.col("Year") == last), ["UniqueCarrier", spec.label], spec)
    error = F.abs(F.col(spec.label) - F.col(spec.prediction))
    margins = written_table(prediction_margins(calibration.select("UniqueCarrier", error.alias("error")), percent), "margins")
    overall = margins.where(F.col("carrier") == _ALL).select("margin").first()
    scored = score(model, new_flights(spark, data_dir, spec), [*SOURCE, spec.flight_id, "UniqueCarrier", spec.label], spec)
    margin = F.coalesce("margin", F.lit(overall["margin"] if overall else None).cast("double"))
    rows = written_table(scored.withColumn("carrier", _carrier()).join(margins, "carrier", "left").select(
        *SOURCE, spec.flight_id, spec.label, spec.prediction, (F.col(spec.prediction) - margin).alias("lower"),
        (F.col(spec.prediction) + margin).alias("upper")), "intervals")
    share = rows.agg(F.avg(F.col(spec.label).between(F.col("lower"), F.col("upper")).cast("int"))).first()[0]
    print(f"within the range: {share}")
    return rows.drop(spec.label)
