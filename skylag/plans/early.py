"""Predicting delays before departure.

The shipped model needs the actual departure and the taxi time.  This one uses the
schedule, the delay that the aircraft brings along, how busy the airport is and how
the route usually does.
"""

from __future__ import annotations

import time

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.text import clock_minutes, flight_date
from skylag.operators import cleaning, features, models
from skylag.operators.evaluation import rmse_table
from skylag.plans.intervals import SingleYearError
from skylag.plans.schedule import congestion, leg_columns, route_encoding, with_inbound_delay
from skylag.sources.sinks import save_model
from skylag.sources.tables import read_ontime
from skylag.spec import DEFAULT_SPEC, FlightSpec
from skylag.workspace import written_table

# Known only once a flight has taken off, and what replaces them.
AT_TAKE_OFF = ("DepTime", "DepDelay", "TaxiOut")
BEFORE_DEPARTURE = ("scheduled_minute", "knock_on", "n_nearby", "encoding")


def with_early_features(raw: DataFrame, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Clean flights with the features of BEFORE_DEPARTURE.  An aircraft without an
    earlier leg brings no delay; the others are null where they aren't known."""
    typed = cleaning.cast_int_columns(raw, spec)
    needed = typed.select(*dict.fromkeys([*spec.clean_columns, *leg_columns(spec)]))
    flights = with_inbound_delay(needed, spec=spec).withColumns({
        "scheduled_minute": clock_minutes("CRSDepTime"), "knock_on": F.coalesce("knock_on", F.lit(0).cast("long"))})
    clean = cleaning.clean_flights(flights, spec, keep=("scheduled_minute", "knock_on"))
    busy = congestion(raw, spec=spec).select("Origin", "flight_date", F.col("minute").alias("scheduled_minute"), "n_nearby")
    routes = route_encoding(cleaning.clean_flights(typed, spec), spec=spec).select("Origin", "Dest", "flight_date", "encoding")
    return (clean.withColumn("flight_date", flight_date("Year", "Month", "DayofMonth"))
            .join(busy, ["Origin", "flight_date", "scheduled_minute"], "left").join(routes, ["Origin", "Dest", "flight_date"], "left")
            .select(*spec.clean_columns, *BEFORE_DEPARTURE))


def before_departure_model_job(spark: SparkSession, data_dir: str, export: str | None = None, reg_param: float = 0.1,
                               spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Error in the latest year of the shipped model and of one that needs nothing
    from after departure, both fitted on the earlier years: ``model, n_train, n_test,
    rmse, baseline_rmse``.

    Only flights with all features of both models count.  With ``export`` the early
    model is saved to ``<export>/before_departure_<epoch seconds>``.  A history of a
    single year fails the job.
    """
    clean = written_table(with_early_features(read_ontime(spark, data_dir), spec), "early-features")
    known = cleaning.has_all_features(spec)
    for c in BEFORE_DEPARTURE:
        known = known & F.col(c).isNotNull()
    complete = clean.where(known)
    first, last = complete.agg(F.min("Year"), F.max("Year")).first()
    if first == last:
        raise SingleYearError("the comparison needs flights of two years or more: the last to test on, the others to fit on")
    indexer = features.string_indexer(spec).fit(clean.where(F.col("Year") < last))
    train, test = complete.where(F.col("Year") < last), complete.where(F.col("Year") == last)
    n_train, mean = train.agg(F.count(F.lit(1)), F.avg(spec.label)).first()
    baseline = rmse_table(test.withColumn(spec.prediction, F.lit(mean)), "baseline", spec).first()["rmse"]
    early = [c for c in spec.features if c not in AT_TAKE_OFF]
    rows = []
    for name, columns in (("take_off", list(spec.features)), ("before_departure", [*early, *BEFORE_DEPARTURE])):
        chain = Pipeline(stages=[indexer, features.assembler(columns), features.scaler(), models.glm(reg_param, spec)]).fit(train)
        if export and name == "before_departure":
            save_model(chain, f"{export.rstrip('/')}/{name}_{int(time.time())}")
        result = rmse_table(chain.transform(test), name, spec).first()
        rows.append((name, n_train, result["n"], result["rmse"], baseline))
    return spark.createDataFrame(rows, "model string, n_train long, n_test long, rmse double, baseline_rmse double")
