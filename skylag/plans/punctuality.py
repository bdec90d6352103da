"""Monthly punctuality of carriers and airports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.text import lenient_int, na_to_null
from skylag.plans import history
from skylag.plans.schedule import distinct_flights
from skylag.sources.tables import read_ontime
from skylag.spec import DEFAULT_SPEC, FlightSpec

# A flight is on time if it arrives less than so many minutes late.
LATE_MINUTES = 15
SCOPES = ("UniqueCarrier", "Origin")
CAUSES = {"carrier_minutes": "CarrierDelay", "weather_minutes": "WeatherDelay", "nas_minutes": "NASDelay",
          "security_minutes": "SecurityDelay", "late_aircraft_minutes": "LateAircraftDelay"}


def on_time_performance(raw: DataFrame, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Per month: flights, cancellations, diversions, landings, landings on time,
    mean arrival delay and the minutes lost to each cause, for all flights and for
    each carrier and airport of departure (``scope, value``).

    Flights are first summed up per carrier, airport and month; the three scopes are
    sums of these few rows.  A record that was loaded twice counts once.
    """
    ints = ["Year", "Month", spec.cancelled, spec.diverted, spec.label, *CAUSES.values()]
    flights = distinct_flights(raw, {**{c: lenient_int(c) for c in ints}, **{c: na_to_null(c) for c in SCOPES}}, spec)
    label = F.col(spec.label)
    landed = (F.col(spec.diverted) == 0) & (F.col(spec.cancelled) == 0) & label.isNotNull()
    sums = {
        "n_flights": F.count(F.lit(1)), "n_cancelled": F.count_if(F.col(spec.cancelled) == 1), "n_diverted": F.count_if(F.col(spec.diverted) == 1),
        "n_landed": F.count_if(landed), "n_on_time": F.count_if(landed & (label < LATE_MINUTES)),
        "delay": F.coalesce(F.sum(F.when(landed, label)), F.lit(0)),
        **{name: F.coalesce(F.sum(F.when(landed, F.col(c))), F.lit(0)) for name, c in CAUSES.items()}}
    cells = flights.groupBy(*SCOPES, "Year", "Month").agg(*[s.alias(name) for name, s in sums.items()])
    scopes = [F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("value")),
              *[F.struct(F.lit(c).alias("scope"), F.col(c).alias("value")) for c in SCOPES]]
    totals = (cells.select("*", F.inline(F.array(*scopes))).groupBy("scope", "value", "Year", "Month")
              .agg(*[F.sum(name).alias(name) for name in sums]))
    return totals.withColumn("mean_delay", F.when(F.col("n_landed") > 0, F.col("delay") / F.col("n_landed"))).select(
        "scope", "value", "Year", "Month", "n_flights", "n_cancelled", "n_diverted", "n_landed", "n_on_time", "mean_delay", *CAUSES)


def on_time_performance_job(spark: SparkSession, data_dir: str, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """The punctuality report over the historical flights."""
    return on_time_performance(read_ontime(spark, data_dir), spec)


# Reference SQL (DuckDB) over a view ``ontime``.
def _performance_sql() -> str:
    different = ", ".join(f"nullif({c}, 'NA') AS {c}" for c in DEFAULT_SPEC.columns)
    ints = ", ".join(f"{history.LENIENT_INT_SQL.format(c=c)} AS {c}" for c in ("Year", "Month", "Cancelled", "Diverted", "ArrDelay", *CAUSES.values()))
    landed = "FILTER (WHERE Diverted = 0 AND Cancelled = 0 AND ArrDelay IS NOT NULL)"
    causes = ", ".join(f"CAST(coalesce(sum({c}) {landed}, 0) AS BIGINT) AS {name}" for name, c in CAUSES.items())
    numbers = f"""Year, Month, count(*) AS n_flights, count(*) FILTER (WHERE Cancelled = 1) AS n_cancelled,
  count(*) FILTER (WHERE Diverted = 1) AS n_diverted, count(*) {landed} AS n_landed,
  count(*) {landed.replace('ArrDelay IS NOT NULL', f'ArrDelay < {LATE_MINUTES}')} AS n_on_time, avg(ArrDelay) {landed} AS mean_delay, {causes}"""
    parts = ["SELECT 'all' AS scope, NULL AS value, " + numbers + " FROM t GROUP BY Year, Month",
             *[f"SELECT '{c}', {c}, {numbers} FROM t GROUP BY {c}, Year, Month" for c in SCOPES]]
    return f"WITH f AS (SELECT DISTINCT {different} FROM ontime), t AS (SELECT UniqueCarrier, Origin, {ints} FROM f)\n" + "\nUNION ALL ".join(parts)


ON_TIME_PERFORMANCE_SQL = _performance_sql()
