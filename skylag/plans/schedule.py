"""What is known about a flight before it departs: the delay its aircraft brings
along, how busy the airport is, and how its route usually does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.functions.text import clock_minutes, flight_date, lenient_int, na_to_null
from skylag.operators.asof import last_before
from skylag.operators.audit import with_fingerprint
from skylag.operators.cleaning import cast_int_columns, filter_labelled, operated
from skylag.plans import history
from skylag.sources.tables import read_ontime
from skylag.spec import DEFAULT_SPEC, FlightSpec
from skylag.workspace import written_table

DAY = 1440
# Flights scheduled at most so many minutes apart compete for the same runway.
NEARBY_MINUTES = 30
# A route's mean delay counts as if it had so many more flights with the mean of all.
PRIOR_FLIGHTS = 20


def scheduled_departure() -> Column:
    """Minutes since 1970 of a typed flight's scheduled departure, by the clock of
    the airport it leaves from; null if a part is missing."""
    return F.unix_date(flight_date("Year", "Month", "DayofMonth")).cast("long") * DAY + clock_minutes("CRSDepTime")


def scheduled_arrival() -> Column:
    """The same for the arrival, by the clock of the destination: the moment with the
    scheduled clock time that is nearest to departure plus scheduled duration."""
    expected = scheduled_departure() + F.col("CRSElapsedTime")
    return expected + F.pmod(clock_minutes("CRSArrTime") - expected + DAY // 2, F.lit(DAY)) - DAY // 2


# --------------------------------------------------------------------------- inherited delay

def _tail() -> Column:
    """The aircraft's registration, null for placeholders."""
    return F.when(~F.col("TailNum").rlike(r"^0*\z"), F.col("TailNum"))


def leg_columns(spec: FlightSpec = DEFAULT_SPEC) -> tuple[str, ...]:
    """The columns that :func:`with_inbound_delay` needs of a typed flight."""
    return ("Year", "Month", "DayofMonth", "CRSDepTime", "CRSArrTime", "CRSElapsedTime", "TailNum", "Origin", "Dest",
            spec.diverted, spec.cancelled, spec.label)


def with_inbound_delay(typed: DataFrame, legs: DataFrame | None = None, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """``typed`` flights with ``inbound_delay``, the arrival delay of the aircraft's
    last leg into the same airport; ``ground_minutes``, the scheduled time between
    the two; and ``knock_on``, the part of the delay that this time can't absorb.

    ``legs`` are typed flights to look for that leg in, by default the same ones;
    only those that landed count.  All three are null without such a leg.

    Flights are written out with their times first, as the search reads them several
    times; columns that aren't needed should be dropped before.
    """
    def timed(flights: DataFrame, **times: Column) -> DataFrame:
        return written_table(flights.withColumns({"_tail": _tail(), **times}), "timed-flights")

    departs, arrives = {"_minute": scheduled_departure()}, {"_arrived": scheduled_arrival()}
    flights = timed(typed, **departs, **(arrives if legs is None else {}))
    landed = filter_labelled(operated(flights if legs is None else timed(legs, **arrives), spec), spec)
    events = landed.select("_tail", F.col("Dest").alias("_airport"), F.col("_arrived").alias("_minute"),
                           F.col(spec.label).alias("inbound_delay"), "_arrived")
    rows = flights.select(*typed.columns, "_tail", F.col("Origin").alias("_airport"), "_minute")
    found = last_before(rows, events, ["_tail", "_airport"], "_minute", ["inbound_delay", "_arrived"])
    ground = F.col("_minute") - F.col("_arrived")
    return (found.withColumn("ground_minutes", ground)
            .withColumn("knock_on", F.when(ground.isNotNull(), F.greatest(F.col("inbound_delay") - ground, F.lit(0).cast("long"))))
            .drop("_tail", "_airport", "_minute", "_arrived"))


def inbound_aircraft_delay(spark: SparkSession, data_dir: str, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """The delay that every historical flight inherits from its aircraft."""
    own = ("Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "TailNum", "Origin")
    typed = cast_int_columns(read_ontime(spark, data_dir), spec).select(*own, *[c for c in leg_columns(spec) if c not in own])
    return with_inbound_delay(typed, spec=spec).select(*own, "inbound_delay", "ground_minutes", "knock_on")


# --------------------------------------------------------------------------- busy airports

def distinct_flights(raw: DataFrame, columns: dict[str, Column], spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """``columns`` of the different rows of ``raw``: a batch that was loaded twice
    counts once.  Only a fingerprint of each row is shuffled beside them."""
    rows = with_fingerprint(raw.select(*[na_to_null(c).alias(c) for c in spec.columns]), spec.columns)
    return rows.select("_fp1", "_fp2", *[c.alias(name) for name, c in columns.items()]).distinct().drop("_fp1", "_fp2")


def congestion(raw: DataFrame, nearby: int = NEARBY_MINUTES, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Per airport and scheduled minute of departure: ``n_here`` flights at that
    minute, and ``n_nearby`` up to ``nearby`` minutes earlier or later.

    Flights are counted per minute first.  Minutes near midnight also belong to the
    next or last day, so each airport's days can be summed up in different tasks.
    """
    date = flight_date(*map(lenient_int, ("Year", "Month", "DayofMonth")))
    flights = distinct_flights(raw, {"Origin": F.col("Origin"), "flight_date": date, "minute": clock_minutes("CRSDepTime")}, spec)
    counts = (flights.where("Origin is not null and flight_date is not null and minute is not null")
              .groupBy("Origin", "flight_date", "minute").agg(F.count(F.lit(1)).alias("n_here")))
    at = F.unix_date("flight_date").cast("long") * DAY + F.col("minute")
    first, last = (F.floor((F.col("at") + d) / DAY) for d in (-nearby, nearby))
    days = counts.withColumn("at", at).withColumn("day", F.explode(F.sequence(first, last)))
    around = Window.partitionBy("Origin", "day").orderBy("at").rangeBetween(-nearby, nearby)
    return (days.withColumn("n_nearby", F.sum("n_here").over(around)).where(F.col("day") == F.floor(F.col("at") / DAY))
            .select("Origin", "flight_date", "minute", "n_here", "n_nearby"))


def airport_congestion(spark: SparkSession, data_dir: str, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """How busy each airport is scheduled to be around every departure."""
    return congestion(read_ontime(spark, data_dir), spec=spec)


# --------------------------------------------------------------------------- routes

def route_encoding(clean: DataFrame, prior: float = PRIOR_FLIGHTS, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Per route and date: ``n_before``, the route's clean flights on earlier dates,
    and ``encoding``, their mean delay, drawn towards the mean of all routes as if
    ``prior`` more flights had it.  No delay of the date itself or later enters."""
    dated = clean.withColumn("flight_date", flight_date("Year", "Month", "DayofMonth"))
    days = (dated.where("flight_date is not null and Origin is not null and Dest is not null")
            .groupBy("Origin", "Dest", "flight_date").agg(F.count(F.lit(1)).alias("n"), F.sum(spec.label).alias("total")))
    before = (Window.unboundedPreceding, -1)
    # One row per date is left here, however many flights there are.
    over_dates = Window.orderBy("flight_date").rowsBetween(*before)
    overall = (days.groupBy("flight_date").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
               .select("flight_date", (F.sum("total").over(over_dates) / F.sum("n").over(over_dates)).alias("mean")))
    route = Window.partitionBy("Origin", "Dest").orderBy("flight_date").rowsBetween(*before)
    n_before = F.coalesce(F.sum("n").over(route), F.lit(0))
    rows = days.select("Origin", "Dest", "flight_date", n_before.alias("n_before"), F.coalesce(F.sum("total").over(route), F.lit(0)).alias("total"))
    return rows.join(overall, "flight_date").select(
        "Origin", "Dest", "flight_date", "n_before", ((F.col("total") + prior * F.col("mean")) / (F.col("n_before") + prior)).alias("encoding"))


def route_target_encoding(spark: SparkSession, data_dir: str, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """The usual delay of every route up to each of its dates."""
    return route_encoding(history.clean_ontime(spark, data_dir, spec), spec=spec)


# Reference SQL (DuckDB) over a view ``ontime``.
def _schedule_sql() -> tuple[str, str, str]:
    typed = history.TYPED_ONTIME_SQL
    date = "TRY_CAST(Year || '-' || Month || '-' || DayofMonth AS DATE)"
    different = ", ".join(f"nullif({c}, 'NA') AS {c}" for c in DEFAULT_SPEC.columns)
    parts = ", ".join(f"{history.LENIENT_INT_SQL.format(c=c)} AS {c}" for c in ("Year", "Month", "DayofMonth"))

    def clock(c: str) -> str:
        return history.CLOCK_MINUTES_SQL.format(c=c)

    inbound = f"""
WITH t AS (SELECT *, row_number() OVER () AS id, {date} AS d, {clock('CRSDepTime')} AS dep_clock, {clock('CRSArrTime')} AS arr_clock
           FROM ({typed})),
u AS (SELECT *, date_diff('day', DATE '1970-01-01', d) * 1440 + dep_clock AS dep FROM t),
a AS (SELECT *, dep + CRSElapsedTime AS expected, ((arr_clock - dep - CRSElapsedTime) % 1440 + 1440) % 1440 AS ahead FROM u),
s AS (SELECT *, expected + ahead - CASE WHEN ahead >= 720 THEN 1440 ELSE 0 END AS arr FROM a),
m AS (SELECT r.id, arg_max(l.ArrDelay, l.arr * 100000 + l.ArrDelay) AS inbound_delay, max(l.arr) AS arr
      FROM s r JOIN s l ON l.TailNum = r.TailNum AND l.Dest = r.Origin AND l.arr < r.dep
      WHERE l.Diverted = 0 AND l.Cancelled = 0 AND l.ArrDelay IS NOT NULL AND NOT regexp_full_match(r.TailNum, '0*') GROUP BY r.id)
SELECT Year, Month, DayofMonth, UniqueCarrier, FlightNum, TailNum, Origin, inbound_delay, CAST(dep - m.arr AS BIGINT) AS ground_minutes,
       CAST(greatest(inbound_delay - (dep - m.arr), 0) * CASE WHEN m.arr IS NULL THEN NULL ELSE 1 END AS BIGINT) AS knock_on
FROM s LEFT JOIN m USING (id)"""
    busy = f"""
WITH f AS (SELECT DISTINCT {different} FROM ontime),
p AS (SELECT Origin, {clock('CRSDepTime')} AS minute, {parts} FROM f),
t AS (SELECT Origin, minute, {date} AS flight_date FROM p),
c AS (SELECT Origin, flight_date, minute, count(*) AS n_here, date_diff('day', DATE '1970-01-01', flight_date) * 1440 + minute AS at
      FROM t WHERE Origin IS NOT NULL AND flight_date IS NOT NULL AND minute IS NOT NULL GROUP BY ALL)
SELECT Origin, flight_date, minute, n_here,
       CAST((SELECT sum(o.n_here) FROM c o WHERE o.Origin = c.Origin AND o.at BETWEEN c.at - {NEARBY_MINUTES} AND c.at + {NEARBY_MINUTES}) AS BIGINT) AS n_nearby
FROM c"""
    routes = f"""
WITH c AS (SELECT *, {date} AS flight_date FROM ({history.CLEAN_FLIGHTS_SQL})),
k AS (SELECT * FROM c WHERE flight_date IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL),
r AS (SELECT DISTINCT Origin, Dest, flight_date FROM k),
m AS (SELECT d.flight_date, (SELECT avg(ArrDelay) FROM k WHERE k.flight_date < d.flight_date) AS mean FROM (SELECT DISTINCT flight_date FROM k) d),
b AS (SELECT r.*, count(k.ArrDelay) AS n_before, coalesce(sum(k.ArrDelay), 0) AS total
      FROM r LEFT JOIN k ON k.Origin = r.Origin AND k.Dest = r.Dest AND k.flight_date < r.flight_date GROUP BY ALL)
SELECT Origin, Dest, flight_date, n_before, (total + {PRIOR_FLIGHTS} * mean) / (n_before + {PRIOR_FLIGHTS}) AS encoding
FROM b JOIN m USING (flight_date)"""
    return inbound, busy, routes


INBOUND_DELAY_SQL, CONGESTION_SQL, ROUTE_ENCODING_SQL = _schedule_sql()
