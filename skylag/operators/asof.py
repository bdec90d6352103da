"""As-of join: the last event before each row's moment, per key.

Rows and events are laid on one time line per key, and the last event is
carried forward.  Time lines are cut into slices so that a key with very many rows
spreads over tasks; what was last before a slice begins comes from one small row
per key and slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A quarter of a year: long enough that most slices hold many rows, so that what is
# carried between them stays small.
SLICE_MINUTES = 91 * 1440


def last_before(rows: DataFrame, events: DataFrame, keys: list[str], at: str, values: list[str],
                slice_length: int = SLICE_MINUTES) -> DataFrame:
    """``rows`` with the ``values`` of the last of ``events`` whose ``at`` lies before
    the row's own.  Both tables have ``keys`` and ``at``, a whole number.

    Of events at one moment, the one with the largest ``values`` counts (compared
    in their order).  Rows with a null key or moment, and rows without an earlier
    event, get nulls; events with a null key or moment are ignored.
    """
    whole = " and ".join(f"{c} is not null" for c in [*keys, at])
    moment, event = F.col(at).cast("long").alias("_at"), F.struct(F.col(at).cast("long").alias("_when"), *values)
    place = F.floor(F.col("_at") / slice_length).alias("_slice")
    known = events.where(whole).select(*keys, moment, event.alias("_event")).withColumn("_slice", place)
    asked = rows.where(whole).select(*keys, moment, F.struct(*rows.columns).alias("_row")).withColumn("_slice", place)
    line = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (known.select(*keys, "_slice", "_event").unionByName(asked.select(*keys, "_slice").distinct(), allowMissingColumns=True)
              .groupBy(*keys, "_slice").agg(F.max("_event").alias("_last")))
    carried = slices.select(*keys, "_slice", F.max("_last").over(line).alias("_event")).where("_event is not null")
    # A row goes before the events of its own moment, so it sees only earlier ones.
    entries = (asked.withColumn("_order", F.lit(1))
               .unionByName(known.withColumn("_order", F.lit(2)), allowMissingColumns=True)
               .unionByName(carried.withColumns({"_at": F.col("_event._when"), "_order": F.lit(0)}), allowMissingColumns=True))
    order = Window.partitionBy(*keys, "_slice").orderBy("_at", "_order", "_event").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = entries.withColumn("_found", F.last("_event", ignorenulls=True).over(order)).where("_row is not null")
    matched = found.select("_row.*", *[F.col(f"_found.{v}").alias(f"_v{i}") for i, v in enumerate(values)])
    rest = rows.where(f"not ({whole})").select("*", *[F.lit(None).cast(events.schema[v].dataType).alias(f"_v{i}") for i, v in enumerate(values)])
    return matched.unionByName(rest).withColumnsRenamed({f"_v{i}": v for i, v in enumerate(values)})
