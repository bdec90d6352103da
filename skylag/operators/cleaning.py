"""Typing and cleaning of raw flight records.

The raw table is text.  Typing reads ``NA`` as null everywhere and the
integer columns leniently; cleaning keeps flights that were neither diverted
nor cancelled and have an arrival delay, drops the columns that reveal the
label or are unused, and turns the departure clock time into minutes.
Every step is a projection or a filter, so Catalyst fuses them into one
code-generated stage and prunes unread columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.text import clock_minutes, lenient_int, na_to_null
from skylag.spec import DEFAULT_SPEC, FlightSpec


def cast_int_columns(df: DataFrame, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Type a raw flight table: ``NA`` is null in every spec column, the integer
    columns become lenient 32-bit integers and the others stay text.

    Columns keep their positions; columns outside the spec pass through.
    """
    ints = set(spec.int_columns)
    texts = set(spec.columns)
    cols = []
    for c in df.columns:
        if c in ints:
            cols.append(lenient_int(c).alias(c))
        elif c in texts:
            cols.append(na_to_null(c).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def drop_leakage_columns(df: DataFrame, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Remove the columns known only after landing, which would leak the label."""
    return df.drop(*spec.leakage)


def drop_unused_columns(df: DataFrame, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Remove redundant and unused columns."""
    return df.drop(*spec.unused)


def filter_not_diverted(df: DataFrame, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Keep flights with ``Diverted = 0``; a null flag removes the row."""
    return df.where(F.col(spec.diverted) == 0)


def filter_not_cancelled(df: DataFrame, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Keep flights with ``Cancelled = 0``; a null flag removes the row."""
    return df.where(F.col(spec.cancelled) == 0)


def filter_labelled(df: DataFrame, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Keep flights whose label (arrival delay) is known."""
    return df.where(F.col(spec.label).isNotNull())


def operated(typed: DataFrame, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Typed flights that were neither diverted nor cancelled."""
    return filter_not_cancelled(filter_not_diverted(typed, spec), spec)


def clean_flights(typed: DataFrame, spec: FlightSpec = DEFAULT_SPEC, require_label: bool = True,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """The clean table the delay models train on, from typed flights.

    Filters come before the drops so that the flags can be tested.  With
    ``require_label=False`` rows without an arrival delay are kept, so that
    flights that have not landed can be scored.  ``keep`` names extra columns
    to carry along (for example row fingerprints or source positions).
    """
    df = operated(typed, spec)
    if require_label:
        df = filter_labelled(df, spec)
    df = drop_unused_columns(drop_leakage_columns(df, spec), spec)
    out = [clock_minutes(c).alias(c) if c == spec.clock_column else F.col(c) for c in spec.clean_columns]
    return df.select(*out, *keep)


def has_all_features(spec: FlightSpec = DEFAULT_SPEC):
    """Condition: every numeric feature of a clean row is present."""
    cond = F.lit(True)
    for c in spec.numeric_features:
        cond = cond & F.col(c).isNotNull()
    return cond
