"""Typing of exported flight text with native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token the exports use for a missing value.
NA_TOKEN = "NA"

# A lenient integer: optional spaces, optional sign, digits, an optional dot with
# more digits, optional spaces.  Group 1 is the integer part.  Unlike ``$``, ``\z``
# doesn't allow a line break at the end.
LENIENT_INT_PATTERN = r"^ *([+-]?[0-9]+)(\.[0-9]*)? *\z"

# A clock time written as one to four digits, hmm or hhmm.
CLOCK_PATTERN = r"^[0-9]{1,4}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c: str | Column) -> Column:
    """The text with the exact token ``NA`` read as null."""
    c = _col(c)
    return F.when(c != F.lit(NA_TOKEN), c)


def is_missing_text(c: str | Column) -> Column:
    """True for a null cell, an empty cell or the exact token ``NA``."""
    c = _col(c)
    return c.isNull() | (c == F.lit("")) | (c == F.lit(NA_TOKEN))


def lenient_int(c: str | Column) -> Column:
    """Integer part of a decimal number written as text, else null.

    ``'12'``, ``' 12 '``, ``'12.0'``, ``'12.7'`` and ``'12.'`` read as 12,
    ``'-12.7'`` as -12 and ``'+5'`` as 5.  Anything else (``'1e2'``, ``'abc'``,
    ``''``, ``'NaN'``) and values outside the 32-bit range are null.  The
    token ``NA`` never matches the pattern, so it is null as well.  Only text that
    isn't a plainly written integer goes through the pattern, which is much slower.
    """
    c = _col(c)
    plain = c.try_cast("int")
    return (F.when(plain.cast("string") == c, plain)
            .when(c != F.lit(NA_TOKEN), F.regexp_extract(c, LENIENT_INT_PATTERN, 1).try_cast("int")))


def clock_minutes(c: str | Column) -> Column:
    """Minutes after midnight of a clock time written as ``hmm`` or ``hhmm``.

    The last two digits are minutes and any before them hours, with no range
    check: ``'2400'`` is 1440 and ``'2530'`` is 1530.  Text that is not one to
    four ASCII digits (null, ``''``, ``'-130'``, ``'9:30'``, ``'930.0'``) is null.
    """
    c = _col(c)
    v = c.try_cast("int")
    return F.when(c.rlike(CLOCK_PATTERN), (v / F.lit(100)).cast("int") * 60 + v % 100)


def flight_date(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """The calendar date of three integer columns, null when any is null or the
    three do not form a valid date."""
    y, m, d = _col(year), _col(month), _col(day)
    text = F.concat_ws("-", y, m, d)
    # A cast reads the same dates as the pattern in years of four digits, and faster.
    return (F.when(y.isNull() | m.isNull() | d.isNull(), F.lit(None).cast("date"))
            .when(y.between(1000, 9999), text.try_cast("date"))
            .otherwise(F.try_to_date(text, "yyyy-M-d")))
