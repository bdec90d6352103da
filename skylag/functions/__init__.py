"""Column expressions for reading exported flight text.

All of them are built from Spark's native functions, so they stay inside
whole-stage code generation and never call Python per row.
"""

from skylag.functions.text import (
    clock_minutes,
    flight_date,
    is_missing_text,
    lenient_int,
    na_to_null,
)

__all__ = ["clock_minutes", "flight_date", "is_missing_text", "lenient_int", "na_to_null"]
