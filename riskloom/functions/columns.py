"""Null-safe numeric helpers.

Missing values are SQL NULL throughout.  NaN and infinities in input amounts are
read as NULL, and every ratio uses ``try_divide`` so a zero divisor gives NULL
instead of an error (ANSI mode) or an infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Guard term added to ratio denominators.
EPS = 1e-6

_INF = float("inf")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: Column | str) -> Column:
    """The value when it is a finite number, else NULL (NaN and +/-infinity become NULL)."""
    c = col_of(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(_INF)), c)


def ratio(num: Column | str, den: Column | str, guard: float = EPS) -> Column:
    """``num / (den + guard)``; NULL when an operand is NULL or the divisor is zero."""
    return F.try_divide(col_of(num), col_of(den) + F.lit(guard))



def unix_day_seconds(c: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 UTC at the start of a date, as a double."""
    return (F.unix_date(col_of(c)).cast("bigint") * F.lit(86400)).cast("double")


def py_list_literal(arr: Column) -> Column:
    """Render an array of strings like a Python list literal: ['a', 'b']."""
    quoted = F.transform(arr, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))
