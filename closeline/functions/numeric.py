"""Numeric column helpers.

Rounding is done on the scaled value (``x * 10**n``) so that the result
does not depend on how a decimal renderer prints a double. Two modes exist
because the project mixes them: the price and return tables are rounded half
to even, the SQL analytics half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _scale(places: int) -> float:
    return float(10**places)


def round_half_even(col: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, ties to even (banker's rounding)."""
    c = F.col(col) if isinstance(col, str) else col
    s = _scale(places)
    # rint is IEEE round-half-even on the exact scaled double; + 0.0 turns -0.0 into 0.0.
    return F.rint(c * F.lit(s)) / F.lit(s) + F.lit(0.0)


def round_half_up(col: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, ties away from zero (SQL ROUND)."""
    c = F.col(col) if isinstance(col, str) else col
    s = _scale(places)
    return F.round(c * F.lit(s), 0) / F.lit(s) + F.lit(0.0)


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL; Spark orders NaN above every number, which would spoil peaks and maxima."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def safe_divide(num: Column, den: Column) -> Column:
    """``num / den`` with NULL instead of an error or infinity when ``den`` is 0."""
    return F.try_divide(num, den)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Instant truncated to the start of its UTC hour."""
    c = F.col(ts) if isinstance(ts, str) else ts
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(c) / hour) * hour)


def mean_half_up_6(col: Column | str) -> Column:
    """Aggregate mean of 6-place values, half up to 6 places, from an exact sum of millionths.

    A mean of 6-place values often lands exactly on a rounding tie; summing
    integers makes it independent of summation order (and of partitioning).
    """
    c = F.col(col) if isinstance(col, str) else col
    micros = F.rint(c * F.lit(1e6)).cast("long")
    return F.round(F.sum(micros) / F.count(c), 0) / F.lit(1e6) + F.lit(0.0)
