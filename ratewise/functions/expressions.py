"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Decimal arithmetic is done so that results are exact and then
rounded half away from zero, the way fixed-point money arithmetic rounds, rather
than through doubles.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE_TYPE = "decimal(20,10)"
"""Fixed-point type of a typed rate: ten integer and ten fractional digits."""

RATE_SCALE = 10
MAX_ABS_RATE = 1e10
"""Rates at or above this magnitude do not fit ``RATE_TYPE`` and stop the load."""

PERCENT_SCALE = 13
"""Fractional digits kept for percent ranges and percent changes."""

# Valid date text: trimmed, year-month-day digits, then optionally a space or a
# 'T' and a time of day.
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?$"

NULL_DAY = _dt.date(9999, 12, 31)
"""Stand-in date for NULL dates inside non-null grouping keys (paired with a flag)."""


def is_true(c: Column) -> Column:
    """``c IS TRUE``: NULL counts as false, and the result is never NULL."""
    return c.eqNullSafe(F.lit(True))


def date_text_is_valid(text: Column) -> Column:
    """True when a non-NULL date text is a real date, optionally with a time.

    NULL text gives NULL, which callers treat as "not invalid".
    """
    return F.trim(text).rlike(DATE_TEXT_PATTERN) & parse_rate_date(text).isNotNull()


def parse_rate_date(text: Column) -> Column:
    """Calendar date that a date text begins with; the time of day is dropped."""
    return F.substring(F.trim(text), 1, 10).try_cast("date")


def checked_rate_date(text: Column) -> Column:
    """``parse_rate_date``, but text that is not a valid date stops the job. NULL stays NULL."""
    bad = text.isNotNull() & ~date_text_is_valid(text)
    return F.when(bad, F.raise_error(F.concat(F.lit("invalid date text: "), text))).otherwise(parse_rate_date(text))


def time_of_day(text: Column) -> Column:
    """Time of day carried after the date, midnight when there is none.

    Equal times give equal texts, and texts sort by time: ``10:00``, ``10:00:00``
    and ``10:00:00.0`` are one. NULL stays NULL.
    """
    time = F.trim(F.substring(F.trim(text), 12, 64))
    time = F.when(time == "", F.lit("00:00:00")).when(F.length(time) == 5, F.concat(time, F.lit(":00"))).otherwise(time)
    return F.rpad(F.when(time.contains("."), time).otherwise(F.concat(time, F.lit("."))), 30, "0")


def rate_is_valid(x: Column) -> Column:
    """True when a double rate fits ``RATE_TYPE``: finite and below 1e10 in magnitude."""
    return ~F.isnan(x) & (F.abs(x) < F.lit(MAX_ABS_RATE))


def to_rate(x: Column) -> Column:
    """Double rate rounded half up to ten decimals as ``decimal(20,10)``."""
    return x.cast(RATE_TYPE)


def month_label(d: Column) -> Column:
    """Year and month of a date as text, such as ``2024-01``."""
    return F.date_format(d, "yyyy-MM")


def _unscaled(x: Column, scale: int) -> Column:
    """Integer value of ``x * 10**scale`` as ``decimal(38,0)``; exact for decimals of that scale."""
    return (x * F.lit(Decimal(10) ** scale)).cast("decimal(38,0)")


def exact_ratio(num: Column, den: Column, scale: int, in_scale: int = RATE_SCALE, times: int = 1) -> Column:
    """``num * times / den`` rounded half away from zero to ``scale`` decimals, exactly.

    Spark's decimal division rounds at a scale chosen by its type rules, and a
    second rounding to the wanted scale can then be off by one unit in the last
    place. Here whole part and fraction are divided apart, each after its
    remainder is taken off, so both divisions come out even and neither
    overflows while the answer fits. ``num`` and ``den`` must have at most
    ``in_scale`` fractional digits. A zero divisor raises, as plain division does.
    """
    a = _unscaled(num, in_scale) * F.lit(times)
    b = _unscaled(den, in_scale)
    n, d = F.abs(a).cast("decimal(38,0)"), F.abs(b).cast("decimal(38,0)")
    rest = n % d
    whole = ((n - rest) / d).cast(f"decimal({37 - scale},0)")
    parts = (rest * F.lit(Decimal(10) ** scale)).cast("decimal(38,0)")
    left = parts % d
    units = ((parts - left) / d).cast(f"decimal({scale + 1},0)") + F.when(left * 2 >= d, F.lit(1)).otherwise(F.lit(0))
    fraction = (units / F.lit(Decimal(10) ** scale).cast(f"decimal({scale + 1},0)")).cast(f"decimal({scale + 1},{scale})")
    value = (whole + fraction).cast(f"decimal(38,{scale})")
    return F.when((a < 0) != (b < 0), -value).otherwise(value)


def percent_range(low: Column, high: Column, scale: int = PERCENT_SCALE) -> Column:
    """``(high - low) / low * 100`` rounded half up to ``scale`` decimals; NULL if either is NULL."""
    return exact_ratio(high - low, low, scale, times=100)


def percent_change(value: Column, previous: Column, scale: int = PERCENT_SCALE) -> Column:
    """``(value - previous) / previous * 100``, exact, rounded half up to ``scale`` decimals."""
    return exact_ratio(value - previous, previous, scale, times=100)


def round_half_up(x: Column, places: int, precision: int = 38) -> Column:
    """Round a decimal half away from zero to ``places`` decimals as ``decimal(precision, places)``."""
    return F.round(x, places).cast(f"decimal({precision},{places})")


def mean_rounded(total: Column, n: Column, places: int, in_scale: int = PERCENT_SCALE) -> Column:
    """``total / n`` rounded half up to ``places`` decimals, exactly, as ``decimal(38, places)``.

    ``total`` is a sum with at most ``in_scale`` fractional digits (0 for counts),
    ``n`` a positive count.
    """
    return exact_ratio(total, n, places, in_scale=in_scale)
