"""Plain-SQL (DuckDB dialect) spellings of the shared definitions.

Several jobs carry an independent SQL statement of what they compute, used to
check the Spark plans. These helpers spell the exact decimal rules once, so
that each statement reads like the definition it tests.
"""

from __future__ import annotations

RATES_CTE = """rates AS (
    SELECT currency AS currency_symbol,
           CAST(substr(trim(date), 1, 10) AS DATE) AS rate_date,
           CAST(exchange_rate AS DECIMAL(20,10)) AS exchange_rate
    FROM forex
)"""
"""Typed rates from the raw ``forex`` view, one row per raw row."""


def exact_ratio(num: str, den: str, scale: int, in_scale: int = 10, times: int = 1) -> str:
    """``num * times / den`` rounded half away from zero to ``scale`` decimals, on 128-bit integers."""
    a = f"(CAST(CAST(({num}) AS DECIMAL(38,{in_scale})) * {10 ** in_scale} AS HUGEINT) * {times})"
    b = f"CAST(CAST(({den}) AS DECIMAL(38,{in_scale})) * {10 ** in_scale} AS HUGEINT)"
    n = f"(abs({a}) * CAST({10 ** scale} AS HUGEINT))"
    d = f"abs({b})"
    q = f"({n} // {d} + CASE WHEN 2 * ({n} % {d}) >= {d} THEN 1 ELSE 0 END)"
    signed = f"(CASE WHEN ({a} < 0) <> ({b} < 0) THEN -{q} ELSE {q} END)"
    unit = "0." + "0" * (scale - 1) + "1"
    return (
        f"(CASE WHEN ({num}) IS NULL OR ({den}) IS NULL THEN NULL ELSE "
        f"CAST(CAST({signed} AS DECIMAL({38 - scale},0)) * CAST('{unit}' AS DECIMAL({scale},{scale})) "
        f"AS DECIMAL(38,{scale})) END)"
    )


def percent_range(low: str, high: str, scale: int = 13) -> str:
    """``(high - low) / low * 100``, exact, rounded half up."""
    return exact_ratio(f"({high}) - ({low})", low, scale, times=100)


def mean_rounded(total: str, n: str, places: int, in_scale: int = 13) -> str:
    """``total / n`` rounded half up to ``places`` decimals, exact."""
    return exact_ratio(total, n, places, in_scale=in_scale)
