"""Typing raw rate rows into the modelled tables.

``exchange_rates`` types symbol, date and rate; ``currency_metadata`` keeps
symbol and name. Both keep one row per raw row, repeats included. Bad input
stops the job rather than being dropped silently: the checks are folded into
the typed columns themselves, so no plan can prune them away while still
reading those columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions import expressions as E

RATES_COLUMNS = ["currency_symbol", "rate_date", "exchange_rate"]


def _bad_date(text: Column) -> Column:
    return text.isNotNull() & ~E.date_text_is_valid(text)


def _bad_rate(x: Column) -> Column:
    return x.isNotNull() & ~E.rate_is_valid(x)


def exchange_rates(raw: DataFrame, rate_type: str = E.RATE_TYPE) -> DataFrame:
    """Typed rates: ``currency_symbol`` as given, ``rate_date`` as a date, ``exchange_rate`` fixed point.

    The symbol is not trimmed or case-folded. The date is the calendar date the
    text begins with; any time of day is dropped. A date text that is not a real
    date, or a rate that is NaN, infinite or at least 1e10 in magnitude, fails
    the job. The check is a filter, so it also runs where neither column is read.
    """
    d, x = F.col("date"), F.col("exchange_rate")
    checked = (
        F.when(_bad_date(d), F.raise_error(F.concat(F.lit("invalid date text: "), d)))
        .when(_bad_rate(x), F.raise_error(F.concat(F.lit("rate out of range: "), x.cast("string"))))
        .otherwise(F.lit(True))
    )
    return raw.where(checked).select(
        F.col("currency").alias("currency_symbol"),
        E.parse_rate_date(d).alias("rate_date"),
        x.cast(rate_type).alias("exchange_rate"),
    )


def timed_rates(raw: DataFrame) -> DataFrame:
    """``exchange_rates`` with ``time``, the time of day that the date text carries (see ``E.time_of_day``)."""
    keyed = raw.withColumn("currency", F.struct(F.col("currency").alias("name"), E.time_of_day(F.col("date")).alias("time")))
    typed = exchange_rates(keyed)
    return typed.select(F.col("currency_symbol.name").alias("currency_symbol"), "rate_date", "exchange_rate",
                        F.col("currency_symbol.time").alias("time"))


def currency_metadata(raw: DataFrame) -> DataFrame:
    """Symbol and name of every raw row, unchanged, duplicates kept."""
    return raw.select(F.col("currency").alias("currency_symbol"), F.col("currency_name").cast("string"))


def quarantine_reason(raw: DataFrame) -> Column:
    """Why a raw row would stop the typed load, or NULL for a loadable row.

    The first matching reason is given: ``bad_date``, ``bad_rate`` (NaN,
    infinite or at least 1e10), ``non_positive_rate`` (zero or negative after
    rounding to ten decimals).
    """
    d, x = F.col("date"), F.col("exchange_rate")
    return (
        F.when(_bad_date(d), F.lit("bad_date"))
        .when(_bad_rate(x), F.lit("bad_rate"))
        .when(x.isNotNull() & (F.round(x.cast(E.RATE_TYPE), 10) <= 0), F.lit("non_positive_rate"))
    )


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (typed loadable rates, quarantined raw rows with a ``reason``)."""
    tagged = raw.withColumn("reason", quarantine_reason(raw))
    good = exchange_rates(tagged.where(F.col("reason").isNull()).drop("reason"))
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def deliveries_as_rates(deliveries: DataFrame, keep_batch: bool = False) -> DataFrame:
    """Type delivered rows like raw rows, optionally keeping ``batch_id``."""
    if not keep_batch:
        return exchange_rates(deliveries)
    typed = exchange_rates(deliveries.withColumn("currency", F.struct("currency", "batch_id")))
    return typed.select(
        F.col("currency_symbol.currency").alias("currency_symbol"),
        "rate_date",
        "exchange_rate",
        F.col("currency_symbol.batch_id").alias("batch_id"),
    )
