"""Volatility: how widely each currency's rate ranges within calendar months."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions import expressions as E
from ratewise.operators import ranking
from ratewise.operators.ranking import Rank

SYM = "currency_symbol"
THRESHOLD = 10
"""Percent range above which a month counts as a high-range month."""

VOLATILITY_COLUMNS = [
    "currency_symbol",
    "max_monthly_variance",
    "max_variance_rank",
    "high_variance_months",
    "high_months_rank",
]

VOLATILITY_RANKS = {
    "max_variance_rank": Rank("max_monthly_variance"),
    "high_months_rank": Rank("high_variance_months", among="_months", nulls_first=False),
}
"""Months are ranked among the currencies with a high month, the NULL symbol included."""


def _threshold(t) -> Decimal:
    return Decimal(str(t))


def monthly_ranges(rates: DataFrame) -> DataFrame:
    """Percent range between the lowest and highest rate per currency and month (``YYYY-MM``).

    Grouped with partial aggregation, so a heavily quoted currency is reduced
    to one row per month on each task before any shuffle.
    """
    return ranges_from_extremes(month_extremes(rates))


def month_extremes(rates: DataFrame) -> DataFrame:
    """Lowest (``_lo``) and highest (``_hi``) rate per currency and month; also usable as streaming state."""
    return rates.groupBy(SYM, E.month_label(F.col("rate_date")).alias("rate_month")).agg(
        F.min("exchange_rate").alias("_lo"), F.max("exchange_rate").alias("_hi")
    )


def ranges_from_extremes(extremes: DataFrame) -> DataFrame:
    """Monthly percent ranges from the per-month extremes."""
    return extremes.select(SYM, "rate_month", E.percent_range(F.col("_lo"), F.col("_hi")).alias("pct_variance"))


def high_range_months(monthly: DataFrame, threshold=THRESHOLD) -> DataFrame:
    """Currency-months whose range is strictly above ``threshold``."""
    return monthly.where(F.col("pct_variance") > F.lit(_threshold(threshold)))


def volatility_peaks(monthly: DataFrame, threshold=THRESHOLD, by: Sequence[str] = ()) -> DataFrame:
    """Per currency (and group of ``by``): peak monthly range and number of high months, NULL if none.

    ``_months`` holds the same number for ranking. Over all dates the NULL symbol
    shows no number, though its months count there; in groups it is an ordinary key.
    """
    high = F.col("pct_variance") > F.lit(_threshold(threshold))
    per = monthly.groupBy(*by, SYM).agg(F.max("pct_variance").alias("max_monthly_variance"), F.count_if(high).alias("_high"))
    shown = F.col("_high") > 0 if by else (F.col("_high") > 0) & F.col(SYM).isNotNull()
    months = F.col("_high").cast("bigint")
    return per.select(*by, SYM, "max_monthly_variance", F.when(shown, months).alias("high_variance_months"),
                      F.when(F.col("_high") > 0, months).alias("_months"))


def volatility_metrics(monthly: DataFrame, threshold=THRESHOLD) -> DataFrame:
    """``volatility_peaks`` ranked over currencies; one without a high month has no rank by months."""
    return ranking.add_ranks(volatility_peaks(monthly, threshold), VOLATILITY_RANKS).select(*VOLATILITY_COLUMNS)


def yearly_volatility_ranks(monthly: DataFrame, threshold=THRESHOLD) -> DataFrame:
    """Volatility metrics and ranks within each calendar year; the NULL symbol is an ordinary key."""
    m = monthly.where(F.col("rate_month").isNotNull()).withColumn("rate_year", F.substring("rate_month", 1, 4).cast("int"))
    ranked = ranking.add_ranks(volatility_peaks(m, threshold, ["rate_year"]), VOLATILITY_RANKS, ["rate_year"])
    return ranked.select("rate_year", *VOLATILITY_COLUMNS)


def peak_range_month(monthly: DataFrame) -> DataFrame:
    """The month or months in which each currency's monthly range reached its peak.

    The peak comes from a window over each currency's months, at most one row
    per calendar month, so no join is needed.
    """
    peak = F.max("pct_variance").over(Window.partitionBy(SYM))
    return (
        monthly.withColumn("max_monthly_variance", peak)
        .where(F.col("pct_variance") == F.col("max_monthly_variance"))
        .select(SYM, "rate_month", "max_monthly_variance")
    )


def turbulent_months(monthly: DataFrame, threshold=THRESHOLD) -> DataFrame:
    """Per month: currencies quoted, how many moved more than ``threshold``, and the widest range."""
    high = F.col("pct_variance") > F.lit(_threshold(threshold))
    return (
        monthly.where(F.col("rate_month").isNotNull())
        .groupBy("rate_month")
        .agg(
            F.count(F.lit(1)).alias("symbols"),
            F.count_if(high).alias("high_symbols"),
            F.max("pct_variance").alias("max_pct_variance"),
        )
        .select("rate_month", F.col("symbols").cast("bigint"), F.col("high_symbols").cast("bigint"),
                "max_pct_variance")
    )


def monthly_range_top(monthly: DataFrame, k: int = 5) -> DataFrame:
    """For each month, the ``k`` currencies with the widest range, with their rank in the month."""
    m = monthly.where(F.col("rate_month").isNotNull() & F.col("pct_variance").isNotNull())
    # Cut first: Spark keeps k rows of a month in each task. The ranks of the first k depend on them alone.
    w = Window.partitionBy("rate_month").orderBy(F.col("pct_variance").desc(), F.col(SYM).asc_nulls_last())
    top = m.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k)
    ranks = F.rank().over(Window.partitionBy("rate_month").orderBy(F.col("pct_variance").desc()))
    return top.select("rate_month", SYM, "pct_variance", ranks.cast("bigint").alias("range_rank"))


THRESHOLD_SWEEP = (5, 10, 25, 50, 100)


def high_month_threshold_sweep(monthly: DataFrame, thresholds: Sequence[int] = THRESHOLD_SWEEP) -> DataFrame:
    """Per currency and threshold, the number of months above it; one pass over the months."""
    per = monthly.groupBy(SYM).agg(
        *[F.count_if(F.col("pct_variance") > F.lit(_threshold(t))).alias(f"_m{i}") for i, t in enumerate(thresholds)]
    )
    stacked = per.select(
        SYM,
        F.explode(
            F.array(*[F.struct(F.lit(int(t)).alias("threshold"), F.col(f"_m{i}").alias("months"))
                      for i, t in enumerate(thresholds)])
        ).alias("_t"),
    )
    return stacked.select(SYM, F.col("_t.threshold").cast("int").alias("threshold"),
                          F.col("_t.months").cast("bigint").alias("months")).where(F.col("months") > 0)
