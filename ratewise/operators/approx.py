"""Approximate statistics: sketches that stay small however large the feed grows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions import expressions as E

SYM = "currency_symbol"

DISTINCT_RSD = 0.005
"""Relative standard deviation of the distinct-count sketch (HyperLogLog++)."""

QUANTILE_ACCURACY = 10_000
"""Quantile sketch accuracy: rank error at most ``n / accuracy``."""

GAIN_PERCENTILES = (0.5, 0.9, 0.99)


def distinct_symbols_by_month(rates: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct currencies quoted per calendar month."""
    m = rates.where(F.col("rate_date").isNotNull()).withColumn("rate_month", E.month_label(F.col("rate_date")))
    return m.groupBy("rate_month").agg(F.approx_count_distinct(SYM, rsd).cast("double").alias("approx_symbols"))


def streak_gain_percentiles(segments: DataFrame, ps: Sequence[float] = GAIN_PERCENTILES,
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate percentiles of streak gains; no rows when no streak has a gain."""
    known = segments.where(F.col("pct_chg").isNotNull())
    q = known.agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(F.col("pct_chg").cast("double"), list(ps), accuracy).alias("_q"),
    )
    rows = q.where(F.col("_n") > 0).select(F.posexplode("_q").alias("_i", "gain"))
    probs = F.array(*[F.lit(float(p)) for p in ps])
    return rows.select(F.element_at(probs, F.col("_i") + 1).alias("p"), F.col("gain").cast("double"))


def monthly_range_quantiles(monthly: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per month: number of currencies with a range, and approximate median and 90th percentile."""
    known = monthly.where(F.col("rate_month").isNotNull() & F.col("pct_variance").isNotNull())
    g = known.groupBy("rate_month").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.percentile_approx(F.col("pct_variance").cast("double"), [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select(
        "rate_month",
        F.col("symbols").cast("bigint"),
        F.col("_q")[0].alias("median_range"),
        F.col("_q")[1].alias("p90_range"),
    )


HOT_SHARE = 0.001


def rows_per_currency(raw: DataFrame, share: float = HOT_SHARE) -> DataFrame:
    """Currencies holding at least ``share`` of all rows, with their row counts.

    Counting per currency is one aggregate whose map-side combine keeps the
    shuffle to one row per currency per task, however skewed the keys are;
    the counts are then exact, well inside the allowed error. The total enters
    as a scalar subquery.
    """
    total = raw.agg(F.count(F.lit(1))).scalar()
    per = raw.groupBy(F.col("currency").alias(SYM)).agg(F.count(F.lit(1)).alias("est_rows"))
    return per.where(F.col("est_rows") >= total * F.lit(share)).select(SYM, F.col("est_rows").cast("bigint"))
