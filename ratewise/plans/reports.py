"""The leaderboard reports, built from typed rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators import momentum, ranking, series, volatility
from ratewise.operators.momentum import MOMENTUM_COLUMNS, as_of_column
from ratewise.operators.volatility import THRESHOLD, VOLATILITY_COLUMNS
from ratewise.session import materialize

DAILY_COLUMNS = [
    "currency_symbol",
    "avg_cons_perc_change",
    "avg_cons_perc_change_rank",
    "avg_cons_perc_change_rank_yesterday",
]


def momentum_metrics(rates: DataFrame) -> DataFrame:
    """Mean streak length and gain per currency with a streak, both ranked."""
    return momentum.momentum_metrics(series.streak_segments(rates))


def momentum_report(rates: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` by mean streak length, then top ``k`` by mean streak gain, with both ranks on every row."""
    means = momentum.momentum_means(series.streak_segments(rates))
    return ranking.leaderboards(means, momentum.MOMENTUM_RANKS, k, MOMENTUM_COLUMNS)


def momentum_report_as_of(rates: DataFrame, as_of, k: int = 5) -> DataFrame:
    """The momentum report computed only from rows dated before ``as_of``."""
    return momentum_report(rates.where(F.col("rate_date") < as_of_column(as_of)), k)


def volatility_metrics(rates: DataFrame, threshold=THRESHOLD) -> DataFrame:
    """Peak monthly range and number of high-range months per currency, both ranked."""
    return volatility.volatility_metrics(volatility.monthly_ranges(rates), threshold)


def volatility_report(rates: DataFrame, threshold=THRESHOLD, k: int = 5) -> DataFrame:
    """Top ``k`` by peak monthly range, then top ``k`` by number of months above ``threshold``."""
    return volatility_report_from_monthly(volatility.monthly_ranges(rates), threshold, k)


def volatility_report_from_monthly(monthly: DataFrame, threshold=THRESHOLD, k: int = 5) -> DataFrame:
    """The volatility report from a table of monthly ranges (``currency_symbol, rate_month, pct_variance``)."""
    return ranking.leaderboards(volatility.volatility_peaks(monthly, threshold), volatility.VOLATILITY_RANKS, k, VOLATILITY_COLUMNS)


def volatility_report_as_of(rates: DataFrame, as_of, threshold=THRESHOLD, k: int = 5) -> DataFrame:
    """The volatility report computed only from rows dated before ``as_of``."""
    return volatility_report(rates.where(F.col("rate_date") < as_of_column(as_of)), threshold, k)


def gain_today_and_prior(rates: DataFrame, as_of=None) -> DataFrame:
    """Mean streak gain today and before ``as_of`` per currency with a streak, both ranked."""
    return momentum.gain_today_and_prior(series.streak_days(rates), as_of)


def daily_rank_report(rates: DataFrame, as_of=None, k: int = 10) -> DataFrame:
    """Today's top ``k`` currencies by mean streak gain, each with its rank as of the previous day."""
    return daily_rank_from_days(series.streak_days(rates), as_of, k)


def daily_rank_from_days(days: DataFrame, as_of=None, k: int = 10) -> DataFrame:
    """The daily ranking from a per-day streak summary (see ``series.streak_days``)."""
    gains = momentum.gains_today_and_prior(days, as_of)
    return ranking.leaderboards(gains, momentum.DAILY_RANKS, k, DAILY_COLUMNS, lists=["avg_cons_perc_change_rank"])


def all_reports(rates: DataFrame, as_of=None) -> DataFrame:
    """The lines of the momentum, volatility and daily rank reports in one table.

    ``report`` and ``line_no`` tell where a line stands; columns that a report lacks are NULL.
    """
    days = materialize(series.streak_days(rates))
    means = momentum.momentum_means(series.segments_from_days(days))
    peaks = volatility.volatility_peaks(volatility.monthly_ranges(rates))
    gains = momentum.gains_today_and_prior(days, as_of)
    lists = {
        "momentum": (means, momentum.MOMENTUM_RANKS, 5, MOMENTUM_COLUMNS, None),
        "volatility": (peaks, volatility.VOLATILITY_RANKS, 5, VOLATILITY_COLUMNS, None),
        "daily_rank": (gains, momentum.DAILY_RANKS, 10, DAILY_COLUMNS, ["avg_cons_perc_change_rank"]),
    }
    parts = [ranking.leaderboards(*report, number="line_no").withColumn("report", F.lit(name)) for name, report in lists.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out.select(
        "report", "line_no", "currency_symbol", "avg_cons_pos_days", "avg_cons_perc_change", "avg_cons_pos_days_rank",
        "avg_cons_perc_change_rank", "avg_cons_perc_change_rank_yesterday", "max_monthly_variance", "max_variance_rank",
        "high_variance_months", "high_months_rank")


def rank_movers(rates: DataFrame, as_of=None) -> DataFrame:
    """Currencies whose gain rank differs between the previous day and today, with the size of the move."""
    paired = gain_today_and_prior(rates, as_of)
    moved = paired.where(
        F.col("prior_perc_change").isNotNull()
        & (F.col("avg_cons_perc_change_rank") != F.col("avg_cons_perc_change_rank_yesterday"))
    )
    return moved.select(
        "currency_symbol",
        "avg_cons_perc_change",
        "prior_perc_change",
        F.col("avg_cons_perc_change_rank").alias("rank_today"),
        F.col("avg_cons_perc_change_rank_yesterday").alias("rank_yesterday"),
        (F.col("avg_cons_perc_change_rank_yesterday") - F.col("avg_cons_perc_change_rank")).alias("rank_move"),
    )


def momentum_leaders_with_ties(rates: DataFrame, k: int = 5) -> DataFrame:
    """Momentum leaderboards keeping every currency tied at the cut."""
    return ranking.leaders_with_ties(
        momentum_metrics(rates), ["avg_cons_pos_days_rank", "avg_cons_perc_change_rank"], k, MOMENTUM_COLUMNS
    )


def volatility_leaders_with_ties(rates: DataFrame, threshold=THRESHOLD, k: int = 5) -> DataFrame:
    """Volatility leaderboards keeping every currency tied at the cut."""
    return ranking.leaders_with_ties(
        volatility_metrics(rates, threshold), ["max_variance_rank", "high_months_rank"], k, VOLATILITY_COLUMNS
    )


def currency_scorecard(rates: DataFrame, threshold=THRESHOLD) -> DataFrame:
    """One row per currency with its momentum and volatility metrics and all four ranks."""
    m = momentum_metrics(rates).alias("m")
    v = volatility_metrics(rates, threshold).alias("v")
    joined = m.join(v, F.col("m.currency_symbol").eqNullSafe(F.col("v.currency_symbol")), "full_outer")
    return joined.select(
        F.coalesce(F.col("m.currency_symbol"), F.col("v.currency_symbol")).alias("currency_symbol"),
        *[F.col(f"m.{c}") for c in MOMENTUM_COLUMNS[1:]],
        *[F.col(f"v.{c}") for c in VOLATILITY_COLUMNS[1:]],
    )


def yearly_momentum_ranks(rates: DataFrame) -> DataFrame:
    """Momentum metrics ranked within each calendar year, with streaks cut at year ends."""
    dated = rates.where(F.col("rate_date").isNotNull()).withColumn("rate_year", F.year("rate_date"))
    seg = series.streak_segments(dated, by=["rate_year"])
    return momentum.momentum_metrics(seg, ["rate_year"])


def longest_streak_per_symbol(rates: DataFrame) -> DataFrame:
    """Per currency: its longest streak, the best gain among streaks of that length, and its streak count."""
    seg = series.streak_segments(rates)
    per = seg.groupBy("currency_symbol").agg(
        F.max("streak_count").alias("longest_streak_days"),
        F.max(F.struct("streak_count", "pct_chg")).alias("_best"),
        F.count(F.lit(1)).alias("streaks"),
    )
    return per.select(
        "currency_symbol",
        F.col("longest_streak_days").cast("bigint"),
        F.col("_best.pct_chg").alias("best_gain"),
        F.col("streaks").cast("bigint"),
    )


def streak_length_distribution(rates: DataFrame) -> DataFrame:
    """How many streaks of each length occur, and in how many currencies."""
    seg = series.streak_segments(rates)
    return seg.groupBy("streak_count").agg(
        F.count(F.lit(1)).cast("bigint").alias("streaks"),
        F.count_distinct(F.coalesce(F.col("currency_symbol"), F.lit("")), F.col("currency_symbol").isNull())
        .cast("bigint")
        .alias("symbols"),
    )


def streak_calendar_heatmap(rates: DataFrame) -> DataFrame:
    """Per currency and ISO week, how many calendar days fall inside one of its streaks.

    A streak covers every calendar day from its first to its last date; a day
    shared by two streaks of a currency counts once. Each streak expands to the
    ISO weeks it touches (not to its days), carrying a 7-bit mask of the
    weekdays it covers there; the masks of a (currency, week) are OR-ed and
    their bits counted. Keying by week as well as currency spreads a heavily
    quoted currency over many tasks, and the OR is a partial aggregate.
    """
    periods = series.streak_periods(rates)

    def monday(c):
        return F.to_date(F.date_trunc("week", c))

    week = F.explode(F.sequence(monday(F.col("start_date")), monday(F.col("end_date")), F.expr("INTERVAL 7 DAYS")))
    weeks = periods.select("currency_symbol", "start_date", "end_date", week.alias("week_start"))
    first = F.greatest(F.col("start_date"), F.col("week_start"))
    last = F.least(F.col("end_date"), F.date_add(F.col("week_start"), 6))
    covered = F.datediff(last, first) + 1
    def shift(value, bits):
        return F.call_function("shiftleft", value, bits)

    mask = shift(shift(F.lit(1), covered) - 1, F.datediff(first, F.col("week_start")))
    per = weeks.groupBy("currency_symbol", "week_start").agg(F.bit_or(mask).alias("_days"))
    return per.select(
        "currency_symbol",
        F.date_part(F.lit("YEAROFWEEK"), F.col("week_start")).cast("int").alias("iso_year"),
        F.weekofyear("week_start").alias("iso_week"),
        "week_start",
        F.bit_count("_days").cast("bigint").alias("streak_days"),
    )


def rank_stability(rates: DataFrame, report_days: DataFrame) -> DataFrame:
    """Per currency, on how many requested report days its streak-gain rank stayed as it was the day before."""
    return momentum.rank_stability(series.streak_days(rates), report_days)


def current_streaks(rates: DataFrame, as_of) -> DataFrame:
    """Currencies whose latest row before ``as_of`` lies inside a streak, with the streak so far.

    Only rows dated before ``as_of`` are used, as if the data ended there.
    """
    days = series.streak_days(rates.where(F.col("rate_date") < as_of_column(as_of)))
    latest = F.max("rate_date").over(Window.partitionBy("_sn", "_s"))
    last = days.withColumn("last_date", latest).where(
        (F.col("rate_date") == F.col("last_date")) & (F.col("_part") == 1)
    )
    seg = series.segments_from_days(days)
    out = last.select("_sn", "_s", "streak_group_id", "last_date").join(seg, ["_sn", "_s", "streak_group_id"])
    return out.select("currency_symbol", F.col("streak_count").alias("streak_days"), "pct_chg", "last_date")
