"""Momentum: how long and how steep each currency's streaks are, and how they rank."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions import expressions as E
from ratewise.operators import ranking, series
from ratewise.operators.ranking import Rank
from ratewise.session import materialize, store

SYM = series.SYM

MOMENTUM_COLUMNS = [
    "currency_symbol",
    "avg_cons_pos_days",
    "avg_cons_perc_change",
    "avg_cons_pos_days_rank",
    "avg_cons_perc_change_rank",
]

MOMENTUM_RANKS = {
    "avg_cons_pos_days_rank": Rank("avg_cons_pos_days"),
    "avg_cons_perc_change_rank": Rank("avg_cons_perc_change"),
}

DAILY_RANKS = {
    "avg_cons_perc_change_rank": Rank("avg_cons_perc_change"),
    "avg_cons_perc_change_rank_yesterday": Rank("prior_perc_change"),
}


def as_of_column(as_of: _dt.date | str | Column | None) -> Column:
    """A cutoff date as a column; ``None`` means the session's current date."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def _means(segments: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group: mean streak length (2 places) and mean streak gain (4 places).

    The gain is the sum of known gains over the number of streaks. One
    aggregate yields both means, since both come from the same streaks.
    """
    per = segments.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_k"),
        F.sum("streak_count").alias("_len"),
        F.sum("pct_chg").alias("_gain"),
    )
    return per.withColumns(
        {
            # A NULL symbol never matches when lengths are paired with gains by symbol.
            "avg_cons_pos_days": F.when(F.col(SYM).isNull(), F.lit(None)).otherwise(
                E.mean_rounded(F.col("_len"), F.col("_k"), 2, in_scale=0)
            ).cast("decimal(38,2)"),
            "avg_cons_perc_change": E.mean_rounded(F.col("_gain"), F.col("_k"), 4),
        }
    )


def momentum_means(segments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per currency with a streak (and group of ``by``): mean streak length and mean streak gain."""
    return _means(segments, [*by, SYM]).select(*by, SYM, "avg_cons_pos_days", "avg_cons_perc_change")


def momentum_metrics(segments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Both means with their descending ranks over all currencies, or within each group of ``by`` (such as a year)."""
    return ranking.add_ranks(momentum_means(segments, by), MOMENTUM_RANKS, by).select(*by, *MOMENTUM_COLUMNS)


def gains_today_and_prior(days: DataFrame, as_of=None) -> DataFrame:
    """Mean streak gain over all rows and over the rows dated before ``as_of``.

    ``days`` is the per-day streak summary over all rows, so the prior side
    keeps the flags and group ids computed with every row in view; only the
    rows dated before the cutoff are measured. Groups left with one row drop.
    Currencies with a streak today are kept; a missing prior gain is NULL.
    Both sides come from one pass over ``days``.
    """
    sides = {"": F.lit(True), "_prior": F.col("rate_date") < as_of_column(as_of)}
    measured = [measure for side, seen in sides.items() for measure in (
        F.sum(F.when(seen, F.col("_rows"))).alias(f"_rows{side}"),
        F.min(F.when(seen, F.col("_min"))).alias(f"_min{side}"),
        F.max(F.when(seen, F.col("_max"))).alias(f"_max{side}"))]
    groups = days.where(~F.col("_alone")).groupBy("_sn", "_s", SYM, "streak_group_id").agg(*measured)
    totals = []
    for side in sides:
        streak = F.col(f"_rows{side}") > 1
        gain = E.percent_range(F.when(streak, F.col(f"_min{side}")), F.when(streak, F.col(f"_max{side}")))
        totals += [F.count_if(streak).alias(f"_k{side}"), F.sum(gain).alias(f"_gain{side}")]
    per = groups.groupBy("_sn", "_s", SYM).agg(*totals).where("_k > 0")
    prior = E.mean_rounded(F.col("_gain_prior"), F.nullif(F.col("_k_prior"), F.lit(0)), 4)
    return per.select(SYM, E.mean_rounded(F.col("_gain"), F.col("_k"), 4).alias("avg_cons_perc_change"),
                      F.when(~F.col("_sn"), prior).alias("prior_perc_change"))


def gain_today_and_prior(days: DataFrame, as_of=None) -> DataFrame:
    """``gains_today_and_prior`` with both gains ranked; a missing prior gain ranks first."""
    ranked = ranking.add_ranks(gains_today_and_prior(days, as_of), DAILY_RANKS)
    return ranked.select(SYM, "avg_cons_perc_change", "prior_perc_change", *DAILY_RANKS)


def cutoffs_up_to(dates: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """For each date of ``dates`` and ``cutoffs``: ``_at``, the number of cutoffs up to it, and ``_all`` of them.

    ``_cutoff`` is 1 on the cutoffs. One row for each calendar date, so one task can hold them.
    """
    marks = dates.select("rate_date", F.lit(0).alias("_cutoff")).unionByName(
        cutoffs.select(F.col("as_of").alias("rate_date"), F.lit(1).alias("_cutoff")))
    marks = marks.where(F.col("rate_date").isNotNull()).groupBy("rate_date").agg(F.max("_cutoff").alias("_cutoff"))
    whole = Window.orderBy("rate_date")
    return marks.select(
        "rate_date", "_cutoff", F.sum("_cutoff").over(whole).cast("int").alias("_at"),
        F.sum("_cutoff").over(whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).cast("int").alias("_all"))


def _stored_groups(days: DataFrame) -> DataFrame:
    """The days that share a group with others, written once to be read several times; most days are alone in theirs."""
    return store(days.where(~F.col("_alone")))


def prior_gains_at(days: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Prior mean streak gain per currency at each date ``as_of`` of ``cutoffs``, in one sweep over the days.

    The prior side at a cutoff measures each streak over its rows dated before
    it. As the cutoff moves forward a streak's visible part only grows, one
    day at a time, so each (currency, day) row of the summary yields the change
    it brings to the currency's totals (sum of gains, streak count, count of
    known gains). Running totals per currency, in date order, give the state
    after each day; it holds for the cutoffs after that day up to the next one.
    These have consecutive numbers, so no row is paired with cutoffs it does not
    serve. Days alone in their group are no part of a streak at any cutoff, so they may be
    missing. ``days`` is read twice.
    """
    steps = materialize(cutoffs_up_to(days, cutoffs))
    d = days.where(F.col("rate_date").isNotNull() & ~F.col("_sn") & ~F.col("_alone"))
    d = d.join(F.broadcast(steps.select("rate_date", "_at", "_all")), "rate_date")
    wg = Window.partitionBy("_sn", "_s", "streak_group_id").orderBy("rate_date")
    run = wg.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumns(
        {
            "_cr": F.sum("_rows").over(run),
            "_cmin": F.min("_min").over(run),
            "_cmax": F.max("_max").over(run),
            "_next_at": F.lead("_at").over(wg),
        }
    )
    # A cutoff sees a streak as it stands on its last day before: the other days need no gain.
    d = d.where(F.col("_next_at").isNull() | (F.col("_next_at") > F.col("_at")))
    streak = F.col("_cr") > 1
    pct = F.when(streak, E.percent_range(F.col("_cmin"), F.col("_cmax")))
    d = d.withColumns(
        {
            # Two digits fewer than the ranges leave room for exact differences.
            "_p": F.coalesce(pct, F.lit(0)).cast("decimal(36,13)"),
            "_k": F.when(streak, 1).otherwise(0),
            "_known": F.when(pct.isNotNull(), 1).otherwise(0),
        }
    )
    d = d.withColumns(
        {
            "_dp": F.col("_p") - F.coalesce(F.lag("_p").over(wg), F.lit(0)),
            "_dk": F.col("_k") - F.coalesce(F.lag("_k").over(wg), F.lit(0)),
            "_dknown": F.col("_known") - F.coalesce(F.lag("_known").over(wg), F.lit(0)),
        }
    )
    ws = Window.partitionBy("_sn", "_s").orderBy("rate_date")
    acc = ws.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.select(
        "_sn", "_s", SYM, "_at",
        F.sum("_dp").over(acc).alias("_sp"),
        F.sum("_dk").over(acc).alias("_sk"),
        F.sum("_dknown").over(acc).alias("_sknown"),
        F.coalesce(F.lead("_at").over(ws), "_all").alias("_until"),
    ).where((F.col("_until") > F.col("_at")) & (F.col("_sk") > 0))
    # One mean for all the cutoffs that a state serves.
    d = d.withColumn("prior_perc_change", F.when(F.col("_sknown") > 0, E.mean_rounded(F.col("_sp"), F.col("_sk"), 4)))
    d = d.select("_sn", "_s", SYM, "prior_perc_change", F.explode(F.sequence(F.col("_at") + 1, F.col("_until"))).alias("_at"))
    d = d.join(F.broadcast(steps.where("_cutoff = 1").select("_at", F.col("rate_date").alias("as_of"))), "_at")
    return d.select("as_of", "_sn", "_s", SYM, "prior_perc_change")


def daily_rank_many(days: DataFrame, cutoffs: DataFrame, k: int = 10) -> DataFrame:
    """The daily top ``k`` at every date ``as_of`` of ``cutoffs``, each row with its rank as of that date.

    Today's gains do not depend on the cutoff, so the top ``k`` currencies are
    the same for every date; only their rank before it changes. That rank is
    taken over all currencies with a streak: a missing prior gain ranks first,
    so a known one ranks after all missing ones and after the larger known ones
    of that cutoff, which are counted for the top currencies alone.
    """
    days, cutoffs = _stored_groups(days), cutoffs.select("as_of").distinct()
    today = materialize(_means(series.segments_from_days(days), ["_sn", "_s", SYM]).select("_sn", "_s", SYM, "avg_cons_perc_change"))
    rank = {"avg_cons_perc_change_rank": DAILY_RANKS["avg_cons_perc_change_rank"]}
    top = ranking.leaderboards(today, rank, k, [*today.columns, *rank])
    prior = store(prior_gains_at(days, cutoffs).where(F.col("prior_perc_change").isNotNull()))
    own = prior.join(F.broadcast(top.select("_sn", "_s")), ["_sn", "_s"])
    own = own.select("as_of", "_sn", "_s", F.col("prior_perc_change").alias("_own"))
    # At most k rows for each date. Every known gain of a date meets them, so the count tells how many are missing.
    larger = F.count_if(F.col("prior_perc_change") > F.col("_own"))
    ranks = prior.select("as_of", "prior_perc_change").join(F.broadcast(own), "as_of").groupBy("as_of", "_sn", "_s").agg(
        (larger + F.lit(today.count()) - F.count(F.lit(1)) + 1).alias("_r"))
    out = cutoffs.crossJoin(F.broadcast(top)).join(ranks, ["as_of", "_sn", "_s"], "left")  # k lines for each date
    return out.select(
        "as_of",
        SYM,
        "avg_cons_perc_change",
        "avg_cons_perc_change_rank",
        F.coalesce(F.col("_r"), F.lit(1)).cast("bigint").alias("avg_cons_perc_change_rank_yesterday"),
    )


def rank_stability(days: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Per currency: on how many dates ``as_of`` of ``cutoffs`` its prior-gain rank equalled the rank one day earlier.

    The rank at a date is the one that the daily ranking shows for the day before: over
    the currencies with a known mean streak gain from the rows dated before it, where
    streaks are those of the whole series, descending with gaps after ties. Both the
    dates and the days before them are served by one pass of ``prior_gains_at``.
    ``days_compared`` counts the dates ranked on both days.
    """
    days, cutoffs = _stored_groups(days), cutoffs.select("as_of").distinct()
    both = cutoffs.unionByName(cutoffs.select(F.date_sub("as_of", 1).alias("as_of"))).distinct()
    gains = prior_gains_at(days, both).where(F.col("prior_perc_change").isNotNull())
    ranked = ranking.add_ranks(gains, {"_r": Rank("prior_perc_change")}, ["as_of"])
    ranked = store(ranked.select("as_of", "_sn", "_s", SYM, "_r"))
    today = ranked.join(F.broadcast(cutoffs), "as_of")
    before = ranked.select(F.date_add("as_of", 1).alias("as_of"), "_sn", "_s", F.col("_r").alias("_rp"))
    per = today.join(before, ["as_of", "_sn", "_s"]).groupBy("_sn", "_s", SYM).agg(
        F.count(F.lit(1)).cast("bigint").alias("days_compared"),
        F.count_if(F.col("_r") == F.col("_rp")).cast("bigint").alias("days_same_rank"),
    )
    return per.select(SYM, "days_compared", "days_same_rank")
