"""Runs of rises in keyed rate series, split so that no series lands in one task.

A series is all rows of one ``currency_symbol`` (NULL symbols form one series)
ordered by ``rate_date`` (NULL dates last), then ``exchange_rate`` ascending
with NULLs last. The textbook plan is a chain of windows partitioned by
symbol, which sends a whole series to one task; one heavily quoted symbol can
hold a large share of all rows, so that plan does not scale.

Here every window is partitioned by (symbol, date) instead, and whatever a row
needs from earlier or later dates comes from a per-day summary: one row per
(symbol, date), so a series contributes at most one summary row per calendar
day, however many quotes it has. Windows over the summary are partitioned by
symbol and stay bounded by the length of the calendar. The summaries are joined
back on (symbol, date), which is also the partitioning of the row-level data,
so the large side is shuffled once per stage at most.

The row-level stages, as in the streak definition:

1. ``rise_flags``: ``increased`` is true when a rate is strictly above the
   previous row's rate; NULL when either is NULL.
2. ``streak_flags``: rows equal in symbol, date, rate and flag count once.
   ``streak_part`` marks rises inside a run of at least three consecutive
   rises; ``start_increase`` marks a rise whose previous row is not a rise.
3. ``streak_groups``: rows equal in symbol, date, rate and both flags count
   once. ``streak_group_id`` counts the rows that do not continue a streak,
   dated on or before the row's date, so all rows of a date share one id.
4. ``streak_segments``: each group of more than one row is a streak, with its
   length (rows minus one) and percent gain from its lowest to highest rate.

Streaks themselves need no flagged rows: ``streak_days`` takes one summary of each
day from a single pass over the rates and puts the days of a series together.

Optional ``by`` columns (such as a year) split series further: no flag or group
crosses a change in those columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions import expressions as E
from ratewise.session import spread

SYM, DATE, RATE = "currency_symbol", "rate_date", "exchange_rate"

_UNB, _CUR = Window.unboundedPreceding, Window.currentRow


class _Keys:
    """Non-null key columns for one family of series.

    Symbol and date may be NULL, but equi-joins never match NULL. Each is
    therefore carried as a null flag plus a non-null stand-in value, and all
    windows and joins use those, so the row-level data keeps one partitioning.
    """

    def __init__(self, by: Sequence[str] = ()):
        self.by = list(by)
        self.series = ["_sn", "_s", *self.by]
        self.day = [*self.series, "_dn", "_d"]
        self.day_order = [F.col("_dn").asc(), F.col("_d").asc()]

    def add(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "_sn": F.col(SYM).isNull(),
                "_s": F.coalesce(F.col(SYM), F.lit("")),
                "_dn": F.col(DATE).isNull(),
                "_d": F.coalesce(F.col(DATE), F.lit(E.NULL_DAY)),
            }
        )

    def over_series(self) -> Window:
        return Window.partitionBy(*self.series).orderBy(*self.day_order)

    def internal(self) -> list[str]:
        return ["_sn", "_s", "_dn", "_d"]


def _shared(df: DataFrame, keys: _Keys) -> DataFrame:
    """Shuffle ``df`` by (symbol, date) once, for both the row-level windows and the day summary.

    Used where the input is not yet partitioned that way (the typed rates) and
    where rows leave the chain as well as its summary: both branches then read
    this one shuffle, so the work above it runs once instead of once per branch.
    """
    return spread(df, *keys.day)


def _drop_internal(df: DataFrame, keys: _Keys) -> DataFrame:
    return df.drop(*keys.internal())


def _flag_rises(keyed: DataFrame, keys: _Keys, with_previous_date: bool = False) -> DataFrame:
    """Stage 1 on keyed rows: adds ``previous_rate`` and ``increased`` (and optionally ``previous_date``)."""
    keyed = _shared(keyed, keys)
    w = Window.partitionBy(*keys.day).orderBy(F.col(RATE).asc_nulls_last())
    rows = keyed.withColumns({"_pos": F.row_number().over(w), "_lag": F.lag(RATE).over(w)})
    # The last row of a day in rate order: a NULL rate if the day has one, else its largest rate.
    days = keyed.groupBy(*keys.day, *keys.by, SYM, DATE).agg(
        F.when(F.count(F.lit(1)) > F.count(RATE), F.lit(None)).otherwise(F.max(RATE)).alias("_last")
    )
    sw = keys.over_series()
    days = days.select(
        *keys.day, F.lag("_last").over(sw).alias("_prev_last"), F.lag(DATE).over(sw).alias("_prev_day")
    )
    out = rows.join(days, keys.day)
    first = F.col("_pos") == 1
    out = out.withColumn("previous_rate", F.when(first, F.col("_prev_last")).otherwise(F.col("_lag")))
    out = out.withColumn("increased", F.col(RATE) > F.col("previous_rate"))
    if with_previous_date:
        out = out.withColumn("previous_date", F.when(first, F.col("_prev_day")).otherwise(F.col(DATE)))
    return out.drop("_pos", "_lag", "_prev_last", "_prev_day")


def _flag_streaks(keyed: DataFrame, keys: _Keys, merged: bool = False) -> DataFrame:
    """Stage 2 from keyed rates, with the ``streak_group_id`` of each row's day; with ``merged``, stage 3.

    Within a day each distinct rate is above the one before it, and a repeated one adds
    a row that isn't. What goes on before and after the day comes from ``_join_days``, so
    the rows meet the days once. Two rates on either side decide whether a rise has
    two others next to it.
    """
    days = _join_days(spread(_summarize_days(keyed, keys), *keys.series), keys)
    days = days.select(*keys.day, "streak_group_id", "_rose", "_run_in", "_run_on", "_after_rise")
    order = Window.partitionBy(*keys.day).orderBy(F.col(RATE).asc_nulls_last())
    x, at, again = F.col(RATE), F.col("_at"), F.col("_again")
    rates = _shared(keyed.select(*keys.day, RATE), keys).withColumns({
        "_at": F.dense_rank().over(order).cast("bigint"),
        "_first": F.row_number().over(order) == F.rank().over(order),
        "_again": E.is_true(x == F.lead(x).over(order)),
    }).where("_first")
    rates = rates.withColumns({
        "_upto": F.max(F.when(again, at)).over(order.rowsBetween(_UNB, -1)),  # last repeated rate before
        "_next": F.lead(x).over(order).isNotNull(),
        "_next_again": F.lead(again).over(order),
        "_next_2": F.lead(x, 2).over(order).isNotNull(),
    })
    rows = rates.join(days, keys.day)
    rose = E.is_true(F.col("_rose"))
    increased = F.when(x.isNull(), F.lit(None)).when(at == 1, F.col("_rose")).otherwise(F.lit(True))
    begun = at - 1 - F.when(rose, 0).otherwise(1) + F.col("_run_in")
    before = F.when(at == 1, F.col("_run_in")).otherwise(F.coalesce(at - 1 - F.col("_upto"), begun))
    further = F.when(F.col("_next_again"), 0).when(F.col("_next_2"), 1).otherwise(F.col("_run_on"))
    after = F.when(again, 0).when(F.col("_next"), further + 1).otherwise(F.col("_run_on"))
    after_rise = (
        F.when(at == 1, F.col("_after_rise")).when(F.col("_upto") == at - 1, F.lit(False)).otherwise((at > 2) | rose)
    )
    rows = rows.withColumns({"increased": increased, "_part": E.is_true(increased) & (before + 1 + after >= 3)})
    rows = rows.withColumn("_start", F.col("increased") & ~after_rise)
    repeated = again & ~F.col("increased").eqNullSafe(False)
    if merged:
        repeated = repeated & (F.col("_part") | ~F.col("_start").eqNullSafe(False))
    names = ("increased", "streak_part", "start_increase")
    own = F.struct(*(F.col(c).alias(n) for c, n in zip(("increased", "_part", "_start"), names)))
    level = F.struct(*(F.lit(False).alias(n) for n in names))
    rows = rows.withColumn("_row", F.explode(F.array_compact(F.array(own, F.when(repeated, level)))))
    return rows.select(
        *keys.by,
        F.when(~F.col("_sn"), F.col("_s")).alias(SYM),
        F.when(~F.col("_dn"), F.col("_d")).alias(DATE),
        RATE,
        *(F.col(f"_row.{n}").alias(n) for n in names),
        "streak_group_id",
    )


def _summarize_days(keyed: DataFrame, keys: _Keys) -> DataFrame:
    """One row per (symbol, date) with what its streaks need, from one pass over the rows.

    The rates of a day rise from one distinct value to the next; a repeated value
    ends the run of rises after it, as does a NULL at the end of the day. So a day is a
    row of blocks. The inner ones are settled here. Of the others only the length is
    kept: the first may go on a run of the days before (``_head`` rates, ``_head_ends``
    if a repeated value ends it), the last may run on into the next day (``_tail`` rates).

    One sort by day and rate serves all windows, and the last rate of a day carries
    its row, so no task keeps a table of its days in memory.
    """
    order = Window.partitionBy(*keys.day).orderBy(F.col(RATE).asc_nulls_last())
    so_far, before = order.rowsBetween(_UNB, _CUR), order.rowsBetween(_UNB, -1)
    x, at, again = F.col(RATE), F.col("_at"), F.col("_again")
    rates = _shared(keyed.select(*keys.day, RATE), keys).withColumns({
        "_at": F.dense_rank().over(order).cast("bigint"),
        "_first": F.row_number().over(order) == F.rank().over(order),
        "_again": E.is_true(x == F.lead(x).over(order)),
    }).where("_first")
    rates = rates.withColumns({
        "_block": at - F.max(F.when(again, at)).over(before),  # NULL in the first block
        "_from": F.min(F.when(again, at)).over(so_far),
        "_upto": F.max(F.when(again, at)).over(so_far),
        "_repeats": F.count_if(again).over(so_far),
        "_min": F.min(x).over(so_far),
        "_max": F.max(x).over(so_far),
        "_ends_day": F.lead(at).over(order).isNull(),
    })
    n = F.col("_block")
    days = rates.withColumns({
        "_inner_continued": F.coalesce(F.sum(F.when(again & (n >= 3), n - 1)).over(so_far), F.lit(0)),
        "_inner_pairs": F.count_if(again & (n == 2)).over(so_far),
    }).where("_ends_day")
    known = at - x.isNull().cast("bigint")
    return days.select(
        *keys.day,
        known.alias("_rates"),
        "_repeats",
        x.isNull().alias("_null"),
        "_min",
        "_max",
        F.coalesce("_from", known).alias("_head"),
        (F.col("_repeats") > 0).alias("_head_ends"),
        F.coalesce(known - F.col("_upto"), F.lit(0)).alias("_tail"),
        "_inner_continued",
        "_inner_pairs",
        F.when(~F.col("_sn"), F.col("_s")).alias(SYM),
        F.when(~F.col("_dn"), F.col("_d")).alias(DATE),
    )


def _join_days(days: DataFrame, keys: _Keys) -> DataFrame:
    """Give each day of ``_summarize_days`` its ``streak_group_id`` and its number of distinct flagged rows (``_rows``).

    Days are put together along their series: a run of rises at the end of a day
    goes on in the next one if its lowest rate is above the last rate before it.
    """
    series = keys.over_series()
    last = F.when(~F.col("_null"), F.col("_max"))
    days = days.drop(SYM, DATE).withColumn("_rose", F.col("_min") > F.lag(last).over(series))
    rose, null, head_ends = E.is_true(F.col("_rose")), F.col("_null"), F.col("_head_ends")
    # Rises in the first block: its first rate is one only if it is above the day before.
    days = days.withColumn("_first", F.greatest(F.col("_head") - F.when(rose, 0).otherwise(1), F.lit(0)))
    days = days.withColumns(
        {
            "_broken": ~rose | null | (F.col("_repeats") > 0),
            "_begin": F.when(rose, F.col("_head")).otherwise(0),
            "_end": F.when(null, 0).when(head_ends, F.col("_tail")).otherwise(F.col("_first")),
        }
    )
    # Rises right before each day and right after it, as far as a streak of three needs them. A day
    # that is all rises has at least one, so three days on either side decide.
    near = {}
    for name, edge, neighbour in (("_run_in", "_end", F.lag), ("_run_on", "_begin", F.lead)):
        run = F.lit(0)
        for i in (3, 2, 1):
            whole = F.coalesce(neighbour("_broken", i).over(series), F.lit(True)) == F.lit(False)
            run = F.coalesce(neighbour(edge, i).over(series), F.lit(0)) + F.when(whole, run).otherwise(0)
        near[name] = run
    days = days.withColumns(near).withColumn("_after_rise", F.col("_run_in") > 0)
    days = days.withColumns(
        {"_run_in": F.when(rose, F.col("_run_in")).otherwise(0), "_run_on": F.when(null, 0).otherwise(F.col("_run_on"))}
    )
    first, tail = F.col("_first"), F.col("_tail")
    first_run = first + F.col("_run_in") + F.when(head_ends, 0).otherwise(F.col("_run_on"))
    begun_here = F.when(F.col("_run_in") > 0, 0).otherwise(1)
    first_streak = (first > 0) & (first_run >= 3)
    last_streak = (tail > 0) & (tail + F.col("_run_on") >= 3)
    # Rows that continue a streak, and repeated rates whose two rows end up with equal flags.
    continued = (
        F.col("_inner_continued")
        + F.when(first_streak, first - begun_here).otherwise(0)
        + F.when(last_streak, tail - 1).otherwise(0)
    )
    merged = (
        F.col("_inner_pairs")
        + F.when(head_ends & (first_run == 2), 1).otherwise(0)
        + F.when(head_ends & (F.col("_head") == 1) & F.col("_rose").eqNullSafe(False), 1).otherwise(0)
    )
    rows = F.col("_rates") + F.col("_repeats") + null.cast("int") - merged
    part = first_streak | last_streak | (F.col("_inner_continued") > 0)
    days = days.withColumns({"_rows": rows, "_c": rows - continued, "_part": part.cast("int")})
    return days.withColumns({
        "streak_group_id": F.sum("_c").over(series).cast("bigint"),
        # The only row of its group: the next day starts another one.
        "_alone": (F.col("_rows") == 1) & (F.col("_c") == 1) & F.coalesce(F.lead("_c").over(series) > 0, F.lit(True)),
        SYM: F.when(~F.col("_sn"), F.col("_s")),
        DATE: F.when(~F.col("_dn"), F.col("_d")),
    })


def _keyed_rates(rates: DataFrame, keys: _Keys) -> DataFrame:
    return keys.add(rates.select(*keys.by, SYM, DATE, RATE))


def rise_flags(rates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each rate with the previous observation's rate and whether it rose above it.

    Calendar gaps are ignored: the previous row may be years earlier. One row
    per input row, repeats kept.
    """
    keys = _Keys(by)
    return _drop_internal(_flag_rises(_keyed_rates(rates, keys), keys), keys)


def rise_flags_with_gaps(rates: DataFrame) -> DataFrame:
    """Rise flags plus ``previous_date``, the date of the previous observation (NULL on a first row)."""
    keys = _Keys()
    return _drop_internal(_flag_rises(_keyed_rates(rates, keys), keys, with_previous_date=True), keys)


def streak_flags(rates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rise flags, deduplicated, with ``streak_part`` and ``start_increase``."""
    keys = _Keys(by)
    return _flag_streaks(_keyed_rates(rates, keys), keys).drop("streak_group_id")


def streak_groups(rates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Streak flags, deduplicated again, with the ``streak_group_id`` of every row."""
    keys = _Keys(by)
    return _flag_streaks(_keyed_rates(rates, keys), keys, merged=True).drop("increased")


DAY = ["_sn", "_s", "_dn", "_d"]
"""Columns that name a day of a series in ``day_summaries``, none of them NULL."""


def with_day_keys(rates: DataFrame) -> DataFrame:
    """``rates`` with the columns ``DAY``."""
    return _Keys().add(rates)


def day_summaries(rates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """What the streaks need to know of each day. A day's row depends on the rates of that day alone."""
    keys = _Keys(by)
    return _summarize_days(_keyed_rates(rates, keys), keys)


def streak_days_from_summaries(summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``streak_days`` from the ``day_summaries`` of all days."""
    keys = _Keys(by)
    days = _join_days(summaries, keys)
    return days.select(*keys.series, SYM, DATE, "streak_group_id", "_rows", "_min", "_max", "_part", "_alone")


def streak_days(rates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per-day summary of the grouped rows: (symbol, date) with its group id, row count, lowest and highest rate.

    All rows of one date share a group, so streaks can be measured from this
    summary alone, also over a date prefix.
    """
    return streak_days_from_summaries(spread(day_summaries(rates, by), *_Keys(by).series), by)


def segments_from_days(days: DataFrame, by: Sequence[str] = (), before: Column | None = None) -> DataFrame:
    """Streaks measured from a per-day summary; ``before`` optionally keeps only days dated before a cutoff."""
    keys = _Keys(by)
    days = days.where(~F.col("_alone"))  # no streaks, and most of the groups
    if before is not None:
        days = days.where(F.col(DATE) < before)
    g = days.groupBy(*keys.series, SYM, "streak_group_id").agg(
        F.sum("_rows").alias("_rows"),
        F.min("_min").alias("_min"),
        F.max("_max").alias("_max"),
        F.min(DATE).alias("start_date"),
        F.max(DATE).alias("end_date"),
    )
    g = g.where(F.col("_rows") > 1)
    return g.select(
        *keys.series,
        SYM,
        "streak_group_id",
        "start_date",
        "end_date",
        (F.col("_rows") - 1).cast("bigint").alias("streak_count"),
        E.percent_range(F.col("_min"), F.col("_max")).alias("pct_chg"),
    )


def streak_segments(rates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per streak: ``streak_count`` (rows after the first rise) and ``pct_chg``."""
    keys = _Keys(by)
    seg = segments_from_days(streak_days(rates, by), by)
    return seg.select(*keys.by, SYM, "streak_group_id", "streak_count", "pct_chg")


def streak_periods(rates: DataFrame) -> DataFrame:
    """Each streak with the first and last date of its rows, its length and gain."""
    seg = segments_from_days(streak_days(rates))
    return seg.select(SYM, "streak_group_id", "start_date", "end_date", "streak_count", "pct_chg")
