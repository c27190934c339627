"""Clean daily series of each currency, and what they show over the years.

Raw quotes are first reduced to one row per currency and quoted day, sorted once
in tasks of bounded size. Windows over a currency's days come after that, so
none holds more rows than the calendar has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratewise.functions import expressions as E
from ratewise.operators import model
from ratewise.session import spread

SYM = "currency_symbol"


def _by_date() -> WindowSpec:
    """The days of each currency in order."""
    return Window.partitionBy(SYM).orderBy("rate_date")


def clean_symbol(symbol: Column) -> Column:
    """A currency symbol in upper case without surrounding white space."""
    return F.upper(F.btrim(symbol, F.lit(" \t\n\x0b\f\r")))


def quoted_days(raw: DataFrame) -> DataFrame:
    """One rate per currency and quoted day: the day's last, or the smallest of several at that time.

    Spelling variants of a symbol count as one currency. Rows without a symbol,
    a date or a positive rate are left out; invalid dates and rates stop the job.
    """
    typed = model.timed_rates(raw).withColumn(SYM, clean_symbol(F.col(SYM)))
    # A filter here would parse every symbol, date and rate a second time. The maximum skips the NULLs.
    counts = (F.col(SYM) != "") & F.col("rate_date").isNotNull() & (F.col("exchange_rate") > 0)
    quote = F.when(counts, F.struct("time", (-F.col("exchange_rate")).alias("_negative")))
    quotes = spread(typed.select(SYM, "rate_date", quote.alias("_quote")), SYM, "rate_date")
    days = quotes.groupBy(SYM, "rate_date").agg(F.max("_quote").alias("_last")).where(F.col("_last").isNotNull())
    return days.select(SYM, "rate_date", (-F.col("_last._negative")).cast(E.RATE_TYPE).alias("exchange_rate"))


def clean_daily_rates(raw: DataFrame) -> DataFrame:
    """One rate for each day from a currency's first to its last quote; days without one repeat the latest."""
    until = F.coalesce(F.date_sub(F.lead("rate_date").over(_by_date()), 1), F.col("rate_date"))
    days = quoted_days(raw).withColumn("_until", until)
    days = days.withColumn("_day", F.explode(F.sequence("rate_date", "_until", F.expr("interval 1 day"))))
    return days.select(SYM, F.col("_day").alias("rate_date"), "exchange_rate",
                       F.datediff("_day", "rate_date").cast("int").alias("days_since_quote"))


def _dropped_zeros(before: list[Column], since: list[Column]) -> Column:
    """The k >= 2 for which every rate before is about 10^k times every rate since (0.8 to 1.25 times), else 0."""
    k = F.round(F.log10(before[0].cast("double") / since[0].cast("double")))
    power = F.pow(F.lit(10.0), k)
    pairs = [(b, s) for b in before for s in since]
    near, exact = F.lit(True), F.lit(True)
    for b, s in pairs:
        near = near & (b.cast("double") / s.cast("double") / power).between(0.79, 1.26)
        # In whole numbers: 0.8 = 4 / 5 and 1.25 = 5 / 4. Values near each other cannot overflow.
        old, new = ((x * F.lit(10**10)).cast("decimal(20,0)").cast("decimal(38,0)") for x in (b, s))
        scaled = (new * power.cast("decimal(21,0)")).cast("decimal(38,0)")
        exact = exact & (old * 5 >= scaled * 4) & (old * 4 <= scaled * 5)
    return F.when(k >= 2, F.when(near, F.when(exact, k.cast("int")))).otherwise(F.lit(0))


def redenomination_adjusted_rates(raw: DataFrame) -> DataFrame:
    """Each quoted day's rate in the currency's latest units.

    A currency drops k zeros on a day if its last two rates before are about 10^k
    times its first two rates from then on. A single odd rate changes nothing.
    """
    x = F.col("exchange_rate")
    near = [F.lag(x, 1).over(_by_date()), F.lag(x, 2).over(_by_date()), F.lead(x).over(_by_date())]
    days = spread(quoted_days(raw), SYM).withColumns(dict(zip(("_before", "_before_2", "_next"), near)))
    dropped = F.coalesce(_dropped_zeros([F.col("_before"), F.col("_before_2")], [x, F.col("_next")]), F.lit(0))
    days = days.withColumn("_zeros", dropped)
    # All less those so far: a frame that ends with the series would be added up anew for each day.
    so_far = _by_date().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = _by_date().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    days = days.withColumn("digits", (F.sum("_zeros").over(whole) - F.sum("_zeros").over(so_far)).cast("int"))
    return days.select(SYM, "rate_date", "exchange_rate", "digits",
                       (x.cast("double") / F.pow(F.lit(10.0), "digits")).alias("adjusted_rate"))


def rebase_rates(raw: DataFrame, new_base: str | None = None) -> DataFrame:
    """All quoted rates as units per unit of ``new_base``, by its latest rate up to that day.

    Without ``new_base``, the currency with the most quoted days is taken.
    A symbol that the data lack is an error.
    """
    days = quoted_days(raw)
    counts = days.groupBy(SYM).agg((-F.count(F.lit(1))).alias("_n"))
    if new_base is not None:
        counts = counts.where(F.col(SYM) == clean_symbol(F.lit(new_base)))
    chosen = counts.agg(F.min(F.struct("_n", SYM))[SYM].alias("base")).first().base
    if chosen is None and new_base is not None:
        raise ValueError(f"no rates of the currency {new_base!r}")
    following = F.date_sub(F.lead("rate_date").over(_by_date()), 1)
    base = days.where(F.col(SYM) == F.lit(chosen)).withColumn("_until", F.coalesce(following, days.agg(F.max("rate_date")).scalar()))
    base = base.select(F.col("rate_date").alias("base_date"), F.col("exchange_rate").alias("_base"),
                       F.explode(F.sequence("rate_date", "_until", F.expr("interval 1 day"))).alias("rate_date"))
    rebased = F.col("exchange_rate").cast("double") / F.col("_base").cast("double")
    return days.join(base, "rate_date", "left").select(
        SYM, "rate_date", "exchange_rate", "base_date", rebased.alias("rebased_rate"))


def currency_risk_profile(adjusted: DataFrame) -> DataFrame:
    """Per currency: spread of its moves between quotes, and its worst loss of value with dates.

    ``adjusted`` comes from ``redenomination_adjusted_rates``. A currency loses
    value when its rate rises. Among equal losses the one that ends first counts,
    from its latest start.
    """
    rate = F.col("adjusted_rate")
    so_far = _by_date().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    age = F.datediff(F.lit("1970-01-01").cast("date"), "rate_date")
    days = adjusted.withColumns({
        "_move": F.log(rate / F.lag(rate).over(_by_date())),
        "_low": F.min(F.struct(rate.alias("rate"), age.alias("age"), F.col("rate_date").alias("day"))).over(so_far),
    })
    loss = (1 - F.col("_low.rate") / rate) * 100
    worst = F.max(F.struct(loss.alias("pct"), age.alias("age"), F.col("rate_date").alias("until"), F.col("_low.day").alias("since")))
    per = days.groupBy(SYM).agg(
        F.count(F.lit(1)).alias("days"), F.count("_move").alias("_n"), F.stddev_samp("_move").alias("_spread"), worst.alias("_worst"))
    lost = F.col("_worst.pct") > 0
    return per.select(
        SYM, "days", F.when(F.col("_n") >= 2, F.col("_spread") * 100).alias("volatility_pct"),
        F.col("_worst.pct").alias("worst_loss_pct"),
        F.when(lost, F.col("_worst.since")).alias("loss_from"), F.when(lost, F.col("_worst.until")).alias("loss_to"))


def momentum_follow_through(adjusted: DataFrame, ranks: DataFrame, k: int = 10) -> DataFrame:
    """Per year: how the currencies that led it by streak gain moved in the following year, against all.

    ``adjusted`` comes from ``redenomination_adjusted_rates``; ``ranks`` has
    rate_year, currency_symbol and avg_cons_perc_change_rank, each year on its own.
    Changes are medians, from the last rate of a year to the last of the next.
    """
    ends = adjusted.groupBy(F.year("rate_date").alias("rate_year"), SYM).agg(F.max_by("adjusted_rate", "rate_date").alias("_end"))
    following = ends.select((F.col("rate_year") - 1).alias("rate_year"), SYM, F.col("_end").alias("_next"))
    changes = ends.join(following, ["rate_year", SYM], "left")
    changes = changes.withColumn("_change", (F.col("_next") - F.col("_end")) / F.col("_end") * 100)
    leaders = ranks.where(F.col("avg_cons_perc_change_rank") <= k).select("rate_year", SYM, F.lit(True).alias("_leads"))
    both = changes.join(leaders, ["rate_year", SYM], "left")
    led = F.when(F.col("_leads"), F.col("_change"))
    return both.groupBy("rate_year").agg(
        F.count("_leads").alias("leaders"), F.count(led).alias("leaders_followed"), F.median(led).alias("leaders_change"),
        F.count("_change").alias("all_followed"), F.median("_change").alias("all_change")).where("leaders > 0")
