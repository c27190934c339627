"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.tables import set_aside, stored

WORD = r"[^\x20\x09-\x0D]+"
SEEDS = 32
"""Draws tried for each source; the one whose total comes nearest to the target is used."""


def word_count(text: Column) -> Column:
    """Number of words, 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Each source's size and target: source, source_size, target.

    All sizes are shared out by weight. Sources in order of code points, null
    last, take the ``weights`` in turn. No target exceeds ``most`` times the
    source's size; what is above goes to the others by weight. There is one row for
    each source here, so the running sums over them are small.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    sources = sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn))
    sources = sources.withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # Sources reach their caps in the order of cap / weight. With the first k capped, the
    # rest get ``level`` times their weight; this is highest when the right ones are capped.
    all_rows = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = all_rows.rowsBetween(Window.unboundedPreceding, -1)
    every = all_rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.max("level").over(every)
    return sources.withColumn("level", left / weight_left).select(
        "source", "source_size", F.least("cap", level * F.col("weight")).alias("target"))


def _draw(seed: Column) -> Column:
    """A number from 0 to 1 that depends on the document and the seed only."""
    return F.pmod(F.xxhash64("doc_id", seed), F.lit(1 << 52)) / F.lit(float(1 << 52))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """How often each document goes into the mix.

    ``docs`` has doc_id, text and source; all columns are kept, and size (words;
    0 for a null text), source_size, target and copies are added, in place of columns
    that have these names already. A source's
    repetition rate is its target over its size. Each document is taken floor(rate)
    times, and once more with the probability of the remainder, drawn by a hash of
    doc_id: reruns agree. A null source is a source of its own; one without words
    has the target 0 and is not taken.
    """
    docs, back = set_aside(docs, "doc_id", "text", "source")
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = source_targets(sizes, weights, most)
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    targets = stored(targets.withColumn("rate", rate), "targets")
    same = F.col("source").eqNullSafe(F.col("_source"))
    rates = targets.withColumnRenamed("source", "_source")
    part = F.col("rate") - F.floor("rate")
    totals = sizes.join(rates, same).groupBy("_source").agg(
        *(F.sum(F.when(_draw(F.lit(k)) < part, F.col("size")).otherwise(0)).alias(f"s{k}") for k in range(SEEDS)))
    miss = F.array(*(F.struct(
        F.abs(F.col(f"s{k}") + F.floor("rate") * F.col("source_size") - F.col("target")).alias("miss"), F.lit(k).alias("seed"))
        for k in range(SEEDS)))
    chosen = rates.join(totals.withColumnRenamed("_source", "_same"), F.col("_source").eqNullSafe(F.col("_same"))).drop("_same")
    chosen = stored(chosen.select("_source", "source_size", "target", "rate", F.array_min(miss)["seed"].alias("_seed")), "rates")
    mixed = docs.withColumn("size", word_count(F.col("text"))).join(chosen, same)
    copies = F.floor("rate") + (_draw(F.col("_seed")) < part).cast("long")
    return back(mixed.withColumn("copies", copies), "size", "source_size", "target", "copies")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``."""
    docs, back = set_aside(docs, "doc_id", "text", "source")
    taken = mix_sources(docs, weights, most).where("copies > 0")
    return back(taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))))
