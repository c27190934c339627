"""Ranks, leaderboards and stacked lists.

Ranks are descending with gaps after ties (1, 2, 2, 4). A leaderboard doesn't rank
all rows: it takes the first few of each list and counts the larger values for
those alone. Where every row needs its rank, no task sorts all rows, or all rows of a
group: values are cut into ranges at approximate quantiles, each range is ranked
on its own, and the sizes of the higher ranges are added.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ratewise.session import materialize, store

RANK_RANGES = 256
"""Value ranges used by the parallel rank."""


@dataclass(frozen=True)
class Rank:
    """What a rank is taken over.

    The rank of a ``value`` is one plus the number of rows with a larger one in the
    column ``among``, by default the same. NULLs count as largest, or with
    ``nulls_first`` off have no rank and don't count.
    """

    value: str
    among: str | None = None
    nulls_first: bool = True

    @property
    def counted(self) -> str:
        return self.among or self.value


def _range_of(x: Column, bounds: Sequence[float]) -> Column:
    """Number of ``bounds`` strictly below ``x``, as a balanced tree of comparisons."""

    def tree(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(x > F.lit(bounds[mid]), tree(mid + 1, hi)).otherwise(tree(lo, mid))

    return tree(0, len(bounds))


def add_ranks(df: DataFrame, ranks: Mapping[str, Rank], by: Sequence[str] = (), ranges: int = RANK_RANGES) -> DataFrame:
    """Add several ranks, each over all rows or within each group of ``by``.

    All ranks come from one pass: the cut points of all columns are found together,
    and every distinct value of every column becomes one row with its count, so a
    value shared by many rows costs one row. Larger values in the same range are counted
    by a running sum, those in higher ranges from a table of at most ``ranges + 1`` rows
    for each column and group. The columns in ``by`` hold no NULLs.
    """
    df = store(df)
    wanted = list(ranks.values())
    doubles = df.select(*(F.col(r.counted).cast("double").alias(f"_v{i}") for i, r in enumerate(wanted)))
    cuts = doubles.approxQuantile(doubles.columns, [i / ranges for i in range(1, ranges)], 0.001)
    columns = [f"_v{i}" for i in range(len(wanted))]  # each value keeps its type, so each rank has its own column
    entries = []
    for i, r in enumerate(wanted):
        x = F.col(r.counted)
        part = F.when(x.isNull(), F.lit(ranges)).otherwise(_range_of(x.cast("double"), sorted(set(cuts[i]))))
        own = [(x if j == i else F.lit(None).cast(df.schema[q.counted].dataType)).alias(columns[j]) for j, q in enumerate(wanted)]
        entry = F.struct(F.lit(i).alias("_i"), part.alias("_range"), *own)
        entries.append(entry if r.nulls_first else F.when(x.isNotNull(), entry))
    values = df.select(*by, F.explode(F.array_compact(F.array(*entries))).alias("_e")).select(*by, "_e.*")
    keys = [*by, "_i", "_range"]
    values = values.groupBy(*keys, *columns).agg(F.count(F.lit(1)).alias("_m"))
    earlier = (Window.unboundedPreceding, -1)
    higher = Window.partitionBy(*by, "_i").orderBy(F.col("_range").desc()).rowsBetween(*earlier)
    larger = Window.partitionBy(*keys).orderBy(*(F.col(c).desc() for c in columns)).rowsBetween(*earlier)
    sizes = values.groupBy(*keys).agg(F.sum("_m").alias("_n"))
    sizes = sizes.select(*keys, F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_above"))
    values = values.withColumn("_within", F.coalesce(F.sum("_m").over(larger), F.lit(0))).join(sizes, keys)
    values = store(values.select(*by, "_i", *columns, (F.col("_within") + F.col("_above") + 1).alias("_rank")))
    for i, (name, r) in enumerate(ranks.items()):
        own = values.where((F.col("_i") == i) & F.col(columns[i]).isNotNull())
        own = own.select(*by, F.col(columns[i]).alias(r.value), F.col("_rank").cast("bigint").alias(name))
        df = df.join(own, [*by, r.value], "left")
        if r.nulls_first:
            df = df.withColumn(name, F.when(F.col(r.value).isNull(), F.lit(1)).otherwise(F.col(name)).cast("bigint"))
    return df


def leaderboards(df: DataFrame, ranks: Mapping[str, Rank], k: int, columns: Sequence[str], lists: Sequence[str] | None = None,
                 key: str = "currency_symbol", number: str | None = None) -> DataFrame:
    """The first ``k`` rows by each rank, stacked in order, with all ranks on every row.

    ``lists`` names the ranks that have a list, by default all. A row in several
    lists appears in each; ties at the cut go to the smaller key, rows without a rank come
    last. Only these few rows are ranked: one aggregate counts the rows above each of
    their values. ``number`` names a column for line numbers from 1.
    """
    df = materialize(df)
    tops = []
    for name in lists or ranks:
        value = F.col(ranks[name].value)
        order = value.desc_nulls_first() if ranks[name].nulls_first else value.desc_nulls_last()
        tops.append(df.orderBy(order, F.col(key).asc_nulls_last()).limit(k).collect())
    above: dict[tuple[str, object], Column] = {}
    for name, r in ranks.items():
        nulls = F.count_if(F.col(r.counted).isNull()) if r.nulls_first else F.lit(0)
        for row in (row for top in tops for row in top if row[r.value] is not None):
            larger = F.count_if(F.col(r.counted) > F.lit(row[r.value]).cast(df.schema[r.value].dataType))
            above[name, row[r.value]] = larger + nulls + 1
    found = dict(zip(above, df.agg(*above.values()).first())) if above else {}
    lines = []
    for top in tops:
        for row in top:
            ranked = {name: found.get((name, row[r.value]), 1 if r.nulls_first else None) for name, r in ranks.items()}
            line = row.asDict() | ranked | {number: len(lines) + 1}
            lines.append([line[c] for c in (*columns, *([number] if number else []))])
    types = {f.name: f for f in df.schema} | {name: StructField(name, LongType()) for name in (*ranks, number) if name}
    schema = StructType([StructField(c, types[c].dataType) for c in (*columns, *([number] if number else []))])
    return df.sparkSession.createDataFrame(lines, schema)


def leaders_with_ties(ranked: DataFrame, rank_cols: Sequence[str], k: int, columns: Sequence[str]) -> DataFrame:
    """Every row whose rank is at most ``k``, per rank column, tagged with ``list_no`` from 1."""
    parts = [
        ranked.where(F.col(rc) <= k).select(F.lit(i + 1).alias("list_no"), *columns)
        for i, rc in enumerate(rank_cols)
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
