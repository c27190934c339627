"""Groups spelling variants: rare words that differ by one letter from a much more frequent one."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.acceptor import Acceptors
from ratewise.llm.tables import stored

WORD = "[A-Za-zÀ-ÿ]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

GROUP_WORDS = 5_000
"""Words that are compared in one piece; larger groups are split."""

_GROUP = ["short", "left", "right", "beginning", "ending"]


def count_words(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its number of occurrences in all texts.

    A word is a run of Latin letters, with A-Z in lower case. Shorter and rarer
    words than the given ones are left out. Null texts have no words.
    """
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    counts = runs.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    counts = counts.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least_count)


def _grouped(rows: DataFrame) -> DataFrame:
    """Rows with the letters that all words of a group share at the beginning and at the end."""
    return rows.withColumns({
        "beginning": F.substring("word", F.lit(1), F.col("left")),
        "ending": F.substring("word", F.char_length("word") - F.col("right") + 1, F.col("right"))})


def _halves(rows: DataFrame) -> DataFrame:
    """Each row twice: with the edit in the later half of what is compared, and in the earlier half."""
    free = F.col("short") - F.col("left") - F.col("right")
    half = F.floor(free / 2).cast("int")
    later = F.struct((F.col("left") + half).alias("left"), F.col("right").alias("right"))
    earlier = F.struct(F.col("left").alias("left"), (F.col("right") + free - half).alias("right"))
    return _grouped(rows.select("word", "n", "short", F.explode(F.array(later, earlier)).alias("at")).select("word", "n", "short", "at.*"))


def comparison_groups(words: DataFrame, most: int = GROUP_WORDS) -> list[DataFrame]:
    """The words in groups such that any two words one edit apart meet.

    The words of a group have ``short`` letters or one more, and share the first
    ``left`` and the last ``right`` letters: two words that differ by one edit are equal
    either before or after their middle. A group of more than ``most`` words is cut
    in the same way again, until one letter is left to compare. The results together are
    all groups.
    """
    size = F.char_length("word")
    start = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("short")).withColumns({"left": F.lit(0), "right": F.lit(0)})
    rows, done = stored(_halves(start), "spelling-groups"), []
    while True:
        large = rows.groupBy(*_GROUP).agg(F.count("*").alias("size")).where((F.col("size") > most) & (F.col("short") - F.col("left") - F.col("right") > 1))
        large = stored(large.drop("size"), "large-groups")
        if large.isEmpty():
            return [*done, rows]
        done.append(rows.join(large, _GROUP, "left_anti"))
        rows = stored(_halves(rows.join(large, _GROUP, "left_semi")), "spelling-groups")


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of each group: its near words in the group, and the most frequent of them."""
    rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
    found: list[tuple] = []
    for (short, left, right, _, _), group in groupby(rows, itemgetter(slice(5))):
        words: tuple[list, list] = ([], [])
        for *_, word, n in group:
            words[len(word) > short].append((word, n))
        if not words[0] or len(words[0]) + len(words[1]) < 2:
            continue
        automata = Acceptors()
        roots = [automata.add([word[left : len(word) - right] for word, _ in part]) for part in words]
        # A letter added where the shared ending begins can also stand later: another group has that pair.
        pairs = chain(((words[0][i], words[0][j]) for i, j in automata.replaced(roots[0])),
                      ((words[0][i], words[1][j]) for i, j in automata.inserted(*roots, at_end=not right)))
        near: dict[str, list] = {}
        for pair in pairs:
            for (word, _), (other, n) in (pair, pair[::-1]):
                best = near.setdefault(word, [0, 0, ""])
                best[0] += 1
                if n > best[1] or n == best[1] and other < best[2]:
                    best[1:] = n, other
        found += ((word, *best) for word, best in near.items())
        if len(found) > 50_000:
            yield _batch(found)
            found = []
    yield _batch(found)


def _batch(found: list[tuple]) -> pa.RecordBatch:
    kinds = {"word": pa.string(), "n_near": pa.int64(), "form_n": pa.int64(), "form": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds.values())], [*kinds])


def near_words(words: DataFrame, most: int = GROUP_WORDS) -> DataFrame:
    """``words`` (word, n) with n_near, how many words are one edit away, and the most frequent of these.

    An edit inserts, deletes or replaces one letter. The most frequent near word is
    ``form``, the first in code-point order of equals, and ``form_n`` is its n. Each group
    of ``comparison_groups`` is compared by automata: that of its words, one edit, that
    of its words. Words are distinct.
    """
    found = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("long").alias("form_n"), F.lit(None).cast("string").alias("form"))
    for groups in comparison_groups(words, most):
        dealt = groups.select(*_GROUP, "word", "n").repartition(*_GROUP).sortWithinPartitions(*_GROUP, "word")
        part = dealt.mapInArrow(_neighbours, "word string, n_near long, form_n long, form string")
        found = found.unionByName(part, allowMissingColumns=True)
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    merged = found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    return merged.select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that begins at each word of ``forms``."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:  # each round doubles the steps taken; a form is several times as frequent as its word, so chains are short
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Words of the texts with the more usual spelling of each, if it has one.

    ``docs`` has a column ``text``, which may be null; others are ignored, repeated
    rows count each. Words are those of ``count_words``. A word's ``form`` is the most
    frequent word one edit away, if that occurs at least ``times`` as often; ``root``
    follows the forms to the last, and is the word itself without one. Returns word,
    form, root, n, n_near and form_n.
    """
    words = stored(count_words(docs, least_length, least_count), "words")
    usual = F.col("form_n") >= times * F.col("n")
    near = near_words(words).withColumns({"form": F.when(usual, F.col("form")), "form_n": F.when(usual, F.col("form_n"))})
    near = stored(near, "near-words")
    roots = _last_forms(near.where("form IS NOT NULL"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
