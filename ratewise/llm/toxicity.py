"""Toxic documents, and the sentences that make them so, learnt from labels of whole documents.

Each sentence with cues gets a probability of its own, and a document is toxic if any
of its sentences is (noisy-or). The labels name only documents; fitting the noisy-or to
them finds out which sentences, and so which words, are to blame. Slight doubts add up
only within a stretch of sentences, so that a text isn't toxic for its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from ratewise.llm.tables import set_aside
from ratewise.llm.words import LOWER, Words, slices, text_bytes

BUCKETS = 1 << 20
"""Size of the table of weights, whatever the vocabulary."""

PART = 500
"""Labelled documents that are cut into cues at a time."""

STRETCH = 20
"""Sentences in a row whose probabilities are put together; the most toxic stretch decides."""

# Letters and digits in lower case; all other ASCII separates words.
_LETTERS = np.where(np.isin(np.arange(256), [*b"abcdefghijklmnopqrstuvwxyz0123456789", *range(128, 256)])[LOWER], LOWER, 32).astype(np.uint8)
_ENDS = np.isin(np.arange(256), [*b".!?\n"])


def cues(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """(words, sentence number of each word, weight buckets of each word).

    A word's cues are the word and its beginnings of 4 and 6 bytes, so that other
    forms of a word known from the labels count too. Sentences end at . ! ? or a line feed,
    and with the text.
    """
    words = Words(column, _LETTERS)
    data, bounds = text_bytes(column)
    breaks = np.concatenate([[0], np.cumsum(_ENDS[data])])
    inside = breaks[words.starts]
    owner = np.repeat(np.arange(len(column)), words.word_counts())
    new = np.append(True, (inside[1:] != inside[:-1]) | (owner[1:] != owner[:-1]))[: len(inside)]
    found = np.stack([words.hashes, words.prefixes(4), words.prefixes(6)], axis=1)
    return words, np.cumsum(new) - 1, (found % np.uint64(BUCKETS)).astype(np.int32)


@dataclass
class ToxicityModel:
    """``bias`` is the log-odds of a document without cues; ``weights`` are added for each cue of a sentence."""

    bias: float
    weights: np.ndarray


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


def _most_toxic(doubt: np.ndarray, home: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``STRETCH`` sentences in a row with the largest sum of ``doubt`` in each of ``count`` documents.

    Returns the sums, and for each sentence whether it lies in that stretch, the
    first of equal ones. ``home`` is each sentence's document, sorted.
    """
    sums, ends = np.append(0, np.cumsum(doubt)), np.cumsum(np.bincount(home, minlength=count))
    stop = np.minimum(np.arange(len(home)) + STRETCH, ends[home])
    stretch, most = sums[stop] - sums[:-1], np.zeros(count)
    np.maximum.at(most, home, stretch)
    first = np.full(count, len(home))
    best = np.flatnonzero(stretch >= most[home])
    np.minimum.at(first, home[best], best)
    at = np.arange(len(home))
    return most, (at >= first[home]) & (at < first[home] + STRETCH)


def fit(texts: list[str | None], toxic: np.ndarray, rounds: int = 400) -> ToxicityModel:
    """Fit sentence weights to document labels, by the stretch of each document that ``score`` goes by.

    Only cues that are at least 4 times as frequent in toxic documents can have a
    weight, and none is negative: a harmless word doesn't excuse an insult. With
    labels of one kind only, every document gets the probability of that kind; without
    labels nothing is toxic.
    """
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    weights = np.zeros(BUCKETS, np.float32)
    if not len(toxic):
        return ToxicityModel(-50.0, weights)
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(float(np.log(share / (1 - share))), weights)
    column = pa.array(texts, pa.string())
    parts = range(0, len(texts), PART)
    bad, good = np.zeros(BUCKETS, np.int32), np.zeros(BUCKETS, np.int32)
    for start in parts:
        words, _, found = cues(column.slice(start, PART))
        owner = np.repeat(np.arange(len(words.first) - 1), words.word_counts())
        both = np.unique((found.astype(np.int64) * PART + owner[:, None]).ravel())
        guilty = toxic[start + both % PART]
        bad += np.bincount(both[guilty] // PART, minlength=BUCKETS).astype(np.int32)
        good += np.bincount(both[~guilty] // PART, minlength=BUCKETS).astype(np.int32)
    useful = (bad >= 2) & ((bad / toxic.sum()) >= 4 * (good + 0.5) / (~toxic).sum())
    # Compact numbers for the useful cues; each counts once in a sentence.
    number = np.cumsum(useful) - 1
    size = max(1, int(useful.sum()))
    homes, pairs, sentences = [], [], 0
    for start in parts:
        words, sentence, found = cues(column.slice(start, PART))
        owner = np.repeat(np.arange(len(words.first) - 1), words.word_counts())
        homes.append(start + owner[np.flatnonzero(np.diff(sentence, prepend=-1))])
        word, kind = np.nonzero(useful[found])
        pairs.append(np.unique((sentences + sentence[word]) * size + number[found[word, kind]]))
        sentences += len(homes[-1])
    home, both = np.concatenate(homes), np.concatenate(pairs)
    row, cue = both // size, both % size
    spoken = np.bincount(home, minlength=len(texts)) > 0
    w, bias = np.zeros(size), -6.0
    scale_w, scale_b = 1e-8, 1e-8
    # One step length for all weights: cues shared by many word forms learn most, and serve new forms.
    for _ in range(rounds):
        z = bias + np.bincount(row, weights=w[cue], minlength=len(home))
        # -log P(not toxic): the bias counts once in a document, and sentences without cues add nothing.
        most, inside = _most_toxic(_softplus(z) - _softplus(bias), home, len(texts))
        clean = spoken * _softplus(bias) + most
        blame = np.where(toxic, -1 / np.maximum(np.expm1(np.minimum(clean, 50)), 1e-9), 1.0)
        slope = inside * blame[home] / (1 + np.exp(-z))
        step = np.bincount(cue, weights=slope[row], minlength=size) + 0.01
        scale_w += (step**2).max()
        lean = slope.sum() + (blame[spoken].sum() - blame[home[inside]].sum()) / (1 + np.exp(-bias))
        scale_b += lean**2
        w = np.maximum(0, w - 2 * step / np.sqrt(scale_w))
        bias -= lean / np.sqrt(scale_b)
    weights[useful] = w[: int(useful.sum())]
    return ToxicityModel(float(bias), weights)


def train(docs: DataFrame, labels: DataFrame, sample: int = 8000, longest: int = 20_000) -> ToxicityModel:
    """Fit a model on at most ``sample`` labelled documents of up to ``longest`` characters.

    ``labels`` has doc_id and toxic (0 or 1; null: not labelled). The sample is drawn
    by a hash of doc_id. It is the only part of the data that reaches the driver.
    """
    labels = labels.where("toxic IS NOT NULL").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    known = docs.select("doc_id", "text").where(F.length("text") <= longest).join(labels, "doc_id")
    chosen = known.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toArrow().sort_by("doc_id")
    return fit(rows["text"].to_pylist(), rows["toxic"].to_numpy().astype(bool))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add toxicity (0 to 1) and toxic_sentences (texts of the sentences at 0.5 or more) to each document.

    The whole ``text`` counts, and its most toxic stretch decides. A null or empty text, or one without words, has the
    score 0. All columns are kept, but for those with the names of the new ones.
    """
    docs, back = set_aside(docs, "text")
    bias, weights = model.bias, model.weights

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, sentence, found = cues(batch.column("text"))
            owner = np.repeat(np.arange(batch.num_rows), words.word_counts())
            head = np.flatnonzero(np.diff(sentence, prepend=-1))
            # Each cue counts once in a sentence; few words have any weight.
            at = np.flatnonzero(weights[found].any(axis=1))
            pairs = np.unique((np.repeat(sentence[at], 3) * BUCKETS + found[at].ravel()))
            z = bias + np.bincount(pairs // BUCKETS, weights=weights[pairs % BUCKETS], minlength=len(head))
            total = (words.word_counts() > 0) * _softplus(bias) + _most_toxic(_softplus(z) - _softplus(bias), owner[head], batch.num_rows)[0]
            named: list[list[str]] = [[] for _ in range(batch.num_rows)]
            data, _ = text_bytes(batch.column("text"))
            last = np.append(head[1:], len(sentence)) - 1
            for i in np.flatnonzero(z >= 0):
                named[owner[head[i]]].append(data[words.starts[head[i]] : words.ends[last[i]]].tobytes().decode())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(-np.expm1(-total)), pa.array(named, pa.list_(pa.string()))],
                [*batch.schema.names, "toxicity", "toxic_sentences"])

    schema = StructType([*docs.schema.fields]).add("toxicity", DoubleType()).add("toxic_sentences", ArrayType(StringType()))
    return back(docs.mapInArrow(rate, schema), "toxicity", "toxic_sentences")
