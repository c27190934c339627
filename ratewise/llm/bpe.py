"""Encoding texts to the ids of a word-level BPE tokenizer, and back.

Whole words of the vocabulary, the frequent ones, are looked up in an automaton
that yields their ids at once. All other words are merged by the tokenizer's rules.
"""

from __future__ import annotations

import heapq
import json
import re
import tempfile
import unicodedata
from collections.abc import Iterator
from hashlib import sha1
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from ratewise.llm.lexicon import Lexicon, compile_lexicon
from ratewise.llm.tables import set_aside
from ratewise.llm.words import slices

SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
"""White space as the tokenizer files mean it."""

REMEMBERED = 600_000
"""Words whose ids a task keeps at hand."""


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable characters of Latin-1 stand for themselves; the others follow from U+0100 on.
    """
    printable = [33 <= b <= 126 or 161 <= b <= 172 or 174 <= b for b in range(256)]
    spare = iter(range(256, 512))
    return [chr(b if printable[b] else next(spare)) for b in range(256)]


class WordBpe:
    """The rules of a tokenizer file: lower case, words split from punctuation, an end mark on each word."""

    def __init__(self, text: str):
        rules = json.loads(text)
        model = rules["model"]
        kinds = [n["type"] for n in (rules["normalizer"] or {}).get("normalizers", [])]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix") or kinds != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("not a lower-case BPE tokenizer with word ends")
        self.end = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.ranks = {(self.vocab[a], self.vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [self.vocab[a + b] for a, b in pairs]
        letters = byte_letters()
        self.inner = [self.vocab[c] for c in letters]
        self.last = [self.vocab[c + self.end] for c in letters]
        split = rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = split.replace(r"[^\s", f"[^{SPACE}")

    def tokens(self) -> list[str]:
        """The token of each id."""
        names = {i: t for t, i in chain(self.vocab.items(), self.special.items())}
        return [names.get(i, "") for i in range(max(names) + 1)]

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word: of all neighbours the pair of lowest rank is merged, the leftmost first."""
        ids = [*(self.inner[b] for b in word[:-1]), self.last[word[-1]]]
        if len(ids) > 40:
            return self._merge_long(ids)
        get, none = self.ranks.get, len(self.merged)
        ranks = [get(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) < none:
            i = ranks.index(rank)
            ids[i] = self.merged[rank]
            del ids[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = get((ids[i], ids[i + 1]), none)
            if i:
                ranks[i - 1] = get((ids[i - 1], ids[i]), none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of pairs, for words of any length."""
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        heap = [(self.ranks[pair], i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.ranks]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue  # one of the two has been merged since
            ids[i], ids[j], after[i] = self.merged[rank], -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left in (before[i], i):
                right = after[left] if left >= 0 else -1
                pair = (ids[left], ids[right])
                if right >= 0 and pair in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], left, *pair))
        return [i for i in ids if i >= 0]


class _Encoder(dict):
    """Ids by stretch of text without white space, found when first asked for."""

    def __init__(self, rules: WordBpe, lexicon: Lexicon):
        super().__init__()
        self._rules, self._lexicon = rules, lexicon
        self._pieces = regex.compile(rules.pieces).findall

    def __missing__(self, chunk: str) -> tuple[int, ...]:
        found_ids: list[int] = []
        for piece in self._pieces(chunk):
            word = piece.encode()
            found = self._lexicon.get(word)
            found_ids += self._rules.merge(word) if found is None else found
        ids = tuple(found_ids)  # the garbage collector passes over tuples of numbers
        if len(self) >= REMEMBERED:
            self.clear()
        if len(chunk) <= 64:
            self[chunk] = ids
        return ids


def _chunks(text: str) -> list[str]:
    """The text in normal form and lower case, cut at white space."""
    text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
    # str.split also cuts at these four, which the tokenizer keeps.
    return [c for c in re.split(f"[{SPACE}]+", text) if c] if re.search("[\x1c-\x1f]", text) else text.split()


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``ids`` (array of int), the token ids of the whole ``text``; null and empty texts have none.

    ``tokenizer`` is the path of a tokenizer file on the driver. Its special tokens
    are recognised in the text, none are added. All columns are kept, but for one named ids.
    """
    docs, back = set_aside(docs, "text")
    context = docs.sparkSession.sparkContext
    content = Path(tokenizer).read_text(encoding="utf-8")
    rules = WordBpe(content)
    words = {}
    letters = {c: b for b, c in enumerate(byte_letters())}
    for token in rules.vocab:
        if token.endswith(rules.end) and token != rules.end:
            word = bytes(letters[c] for c in token.removesuffix(rules.end))
            words[word] = rules.merge(word)
    name = f"lexicon-{sha1(content.encode()).hexdigest()}.bin"
    file = Path(tempfile.mkdtemp()) / name
    if name not in {Path(f).name for f in context.listFiles}:
        compile_lexicon(words, file)
        context.addFile(str(file))  # each executor gets a copy, which its tasks map
    shared = context.broadcast(content)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = WordBpe(shared.value)
        encoder, special = _Encoder(rules, Lexicon(SparkFiles.get(name))), rules.special
        marks = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        for batch in slices(batches):
            found = []
            for text in batch.column("text").to_pylist():
                ids: list[int] = []
                for part in marks.split(text) if text and marks and "<" in text else [text or ""]:
                    if part in special:
                        ids.append(special[part])
                    else:
                        ids.extend(chain.from_iterable(map(encoder.__getitem__, _chunks(part))))
                found.append(np.array(ids, np.int32))
            starts = np.cumsum([0, *map(len, found)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "ids"])

    return back(docs.mapInArrow(encode, StructType([*docs.schema.fields]).add("ids", ArrayType(IntegerType()))), "ids")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``, the tokens of ``ids`` with one space between them, in place of a column of that name; null ids give an empty text."""
    encoded, back = set_aside(encoded, "ids")
    tokens = encoded.sparkSession.sparkContext.broadcast(WordBpe(Path(tokenizer).read_text(encoding="utf-8")).tokens())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(tokens.value, pa.string())
        for batch in slices(batches, "ids"):
            ids = batch.column("ids")
            sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
            starts = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
            texts = pc.binary_join(pa.ListArray.from_arrays(starts, names.take(ids.flatten())), " ")
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return back(encoded.mapInArrow(decode, StructType([*encoded.schema.fields]).add("decoded", StringType())), "decoded")
