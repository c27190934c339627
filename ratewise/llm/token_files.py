"""Token ids of a corpus in compact binary files, in the order of doc_id.

A file is a row of blocks. In each block the ids are numbered by how often they
occur there, the most frequent first, and these small numbers are stored in one to
four bytes. How many bytes each takes stands apart, two bits for each, so a table
with a row for every control byte tells where all numbers begin.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, islice
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratewise.llm.tables import stored
from ratewise.llm.words import slices, text_bytes

BLOCK_IDS = 2_000_000
"""Ids in a block, about; a longer document has a block of its own."""

FILE_BLOCKS = 16
"""Blocks in a file. The reader holds one file at a time."""

REMEMBERED = 1_000_000
"""Pieces of text whose ids a worker keeps at hand."""

PIECE = re.compile(rb" [^ \t-\r]{2,63}")
"""Pieces that can be encoded side by side, if no white space beyond ASCII ends them."""

MAGIC = b"TIDS"

_CODES = np.arange(256, dtype=np.uint8)
SIZES = np.stack([_CODES >> shift & 3 for shift in (0, 2, 4, 6)], axis=1) + np.uint8(1)
"""For each control byte the sizes of its four numbers."""
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)
"""What to keep of four bytes that begin with a number of each size."""


def pack(values: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers as control bytes followed by one to four bytes for each number."""
    values = values.astype("<u4")
    sizes = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = sizes - 1
    control = codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    used = np.arange(4, dtype=np.uint8) < sizes[:, None]
    return np.bitwise_or.reduce(control, axis=1).tobytes() + values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(data: np.ndarray, at: int, count: int) -> tuple[np.ndarray, int]:
    """The ``count`` numbers packed at byte ``at`` of ``data``, and where they end.

    At least three bytes have to follow them.
    """
    first = at + -(-count // 4)
    sizes = SIZES[data[at:first]].ravel()[:count]
    ends = first + np.cumsum(sizes, dtype=np.int64)
    fours = np.ndarray((len(data) - 3,), "<u4", data, strides=(1,))
    return fours[ends - sizes] & MASKS[sizes], int(ends[-1]) if count else first


class ByteBpe:
    """Encodes texts by a byte-level BPE tokenizer file; each distinct piece of text is encoded once.

    Texts are cut before spaces that follow a visible character, and before commas
    and full stops that follow a letter of ASCII. The tokenizer always ends a token
    there, and what follows doesn't depend on what stands before.
    """

    def __init__(self, rules: str):
        kind = json.loads(rules)
        split = kind["pre_tokenizer"] or {}
        if kind["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError("not a byte-level tokenizer that keeps texts as they are")
        if any(set(" ,.") & set(token["content"]) for token in kind["added_tokens"]):
            raise ValueError("a special token holds a space, comma or full stop")
        self._tokenizer = Tokenizer.from_str(rules)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        tokens = self._tokenizer.get_vocab(with_added_tokens=False)  # one letter stands for each byte
        sizes = {i: len(token) for token, i in tokens.items()}
        sizes |= {token["id"]: len(token["content"].encode()) for token in kind["added_tokens"]}
        self._sizes = np.zeros(max(sizes) + 1, np.int64)
        self._sizes[list(sizes)] = list(sizes.values())
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and how many each has. Null is empty."""
        data, bounds = text_bytes(texts)
        begins = self._cuts(data)
        begins[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(begins)
        offsets = np.append(starts, len(data)).astype(np.int64)
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        found = self._lookup(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        lists = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(sizes)), pa.array(np.frombuffer(b"".join(found), "<u4")))
        before = np.append(0, np.cumsum(sizes[coded.indices.to_numpy()]))
        return lists.take(coded.indices).flatten().to_numpy(), np.diff(before[np.searchsorted(starts, bounds)])

    @staticmethod
    def _cuts(data: np.ndarray) -> np.ndarray:
        """True where a piece begins; some places after a character of two or three bytes are left out."""
        cuts = np.zeros(len(data), bool)
        spaces = np.flatnonzero(data[3:] == 32) + 3
        last, wide = data[spaces - 1], data[spaces - 3]
        # White space beyond ASCII begins with one of these four bytes.
        cuts[spaces] = (last != 32) & ((last < 9) | (last > 13)) & (data[spaces - 2] != 0xC2) & ((wide < 0xE1) | (wide > 0xE3))
        stops = np.flatnonzero((data[1:] == 44) | (data[1:] == 46)) + 1
        cuts[stops] = ((data[stops - 1] | 32) >= 97) & ((data[stops - 1] | 32) <= 122)
        return cuts

    def _lookup(self, pieces: list[bytes]) -> list[bytes]:
        known = self._known
        new = {piece: b"" for piece in pieces if piece not in known}
        joint, alone = [], []
        for piece in new:
            sound = PIECE.fullmatch(piece) and piece[-2] != 0xC2 and not 0xE1 <= piece[-3] <= 0xE3
            (joint if sound else alone).append(piece)
        for i in range(0, len(joint), 20_000):
            part = joint[i : i + 20_000]
            ids = self._ids([b"".join(part)])[0]
            ends = 4 * np.searchsorted(np.cumsum(self._sizes[ids]), np.cumsum([*map(len, part)])) + 4
            packed, ends = ids.tobytes(), ends.tolist()
            new.update(zip(part, map(packed.__getitem__, map(slice, [0, *ends], ends))))
        new.update(zip(alone, (ids.tobytes() for ids in self._ids(alone))))
        found = [new[piece] if piece in new else known[piece] for piece in pieces]
        if len(known) + len(new) > REMEMBERED:
            self._known = known = dict(islice(known.items(), REMEMBERED // 2, None))  # without the oldest
        known.update((piece, ids) for piece, ids in new.items() if len(piece) <= 64)
        return found

    def _ids(self, pieces: list[bytes]) -> list[np.ndarray]:
        texts = [piece.decode() for piece in pieces]
        return [np.array(x.ids, "<u4") for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=1)
def _encoder(rules: str) -> ByteBpe:
    """One encoder for all tasks of a worker."""
    return ByteBpe(rules)


def _block(part: int, before: int, docs: pa.Array, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One block: its place, doc_ids, sizes, the ids by falling frequency, and the corpus in numbers of that list."""
    often = np.bincount(ids)
    ranked = np.argsort(-often, kind="stable")[: np.count_nonzero(often)]
    rank = np.zeros(len(often), np.uint32)
    rank[ranked] = np.arange(len(ranked))
    header = np.array([part, before, len(docs), len(ids), len(ranked)], "<i8")
    names = docs.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8")
    missing = np.packbits(docs.is_null().to_numpy(zero_copy_only=False))
    return b"".join([MAGIC, header.tobytes(), names.tobytes(), missing.tobytes(), counts.astype("<i8").tobytes(), pack(ranked), pack(rank[ids])])


def _blocks(content: bytes) -> Iterator[tuple[int, int, pa.Array, np.ndarray, np.ndarray]]:
    """(part, ids before, doc_ids, sizes, ids) of each block in a file."""
    data, at = np.frombuffer(content + bytes(3), np.uint8), 0
    while at < len(content):
        if content[at : at + 4] != MAGIC:
            raise ValueError(f"no block of token ids at byte {at}")
        part, before, n, size, distinct = np.frombuffer(content, "<i8", 5, at + 4).tolist()
        at += 44
        names = np.frombuffer(content, "<i8", n, at)
        missing = np.unpackbits(data[at + 8 * n : at + 8 * n + -(-n // 8)], count=n).astype(bool)
        at += 8 * n + -(-n // 8)
        counts = np.frombuffer(content, "<i8", n, at)
        ranked, at = unpack(data, at + 8 * n, distinct)
        ranks, at = unpack(data, at, size)
        yield part, before, pa.array(names, mask=missing), counts, ranked[ranks]
        at += 1  # the line end of the text writer


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every ``text`` of ``docs`` and write the ids, each document's followed by ``end_id``, under ``path``.

    ``tokenizer`` is the path of a byte-level tokenizer file on the driver. Its
    special tokens are recognised in the text, none are added. Documents follow each
    other by doc_id, null first, and are sorted in ranges, of which each task writes one.
    Null and empty texts have the end id only. Repeated rows are all written; those that
    share a doc_id stand in the order of a hash of their texts. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(shared.value), TaskContext.get().partitionId()
        before, size, waiting = 0, 0, []

        def block() -> pa.RecordBatch:
            docs, counts, ids = zip(*waiting)
            made = _block(part, before, pa.concat_arrays(docs), np.concatenate(counts), np.concatenate(ids))
            return pa.RecordBatch.from_arrays([pa.array([made], pa.binary())], ["block"])

        for batch in slices(batches):
            ids, counts = encoder.encode(batch.column("text"))
            with_end = np.insert(ids, np.cumsum(counts), end_id)
            waiting.append((batch.column("doc_id").cast(pa.int64()), counts + 1, with_end))
            size += len(with_end)
            if size >= BLOCK_IDS:
                yield block()
                before, size, waiting = before + size, 0, []
        if waiting:
            yield block()

    order = ["doc_id", F.xxhash64("text")]
    blocks = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(code, "block binary")
    # The text writer passes bytes on as they are and ends each row by a line feed.
    writer = blocks.select(F.col("block").cast("string").alias("value")).write
    writer.option("lineSep", "\n").option("maxRecordsPerFile", FILE_BLOCKS).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the files under ``path``: doc_id and ids (array of int, the end id included)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                for _, _, docs, counts, ids in _blocks(content.as_py()):
                    lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), pa.array(ids.view(np.int32)))
                    yield pa.RecordBatch.from_arrays([docs, lists], ["doc_id", "ids"])

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, "doc_id long, ids array<int>")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document stands in the files under ``path``, and a checksum, from reading all of them.

    Returns doc_id, start (the ids of all documents before it), n_tokens and
    ids_crc32 (of its ids as little-endian 32-bit integers).
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                for part, before, docs, counts, ids in _blocks(content.as_py()):
                    starts, data = np.cumsum(counts) - counts, memoryview(ids.tobytes())
                    sums = [crc32(data[4 * a : 4 * (a + n)]) for a, n in zip(starts.tolist(), counts.tolist())]
                    columns = [pa.array(np.full(len(docs), part)), docs, pa.array(before + starts), pa.array(counts), pa.array(sums, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").load(path).select("content")
    found = stored(files.mapInArrow(check, "part long, doc_id long, start long, n_tokens long, ids_crc32 long"), "token-index")
    # One row for each task that wrote.
    sizes = sorted(found.groupBy("part").agg(F.max(F.col("start") + F.col("n_tokens"))).collect())
    firsts = zip((part for part, _ in sizes), accumulate((size for _, size in sizes), initial=0))
    parts = F.broadcast(spark.createDataFrame([*firsts], "part long, first long"))
    return found.join(parts, "part").select("doc_id", (F.col("first") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
