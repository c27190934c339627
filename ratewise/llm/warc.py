"""Web archives (WARC): a writer that stores equal payloads once, and a reader that survives damage."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.tables import stored

FILE_BYTES = 8 << 20
"""Size of one archive file, about. The reader holds one file at a time."""

VERSION = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER = b"\x1f\x8b\x08"


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a null value leaves out its line, and line breaks in a value become spaces."""
    named = [F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n")) for name, value in fields]
    return F.array_join(F.array_compact(F.array(*named)), "")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 1000) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) to WARC files under ``path``.

    The payload is the html in UTF-8; null is empty. Of the pages with equal
    payloads of ``least_bytes`` or more, that with the largest page_id is stored as
    a response, and the others refer to it as revisits. A revisit has no payload,
    but tells its size and digest. page_id should identify a page; of repeated
    rows each gets a record.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"size": F.octet_length("payload"), "digest": F.sha1("payload")})
    totals = pages.agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).first()
    copies = pages.where(F.col("size") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Stored, so that the join moves the pages only if there are many groups of copies.
    copies = stored(copies, "copies").withColumnRenamed("digest", "_digest")
    same = (F.col("digest") == F.col("_digest")) & (F.col("size") >= least_bytes)
    pages = pages.join(copies, same, "left")
    revisit = F.coalesce(F.col("original") != F.col("page_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    block = F.when(revisit, F.lit("")).otherwise(F.concat(http, "payload"))
    header = _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), "page_id", F.lit(">"))),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Block-Digest", F.concat(F.lit("sha1:"), F.sha1("block"))),
        ("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), "original", F.lit(">")))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("X-Payload-Length", F.col("size")),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length("block")))
    # The text writer ends each row by a line feed, the last byte of a record.
    record = F.concat(F.lit("WARC/1.1\r\n"), header, F.lit("\r\n"), "block", F.lit("\r\n\r"))
    each = max(1, int(FILE_BYTES * totals["n"] / max(totals["bytes"] or 0, 1)))
    writer = pages.withColumn("block", block).select(record.alias("value")).write
    writer.option("lineSep", "\n").option("maxRecordsPerFile", each).text(path)


class Damaged(ValueError):
    """A record that fails a check."""


def _record(data: memoryview, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and end of the record that begins at ``at``; raises Damaged if any check fails."""
    if not VERSION.match(data, at):
        raise Damaged("no version line")
    end = _find(data, b"\r\n\r\n", at)
    if end < 0:
        raise Damaged("unfinished header")
    headers = {}
    for line in bytes(data[at:end]).decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            raise Damaged("bad header line")
        headers[name.strip().lower()] = value.strip()
    if not headers.get("content-length", "").isdigit():
        raise Damaged("no length")
    start = end + 4
    stop = start + int(headers["content-length"])
    if bytes(data[stop : stop + 4]) != b"\r\n\r\n":
        raise Damaged("wrong length")
    block = bytes(data[start:stop])
    kind, _, digest = headers.get("warc-block-digest", "").partition(":")
    if kind == "sha1" and len(digest) == 40 and sha1(block).hexdigest() != digest.lower():
        raise Damaged("wrong digest")
    return headers, block, stop + 4


def _find(data: memoryview, what: bytes, at: int) -> int:
    found = re.compile(re.escape(what)).search(data, at)
    return found.start() if found else -1


def _member(data: memoryview, at: int) -> tuple[bytes, int]:
    """The content and the end of the gzip member that begins at ``at``; raises Damaged if its checksum fails."""
    unpack, content, end = zlib.decompressobj(31), [], at
    try:
        while not unpack.eof and end < len(data):
            content.append(unpack.decompress(data[end : end + 65536]))
            end = min(end + 65536, len(data))
    except zlib.error as error:
        raise Damaged("bad member") from error
    if not unpack.eof:
        raise Damaged("unfinished member")
    return b"".join(content), end - len(unpack.unused_data)


def _unpacked(content: bytes) -> Iterator[tuple[dict[str, str] | None, bytes, str | None]]:
    """(headers, block, error) of the records in a sound gzip member, and of each gap between valid ones."""
    view, at, gap, error = memoryview(content), 0, None, None
    while at < len(content):
        try:
            headers, block, end = _record(view, at)
        except Damaged as wrong:
            if gap is None:
                gap, error = at, str(wrong)
            following = VERSION.search(content, at + 1)
            at = following.start() if following else len(content)
            continue
        if gap is not None:
            yield None, b"", f"{error}: bytes {gap} to {at} of the unpacked member"
            gap = None
        yield headers, block, None
        at = end
    if gap is not None:
        yield None, b"", f"{error}: bytes {gap} to {at} of the unpacked member"


def salvage(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes, str | None]]:
    """All that can be read of an archive: (offset, length, headers, block, error).

    Records have headers and a block. After a record or gzip member that fails a
    check, the next valid one is searched for; the bytes between come as one gap,
    with the first error and no headers. Offsets are those in the file; records of
    one gzip member share its offset and length, also with the gaps between them,
    whose errors tell the place in the unpacked member.
    """
    view, at, gap, error = memoryview(data), 0, None, None
    starts = re.compile(VERSION.pattern + b"|" + re.escape(MEMBER))
    while at < len(data):
        try:
            if data.startswith(MEMBER, at):
                content, end = _member(view, at)
                found = list(_unpacked(content))
            else:
                headers, block, end = _record(view, at)
                found = [(headers, block, None)]
        except Damaged as wrong:
            if gap is None:
                gap, error = at, str(wrong)
            following = starts.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if found and all(wrong for _, _, wrong in found):  # no record in this member: it is part of a gap
            if gap is None:
                gap, error = at, found[0][2]
            at = end
            continue
        if gap is not None:
            yield gap, at - gap, None, b"", error
            gap = None
        for headers, block, wrong in found:
            yield at, end - at, headers, block, wrong
        at = end
    if gap is not None:
        yield gap, len(data) - gap, None, b"", error


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of the WARC files under ``path``, plain or gzipped.

    Returns archive (the file), offset, length, headers (names in lower case),
    payload (the block without its HTTP header) and error. A row with an error is
    a byte range that could not be read; its headers are null. A file is read by
    one task and has to fit its memory.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.map_(pa.string(), pa.string()), pa.binary(), pa.string()]
        names = ["archive", "offset", "length", "headers", "payload", "error"]
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                rows = []
                for offset, length, headers, block, error in salvage(content.as_py()):
                    if headers and headers.get("content-type", "").startswith("application/http"):
                        block = block.partition(b"\r\n\r\n")[2]
                    rows.append((name.as_py(), offset, length, headers and list(headers.items()), block, error))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds], names)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, "archive string, offset long, length long, headers map<string,string>, payload binary, error string")
