"""WARC archives of web pages: written by Spark tasks, read back record by record.

Every record is a gzip member of its own, so a reader can start at any member
and a broken one costs a single record. Pages with equal payloads are stored
once; the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.tables import new_folder, written
from churnlake.llm.words import small_batches

MIN_SHARED = 1000
ARCHIVE_BYTES = 16 << 20
READ_BYTES = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MEMBERS = "page_id long, url string, digest string, size long, member binary"
_RECORDS = "record_id string, record_type string, url string, payload_bytes long, payload_digest string, " \
           "refers_to string, payload binary"
_FIELDS = [f.split()[0] for f in _RECORDS.split(", ")]


def _member(kind: str, page_id: int | None, url: str | None, digest: str, size: int, payload: bytes,
            refers_to: int | None = None) -> bytes:
    """One record, compressed as one gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(http) + len(payload)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(url.splitlines()))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return b"".join((packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + http), packer.compress(payload),
                     packer.compress(b"\r\n\r\n"), packer.flush()))


def _responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "html"):
        rows = []
        for page_id, url, html in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html"))):
            payload = (html or "").encode()
            digest = hashlib.sha1(payload).hexdigest()
            rows.append((page_id, url, digest, len(payload),
                         _member("response", page_id, url, digest, len(payload), payload)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()))],
            ["page_id", "url", "digest", "size", "member"])


def _archived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records as they are written: the archive each belongs to, and its bytes but for a closing zero."""
    task, archive, total = TaskContext.get().partitionId(), 0, 0
    for batch in small_batches(batches, "member"):
        names, data = [], []
        for row in batch.to_pylist():
            member, kept = row["member"], row["kept_page"]
            if kept is not None and row["page_id"] != kept:
                member = _member("revisit", row["page_id"], row["url"], row["digest"], row["size"], b"", kept)
            if member[-1]:  # only a record of 16 MiB or more does not end in a zero: close it with an empty member
                member += zlib.compressobj(3, zlib.DEFLATED, 31).flush()
            if total and total + len(member) > ARCHIVE_BYTES:
                archive, total = archive + 1, 0
            total += len(member)
            names.append(f"{task:06d}-{archive:04d}")
            data.append(member[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(data, pa.binary())], ["archive", "data"])


def write_warc(pages: DataFrame, path: str) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) to WARC archives below ``path``.

    Of the pages with the same payload of at least ``MIN_SHARED`` bytes, that
    with the largest page_id becomes a ``response`` and the others ``revisit``
    it; rows that share this page_id all stay responses. A NULL html is an empty
    payload. Archives hold about ``ARCHIVE_BYTES`` each.

    Spark's text writer puts the archives into any file system it knows: each
    gzip member ends in a zero byte, which serves as the line separator.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    shared = written(pages.filter(F.octet_length("html") >= MIN_SHARED).groupBy(F.sha1("html").alias("digest"))
                     .agg(F.max("page_id").alias("kept_page"), F.count("*").alias("n")).filter("n > 1").drop("n"), "shared")
    pages.mapInArrow(_responses, _MEMBERS).join(shared, "digest", "left") \
        .select("page_id", "url", "digest", "size", "member", "kept_page") \
        .mapInArrow(_archived, "archive string, data binary") \
        .select("archive", F.col("data").cast("string").alias("value")) \
        .write.partitionBy("archive").option("lineSep", "\0").text(path)


def _members_of(data: memoryview) -> Iterator[Iterator[bytes]]:
    """The gzip members of an archive, each as a stream of decompressed pieces."""
    at = 0
    while at < len(data):
        unpacker = zlib.decompressobj(31)

        def pieces() -> Iterator[bytes]:
            nonlocal at
            while not unpacker.eof:
                if at >= len(data):
                    raise ValueError("the archive ends within a record")
                taken = data[at:at + READ_BYTES]
                at += len(taken)
                yield unpacker.decompress(taken)
            at -= len(unpacker.unused_data)

        stream = pieces()
        yield stream
        for _ in stream:
            pass


def _head(stream: Iterator[bytes], held: bytes) -> tuple[dict[str, str], int, bytes]:
    """Header fields up to the empty line, the header's length, and what was read beyond it."""
    while (end := held.find(b"\r\n\r\n")) < 0:
        held += next(stream)
    lines = held[:end].decode().split("\r\n")
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in lines[1:])}, end + 4, held[end + 4:]


def read_records(data: bytes, payloads: bool = False) -> Iterator[tuple]:
    """The records of one archive in order, each checked against its length and digest."""
    for stream in _members_of(memoryview(data)):
        started = next((piece for piece in stream if piece), None)
        if started is None:
            continue
        warc, _, block = _head(stream, started)
        http, length, body = _head(stream, block)
        left, sha, kept, size = int(warc["content-length"]) - length, hashlib.sha1(), [], 0
        while True:
            part = body[:left - size]
            sha.update(part)
            size += len(part)
            if payloads:
                kept.append(part)
            if size == left:
                break
            body = next(stream)
        digest = warc["warc-payload-digest"].removeprefix("sha1:")
        revisit = warc["warc-type"] == "revisit"
        if not revisit and (sha.hexdigest() != digest or size != int(http["content-length"])):
            raise ValueError(f"record {warc['warc-record-id']} does not match its digest")
        yield (warc["warc-record-id"].strip("<>"), warc["warc-type"], warc.get("warc-target-uri"),
               int(http["content-length"]), digest, warc["warc-refers-to"].strip("<>") if revisit else None,
               b"".join(kept) if payloads and not revisit else None)


def read_warc(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """The records of all archives below ``path``; ``payloads`` adds the stored payloads.

    A revisit reports the size and digest of the payload it refers to. A record
    that is cut short, or does not match its digest, raises an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for row in read_records(content.as_buffer(), payloads):
                    rows.append(row)
                    size += len(row[-1] or b"") + 500
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], _FIELDS)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], _FIELDS)

    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path) \
        .select("content").mapInArrow(read, _RECORDS)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared folder and report each record as read back."""
    path = new_folder(pages.sparkSession, "warc")
    write_warc(pages, path)
    page = r"urn:page:(-?\d+)"
    number = lambda c: F.nullif(F.regexp_extract(c, page, 1), F.lit("")).cast("long")
    return read_warc(pages.sparkSession, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "url")
