"""Removal of word passages that an earlier document already has.

Runs of ``EDGE`` words are the edges of a De Bruijn graph over the corpus. Edges
are dealt out by the rarest word they contain (the longest, ties by hash), so
neighbouring edges of a text mostly stay together and travel as one piece with
the coordinates of the first. Edges of a word that is in very many texts are
dealt out one by one instead. Where an edge also starts in a document with a
smaller id it is repeated; repeated edges that follow each other compact to a
path, and the paths of a document meet again, by its coordinates, in a join with
its text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.llm.tables import sent_whole, written
from churnlake.llm.words import Texts, mix, small_batches

EDGE = 13
#: Edges are counted by this many classes of rarest words to find the frequent ones.
CLASSES = 1 << 16
_PATHS = "bucket int, ids binary, tags binary, starts binary, counts binary, edges binary"
_FIELDS = _PATHS.replace(" int", "").replace(" binary", "").split(", ")


def _packed(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of each value, all first bytes together: equal bytes then compress."""
    return values.view(np.uint8).reshape(len(values), -1)[:, :width].T.tobytes()


def _unpacked(rows: list[bytes], width: int, kind: type) -> np.ndarray:
    out = []
    for data in rows:
        values = np.zeros((len(data) // width, np.dtype(kind).itemsize), dtype=np.uint8)
        values[:, :width] = np.frombuffer(data, dtype=np.uint8).reshape(width, -1).T
        out.append(values.view(kind).ravel())
    return np.concatenate(out)


def _rarest_word(texts: Texts, hashes: np.ndarray) -> np.ndarray:
    """For each run of ``EDGE`` words, a number that its longest word determines."""
    length = np.minimum(texts.end - texts.start, 30).astype(np.uint64)
    low = ((np.uint64(31) - length) << np.uint64(59)) | (mix(hashes) >> np.uint64(5))
    size = 1
    while size < EDGE:
        step = min(size, EDGE - size)
        low = np.minimum(low[:-step], low[step:])
        size += step
    return low


def _first_id(edges: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each edge, the smallest document id that has it."""
    order = np.argsort(edges)
    ranked = edges[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    out = np.empty(len(ids), dtype=np.int64)
    out[order] = np.repeat(np.minimum.reduceat(ids[order], first), np.diff(first, append=len(order)))
    return out


def _path_starts(*changing: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Where a new path begins: a gap in the positions, or a change in another array."""
    new = np.ones(len(position), dtype=bool)
    new[1:] = position[1:] != position[:-1] + 1
    for values in changing:
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _class_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many edges each class of rarest words has in a batch."""
    for batch in small_batches(batches):
        texts = Texts(batch.column("text"))
        hashes = texts.hashes()
        at, _ = texts.windows(hashes, EDGE)
        if len(at):
            size = np.bincount((mix(_rarest_word(texts, hashes)[at]) % np.uint64(CLASSES)).astype(np.int64))
            found = np.flatnonzero(size)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(size[found])], ["class", "edges"])


def _frequent_classes(documents: DataFrame, buckets: int) -> np.ndarray:
    """Marks the classes with more edges than two average buckets, so at most half as many as there are buckets."""
    sizes = documents.select("text").mapInArrow(_class_sizes, "class long, edges long").groupBy("class").agg(F.sum("edges").alias("edges"))
    total = F.sum("edges").over(Window.partitionBy())
    frequent = np.zeros(CLASSES, dtype=bool)
    frequent[[r[0] for r in sizes.withColumn("total", total).filter(F.col("edges") * buckets > 2 * F.col("total")).select("class").collect()]] = True
    return frequent


def _edges(buckets: int, frequent: np.ndarray):
    """Paths of edges by bucket, and (without edges) the paths already known to be repeated."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = Texts(batch.column("text"))
            hashes = texts.hashes()
            at, edge = texts.windows(hashes, EDGE)
            if not len(at):
                continue
            of = texts.text_of[at]
            known = batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)[of]
            word = mix(_rarest_word(texts, hashes)[at])
            word = np.where(frequent[(word % np.uint64(CLASSES)).astype(np.int64)], mix(edge), word)
            bucket = (word // np.uint64(CLASSES) % np.uint64(buckets)).astype(np.int32)
            at, edge, of, bucket = at[known], edge[known], of[known], bucket[known]
            if not len(at):
                continue
            ids = batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False)
            tags = batch.column("tag").to_numpy(zero_copy_only=False)
            repeated = ids[of] > _first_id(edge, ids[of])
            bucket[repeated] = -1
            order = np.argsort(bucket, kind="stable")
            at, edge, of, bucket = at[order], edge[order], of[order], bucket[order]
            start = _path_starts(of, bucket, position=at)
            count = np.diff(start, append=len(at))
            head = bucket[start]
            rows = {name: [] for name in _FIELDS}
            for a, b in zip(first := np.flatnonzero(np.diff(head, prepend=-2)), [*first[1:], len(head)]):
                s = start[a:b]
                rows["bucket"].append(int(head[a]) if head[a] >= 0 else int(edge[0] % np.uint64(buckets)))
                rows["ids"].append(_packed(ids[of[s]], 8))
                rows["tags"].append(_packed(tags[of[s]], 2))
                rows["starts"].append(_packed(at[s] - texts.first[of[s]], 4))
                rows["counts"].append(_packed(count[a:b], 4))
                rows["edges"].append(_packed(edge[s[0]:s[0] + count[a:b].sum()], 7) if head[a] >= 0 else None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[name], pa.int32() if name == "bucket" else pa.binary()) for name in _FIELDS], _FIELDS)
    return split


def _spans(ids, tags, starts, counts) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(tags), pa.array(starts), pa.array(counts + EDGE - 1)],
                                      ["doc_id", "tag", "start", "length"])


def _resolve(rows: list[dict]) -> pa.RecordBatch:
    """The repeated paths among all edges of one bucket."""
    ids, tags, starts, counts, edges = (
        _unpacked([row[name] for row in rows], width, kind) for name, width, kind in (
            ("ids", 8, np.int64), ("tags", 2, np.int16), ("starts", 4, np.int64),
            ("counts", 4, np.int64), ("edges", 7, np.uint64)))
    path = np.repeat(np.arange(len(ids)), counts)
    position = np.arange(len(path)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[path]
    repeated = np.flatnonzero(ids[path] > _first_id(edges, ids[path]))
    path, position = path[repeated], position[repeated]
    start = _path_starts(path, position=position)
    of = path[start]
    return _spans(ids[of], tags[of], position[start], np.diff(start, append=len(path)))


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come ordered by bucket; only one bucket is held at a time."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if row["edges"] is None:
                yield _spans(*(_unpacked([row[name]], width, kind) for name, width, kind in (
                    ("ids", 8, np.int64), ("tags", 2, np.int16), ("starts", 4, np.int64), ("counts", 4, np.int64))))
                continue
            if held and held[0]["bucket"] != row["bucket"]:
                yield _resolve(held)
                held = []
            held.append(row)
    if held:
        yield _resolve(held)


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.withColumn("tag", F.pmod(F.xxhash64("text"), F.lit(1 << 15)).cast("short"))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """For each document with repeated passages: ``doc_id``, ``tag`` and ``spans`` (first word, number of words).

    ``tag`` tells apart rows that share a doc_id but not the text. Spans of a
    document may overlap.
    """
    spark = documents.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    buckets = 4 * partitions
    edges = _keyed(documents).mapInArrow(_edges(buckets, _frequent_classes(documents, buckets)), _PATHS)
    paths = edges.repartition(partitions, "bucket").sortWithinPartitions("bucket") \
        .mapInArrow(_repeated, "doc_id long, tag short, start long, length long")
    return written(paths.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("start", "length")).alias("spans")),
                   "passages")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        texts = Texts(batch.column("text"))
        data = texts.data.tobytes()
        n_removed, digests, left = [], [], []
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            a, b = int(texts.first[i]), int(texts.first[i + 1])
            text = data[texts.at[i]:texts.at[i + 1]]
            words = text.split()
            gone = 0
            if spans:
                change = np.zeros(b - a + 1, dtype=np.int64)
                np.add.at(change, [s["start"] for s in spans], 1)
                np.add.at(change, [s["start"] + s["length"] for s in spans], -1)
                keep = np.cumsum(change)[:-1] == 0
                gone = len(keep) - int(keep.sum())
                words = list(compress(words, keep.tolist()))
                edge = np.flatnonzero(np.diff(keep, prepend=False, append=False))
                at = np.append(texts.start[a:b], texts.at[i + 1])[edge]
                text = b"".join(data[s:e] for s, e in zip(at[::2].tolist(), at[1::2].tolist()))
            n_removed.append(gone)
            digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
            left.append(text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text"), pa.array(np.diff(texts.first)), pa.array(n_removed, pa.int64()),
             pa.array(digests, pa.string()), pa.array(left, pa.binary()).cast(pa.string())],
            ["doc_id", "text", "n_words", "n_removed", "kept_sha256", "kept_text"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """Each document (doc_id, text) without the passages that a document with a smaller id has.

    A word goes when a run of ``EDGE`` words that covers it also starts in a
    document with a smaller doc_id. Runs are judged on the texts as they came in.
    Returns ``doc_id``, ``text``, ``n_words``, ``n_removed``, ``kept_sha256`` (of
    the kept words joined by one space) and ``kept_text`` (with the white space it had).

    * NULL texts have no words; a text shorter than a run loses nothing.
    * A row with a NULL doc_id neither loses words nor makes others lose any.
    * Rows that share a doc_id do not repeat each other; each comes back once.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return _keyed(documents).join(repeated_passages(documents), ["doc_id", "tag"], "left") \
        .select("doc_id", "text", "spans").mapInArrow(
            _cut, "doc_id long, text string, n_words long, n_removed long, kept_sha256 string, kept_text string")


def cut_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages cut out of ``text``, rows and other columns unchanged.

    Odd rows count as in ``without_repeats``, and a NULL text comes back empty.
    Columns may have any name.
    """
    passages = sent_whole(repeated_passages(documents), 40 + 16 * F.size("spans"))
    keyed = documents.select(F.struct(*documents.columns).alias("row"), F.col("doc_id").cast("long"),
                             F.col("text").cast("string"))
    names = [f.name for f in documents.schema]
    joined = _keyed(keyed).join(passages, ["doc_id", "tag"], "left")
    rest = F.struct(*(F.col("row")[c].alias(c) for c in names if c != "text")).alias("rest")
    joined = joined.select("doc_id", "text", "spans", rest)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for piece in _cut(iter([batch])):
                yield pa.RecordBatch.from_arrays([batch.column("rest"), piece.column("kept_text")], ["rest", "text"])

    schema = joined.select("rest", "text").schema
    return joined.mapInArrow(cut, schema).select(
        *(F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in names))
