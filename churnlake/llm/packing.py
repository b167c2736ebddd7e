"""Packing documents into training sequences with minimum bin slack.

A document is cut into full sequences and a remainder. Remainders are packed by
their lengths alone: from the histogram of remaining lengths, subset-sum dynamic
programming over bit sets picks the lengths that fill a sequence closest to its
capacity, and that pattern is used as often as the counts allow. The plan has at
most a few thousand patterns whatever the number of documents; each piece then
finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.llm.tables import written
from churnlake.llm.vocabularies import load_encoding
from churnlake.llm.words import small_batches

CAPACITY = 1024
END = 0


def best_filling(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill ``capacity`` best, the longest length at least once."""
    longest = max(counts)
    room = capacity - longest
    reached, steps = 1, []
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        take = 1
        while left > 0:
            take = min(take, left)
            steps.append((length, take, reached))
            reached |= (reached << length * take) & ((1 << room + 1) - 1)
            left, take = left - take, take * 2
        if reached >> room:
            break
    total, used = reached.bit_length() - 1, {longest: 1}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            used[length] = used.get(length, 0) + take
    return used


def packing_plan(counts: dict[int, int], capacity: int) -> tuple[list[tuple], int]:
    """Where the pieces of each length go, and the number of sequences.

    Rows: length, first rank, rank after the last, pieces of this length in a
    sequence, first sequence, offset in the sequence.
    """
    counts = {length: n for length, n in counts.items() if n}
    rank, rows, sequence = dict.fromkeys(counts, 0), [], 0
    while counts:
        used = best_filling(counts, capacity)
        times = min(counts[length] // n for length, n in used.items())
        offset = 0
        for length, n in used.items():
            rows.append((length, rank[length], rank[length] + n * times, n, sequence, offset))
            rank[length] += n * times
            offset += n * length
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        sequence += times
    return rows, sequence


def _cut(vocabulary: str, capacity: int, with_ids: bool):
    """Documents as full sequences and a remainder, with the rank of each within its task."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoding(vocabulary).encode_ordinary
        task, full, of_length = TaskContext.get().partitionId(), 0, np.zeros(capacity, dtype=np.int64)
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.array([*encode(text or ""), END], dtype="<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    length = len(piece)
                    if length == capacity:
                        rank, full = full, full + 1
                    else:
                        rank = of_length[length]
                        of_length[length] += 1
                    data = piece.tobytes()
                    rows.append((doc_id, start, length, zlib.crc32(data), len(ids), task, rank,
                                 piece.astype(np.int32) if with_ids else None))
            kinds = [*[pa.int64()] * 7, pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], _PIECE)
    return cut


_PIECE = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "rank", "ids"]


def pack(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pack ``documents`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    A document is its ids by the vocabulary file at that path, then id 0; a NULL
    text is just that id. Returns a row for each piece: ``doc_id``, ``start`` (ids
    of the document before it), ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` (place in the sequence, without gaps from 0),
    and with ``with_ids`` the ids themselves. Rows that repeat a document are
    packed as documents of their own.
    """
    pieces = written(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(_cut(vocabulary, capacity, with_ids), ", ".join(f"{c} long" for c in _PIECE[:-1]) + ", ids array<int>"),
        "pieces")
    if not with_ids:
        pieces = pieces.drop("ids")
    per_task = pieces.groupBy("length", "task").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = written(per_task.select("length", "task", "count", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")),
                      "ranks")
    counts = {row["length"]: row["n"] for row in earlier.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    n_full = counts.pop(capacity, 0)
    rows, _ = packing_plan(counts, capacity)
    rows = [(length, a, b, n, sequence + n_full, offset) for length, a, b, n, sequence, offset in rows]
    plan = documents.sparkSession.createDataFrame(
        [(capacity, 0, n_full, 1, 0, 0), *rows],
        "length long, first_rank long, end_rank long, n long, first_sequence long, first_offset long")
    ranked = pieces.join(earlier.drop("count"), ["length", "task"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    nth = F.col("rank") - F.col("first_rank")
    return ranked.join(F.broadcast(plan), (ranked.length == plan.length) & (ranked["rank"] >= plan.first_rank)
                       & (ranked["rank"] < plan.end_rank)).select(
        "doc_id", "start", ranked.length, "ids_crc32", "doc_tokens",
        (F.col("first_sequence") + F.floor(nth / F.col("n"))).alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("n") * plan.length).alias("offset"), *(["ids"] if with_ids else []))
