"""Approximate nearest neighbours along shifted space-filling curves.

Each curve orders all vectors by the Hilbert position of a random projection of
their direction, shifted by a random offset, and is cut into ``RANGES`` ranges of
equal size. A query is compared with the vectors in its own range and the nearest
ones on both sides that hold any, further out where these have too few; what the curves find is merged and ranked by exact scores.
Vectors that are near in space are near on most curves, and the offsets keep any
one border from separating them on all.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.llm.tables import written

CURVES = 12
AXES = 4
BITS = 8
RANGES = 32
REACH = 2
BLOCK = 4096


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along a Hilbert curve of each row of ``cells`` (whole numbers below 2**bits).

    The number of columns times ``bits`` is at most 63.
    """
    x = cells.T.astype(np.int64).copy()
    level = 1 << (bits - 1)
    while level > 1:  # undo the turns of the curve, from the coarsest level down
        low = level - 1
        for i in range(len(x)):
            set_ = (x[i] & level) > 0
            swap = np.where(set_, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(set_, low, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], dtype=np.int64)
    level = 1 << (bits - 1)
    while level > 1:
        turn ^= np.where((x[-1] & level) > 0, level - 1, 0)
        level >>= 1
    x ^= turn
    key = np.zeros(x.shape[1], dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> bit & 1)
    return key


def _positions(size: int):
    """Each vector once for every curve, with its position there."""
    random = np.random.default_rng(7)
    axes = [np.linalg.qr(random.normal(size=(size, min(AXES, size))))[0] for _ in range(CURVES)]
    shifts = [random.uniform(-0.1, 0.1, a.shape[1]) for a in axes]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = np.array(batch.column("vector").to_pylist(), dtype=float)
            scale = np.sqrt(size) / 4 / np.linalg.norm(vectors / np.abs(vectors).max(axis=1)[:, None], axis=1)
            unit = vectors / np.abs(vectors).max(axis=1)[:, None] * scale[:, None]
            for curve in range(CURVES):
                cells = np.clip((unit @ axes[curve] + 0.5 + shifts[curve]) * 2**BITS, 0, 2**BITS - 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("vector"), batch.column("is_query"),
                     pa.array(np.full(len(unit), curve, dtype=np.int32)), pa.array(hilbert_keys(cells, BITS))],
                    ["vec_id", "vector", "is_query", "curve", "key"])
    return place


def _nearest(k: int):
    """The k best candidates in a block for each query there."""
    def rank(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy()
        out = {"query_id": [], "vec_id": [], "score": []}
        if asks.any() and not asks.all():
            vectors = np.array(group["vector"].tolist(), dtype=float)
            ids, queries, candidates = group["vec_id"].to_numpy(), vectors[asks], vectors[~asks]
            candidate_ids = ids[~asks]
            rough = queries @ candidates.T
            rough[ids[asks][:, None] == candidate_ids[None, :]] = -np.inf
            most = min(k, len(candidates))
            least = np.partition(rough, len(candidates) - most, axis=1)[:, len(candidates) - most]
            for i, query_id in enumerate(ids[asks].tolist()):
                margin = 1e-9 * max(1.0, abs(least[i])) if np.isfinite(least[i]) else 0.0
                near = np.flatnonzero((rough[i] >= least[i] - margin) & (rough[i] > -np.inf))
                score = (candidates[near] * queries[i]).sum(axis=1)  # equal vectors get equal scores
                best = np.lexsort((candidate_ids[near], -score))[:k]
                out["query_id"] += [query_id] * len(best)
                out["vec_id"] += candidate_ids[near[best]].tolist()
                out["score"] += score[best].tolist()
        return pd.DataFrame(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})
    return rank


def _in_reach(sizes: dict[int, int], k: int) -> dict[int, list[int]]:
    """The ranges that queries of each range are compared with, from the number of vectors in each.

    Empty ranges don't count. There are ``REACH`` on both sides, or as many as it
    takes to hold k vectors besides the query.
    """
    held, out = sorted(sizes), {}
    for i, at in enumerate(held):
        reach = REACH
        while sum(sizes[r] for r in held[max(0, i - reach):i + reach + 1]) <= k and reach < len(held):
            reach += 1
        out[at] = held[max(0, i - reach):i + reach + 1]
    return out


def nearest_neighbours(embeddings: DataFrame, k: int = 20, every: int = 20) -> DataFrame:
    """The k nearest vectors found for each query, by largest inner product.

    Queries are the rows of ``embeddings`` (vec_id, embedding) whose vec_id is
    divisible by ``every``; candidates are all rows with another vec_id. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller
    vec_id. Vectors that are NULL, zero, of an unusual length, or hold a NULL or
    non-finite component take no part, nor do rows with a NULL vec_id; rows that
    repeat a vec_id count once in a result.

    A range has a fixed share of all vectors, so that the share of neighbours
    found does not fall as the table grows. It is compared in blocks of at most
    about ``BLOCK`` candidates, also where very many vectors are equal.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    valid = embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector")) \
        .filter(F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    size = valid.agg(F.mode(F.size("vector"))).first()[0] or 1
    valid = valid.filter(F.size("vector") == size).withColumn("is_query", F.col("vec_id") % every == 0)
    placed = written(valid.mapInArrow(
        _positions(size), "vec_id long, vector array<double>, is_query boolean, curve int, key long"), "curves")
    bounds = placed.groupBy("curve").agg(F.percentile_approx(
        "key", [i / RANGES for i in range(1, RANGES)], 10_000).alias("bounds"))
    ranged = placed.join(F.broadcast(bounds), "curve").withColumn(
        "range", F.size(F.filter("bounds", lambda b: b < F.col("key")))).drop("bounds", "key")

    sizes, asking = {}, Counter()
    counts = ranged.groupBy("curve", "range").agg(
        F.count("*").alias("n"), F.count_distinct("vec_id").alias("vectors"), F.sum(F.col("is_query").cast("int")).alias("asking")).collect()
    for r in counts:
        sizes.setdefault(r["curve"], {})[r["range"]] = r["vectors"]
    reached = {(curve, at): near for curve, held in sizes.items() for at, near in _in_reach(held, k).items()}
    for r in counts:
        asking.update({(r["curve"], near): r["asking"] for near in reached[r["curve"], r["range"]]})
    table = lambda rows, schema: F.broadcast(placed.sparkSession.createDataFrame(rows, schema))
    blocks = table([(r["curve"], r["range"], math.ceil(r["n"] / BLOCK), math.ceil(asking[r["curve"], r["range"]] / BLOCK)) for r in counts],
                   "curve int, range int, n_blocks int, n_asking int")
    reached = table([(*at, near) for at, near in reached.items()], "curve int, range int, near array<int>")
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every_one = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    candidates = ranged.join(blocks, ["curve", "range"]).filter("n_asking > 0").select(
        "curve", "range", deal("n_blocks").alias("block"), every_one("n_asking").alias("asking"),
        F.lit(False).alias("asks"), "vec_id", "vector")
    queries = ranged.filter("is_query").join(reached, ["curve", "range"]).withColumn("range", F.explode("near")) \
        .join(blocks, ["curve", "range"]).select(
            "curve", "range", every_one("n_blocks").alias("block"), deal("n_asking").alias("asking"),
            F.lit(True).alias("asks"), "vec_id", "vector")
    found = candidates.union(queries).groupBy("curve", "range", "block", "asking").applyInPandas(
        _nearest(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")) \
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
