"""Ranked lexical search for many queries at once, with shared parts scored once.

Queries of one kind share many terms. Pairs of terms that stand together in
several queries are merged, then pairs of merged sets, and so on, which gives a
graph of shared term sets. For each document a set's partial score is summed once
from its two halves, and every query adds up the few sets that are left of it.

Queries are taken in blocks of bounded size against all documents. What a block
needs of the documents, how often each holds its terms, is stored once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.llm.tables import written
from churnlake.llm.words import Texts, small_batches

TOP = 50
QUERIES_PER_BLOCK = 2000
#: Partial scores held at once for a block, as documents times sets.
CELLS = 4 << 20
#: Groups that the best documents of a query are first looked for in.
SALTS = 64
#: A term is a run of ASCII letters and digits and of anything beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TERM_BYTES = np.arange(256, dtype=np.uint8)
_TERM_BYTES[[b for b in range(128) if not chr(b).isalnum()]] = 32


@dataclass
class SharedSets:
    """Sets are numbered: first the terms, then the merged ones, level by level."""

    terms: int
    #: For each level the two halves of each of its sets, all of lower levels.
    levels: list[tuple[np.ndarray, np.ndarray]]
    #: For each query the sets that make up its terms.
    queries: list[list[int]]

    @property
    def size(self) -> int:
        return self.terms + sum(len(left) for left, _ in self.levels)

    @property
    def additions(self) -> int:
        """Sums needed for a document to score all queries."""
        return self.size - self.terms + sum(len(q) - 1 for q in self.queries)


def mine_shared_sets(queries: list[list[int]], terms: int) -> SharedSets:
    """Merge terms that stand together in two or more queries, as long as there are any.

    Queries list distinct terms. Frequent terms come first in all of them, so that
    common ones lie side by side.
    """
    used = np.bincount(np.array([t for q in queries for t in q], dtype=np.int64), minlength=terms)
    queries = [sorted(q, key=lambda t: (-used[t], t)) for q in queries]
    levels, size = [], terms
    while True:
        pairs = np.array([pair for q in queries for pair in zip(q, q[1:])], dtype=np.int64).reshape(-1, 2)
        found, count = np.unique(pairs, axis=0, return_counts=True)
        shared = {(a, b): n for (a, b), n in zip(found.tolist(), count.tolist()) if n > 1}
        if not shared:
            return SharedSets(terms, levels, queries)
        number: dict[tuple[int, int], int] = {}
        merged = []
        for q in queries:
            out, i = [], 0
            while i < len(q):
                pair = tuple(q[i:i + 2])
                # The next pair overlaps this one; the more common of the two is merged.
                if shared.get(pair, 0) >= max(2, shared.get(tuple(q[i + 1:i + 3]), 0)):
                    out.append(number.setdefault(pair, size + len(number)))
                    i += 2
                else:
                    out.append(q[i])
                    i += 1
            merged.append(out)
        halves = np.array(list(number), dtype=np.int64)
        levels.append((halves[:, 0], halves[:, 1]))
        queries, size = merged, size + len(number)


def _hashes(terms: list[str]) -> np.ndarray:
    return Texts(pa.array(terms, pa.string())).hashes(lower=True)


def _count_terms(vocabulary: np.ndarray):
    """How many terms each text has, and how often those of the sorted ``vocabulary`` occur."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = Texts(batch.column("text"))
            texts.data = _TERM_BYTES[texts.data]
            hashes = texts.hashes(lower=True)
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[place] == hashes
            found, times = np.unique(texts.text_of[known] * len(vocabulary) + place[known], return_counts=True)
            bounds = pa.array(np.searchsorted(found, np.arange(texts.n + 1) * len(vocabulary)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(texts.first)),
                 pa.ListArray.from_arrays(bounds, pa.array((found % len(vocabulary)).astype(np.int32))),
                 pa.ListArray.from_arrays(bounds, pa.array(times.astype(np.int32)))],
                ["doc_id", "n", "terms", "times"])
    return count


def _scores(sets: SharedSets, weight: np.ndarray, of: np.ndarray, term: np.ndarray, times: np.ndarray,
            length: np.ndarray) -> np.ndarray:
    """The score of each query (row) in each document (column); ``of``, ``term`` and ``times`` list occurrences."""
    partial = np.zeros((sets.size, len(length)), dtype=np.int64)
    partial[term, of] = weight[term] * (1_000_000_000 * times // (1000 * times + 20 * length[of]))
    size = sets.terms
    for left, right in sets.levels:
        np.add(partial[left], partial[right], out=partial[size:size + len(left)])
        size += len(left)
    return np.stack([partial[q].sum(axis=0) for q in sets.queries])


def _best(query: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> np.ndarray:
    """Index of the ``top`` best entries of each query; equal scores go by ascending document."""
    order = np.lexsort((doc, -score, query))
    ranked = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < top]


def _rank(sets: SharedSets, weight: np.ndarray, documents: int, occurrences: int, top: int):
    """The best documents of each query among those of a task."""
    last = np.iinfo(np.int64).max

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, score, doc = (np.zeros(0, dtype=np.int64) for _ in range(3))
        least = np.ones(len(sets.queries), dtype=np.int64)
        step = max(1, CELLS // sets.size)
        for whole in batches:
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                n = batch.column("n").to_numpy()
                ids = batch.column("doc_id").fill_null(last).to_numpy(zero_copy_only=False)
                terms, times = (batch.column(c).flatten().to_numpy() for c in ("terms", "times"))
                of = np.repeat(np.arange(len(n)), batch.column("terms").value_lengths().to_numpy())
                found = _scores(sets, weight, of, terms, times.astype(np.int64), 50 + 50 * n * documents // occurrences)
                q, d = np.nonzero(found >= least[:, None])
                query, score, doc = (np.concatenate(x) for x in ((query, q), (score, found[q, d]), (doc, ids[d])))
                keep = _best(query, score, doc, top)
                query, score, doc = query[keep], score[keep], doc[keep]
                full = np.flatnonzero(np.bincount(query, minlength=len(least)) == top)
                least[full] = score[np.searchsorted(query, full, side="right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(doc, mask=doc == last), pa.array(score)],
                                         ["query", "doc_id", "score"])
    return rank


def _rank_block(documents: DataFrame, queries: list[list[str]], top: int) -> DataFrame:
    """The best documents of each query (its number in ``queries``)."""
    words = sorted({t for q in queries for t in q})
    hashes = _hashes(words)
    order = np.argsort(hashes)
    place = dict(zip((words[i] for i in order), range(len(words))))
    counted = written(documents.mapInArrow(_count_terms(hashes[order]), "doc_id long, n long, terms array<int>, times array<int>"),
                      "term-counts")
    total, occurrences = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator())
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(words))])
    sets = mine_shared_sets([[place[t] for t in q] for q in queries], len(words))
    best = counted.filter("size(terms) > 0").mapInArrow(_rank(sets, weight, total, max(occurrences, 1), top),
                                                        "query long, doc_id long, score long")
    order = F.desc("score"), F.asc_nulls_last("doc_id")
    for keys in (["query", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))], ["query"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= top)
    return best


def search(documents: DataFrame, queries: DataFrame, top: int = TOP, queries_per_block: int = QUERIES_PER_BLOCK) -> DataFrame:
    """The ``top`` best of all ``documents`` (doc_id, text) for each of ``queries`` (item_id, text).

    Terms weigh more the fewer documents hold them; further occurrences in one
    document add less and less, and long documents are held back. Returns
    ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` (above 0); equal scores
    go by ascending doc_id.

    * A term counts once however often a query repeats it. Rows that share an
      item_id are one query; rows with a NULL item_id are none.
    * A query without terms, or with none that a document holds, has no rows.
    * NULL and empty texts match nothing. A document with a NULL doc_id comes last
      among equal scores, and repeated documents are ranked as often as they come in.
    * Other columns are ignored; empty tables give an empty result.

    The driver holds the terms of one block of ``queries_per_block`` queries, never
    anything of all documents.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    lower = F.translate(F.col("text").cast("string"), _UPPER, _LOWER)
    terms = written(queries.filter("item_id IS NOT NULL").select(
        "item_id", F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term")).distinct(), "query-terms")
    ranked, after = [], F.lit(True)
    while ids := [r.item_id for r in terms.filter(after).select("item_id").distinct().orderBy("item_id").limit(queries_per_block).collect()]:
        number = {item_id: i for i, item_id in enumerate(ids)}
        block: list[list[str]] = [[] for _ in ids]
        for row in terms.filter(after & (F.col("item_id") <= ids[-1])).collect():
            block[number[row.item_id]].append(row.term)
        names = documents.sparkSession.createDataFrame(list(enumerate(ids)), terms.select(
            F.lit(0).cast("long").alias("query"), "item_id").schema)
        ranked.append(_rank_block(documents, block, top).join(F.broadcast(names), "query")
                      .select("item_id", "rank", "doc_id", "score"))
        after = F.col("item_id") > ids[-1]
    if not ranked:
        return terms.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score"))
    return reduce(DataFrame.union, ranked)
