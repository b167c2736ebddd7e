"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

A text is the set of its distinct five-word shingles (A-Z lower-cased). Its
sketch has one coordinate per bin: in each round every shingle is hashed to a
bin and a value, each bin keeps the smallest value of the earliest round that
reached it, and rounds go on until every bin is filled; from round ``BINS`` on,
a round serves one bin alone, so filling always ends. Two sets agree in a
coordinate with a probability equal to their similarity, with the concentration
of independent hash functions but in near-linear time.

Texts that share all coordinates of a band lie in one bucket. Each is compared
with the bucket's most central text, which settles nearly all groups in one pass.
What that leaves open inside a bucket is compared exactly, in blocks. A link
counts only after comparing the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.components import components
from churnlake.llm.tables import sent_whole, written
from churnlake.llm.words import Texts, mix, small_batches

SHINGLE = 5
BANDS = 24
ROWS = 4
BINS = BANDS * ROWS
SALTS = 64
BLOCK_ROWS = 512
BLOCK_BYTES = 4 << 20
_EMPTY = np.uint64(2**64 - 1)
_VALUE = np.uint64(2**55 - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.arange(1, 2 * BINS + 1, dtype=np.uint64) * _ODD


def shingle_sets(texts: Texts, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text: the text's index, and the shingle's hash.

    A text of fewer words than a shingle has one element, its whole sequence.
    """
    words = texts.hashes(lower=True)
    count = np.diff(texts.first)
    owner, value = [], []
    for k in range(1, size + 1):
        at, hashed = texts.windows(words, k)
        of = texts.text_of[at]
        if k < size:
            whole = count[of] == k
            of, hashed = of[whole], hashed[whole]
        owner.append(of)
        value.append(hashed)
    owner, value = np.concatenate(owner), np.concatenate(value)
    _, keep = np.unique(mix(value + owner.astype(np.uint64) * _ODD), return_index=True)
    return owner[keep], value[keep]


def sketch(owner: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """The similarity sketch of each of n sets, a row of ``BINS`` coordinates."""
    out = np.full((n, BINS), _EMPTY)
    flat = out.ravel()
    for i in range(2 * BINS):
        if not len(owner):
            break
        hashed = mix(value ^ _SEEDS[i])
        bin_ = ((hashed >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64) \
            if i < BINS else i - BINS
        np.minimum.at(flat, owner * BINS + bin_, np.uint64(i << 55) | (mix(hashed) & _VALUE))
        open_ = (out == _EMPTY).any(axis=1)[owner]
        owner, value = owner[open_], value[open_]
    return out


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit key for each set and band; equal keys mean equal coordinates."""
    grouped = sketches.reshape(len(sketches), BANDS, ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)[None, :] * _ODD
    for r in range(ROWS):
        keys = mix(keys ^ grouped[:, :, r])
    return keys


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        texts = Texts(batch.column("text"))
        owner, value = shingle_sets(texts)
        set_id = _set_ids(owner, value, texts.n)
        keys = band_keys(sketch(owner, value, texts.n)).view(np.int64)
        bands = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)), keys.ravel())
        size = np.bincount(owner, minlength=texts.n)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text"), pa.array(size), pa.array(set_id, mask=size == 0), bands],
            ["doc_id", "text", "n_shingles", "set_id", "bands"])


def _set_ids(owner: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """A number for each shingle set, the same for equal sets."""
    total = np.zeros(n, dtype=np.uint64)
    np.add.at(total, owner, mix(value))
    return mix(total).view(np.int64)


def _similar(percent: int):
    """Keep the pairs whose full shingle sets are at least ``percent`` % similar."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text_a", 1 << 20):
            n = batch.num_rows
            owner, value = shingle_sets(Texts(pa.concat_arrays([batch.column("text_a"), batch.column("text_b")])))
            size = np.bincount(owner, minlength=2 * n)
            pair = owner % n
            key = mix(value + pair.astype(np.uint64) * _ODD)
            order = np.argsort(key)
            twice = order[1:][key[order[1:]] == key[order[:-1]]]
            shared = np.bincount(pair[twice], minlength=n)
            union = size[:n] + size[n:] - shared
            yield batch.select(["a", "b"]).filter(pa.array((100 * shared >= percent * union) & (union > 0)))
    return check


def shared_counts(owner: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """How many shingles each two of n sets share, as an n x n matrix."""
    _, code, times = np.unique(value, return_inverse=True, return_counts=True)
    common = times > 1
    owner, code = owner[common[code]], (np.cumsum(common) - 1)[code[common[code]]]
    order = np.argsort(code)
    owner, code = owner[order], code[order]
    out = np.zeros((n, n), dtype=np.float32)
    width = 2048
    for low in range(0, int(common.sum()), width):
        part = slice(*np.searchsorted(code, [low, low + width]))
        holds = np.zeros((n, width), dtype=np.float32)
        holds[owner[part], code[part] - low] = 1
        out += holds @ holds.T
    return out.astype(np.int64)


def _links_in_block(percent: int):
    """Links between a block's open texts and its other texts, one for each group that a text reaches."""
    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        n = block.num_rows
        owner, value = shingle_sets(Texts(pa.concat_arrays(block.column("text").chunks)))
        size = np.bincount(owner, minlength=n)
        shared = shared_counts(owner, value, n)
        root = block.column("root").to_numpy()
        asks, answers = (block.column(c).to_numpy() for c in ("asks", "answers"))
        similar = 100 * shared >= percent * (size[:, None] + size[None, :] - shared)
        a, b = np.nonzero(similar & (root[:, None] != root[None, :]) & asks[:, None] & answers[None, :])
        links = np.unique(np.stack([root[a], root[b]], axis=1), axis=0)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})
    return compare


def _links_to_centres(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) of the members of each bucket with its centre, the member that meets most others.

    A centre may serve very many texts, so its text is dealt out in up to ``SALTS`` copies.
    """
    centres = members.groupBy("key").agg(F.max(F.struct("met", "set_id")).alias("centre"))
    pairs = written(
        members.join(centres, "key").select(F.col("set_id").alias("a"), F.col("centre.set_id").alias("b"))
        .filter("a != b").distinct().withColumn("salt", F.pmod(F.xxhash64("a"), F.lit(SALTS))), "pairs")
    left = texts.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("text").alias("text_b"))
    right = pairs.select("b", "salt").distinct().join(right, "b")
    return pairs.join(left, "a").join(right, ["b", "salt"]) \
        .filter(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)") \
        .select("a", "b", "text_a", "text_b").mapInArrow(_similar(percent), "a long, b long")


def _links_left(members: DataFrame, roots: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """All links between groups that still share a bucket, as pairs of roots (a, b).

    The texts outside the group of a bucket's centre are compared with the whole
    bucket. Both sides are cut into blocks of about ``BLOCK_ROWS`` texts or
    ``BLOCK_BYTES``, and each two blocks meet in a task of their own.
    """
    rooted = members.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .withColumn("root", F.coalesce("root", "set_id"))
    buckets = rooted.groupBy("key").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.max(F.struct("met", "set_id", "root")).alias("centre"),
        F.count("*").alias("n"), F.sum("bytes").alias("bytes"), F.bit_xor(F.xxhash64("set_id")).alias("same"))
    parts = F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.col("bytes") / BLOCK_BYTES))
    buckets = written(buckets.filter("low < high AND n > 2").dropDuplicates(["n", "same"])
                      .select("key", F.col("centre.root").alias("main"), parts.alias("parts")), "open-buckets")
    cells = """array_union(
        transform(sequence(0, parts - 1), i -> i * parts + own),
        if(root != main, transform(sequence(0, parts - 1), i -> own * parts + i), array()))"""
    placed = rooted.join(buckets, "key").withColumn("own", F.expr("pmod(xxhash64(set_id), parts)")) \
        .withColumn("cell", F.explode(F.expr(cells))) \
        .select("key", "cell", "set_id", "root", F.expr("root != main AND cell div parts = own").alias("asks"),
                F.expr("cell % parts = own").alias("answers"))
    return placed.join(texts.select("set_id", "text"), "set_id").groupBy("key", "cell") \
        .applyInArrow(_links_in_block(percent), "a long, b long")


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Near-duplicate groups of ``documents`` (doc_id: long, text: string).

    Two texts are linked when their shingle sets have 100 * intersection >=
    ``percent`` * union; a group is everything that links connect. One row comes
    back for each input row: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (the group's smallest doc_id) and ``kept`` (it is the
    document's own).

    * A text without words, or a NULL text, is linked with nothing.
    * A row with a NULL doc_id comes back with a NULL component_id, and kept.
    * Repeated rows come back as often as they came in; other columns are ignored.
    * An empty table gives an empty result.

    Exact copies collapse to one member first. The first pass compares each text
    with at most one other for each of its ``BANDS`` buckets. The second finds
    every link that is left between texts of one bucket; its work grows with the
    texts outside the bucket's main group times the size of the bucket.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = written(documents.mapInArrow(
        _signatures, "doc_id long, text string, n_shingles long, set_id long, bands array<long>"), "signatures")
    known = signed.filter("set_id IS NOT NULL AND doc_id IS NOT NULL")
    sets = written(known.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), "sets")
    one_each = known.join(sets, ["set_id", "doc_id"]).dropDuplicates(["set_id", "doc_id"])
    members = written(one_each.select("set_id", F.octet_length("text").alias("bytes"), F.explode("bands").alias("key")), "bands")
    shared = members.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    members = written(members.join(shared, "key"), "members")
    met = written(members.groupBy("set_id").agg(F.sum("n").alias("met")), "met")
    members = written(members.drop("n").join(met, "set_id"), "ranked-members")
    texts = written(known.join(sets, ["set_id", "doc_id"]).join(met, "set_id", "left_semi")
                    .dropDuplicates(["set_id", "doc_id"]).select("set_id", F.col("n_shingles").alias("n"), "text"), "texts")

    roots = written(components(written(_links_to_centres(members, texts, percent), "links")), "roots")
    joined = components(written(_links_left(members, roots, texts, percent), "links-left")) \
        .select(F.col("node").alias("root"), F.col("root").alias("top"))
    grouped = written(sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
                      .withColumn("root", F.coalesce("root", "set_id")).join(joined, "root", "left")
                      .select("set_id", "doc_id", "copies", F.coalesce("top", "root").alias("root")), "groups")
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"), F.sum("copies").alias("size")) \
        .filter("size > 1").drop("size")
    component = written(grouped.join(smallest, "root").select("set_id", "component_id"), "components")
    return signed.select("doc_id", "n_shingles", "set_id").join(component, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
        .alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_one_of_each(documents: DataFrame, percent: int = 75) -> DataFrame:
    """``documents`` without all but one document of each near-duplicate group, columns unchanged.

    The document with the smallest doc_id stays. Rows that share a doc_id count as
    one document: they stay or go together. Rows without a doc_id, and texts that are
    NULL or without words, always stay.
    """
    dropped = written(near_duplicates(documents, percent).filter("NOT kept").select("doc_id").distinct(), "dropped")
    return documents.join(sent_whole(dropped, 32), "doc_id", "left_anti").select(documents.columns)
