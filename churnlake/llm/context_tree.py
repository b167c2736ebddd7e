"""Language-model scores by context-tree weighting over bytes.

A text is its words, A-Z lower-cased, with one space between and a line feed at
the end. Each byte is eight binary decisions; for every context of up to ``DEPTH``
earlier bytes a decision has a Krichevsky-Trofimov estimate, and the estimates of
all depths are mixed by the weights that context-tree weighting gives them on the
training texts. The score is the code length of the text under that mixture.

No context is left out. A gram is a byte with the ``DEPTH`` bytes before it. Spark
counts the distinct grams and deals them out by their latest two context bytes, so
every task weighs whole subtrees; only the two topmost levels, of at most 65,280
nodes, are joined in the driver. Texts look frequent grams up in a table of bounded
size that every task has, and get the others from a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.tables import written
from churnlake.llm.words import IS_SPACE, Texts, small_batches, sum_by

DEPTH = 6
#: Entries of the tables that every task has; rarer grams and words are joined.
MAX_GRAMS = 1 << 20
MAX_WORDS = 1 << 19
#: Distinct keys that a counting task holds before it passes them on.
MAX_HELD = 1 << 19
#: Grams weighed at a time; a two-byte context is never cut.
PIECE = 1 << 18
#: Bytes of text scored at a time.
PART = 1 << 20
END = 10
_HALF = np.log(0.5)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[IS_SPACE] = 32


def _ended(column: pa.Array) -> Texts:
    """The texts, each with a line feed after it."""
    return Texts(pc.binary_join_element_wise(column.fill_null(""), "\n", ""))


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The grams of all texts, and where each text's start.

    A gram has its byte in the lowest bits and its context above, the latest byte
    on top, so grams in order have their contexts of every length in order. Before
    a text are line feeds.
    """
    space = IS_SPACE[texts.data]
    keep = ~space
    keep[1:] |= ~space[:-1]
    last = texts.at[1:] - 1
    keep[last[np.diff(texts.first) == 0]] = True
    start = np.append(0, np.cumsum(np.add.reduceat(keep, texts.at[:-1], dtype=np.int64))) if texts.n else np.zeros(1, np.int64)
    stream = np.full(start[-1] + 8, END, dtype=np.uint8)
    stream[8:] = _LOWER[texts.data[keep]]
    stream[start[1:] + 7] = END
    before = np.ndarray(start[-1], dtype="<u8", buffer=stream, strides=(1,))
    out = before >> np.uint64(8 * (8 - DEPTH))
    for i in range(DEPTH):
        at = start[:-1][np.diff(start) > i] + i
        known = np.uint64(8 * (DEPTH - i))
        ends = np.uint64(int.from_bytes(bytes([END] * (DEPTH - i)), "big"))
        out[at] = out[at] >> known << known | ends
    return out << np.uint64(8) | stream[8:], start


def _sum_equal(key: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else order
    return key[first], np.add.reduceat(n[order], first) if len(key) else n


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words in training texts, and of grams in training and in other texts."""
    held = {kind: (np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)) for kind in ("word", "gram", "other")}

    def rows(kind: str) -> pa.RecordBatch:
        key, n = held[kind]
        held[kind] = key[:0], n[:0]
        same = lambda value: pa.array(np.full(len(key), value))
        return pa.RecordBatch.from_arrays([same(kind == "word"), pa.array(key.view(np.int64)), pa.array(n),
                                           pa.array(n if kind != "other" else np.zeros_like(n))], ["word", "key", "n", "train"])

    for batch in small_batches(batches, limit=2 * PART):
        for other in (False, True):
            texts = _ended(batch.filter(pc.equal(batch.column("held_out"), other)).column("text"))
            if not texts.n:
                continue
            for kind in ("other",) if other else ("word", "gram"):
                new = np.unique(texts.hashes(lower=True) if kind == "word" else _grams(texts)[0], return_counts=True)
                held[kind] = _sum_equal(*(np.concatenate(both) for both in zip(held[kind], new)))
                if len(held[kind][0]) > MAX_HELD:
                    yield rows(kind)
    yield from (rows(kind) for kind in held if len(held[kind][0]))


def _threshold(counts: DataFrame, limit: int) -> int:
    """The lowest power of two that at most ``limit`` of the counts ``n`` reach."""
    levels = counts.groupBy(F.floor(F.log2("n")).alias("level")).count().orderBy(F.desc("level"))
    total, least = 0, 62
    for level, n in levels.collect():
        total += n
        if total > limit:
            break
        least = level
    return 1 << least


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, by Stirling's series beyond 8."""
    product = np.ones(len(x))
    small = x < 8
    for i in range(8):
        product[small] *= x[small] + i
    y = np.where(small, x + 8, x)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(product)


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Krichevsky-Trofimov probability of a sequence with so many zeros and ones, as a logarithm."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _mixed(seen: np.ndarray, one: np.ndarray, stay: np.ndarray, deeper: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Chance of a one: a context gives up part of its weight only where a longer one is known."""
    return np.where(known, stay * one + (1 - stay) * deeper, np.where(seen, one, 0.5))


def _weigh(gram: np.ndarray, train: np.ndarray):
    """Weigh the subtrees below two-byte contexts, one decision of the byte after the other.

    ``gram`` is in order. Yields, for each of the eight decisions: its place in the
    byte, the two-byte nodes (key, zeros, ones, weighted estimate), and for every
    gram the chance of a one and whether its two-byte context was seen in training.
    """
    levels, leaf, n = [], gram, train.astype(float)
    for _ in range(DEPTH - 1):
        parent, up = np.unique(leaf >> np.uint64(16) << np.uint64(8) | leaf & np.uint64(255), return_inverse=True)
        levels.append((leaf, n, up))
        leaf, n = parent, np.bincount(up, weights=n, minlength=len(parent))
    for shift in range(7, -1, -1):
        at = np.arange(len(gram))
        chance, known = np.full(len(gram), 0.5), np.zeros(len(gram), dtype=bool)
        below = None
        for leaf, n, up in levels:
            prefix = leaf >> np.uint64(shift + 1)
            new = np.append(True, prefix[1:] != prefix[:-1])
            first, node = np.flatnonzero(new), np.cumsum(new) - 1
            ones = np.add.reduceat(n * (leaf >> np.uint64(shift) & np.uint64(1)), first)
            total = np.add.reduceat(n, first)
            own = weighted = _log_estimate(total - ones, ones)
            if below is not None:
                weighted = _HALF + np.logaddexp(own, np.bincount(node[below[0]], weights=below[1], minlength=len(first)))
            stay = np.exp(np.minimum(_HALF + own - weighted, 0))
            mine = node[at]
            chance = _mixed(total[mine] > 0, ((ones + 0.5) / (total + 1))[mine], stay[mine], chance, known)
            known = total[mine] > 0
            below = up[first], weighted
            at = up[at]
        yield shift, (leaf[first], total - ones, ones, weighted), chance, known


def _top_node(gram: np.ndarray, shift: int, context_bytes: int) -> np.ndarray:
    """Number of a gram's node at depth one: the latest byte, then the decisions made so far."""
    latest = gram >> np.uint64(8 * context_bytes)
    return (latest << np.uint64(8) | (gram & np.uint64(255) | np.uint64(256)) >> np.uint64(shift + 1)).astype(np.int64)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ordered grams and their training counts, in parts that hold whole two-byte contexts."""
    keys, counts, size = [], [], 0
    for batch in batches:
        keys.append(batch.column("key").to_numpy().view(np.uint64))
        counts.append(batch.column("train").to_numpy())
        size += batch.num_rows
        if size > PIECE:
            key, n = np.concatenate(keys), np.concatenate(counts)
            group = key >> np.uint64(8 * (DEPTH - 1))
            cut = np.searchsorted(group, group[-1])
            if cut:
                yield key[:cut], n[:cut]
            keys, counts, size = [key[cut:]], [n[cut:]], 0
    if sum(map(len, keys)):
        yield np.concatenate(keys), np.concatenate(counts)


def _top_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the two-byte contexts add to the nodes one level up."""
    for gram, train in _pieces(batches):
        for shift, (leaf, *values), _, _ in _weigh(gram, train):
            node, group = np.unique(_top_node(leaf, shift, 2), return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(node), *(pa.array(np.bincount(group, weights=v)) for v in values)],
                                             ["node", "zeros", "ones", "weighted"])


class Top:
    """Estimates and weights of the contexts of one byte and of none."""

    def __init__(self, node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, weighted: np.ndarray):
        self.levels = []
        for size in (1 << 16, 1 << 8):
            zeros, ones, weighted = (np.bincount(node, weights=v, minlength=size) for v in (zeros, ones, weighted))
            own = _log_estimate(zeros, ones)
            weighted = _HALF + np.logaddexp(own, weighted)
            self.levels.append((zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1), np.exp(np.minimum(_HALF + own - weighted, 0))))
            node = np.arange(size) & 255

    def log10(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Log10 probability of each gram's byte in its context."""
        for gram, train in _pieces(batches):
            out = np.zeros(len(gram))
            for shift, _, chance, known in _weigh(gram, train):
                node = _top_node(gram, shift, DEPTH)
                for seen, one, stay in self.levels:
                    chance = _mixed(seen[node], one[node], stay[node], chance, known)
                    known = seen[node]
                    node &= 255
                out += np.log10(np.where(gram >> np.uint64(shift) & np.uint64(1), chance, 1 - chance))
            yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(out)], ["key", "value"])


def gram_scores(grams: DataFrame) -> DataFrame:
    """Log10 probability (key, value) of each gram in ``grams`` (key, train: count in training texts)."""
    dealt = grams.select("key", "train").repartition(F.shiftrightunsigned("key", 8 * (DEPTH - 1))).sortWithinPartitions("key")
    top = dealt.mapInArrow(_top_nodes, "node long, zeros double, ones double, weighted double") \
        .groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "weighted"))).toArrow()
    return dealt.mapInArrow(Top(*(c.to_numpy() for c in top.columns)).log10, "key long, value double")


class Lookup:
    """Values by 64-bit key, for many keys at once."""

    def __init__(self, table: DataFrame):
        rows = table.select("key", "value").toArrow()
        key = np.append(rows["key"].to_numpy().view(np.uint64), np.uint64(2**64 - 1))
        order = np.argsort(key)
        self.key, self.value = key[order], np.append(rows["value"].to_numpy(), 0.0)[order]
        self.slots = None

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return key * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(62 - len(self.key).bit_length())

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, 0 where it has none, and whether it has one."""
        if self.slots is None:
            self.slots = np.zeros(4 << len(self.key).bit_length(), dtype=np.int32)
            self.slots[self._slot(self.key)] = np.arange(len(self.key))
        at = self.slots[self._slot(wanted)]
        missed = np.flatnonzero(self.key[at] != wanted)
        at[missed] = np.searchsorted(self.key, wanted[missed])
        hit = self.key[at] == wanted
        return np.where(hit, self.value[at], 0.0), hit


def _score(grams: Lookup, words: Lookup, end_log: float):
    """Sums over each text's frequent grams and words, and its other ones."""
    def others(first: np.ndarray, hit: np.ndarray, key: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(~hit))[first].astype(np.int32)), pa.array(key[~hit].view(np.int64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, limit=PART):
            texts = _ended(batch.column("text"))
            key, start = _grams(texts)
            value, hit = grams.find(key)
            word = texts.hashes(lower=True)
            log, known = words.find(word)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(texts.first) + 1),
                 pa.array(sum_by(texts.first, known) + (end_log > 0)),
                 pa.array(np.bincount(texts.text_of, weights=log, minlength=texts.n) + end_log),
                 pa.array(np.add.reduceat(value, start[:-1])), others(texts.first, known, word), others(start, hit, key)],
                ["doc_id", "held_out", "n_tokens", "n_known", "logs", "score", "words", "grams"])
    return score


def score_documents(documents: DataFrame, held_out_fold: int = 2, folds: int = 7) -> DataFrame:
    """Score every text of ``documents`` (doc_id, text) by models of the texts outside one fold.

    A document's fold is crc32(doc_id as text) mod ``folds``; a NULL doc_id is
    in none. Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (of them in the training texts), ``train_tokens``, ``base_score``
    (log10, single words with one added to each count) and ``score`` (log10
    probability of the text in the context tree). A NULL text is an empty one:
    just its end. Without training texts every byte is as likely as any other.
    """
    documents = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"),
        F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_out_fold, F.lit(False)).alias("held_out"))
    counts = written(documents.mapInArrow(_count, "word boolean, key long, n long, train long")
                     .groupBy("word", "key").agg(F.sum("n").alias("n"), F.sum("train").alias("train")), "counts")
    words, grams = counts.filter("word"), counts.filter("NOT word")
    n_train = documents.filter("NOT held_out").count()
    n_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = n_words + n_train, distinct + (n_train > 0)

    word_logs = words.select("key", "n", F.log10(F.col("n") + 1).alias("value"))
    gram_logs = written(gram_scores(grams).join(grams.select("key", "n"), "key"), "gram-scores")
    often = {"words": _threshold(word_logs, MAX_WORDS), "grams": _threshold(gram_logs, MAX_GRAMS)}
    scored = written(documents.mapInArrow(
        _score(Lookup(gram_logs.filter(F.col("n") >= often["grams"])), Lookup(word_logs.filter(F.col("n") >= often["words"])),
               float(np.log10(n_train + 1))),
        "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, score double, words array<long>, grams array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "scores")

    out = scored.drop("words", "grams")
    for kind, logs in (("words", word_logs), ("grams", gram_logs)):
        rare = scored.select("row", F.explode(kind).alias("key")).join(logs.filter(F.col("n") < often[kind]), "key") \
            .groupBy("row").agg(F.count("*").alias(f"rare_{kind}"), F.sum("value").alias(f"{kind}_logs"))
        out = out.join(rare, "row", "left")
    zero = F.lit(0)
    return out.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_words", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("words_logs", zero.cast("double"))
         - F.col("n_tokens") * float(np.log10(total + kinds + 1))).alias("base_score"),
        (F.col("score") + F.coalesce("grams_logs", zero.cast("double"))).alias("score"))
