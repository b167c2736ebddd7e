"""Quality rules from how often lines recur across the documents of a host.

A line stands for its words, with A-Z lower-cased. Navigation, notices and other
boilerplate recur in many documents of one host; such lines are removed from all
but one of them, and a document of which too little is left is rejected, as is one
that fails the base rules on length and repetition. The one that keeps its lines
is there for texts with many near copies, which would otherwise vanish altogether.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.tables import with_changes, with_text, written
from churnlake.llm.words import IS_SPACE, Texts, mix, small_batches, sum_by

#: A fixed count: a share of the host would let more copies of a line stay the larger the host is.
MAX_DOCUMENTS = 6
MIN_LEFT = 0.3
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeats(owner: np.ndarray, value: np.ndarray) -> np.ndarray:
    """For each value, how often its owner has it."""
    _, group, count = np.unique(mix(value + owner.astype(np.uint64) * _ODD), return_inverse=True, return_counts=True)
    return count[group]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        texts = Texts(batch.column("text"))
        letter = ~IS_SPACE[texts.data] & ((texts.data & 0xC0) != 0x80)
        words = texts.hashes(lower=False)

        at, window = texts.windows(words, 3)
        cover = np.zeros(len(words) + 1, dtype=np.int64)
        twice = at[_repeats(texts.text_of[at], window) > 1]
        np.add.at(cover, twice, 1)
        np.add.at(cover, twice + 3, -1)

        first_word = np.searchsorted(texts.start, np.append(texts.line_start, len(texts.data)))
        size = np.diff(first_word)
        full = size > 0
        text_of_line = np.searchsorted(texts.at, texts.line_start, side="right") - 1
        of, size = text_of_line[full], size[full]
        raw = mix(texts.raw_lines()[full] + of.astype(np.uint64) * _ODD)
        earlier = np.ones(len(raw), dtype=bool)
        earlier[np.unique(raw, return_index=True)[1]] = False
        line = texts.sequences(texts.hashes(lower=True), first_word[:-1][full])
        number = (np.arange(len(full)) - np.searchsorted(text_of_line, text_of_line))[full]
        bounds = np.searchsorted(of, np.arange(texts.n + 1))

        content = np.zeros(texts.n, dtype=np.uint64)
        np.add.at(content, of, mix(line + number.astype(np.uint64)))
        lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x))
                 for x in (line.view(np.int64), number.astype(np.int32), size.astype(np.int32))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in ("doc_id", "text_key", "host")]
            + [pa.array(x) for x in (
                np.diff(texts.first), sum_by(texts.at, letter), sum_by(texts.at, _SYMBOL[texts.data]),
                np.bincount(of, weights=earlier, minlength=texts.n).astype(np.int64),
                sum_by(texts.first, np.cumsum(cover)[:-1] > 0), content.view(np.int64))] + lists,
            ["doc_id", "text_key", "host", *_COUNTS, "content", "lines", "numbers", "sizes"])


def line_verdicts(documents: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS,
                  min_left: float = MIN_LEFT) -> DataFrame:
    """Counts and verdict for each row of ``documents`` (doc_id, text, and the ``host`` column).

    A line is boilerplate when more than ``max_documents`` documents of its host
    hold it, however large the host is; exact copies of a text count as one
    document. Of the documents that hold it, the one with the smallest content hash
    keeps it, with its exact copies. A document fails when less than ``min_left`` of its words remain
    without boilerplate, or by the base rules: fewer than 50 words, or more than
    half of them in three-word windows that recur in the text.

    Returns ``doc_id``, ``text_key`` (hash of the text), ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``n_boilerplate`` (words), ``boilerplate`` (line numbers from 0),
    ``base_failed`` and ``kept``. A NULL text counts as empty, NULL hosts are one
    host, and repeated rows are judged alike.
    """
    measured = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_key"),
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"))
    measured = written(
        measured.mapInArrow(_measure, "doc_id long, text_key long, host string, " + "".join(
            f"{c} long, " for c in _COUNTS) + "content long, lines array<long>, numbers array<int>, sizes array<int>")
        .withColumn("row", F.monotonically_increasing_id()), "lines")

    held = measured.select("host", "content", F.explode(F.array_distinct("lines")).alias("line"))
    common = written(held.groupBy("host", "line").count().filter(F.col("count") > max_documents)
                     .select("host", "line"), "common")
    boilerplate = written(
        held.join(common, ["host", "line"]).distinct().groupBy("host", "line")
        .agg(F.count("*").alias("count"), F.min("content").alias("keeper"))
        .filter(F.col("count") > max_documents).drop("count"), "boilerplate")
    found = measured.select("row", "host", "content", F.explode(F.arrays_zip("lines", "numbers", "sizes")).alias("at")) \
        .select("row", "host", "content", F.col("at.lines").alias("line"), "at.numbers", "at.sizes") \
        .join(boilerplate, ["host", "line"]).filter("content != keeper").groupBy("row") \
        .agg(F.sum("sizes").alias("n_boilerplate"), F.sort_array(F.collect_list("numbers")).alias("boilerplate"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    removed = F.coalesce("n_boilerplate", F.lit(0)).alias("n_boilerplate")
    return measured.drop("lines", "numbers", "sizes").join(found, "row", "left").select(
        "doc_id", "text_key", *_COUNTS, removed, "boilerplate", failed.alias("base_failed"),
        (~failed & (F.col("n_words") - removed >= min_left * F.col("n_words"))).alias("kept"))


def keep_good_lines(documents: DataFrame, host: str = "source") -> DataFrame:
    """``documents`` without rejected rows and without boilerplate lines, columns unchanged.

    NULL and empty texts are rejected, rows that repeat stay or go together, and a
    NULL doc_id counts as a value. Columns may have any name.
    """
    changes = written(line_verdicts(documents, host).filter("NOT kept OR boilerplate IS NOT NULL")
                      .select("doc_id", "text_key", "kept", "boilerplate").distinct(), "changes")
    text, change = F.col("row")["text"], F.col("change")
    lines = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(change["boilerplate"], i))
    rows = with_changes(documents, changes, 40 + 4 * F.coalesce(F.size("boilerplate"), F.lit(0))) \
        .filter(F.coalesce(change["kept"], F.lit(True)))
    return with_text(rows, F.when(change["boilerplate"].isNull(), text).otherwise(F.array_join(lines, "\n")), documents.columns)
