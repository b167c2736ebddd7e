"""How many tokens a corpus gives at every context limit.

Documents are aggregated by their exact encoded length; everything else follows
from running sums over that histogram.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.llm.tables import written
from churnlake.llm.vocabularies import load_encoding

BLOCK = 1024


def encoded_lengths(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``documents`` (doc_id, text) as ``doc_id`` and ``n_tokens``; a NULL text has none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoding(vocabulary).encode_ordinary
        for batch in batches:
            counts = [len(encode(text)) if text else 0 for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(count, "doc_id long, n_tokens long")


def token_totals(lengths: DataFrame) -> DataFrame:
    """Totals for every context limit at which they change, from a table with ``n_tokens``.

    One row for each distinct length: ``context_limit``, ``n_documents`` of that
    length, ``n_longer`` documents beyond it, ``quantile`` (share of documents that
    fit), ``fitting_tokens`` (in documents that fit), ``truncated_tokens`` (when
    longer documents are cut at the limit), ``lost_tokens`` (what the cut drops).
    An empty table gives no rows.

    Sums run over blocks of ``BLOCK`` lengths first and then within each block,
    so no task holds the whole histogram.
    """
    histogram = written(
        lengths.groupBy("n_tokens").agg(F.count("*").alias("n"))
        .select("n_tokens", "n", (F.col("n_tokens") * F.col("n")).alias("tokens"),
                F.floor(F.col("n_tokens") / BLOCK).alias("block")), "histogram")
    from_here = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = histogram.groupBy("block").agg(F.sum("n").alias("block_n"), F.sum("tokens").alias("block_tokens")) \
        .select("block", (F.sum("block_n").over(from_here) - F.col("block_n")).alias("later_n"),
                (F.sum("block_tokens").over(from_here) - F.col("block_tokens")).alias("later_tokens"))
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    total = histogram.agg(F.sum("n").alias("all_n"), F.sum("tokens").alias("all_tokens"))
    suffix = lambda c: F.coalesce(F.sum(c).over(longer), F.lit(0)) + F.col(f"later_{c}")
    return histogram.join(blocks, "block") \
        .select("n_tokens", "n", suffix("n").alias("n_longer"), suffix("tokens").alias("longer_tokens")) \
        .crossJoin(F.broadcast(total)).select(
            F.col("n_tokens").alias("context_limit"), F.col("n").alias("n_documents"), "n_longer",
            (1 - F.col("n_longer") / F.col("all_n")).alias("quantile"),
            (F.col("all_tokens") - F.col("longer_tokens")).alias("fitting_tokens"),
            (F.col("all_tokens") - F.col("longer_tokens") + F.col("n_tokens") * F.col("n_longer")).alias("truncated_tokens"),
            (F.col("longer_tokens") - F.col("n_tokens") * F.col("n_longer")).alias("lost_tokens"))
