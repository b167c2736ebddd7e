"""Ready-made jobs over a folder of Parquet tables: ``(spark, tables_dir) -> DataFrame``.

The folder holds ``documents`` (doc_id, text, source), ``pages`` (page_id, url,
html), ``embeddings`` (vec_id, embedding) and ``benchmark`` (item_id, text). Vocabularies come from the folder
that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm import byte_bpe, context_tree, fill_in_middle, lexical_search, line_frequency, near_dedup, neighbours
from churnlake.llm import packing, personal_data, secret_scan, substring_dedup, token_counts, warc
from churnlake.llm.tables import read_table
from churnlake.llm.vocabularies import vocabulary_path


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document an earlier one already has, and a digest of what is left."""
    documents = read_table(spark, tables_dir, "documents")
    return substring_dedup.without_repeats(documents).select("doc_id", "n_words", "n_removed", "kept_sha256")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of each document, and whether the line rules keep it."""
    return line_frequency.line_verdicts(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_boilerplate")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record as read back from the WARC archives written for it."""
    return warc.archive_round_trip(read_table(spark, tables_dir, "pages")).drop("url")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1024 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"), vocabulary_path("byte_bpe_50k.json"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document stands for it."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"))


def encoded_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    return byte_bpe.encode_documents(read_table(spark, tables_dir, "documents"), vocabulary_path("byte_bpe_multi_50k.tiktoken"))


def tokens_by_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens that every context limit keeps, cuts or loses."""
    documents = read_table(spark, tables_dir, "documents")
    return token_counts.token_totals(token_counts.encoded_lengths(documents, vocabulary_path("byte_bpe_50k.json")))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate secret with its verdict; values show as digests, so the report leaks none."""
    return secret_scan.scan(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "nth", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "probability", "is_secret")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document."""
    return context_tree.score_documents(read_table(spark, tables_dir, "documents"))


def filled_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with digests of the result and of the text restored."""
    return fill_in_middle.digests(read_table(spark, tables_dir, "documents"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for every item of the ``benchmark`` table."""
    return lexical_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def personal_data_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: what patterns find as counts and a digest, and the places of all that was found."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    by_pattern = F.filter("spans", lambda s: s["by_pattern"])

    def count(kind: str) -> Column:
        return F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(places(by_pattern), 256).alias("base_sha256"),
                        places(F.col("spans")).alias("spans"))
