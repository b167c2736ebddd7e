"""The whole pipeline, and its stages on rows with odd values and column names."""

import os
import random

import pytest

import corpus_pipeline
from churnlake.llm import line_frequency, secret_scan
from churnlake.session import ensure_checkpoint_dir

COLUMNS = "doc_id long, text string, source string, _id int, _key string, row int, change int, spans string"


def _documents(spark, extra=()):
    """Invented words: a copy, a shared passage, a made-up credential, NULL and empty texts, a repeated row."""
    random.seed(9)
    text = lambda n: " ".join(f"w{random.randrange(10**6)}" for _ in range(n))
    passage = text(40)
    texts = [text(120), text(90) + " " + passage, text(100), passage + " " + text(90), None, "", text(80) + ' api_key = "Zk4vQ9xT2mB7rL1pW8s"']
    rows = [*enumerate([*texts, texts[0], *extra]), (2, texts[2]), (None, text(70))]
    return spark.createDataFrame([(i, t, "host", 1, "k", 2, 3, None) for i, t in rows], COLUMNS)


def test_run(spark, workdir):
    _documents(spark).repartition(2).write.parquet(os.path.join(workdir, "documents.parquet"))
    before = set(os.listdir(ensure_checkpoint_dir(spark).removeprefix("file:")))
    packed = corpus_pipeline.run(spark, workdir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {0, 1, 2, 3, 6, None}
    after = set(os.listdir(ensure_checkpoint_dir(spark).removeprefix("file:"))) - before
    assert len(after) == len(corpus_pipeline.STAGES)  # only what the stages return is left


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_columns_and_clean_texts(spark, stage):
    documents = _documents(spark)
    kept = stage(spark, documents, "")
    assert kept.dtypes == documents.dtypes
    texts = {r.doc_id: r.text for r in kept.collect()}
    clean = {r.doc_id: r.text for r in documents.filter("doc_id IN (0, 1, 2) OR doc_id IS NULL").collect()}
    assert clean.items() <= texts.items()
    assert stage(spark, documents.limit(0), "").count() == 0


def test_long_quoted_value_is_taken_whole(spark):
    # A made-up passphrase of 500 characters with escaped quotes.
    value = ("correct horse \\\" battery " * 30)[:500] + "!"
    documents = spark.createDataFrame([(1, f'password = "{value}" and more')], "doc_id long, text string")
    assert [r.value for r in secret_scan.scan(documents).collect()] == [value]


def test_boilerplate_goes_from_tables_with_any_column_names(spark):
    own = [" ".join(f"v{i}-{j}" for j in range(60)) for i in range(20)]
    documents = spark.createDataFrame([(i, t + "\nAccept all cookies", "h", 1, 2) for i, t in enumerate(own)],
                                      "doc_id long, text string, source string, kept int, boilerplate int")
    assert sum("cookies" in r.text for r in line_frequency.keep_good_lines(documents).collect()) == 1
