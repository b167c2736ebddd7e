"""Reading input tables and writing intermediate ones where every executor can reach them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.session import ensure_checkpoint_dir

#: Up to this size every task gets the whole table instead of texts being shuffled to it.
BROADCAST_BYTES = 32 << 20
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that nothing uses yet, below the folder that ``spark.checkpoint.dir`` names."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder, and read back.

    Later steps start from the files, so a lost executor costs only its running
    tasks, and Spark knows the table's true size when it plans a join.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    if (made := _made.get()) is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Tables that ``written`` makes inside the block are deleted when it ends."""
    token = _made.set(made := [])
    try:
        yield
    finally:
        _made.reset(token)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def sent_whole(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """``df`` marked for a broadcast if its rows add up to ``BROADCAST_BYTES`` at most; a larger one is left to a shuffle."""
    total = df.agg(F.sum(F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes)).first()[0]
    return F.broadcast(df) if (total or 0) <= BROADCAST_BYTES else df


def with_changes(documents: DataFrame, changes: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Every row of ``documents`` as ``row``, beside the ``change`` that ``changes`` holds for it (NULL: none).

    ``changes`` has at most one row for each ``doc_id`` and ``text_key`` (hash of the
    text). Nothing else of ``documents`` shows outside ``row``, so its columns may have any name.
    """
    rest = [c for c in changes.columns if c not in ("doc_id", "text_key")]
    changes = sent_whole(changes, row_bytes).select("doc_id", "text_key", F.struct(*rest).alias("change"))
    rows = documents.select(F.struct(*documents.columns).alias("row"))
    same = F.col("row")["doc_id"].cast("long").eqNullSafe(F.col("doc_id")) & \
        (F.xxhash64(F.col("row")["text"].cast("string")) == F.col("text_key"))
    return rows.join(changes, same, "left").select("row", "change")


def with_text(rows: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The columns of ``row``, with another ``text``."""
    return rows.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns))
