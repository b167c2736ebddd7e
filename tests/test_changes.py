"""Change-feed laws: order, redelivery and batching do not change the merged table."""

from pyspark.sql import functions as F

from churnlake.operators import changes as ch
from churnlake.schema import SILVER_COLUMNS

VALUES = [c for c in SILVER_COLUMNS if c != "ingestion_timestamp"]


def _rows(df):
    return sorted(map(tuple, df.select(*VALUES).collect()), key=repr)


def test_merge_ignores_order_and_redelivery(spark, sf_small):
    staging = spark.read.parquet(f"{sf_small}/subscriber_staging.parquet")
    changes = spark.read.parquet(f"{sf_small}/subscriber_changes.parquet")
    once = ch.merge_changes_into_silver(staging, changes)
    shuffled = ch.merge_changes_into_silver(staging, changes.unionByName(changes).repartition(5, F.rand(1)))
    assert _rows(once) == _rows(shuffled)
    assert once.count() == once.select("customer_id").distinct().count()


def test_batches_and_reapplication_give_the_whole_feed_result(spark, sf_small):
    staging = spark.read.parquet(f"{sf_small}/subscriber_staging.parquet")
    changes = spark.read.parquet(f"{sf_small}/subscriber_changes.parquet")
    whole = ch.merge_changes_into_silver(staging, changes)
    stored = ch.to_stored(staging)
    months = sorted(r[0] for r in changes.select(F.month("received_at")).distinct().collect())
    # Apply month by month, newest first, then everything again: late older changes must lose.
    for m in reversed(months):
        batch = changes.where(F.month("received_at") == m)
        # Each step reads the previous table twice; checkpoint() cuts the lineage.
        stored = ch.merge_stored(stored, ch.newer_changes(stored, batch)).checkpoint()
    again = ch.merge_stored(stored, ch.newer_changes(stored, changes))
    assert _rows(ch.from_stored(stored)) == _rows(whole)
    assert _rows(ch.from_stored(again)) == _rows(whole)


def test_merge_into_stored_table_is_rerunnable(spark, sf_small, workdir):
    from churnlake.plans.changefeed import merge_feed_into_table, read_current
    staging = spark.read.parquet(f"{sf_small}/subscriber_staging.parquet")
    changes = spark.read.parquet(f"{sf_small}/subscriber_changes.parquet")
    whole = ch.merge_changes_into_silver(staging, changes)
    path = f"{workdir}/staging"
    late = changes.where(F.month("received_at") >= 4)
    early = changes.where(F.month("received_at") < 4)
    merge_feed_into_table(spark, path, late, initial=staging)
    merge_feed_into_table(spark, path, early)
    before = sorted(map(tuple, read_current(spark, path).collect()), key=repr)
    merge_feed_into_table(spark, path, changes)  # the same feed again changes nothing
    after = sorted(map(tuple, read_current(spark, path).collect()), key=repr)
    assert before == after
    assert _rows(read_current(spark, path)) == _rows(whole)


def test_merge_into_stored_table_writes_each_row_once(spark, sf_small, workdir, monkeypatch):
    from pyspark.sql import DataFrameWriter
    from churnlake.plans.changefeed import init_table, merge_batch
    path, written, write = f"{workdir}/staging", [], DataFrameWriter.parquet
    init_table(spark.read.parquet(f"{sf_small}/subscriber_staging.parquet"), path)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, to, *a, **k: (written.append(to), write(self, to, *a, **k))[1])
    merge_batch(spark, path, spark.read.parquet(f"{sf_small}/subscriber_changes.parquet"))
    assert written == [path, f"{path}.summary"]


def test_stored_table_is_written_without_a_sort_by_bucket(spark, sf_small, workdir, monkeypatch):
    from pyspark.sql import DataFrameWriter
    from churnlake.plans.changefeed import DEFAULT_BUCKETS, init_table
    write, open_files = DataFrameWriter.parquet, []

    def noted(self, *args, **options):
        open_files.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    init_table(spark.read.parquet(f"{sf_small}/subscriber_staging.parquet"), f"{workdir}/staging")
    assert min(open_files) >= DEFAULT_BUCKETS


def test_history_and_quarantine_tables_are_rewritten_identically(spark, sf_small, workdir):
    from churnlake.plans.changefeed import write_history, write_quarantine
    staging = spark.read.parquet(f"{sf_small}/subscriber_staging.parquet")
    changes = spark.read.parquet(f"{sf_small}/subscriber_changes.parquet")
    extract = spark.read.parquet(f"{sf_small}/subscriber_extract.parquet")
    first = sorted(map(tuple, write_history(staging, changes, f"{workdir}/history").collect()), key=repr)
    again = sorted(map(tuple, write_history(staging, changes, f"{workdir}/history").collect()), key=repr)
    assert first == again and len(first) >= staging.count()
    q1 = write_quarantine(extract, f"{workdir}/quarantine").count()
    assert write_quarantine(extract, f"{workdir}/quarantine").count() == q1
    assert extract.count() == spark.read.parquet(f"{sf_small}/subscriber_extract.parquet").count()
