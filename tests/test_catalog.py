"""Published gold models: descriptions, order, a live view, and use from a later application."""

import subprocess
import sys

from churnlake.plans import catalog, gold


def _same(view, model):
    rows = lambda df: [tuple(r) for r in df.drop("report_timestamp").collect()]
    assert view.dtypes == model.dtypes and rows(view) == rows(model)


_SESSION = """
import sys
from churnlake.plans import catalog
from churnlake.session import get_session
folder, staging = sys.argv[1:3]
spark = get_session(master="local[2]", shuffle_partitions=2, conf={
    "spark.sql.catalogImplementation": "hive", "spark.sql.warehouse.dir": folder + "/warehouse",
    "spark.hadoop.javax.jdo.option.ConnectionURL": f"jdbc:derby:;databaseName={folder}/metastore;create=true"})
"""


def test_a_later_application_finds_tables_and_view(sf_small, workdir):
    publish = _SESSION + "catalog.publish_gold(spark, staging, folder + '/gold')"
    read = _SESSION + "print([(r.object_name, r.kind, r.customers > 0) for r in catalog.published_objects(spark).collect()])"
    out = [subprocess.run([sys.executable, "-c", code, workdir, f"{sf_small}/subscriber_staging.parquet"],
                          capture_output=True, text=True, timeout=300) for code in (publish, read)]
    assert str([(n, "view" if n == "executive_summary" else "table", True) for n in catalog.DESCRIPTIONS]) in out[1].stdout, out[1].stderr
