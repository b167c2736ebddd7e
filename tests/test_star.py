"""The dimensional model: keys agree with combinations over all loads, and loading again changes nothing."""

import pytest
from pyspark.sql import functions as F

from churnlake import jobs
from churnlake.plans import star


@pytest.fixture(params=["sf_small", "sf_odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_keys_stand_for_combinations_in_all_loads(spark, tables, workdir):
    first = jobs.read_table(spark, tables, jobs.STAGING)
    second = jobs.build_silver(spark, tables)
    for number, staged in ((1, first), (2, second), (3, first.limit(0))):
        star.load(staged, number, workdir)
    facts = star.read_facts(spark, workdir)
    rows = sorted(map(repr, facts.collect()))
    dimensions = {name: sorted(map(repr, spark.read.parquet(f"{workdir}/{name}").collect())) for name in star.DIMENSIONS}
    assert len(rows) == first.count() + second.count()
    for number, staged in ((1, first), (2, second)):
        back = facts.where(F.col("load") == number)
        for name, columns in star.DIMENSIONS.items():
            stored = spark.read.parquet(f"{workdir}/{name}")
            combinations = stored.select(*columns).distinct().count()
            assert combinations == stored.select(f"{name}_key").distinct().count() == stored.count()
            back = back.join(stored, f"{name}_key")
        columns = ["customer_id", *star.MEASURES, *(c for d in star.DIMENSIONS.values() for c in d)]
        assert back.select(*columns).exceptAll(staged.select(*columns)).count() == 0
    star.load(second, 2, workdir)
    star.load(first, 1, workdir)
    assert sorted(map(repr, star.read_facts(spark, workdir).collect())) == rows
    assert dimensions == {name: sorted(map(repr, spark.read.parquet(f"{workdir}/{name}").collect())) for name in star.DIMENSIONS}
