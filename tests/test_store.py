"""The warehouse's versioned tables: atomic replacement and reading back."""

import pytest
from pyspark.sql import functions as F

from starloom.jobs.common import fresh_warehouse


def test_replace_keeps_old_version_on_failure(spark):
    wh = fresh_warehouse(spark, "store")
    wh.ensure_layers()
    wh.replace("gold", "t", spark.createDataFrame([(1,), (2,)], "x int"))
    broken = spark.createDataFrame([(3,)], "x int").select(
        F.when(F.col("x") > 0, F.raise_error(F.lit("made-up failure for the test"))).cast("int").alias("x"))
    with pytest.raises(Exception):
        wh.replace("gold", "t", broken)
    assert sorted(r.x for r in wh.read("gold", "t").collect()) == [1, 2]
    assert sorted(r.x for r in spark.table(wh.table_name("gold", "t")).collect()) == [1, 2]


def test_replace_from_itself_and_append(spark):
    wh = fresh_warehouse(spark, "store")
    wh.ensure_layers()
    wh.replace("gold", "t", spark.createDataFrame([(1,), (1,), (2,)], "x int"))
    deduped = wh.replace("gold", "t", wh.read("gold", "t").distinct())
    assert sorted(r.x for r in deduped.collect()) == [1, 2]
    wh.append("gold", "t", spark.createDataFrame([(5,)], "x int"))
    assert sorted(r.x for r in spark.table(wh.table_name("gold", "t")).collect()) == [1, 2, 5]


def test_partition_rewrite_replaces_only_its_batch(spark):
    wh = fresh_warehouse(spark, "store")
    wh.ensure_layers()
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    wh.write_partition("silver", "s", a, "batch", "one")
    wh.write_partition("silver", "s", b, "batch", "two")
    wh.write_partition("silver", "s", b, "batch", "two")
    got = spark.read.parquet(wh.path("silver", "s"))
    assert sorted((r.x, r.batch) for r in got.collect()) == [(1, "one"), (2, "two"), (3, "two")]
    assert spark.table(wh.table_name("silver", "s")).count() == 3


def test_parts_are_written_without_a_shuffle(spark):
    wh = fresh_warehouse(spark, "store")
    rows = spark.range(0, 90, 1, 3).selectExpr("id", "0L as part")
    for name, gather, files in (("gathered", True, 1), ("direct", False, 3)):
        wh.write_parts("gold", name, rows, "part", gather=gather)
        back = wh.read_parts("gold", name, rows.select("id").schema)
        assert (len(back.inputFiles()), back.count()) == (files, 90)
