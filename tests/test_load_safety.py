"""Loads that are repeated, restarted or start from delivered files."""

import pytest
from pyspark.sql import functions as F

from starloom.jobs.common import fresh_warehouse
from starloom.plans.refresh import StopRun, initial_load, read_fact, refresh_star
from starloom.schema import SALES_COLUMNS, SOURCE_SCHEMA

HEADER = ",".join(SALES_COLUMNS)


def _source(spark, rows):
    """Made-up sales: (branch, dealer, revenue, cursor)."""
    return spark.createDataFrame([(b, d, "Axe-M1", r, 1, c, 1, 1, 2024, "North", "One", "Axe", None) for b, d, r, c in rows],
                                 ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SOURCE_SCHEMA.fields)
                                 ).withColumn("loaded_at", F.current_timestamp())


@pytest.mark.parametrize("mode", ["append", "rebuild", "merge"])
def test_restart_does_not_repeat_sales_with_null_keys(spark, mode):
    first, second = [("B1", "D1", 100, "DT00001")], [(None, "D1", 70, "DT00002"), ("B1", None, 30, "DT00002")]
    facts = []
    for stop in (None, "fact"):
        wh = fresh_warehouse(spark, "nulls")
        refresh_star(_source(spark, first), wh)
        if stop:
            with pytest.raises(StopRun):
                refresh_star(_source(spark, first + second), wh, fact_mode=mode, stop_after=stop)
        refresh_star(_source(spark, first + second), wh, fact_mode=mode)
        facts.append(sorted(map(repr, read_fact(wh).collect())))
    assert facts[0] == facts[1] and len(facts[0]) == 3


def test_first_load_refuses_a_used_warehouse(spark):
    wh = fresh_warehouse(spark, "used")
    initial_load(_source(spark, [("B1", "D1", 100, "DT00001")]), wh)
    with pytest.raises(ValueError):
        initial_load(_source(spark, [("B1", "D1", 100, "DT00001")]), wh)


def _feed(spark, *records):
    return spark.createDataFrame([("a.csv", i + 1, line) for i, line in enumerate([HEADER, *records])],
                                 "file_name string, line_no int, line string")
