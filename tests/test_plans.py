"""Physical plan checks: filters reach the scan, no Python in the hot path, no cartesian product."""

from pyspark.sql import functions as F

from starloom.jobs import incremental, star
from starloom.jobs.common import current_batch
from starloom.operators import dedup
from starloom.operators.dedup import dedup_rows
from starloom.plans.dimensions import stacked_members
from starloom.schema import BRANCH
from starloom.sources.tables import read_sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_range_is_pushed_to_parquet(spark, small):
    batch, lo, hi = current_batch(spark, small)
    plan = _plan(batch)
    assert "PushedFilters" in plan and "Date_ID" in plan.split("PushedFilters")[1].split("]")[0]


def test_only_needed_columns_are_read(spark, small):
    plan = _plan(incremental.source_max_cursor(spark, small))
    schema = plan.split("ReadSchema: ")[1].split(",")[0]
    assert schema.startswith("struct<Date_ID:string>")


def test_no_python_or_cartesian_in_jobs(spark, small):
    for df in (incremental.units_by_year_branch(spark, small), star.resolve_batch_fact(spark, small),
               incremental.duplicate_source_rows(spark, small)):
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan


def test_copies_are_removed_after_the_shuffle_only(spark, small):
    before = _plan(dedup_rows(read_sales(spark, small))).split("Exchange")[-1]
    assert "FileScan" in before and "Aggregate" not in before


def test_more_rows_are_deduplicated_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(dedup, "_ROWS_A_TASK", 100)
    rows = spark.range(2500).select((F.col("id") % 2400).alias("id"))
    unique = dedup_rows(rows)
    assert unique.count() == 2400 and "hashpartitioning(id" in _plan(unique) and ", 26), REPARTITION_BY_NUM" in _plan(unique)
    assert "REPARTITION_BY_COL" in _plan(dedup_rows(rows.limit(300)))


def test_members_are_reduced_without_sorting_all_sales(spark, small):
    sales = read_sales(spark, small).withColumn("model_name", F.col("Model_ID"))
    plan = _plan(stacked_members(sales))
    below = plan.split("keys=[_dim")[-1]
    assert "Generate explode" in below and "Sort" not in below
    assert "HashAggregate(" in plan.split("keys=[_dim")[-2].splitlines()[-1]


def test_latest_names_of_members(spark):
    rows = [("b1", "old", "D1"), ("b1", "new", "D2"), ("b1", "a", "D2"), ("b2", None, "D3"), ("b2", "named", "D1"),
            ("b3", "undated", None), ("b4", "x", None), ("b4", None, "D1"), (None, "nobody", "D9")]
    sales = spark.createDataFrame(rows, "Branch_ID string, BranchName string, Date_ID string")
    got = {(r["_nk"], r["_attr"], r["_date"]) for r in stacked_members(sales, (BRANCH,)).collect()}
    assert got == {("b1", "new", "D2"), ("b2", None, "D3"), ("b3", "undated", ""), ("b4", None, "D1")}
