"""Late sales, changed records and partly rewritten facts, on a few invented rows."""

import datetime as dt
from itertools import permutations

import pytest

from starloom.jobs.common import fresh_warehouse
from starloom.operators.star import describe_fact
from starloom.plans.records import load_records, replace_records
from starloom.plans.refresh import (
    SUMS_BY, add_sales, backfill_star, initial_load, read_dims, read_fact, read_marks, refresh_star, store_fact,
)
from starloom.plans.summary import update_sales_cube
from starloom.schema import FACT_SCHEMA, SOURCE_SCHEMA

EARLY, LATER = dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)


def sale(branch, name, revenue, day, at=EARLY):
    return (branch, "D1", "Axe-M1", revenue, 1, day, 1, 1, 2024, name, "One", "Axe", at)


def described(wh):
    return sorted(map(tuple, describe_fact(read_fact(wh), read_dims(wh)).collect()), key=repr)


def test_names_do_not_depend_on_the_order_of_batches(spark):
    batches = [[sale("B1", "North", 1, "DT00001")], [sale("B1", "Harbour", 2, "DT00003")], [sale("B1", None, 3, None), sale("B1", "South", 4, "DT00003")]]
    for order in list(permutations(range(3)))[::2]:
        wh = fresh_warehouse(spark, "order")
        wh.ensure_layers()
        for i in order:
            add_sales(wh, spark.createDataFrame(batches[i], SOURCE_SCHEMA), f"batch{i}")
        assert [tuple(r) for r in read_dims(wh)["branch"].collect()] == [("B1", "South", 1)]


@pytest.mark.parametrize("mode", ["append", "merge"])
def test_backfill_completes_the_star(spark, mode):
    source = lambda rows: spark.createDataFrame(rows, SOURCE_SCHEMA)
    on_time = [sale("B1", "North", 1, "DT00001"), sale("B1", "Harbour", 2, "DT00003")]
    late = [sale("B1", "North", 5, "DT00001", LATER), sale("B2", "West", 6, "DT00002", LATER), sale("B1", "North", 1, "DT00001", LATER)]
    wh, whole = fresh_warehouse(spark, "late"), fresh_warehouse(spark, "whole")
    initial_load(source(on_time), wh, recorded_at=EARLY, fact_mode=mode)
    refresh_star(source(on_time + late), wh, fact_mode=mode)
    initial_load(source(on_time + late), whole, fact_mode=mode)
    assert described(wh) != described(whole)
    for _ in range(2):
        run = backfill_star(source(on_time + late), wh, fact_mode=mode)
        assert described(wh) == described(whole) and read_marks(wh).count() == 1
    if mode == "append":
        cube = lambda w, loaded=None: sorted(map(repr, update_sales_cube(w, loaded).collect()))
        assert cube(wh) == cube(whole) == cube(wh, run.fact)


def test_merge_opens_only_the_dates_of_its_batch(spark):
    fact = lambda *rows: spark.createDataFrame([(r, 1, float(r), 1, 1, 1, day) for r, day in rows], FACT_SCHEMA)
    wh = fresh_warehouse(spark, "parts")
    wh.ensure_layers()
    store_fact(wh, fact((10, 1), (20, 40), (30, 100), (40, None)), "merge")
    before = wh.parts("gold", "fact_sales")
    store_fact(wh, fact((25, 40), (26, 41)), "merge")
    column, parts = wh.parts("gold", "fact_sales")
    assert column == SUMS_BY and {v for v in parts if parts[v] != before[1][v]} == {"1"}
    assert sorted(r.Revenue for r in read_fact(wh).collect()) == [10, 25, 26, 30, 40]
    assert sorted(r.Revenue for r in spark.table(wh.table_name("gold", "fact_sales")).collect()) == [10, 25, 26, 30, 40]
    opened = read_fact(wh, [1]).inputFiles()
    assert opened and all(f"{SUMS_BY}=1/" in f for f in opened)
    with pytest.raises(ValueError):
        store_fact(wh, fact((1, 1)), "append")


def test_new_versions_of_records_replace_old_ones(spark):
    schema = "sale_no long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SOURCE_SCHEMA.fields)
    numbered = lambda rows: spark.createDataFrame([(i, *r) for i, r in rows], schema)
    first = {1: sale("B1", "North", 1, "DT00001"), 2: sale("B1", "North", 1, "DT00001"), 3: sale("B1", "North", 9, "DT00002")}
    # One of two equal sales changes, and the only sale of a day moves to a new day and branch.
    changed = {2: sale("B1", "North", 7, "DT00001"), 3: sale("B3", "East", 9, "DT00009")}
    wh, whole = fresh_warehouse(spark, "versions"), fresh_warehouse(spark, "current")
    load_records(numbered(first.items()), wh)
    load_records(numbered((first | changed).items()), whole)
    for _ in range(2):
        replace_records(numbered(changed.items()), wh)
        assert described(wh) == described(whole)
