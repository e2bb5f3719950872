"""Jobs over two loads and a backfill, on a few invented sales and marks."""

import datetime as dt

import pytest

from starloom.jobs import star
from starloom.plans import refresh
from starloom.schema import CONTROL_SCHEMA, SOURCE_SCHEMA

EARLY, LATER = dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)


def sale(branch, revenue, units, day, at=EARLY, name="North"):
    return (branch, "D1", "Axe-M1", revenue, units, day, 1, 1, 2024, name, "One", "Axe", at)


@pytest.fixture
def folder(spark, tmp_path):
    """Sales with repeated rows, missing keys and measures, before and after the mark, and one that arrived too late."""
    sales = [sale("B1", 10, 1, "DT00001"), sale("B1", 10, 1, "DT00001"), sale("B1", 20, 2, "DT00001"), sale(None, 5, None, "DT00002"),
             sale("B1", 7, 1, None), sale("B2", None, 0, "DT00003", LATER, None), sale("B1", 30, 3, "DT00003", LATER, "Harbour"),
             sale(None, 4, 2, "DT00003", LATER), sale(None, 4, 2, "DT00003", LATER), sale("B3", 8, 1, "DT00001", LATER, "West")]
    spark.createDataFrame(sales, SOURCE_SCHEMA).write.parquet(str(tmp_path / "car_sales.parquet"))
    spark.createDataFrame([("car_sales", "DT00002", EARLY)], CONTROL_SCHEMA).write.parquet(str(tmp_path / "load_marks.parquet"))
    return str(tmp_path)


def test_both_fact_modes_are_compared_on_one_load_of_the_source(spark, folder, monkeypatch):
    loads, load = [], star.initial_load
    monkeypatch.setattr(star, "initial_load", lambda *args, **kw: loads.append(1) or load(*args, **kw))
    got = star.fact_grain_by_date(spark, folder).collect()
    # By date and branch key: the merged revenue, units and their ratio, then the rebuilt revenue and units.
    assert {(r[0], r[1]): tuple(r[4:]) for r in got} == {
        (1, 1): (30, 3, 10.0, 30, 3), (2, None): (5, None, None, 5, None), (3, 1): (30, 3, 10.0, 30, 3),
        (3, 2): (None, 0, None, None, 0), (3, None): (4, 2, 2.0, 4, 2)}
    assert len(got) == 5 and len(loads) == 1


def test_backfill_finds_its_late_sales_once(spark, folder, monkeypatch):
    carried, add = [], refresh.add_sales
    monkeypatch.setattr(refresh, "add_sales", lambda wh, sales, *args, **kw: carried.append(sales) or add(wh, sales, *args, **kw))
    cube = {tuple(r[:6]): tuple(r[6:]) for r in star.maintain_sales_cube(spark, folder).collect()}
    # The second load gives branch B1 its new name; the late sale of B3 comes with the backfill.
    assert {k[3]: v for k, v in cube.items() if k[:3] == (True, False, False) and k[3]} == {"Harbour": (60, 6, 3), "West": (8, 1, 1)}
    assert cube[False, False, False, None, None, None] == (77, 9, 7)
    assert len(carried) == 2 and carried[-1].count() == 1
    assert not carried[-1].inputFiles()
