"""A two-run load over a handful of invented rows, checked value by value.

The rows are made up for the test: exact and near copies, two sales sharing
all four keys, a row without dealer, hyphen or units, a renamed branch, a new
member that sorts before the stored ones, a late row and a row without cursor.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.jobs.common import fresh_warehouse
from starloom.plans.refresh import (
    STEPS, StopRun, read_dims, read_fact, read_marks, read_silver, refresh_star,
)
from starloom.plans.silver import units_by_year_branch
from starloom.schema import SOURCE_SCHEMA

T0 = dt.datetime(2020, 1, 5)
T1 = dt.datetime(2021, 1, 5)

RUN1 = [
    ("B1", "D1", "Axe-M1", 100, 1, "DT001", 1, 1, 2020, "North", "Lee, Park & Co", "Axe", T0),
    ("B1", "D1", "Axe-M1", 100, 1, "DT001", 1, 1, 2020, "North", "Lee, Park & Co", "Axe", T0),
    ("B1", "D1", "Axe-M1", 100, 1, "DT001", 2, 1, 2020, "North", "Lee, Park & Co", "Axe", T0),
    ("B2", "D2", "Bo-M2-X", 701, 2, "DT002", 3, 1, 2020, "South", "Quay", "Bo", T0),
    ("B2", "D2", "Bo-M2-X", 900, 3, "DT002", 3, 1, 2020, "South", "Quay", "Bo", T0),
    ("B3", None, "PLAIN", 50, 0, "DT002", 3, 1, 2020, "East", None, "Plain", T0),
]
RUN2 = [
    ("B1", "D1", "Axe-M1", 300, 2, "DT003", 1, 1, 2021, "Harbour", "Lee, Park & Co", "Axe", T1),
    ("B0", "D3", "Cy-M3", 1000, 4, "DT003", 1, 1, 2021, "West", "Mill", "Cy", T1),
    ("B2", "D2", "Bo-M2-X", 10, 1, "DT002", 3, 1, 2020, "South", "Quay", "Bo", T1),
    ("B2", "D2", "Bo-M2-X", 20, 1, None, 3, 1, 2020, "South", "Quay", "Bo", T1),
]

FACT_AFTER_RUN2 = {
    (100, 1, 100.0, 1, 1, 1, 1),
    (701, 2, 350.5, 2, 2, 2, 2),
    (900, 3, 300.0, 2, 2, 2, 2),
    (50, 0, None, 3, None, 3, 2),
    (300, 2, 150.0, 1, 1, 1, 3),
    (1000, 4, 250.0, 4, 3, 4, 3),
}


def _source(spark, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMA)


def _tuples(df, cols=None):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=repr)


def test_two_runs(spark):
    wh = fresh_warehouse(spark, "golden")
    first = refresh_star(_source(spark, RUN1), wh)
    assert first.hi == "DT002"
    silver1 = read_silver(wh)
    assert silver1.count() == 5
    assert silver1.agg(F.sum("Revenue")).first()[0] == 1851
    assert _tuples(units_by_year_branch(first.silver)) == sorted(
        [(2020, "South", 5), (2020, "North", 2), (2020, "East", 0)], key=repr)
    fact1 = read_fact(wh)
    assert fact1.count() == 4 and fact1.agg(F.sum("Revenue")).first()[0] == 1751

    second = refresh_star(_source(spark, RUN1 + RUN2), wh)
    assert (second.lo, second.hi) == ("DT002", "DT003")
    assert wh.read("bronze", "car_sales").count() == 2
    silver2 = read_silver(wh)
    assert silver2.count() == 7 and silver2.agg(F.sum("Revenue")).first()[0] == 3151
    dims = read_dims(wh)
    assert _tuples(dims["branch"]) == sorted(
        [("B1", "Harbour", 1), ("B2", "South", 2), ("B3", "East", 3), ("B0", "West", 4)], key=repr)
    assert _tuples(dims["dealer"], ["Dealer_ID", "dim_dealer_key"]) == sorted(
        [("D1", 1), ("D2", 2), ("D3", 3)], key=repr)
    assert _tuples(dims["model"]) == sorted(
        [("Axe-M1", "Axe", 1), ("Bo-M2-X", "Bo", 2), ("PLAIN", "PLAIN", 3), ("Cy-M3", "Cy", 4)], key=repr)
    assert _tuples(dims["date"]) == [("DT001", 1), ("DT002", 2), ("DT003", 3)]
    assert set(_tuples(read_fact(wh))) == FACT_AFTER_RUN2 and read_fact(wh).count() == 6
    assert _tuples(units_by_year_branch(second.silver)) == sorted(
        [(2021, "West", 4), (2021, "Harbour", 2)], key=repr)
    marks = [r["last_load"] for r in read_marks(wh).orderBy("recorded_at").collect()]
    assert marks == ["DT002", "DT003"]

    third = refresh_star(_source(spark, RUN1 + RUN2), wh)
    assert third.wrote is False and third.fact.count() == 0
    assert set(_tuples(read_fact(wh))) == FACT_AFTER_RUN2
    assert read_marks(wh).count() == 2


def _state(wh):
    dims = {k: _tuples(v) for k, v in read_dims(wh).items()}
    return dims, _tuples(read_fact(wh)), _tuples(read_silver(wh)), [
        r["last_load"] for r in read_marks(wh).orderBy("recorded_at").collect()]


@pytest.mark.parametrize("step", [s for s in STEPS if s != "mark"])
def test_restart_after_each_write(spark, step):
    clean = fresh_warehouse(spark, "clean")
    refresh_star(_source(spark, RUN1), clean)
    expected_rows = _tuples(refresh_star(_source(spark, RUN1 + RUN2), clean).fact)

    wh = fresh_warehouse(spark, "restart")
    refresh_star(_source(spark, RUN1), wh)
    with pytest.raises(StopRun):
        refresh_star(_source(spark, RUN1 + RUN2), wh, stop_after=step)
    assert [r["last_load"] for r in read_marks(wh).collect()] == ["DT002"]
    again = refresh_star(_source(spark, RUN1 + RUN2), wh)
    assert _tuples(again.fact) == expected_rows
    assert _state(wh) == _state(clean)


def test_merge_and_rebuild_modes(spark):
    for mode in ("rebuild", "merge"):
        wh = fresh_warehouse(spark, mode)
        refresh_star(_source(spark, RUN1), wh)
        refresh_star(_source(spark, RUN1 + RUN2), wh, fact_mode=mode)
        got = set(_tuples(read_fact(wh)))
        if mode == "rebuild":
            assert got == FACT_AFTER_RUN2
        else:
            # At the grain of the four keys run 1's two B2 sales are one row.
            assert got == {
                (100, 1, 100.0, 1, 1, 1, 1), (1601, 5, 320.2, 2, 2, 2, 2), (50, 0, None, 3, None, 3, 2),
                (300, 2, 150.0, 1, 1, 1, 3), (1000, 4, 250.0, 4, 3, 4, 3),
            }


def test_one_batch_or_two_give_the_same_star(spark):
    """Without late rows, one load and two loads agree once keys are translated back."""
    from starloom.operators.star import attach_natural_keys
    from starloom.plans.refresh import initial_load

    on_time = RUN1 + RUN2[:2]
    once = fresh_warehouse(spark, "once")
    one = initial_load(_source(spark, on_time), once)
    twice = fresh_warehouse(spark, "twice")
    refresh_star(_source(spark, RUN1), twice)
    refresh_star(_source(spark, on_time), twice, fact_mode="rebuild")

    a = attach_natural_keys(read_fact(once), one.dims)
    b = attach_natural_keys(read_fact(twice), read_dims(twice))
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    for wh in (once, twice):
        fact, dims = read_fact(wh), read_dims(wh)
        for name, col in (("branch", "dim_branch_key"), ("dealer", "dim_dealer_key"),
                          ("model", "dim_model_key"), ("date", "dim_date_key")):
            keys = dims[name].select(F.col(col).alias("k"))
            unresolved = fact.where(F.col(col).isNotNull()).join(keys, fact[col] == keys["k"], "left_anti")
            assert unresolved.count() == 0
