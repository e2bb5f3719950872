"""The high-water mark: read as the greatest recorded value, advanced only forward."""

import datetime as dt

from starloom.jobs.common import fresh_warehouse
from starloom.jobs.incremental import advance_mark
from starloom.plans.marks import current_mark, mark_recorded_at
from starloom.schema import CONTROL_SCHEMA, SOURCE_SCHEMA

T = dt.datetime(2024, 1, 1)


def _control(spark):
    return spark.createDataFrame([
        ("car_sales", None, T),
        ("car_sales", "DT00005", T + dt.timedelta(days=1)),
        ("other", "DT00099", T + dt.timedelta(days=2)),
        ("car_sales", "DT00003", T + dt.timedelta(days=3)),
    ], CONTROL_SCHEMA)


def _source(spark, cursors):
    return spark.createDataFrame(
        [("B", "D", "M", 1, 1, c, 1, 1, 2024, "n", "d", "p", T) for c in cursors], SOURCE_SCHEMA)


def test_mark_is_greatest_value_of_its_source(spark):
    control = _control(spark)
    assert current_mark(control).first()["last_load"] == "DT00005"
    assert mark_recorded_at(control, "DT00005") == T + dt.timedelta(days=1)
    assert current_mark(control.where("source_name = 'none'")).first()["last_load"] is None


def test_advance_only_forward_and_only_once(spark):
    wh = fresh_warehouse(spark, "marks")
    wh.ensure_layers()
    wh.seed("control", "load_marks", _control(spark))
    older = advance_mark(wh, _source(spark, ["DT00004", None]))
    assert older.count() == 4
    newer = advance_mark(wh, _source(spark, ["DT00009", "DT00002"]), recorded_at=T + dt.timedelta(days=9))
    assert newer.count() == 5
    assert current_mark(newer).first()["last_load"] == "DT00009"
    again = advance_mark(wh, _source(spark, ["DT00009", "DT00002"]))
    assert again.count() == 5
