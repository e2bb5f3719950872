"""The one-pass replay against literal run-by-run refreshes on invented rows.

The rows and marks are made up for the test: late arrivals, a rename, a row
without cursor, members first seen in later runs and a mark recorded out of
order.
"""

import datetime as dt
import random

from pyspark.sql import functions as F

from starloom.jobs.common import fresh_warehouse
from starloom.plans.refresh import refresh_star, with_run_no
from starloom.plans.replay import kept_marks, replay
from starloom.schema import CONTROL_SCHEMA, SOURCE_SCHEMA
from starloom.sources.tables import snapshot_at


def _rows():
    rnd = random.Random(7)
    out = []
    base = dt.datetime(2020, 1, 1)
    for i in range(400):
        day = rnd.randint(0, 59)
        lag = rnd.choice([0, 0, 0, 1, 2, 30])
        b = rnd.choice(["B1", "B2", "B3", None] + (["B0"] if day > 30 else []))
        name = {"B1": "North" if day < 20 else "Harbour", "B2": "South", "B3": "East", "B0": "West"}.get(b)
        out.append((b, rnd.choice(["D1", "D2", "D3" if day > 10 else "D1", None]),
                    rnd.choice(["Axe-M1", "Bo-M2-X", "PLAIN", "-lead", None]),
                    rnd.randint(-5, 50) * 10, rnd.choice([0, 1, 2, None]),
                    None if i % 97 == 0 else f"DT{day:05d}", day % 28 + 1, 1, 2020, name,
                    rnd.choice(["Lee, Park & Co", "Quay", None]), "P", base + dt.timedelta(days=day + lag)))
    return out


def _control(spark):
    t = dt.datetime
    return spark.createDataFrame([
        ("car_sales", None, t(2019, 12, 31)),
        ("car_sales", "DT00010", t(2020, 1, 12)),
        ("other", "DT00050", t(2020, 1, 20)),
        ("car_sales", "DT00025", t(2020, 1, 27)),
        ("car_sales", "DT00020", t(2020, 1, 28)),
        ("car_sales", "DT00040", t(2020, 2, 11)),
    ], CONTROL_SCHEMA)


def test_replay_equals_run_by_run(spark):
    source = spark.createDataFrame(_rows(), SOURCE_SCHEMA)
    control = _control(spark)
    marks = kept_marks(control)
    assert [m for m, _ in marks] == ["DT00010", "DT00025", "DT00040"]

    wh = fresh_warehouse(spark, "stepwise")
    parts = []
    for k, (mark, at) in enumerate(marks, start=1):
        parts.append(with_run_no(refresh_star(snapshot_at(source, at), wh, hi=mark, recorded_at=at).fact, k))
    parts.append(with_run_no(refresh_star(source, wh).fact, len(marks) + 1))
    expected = sorted((tuple(r) for p in parts for r in p.collect()), key=repr)

    at_once = fresh_warehouse(spark, "replay")
    fact, _, _ = replay(source, control, at_once)
    assert sorted((tuple(r) for r in fact.collect()), key=repr) == expected
    # The stored members agree, the dates of their names included.
    stored = [sorted(tuple(r) for r in spark.read.parquet(w.current_path("gold", "dim_branch")).collect()) for w in (wh, at_once)]
    assert stored[0] == stored[1]
    assert fact.where(F.col("run_no") == 4).count() > 0
    # Returned facts are read back, so that the caller doesn't run the whole replay again.
    assert "Exchange" not in fact._jdf.queryExecution().executedPlan().toString()
