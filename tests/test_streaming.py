"""Streaming silver and dashboard over files landed in two rounds with a restart between.

The rows are made up for the test: exact copies land in different files and
rounds, and some values are NULL.
"""

import datetime as dt

from starloom.jobs.common import fresh_warehouse
from starloom.plans.refresh import read_silver
from starloom.schema import SOURCE_SCHEMA
from starloom.streaming import silver as silver_stream

T = dt.datetime(2024, 1, 1)
A = ("B1", "D1", "Axe-M1", 100, 2, "DT00001", 1, 1, 2024, "North", "Lee, Park & Co", "Axe", T)
B = ("B2", None, "PLAIN", 50, 0, None, 2, 1, 2024, None, None, "Plain", T)
C = ("B1", "D1", "Axe-M1", 100, 2, "DT00001", 2, 1, 2024, "North", "Lee, Park & Co", "Axe", T)
ROUNDS = [[[A, B], [A]], [[B, C], [A, C]]]


def _run(spark, start):
    wh = fresh_warehouse(spark, "stream_test")
    landing, checkpoint = f"{wh.root}/landing", f"{wh.root}/_checkpoints/q"
    for files in ROUNDS:
        for rows in files:
            spark.createDataFrame(rows, SOURCE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(SOURCE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        start(stream, wh, checkpoint).awaitTermination()
    return wh


def test_silver_stream_dedupes_across_batches_and_restarts(spark):
    wh = _run(spark, lambda s, w, c: silver_stream.start_silver_stream(s, w, c, trigger_once=True))
    got = sorted((tuple(r) for r in read_silver(wh).collect()), key=repr)
    expected = sorted([A[:12] + ("Axe", 50.0), B[:12] + ("PLAIN", None), C[:12] + ("Axe", 50.0)], key=repr)
    assert got == expected


def test_dashboard_totals(spark):
    wh = _run(spark, lambda s, w, c: silver_stream.start_units_dashboard(s, w, c, trigger_once=True))
    got = sorted((tuple(r) for r in wh.read("gold", "units_by_year_branch").select(
        "Year", "BranchName", "Total_Units_Sold").collect()), key=repr)
    assert got == sorted([(2024, "North", 4), (2024, None, 0)], key=repr)


def test_replayed_totals_count_once(spark):
    rows = lambda *r: spark.createDataFrame(r, "Year int, BranchName string, Units_Sold long")
    first = silver_stream.add_totals(None, rows((2024, "North", 3), (2024, None, None)), 0)
    second = rows((2024, "North", 4), (2025, "North", 1))
    once = silver_stream.add_totals(first, second, 1)
    twice = silver_stream.add_totals(once, second, 1)
    expected = {(2024, "North", 7), (2024, None, None), (2025, "North", 1)}
    for totals in (once, twice):
        assert {tuple(r)[:3] for r in totals.collect()} == expected


def test_dimension_stream_takes_members_without_deduplicating_sales(spark, monkeypatch):
    from starloom.plans import silver
    from starloom.plans.refresh import read_dims
    from starloom.streaming.dimensions import start_dim_upserts

    monkeypatch.setattr(silver, "dedup_rows", lambda *_: 1 / 0)
    dims = read_dims(_run(spark, lambda s, w, c: start_dim_upserts(s, w, c, trigger_once=True)))
    assert {tuple(r) for r in dims["branch"].collect()} == {("B1", "North", 1), ("B2", None, 2)}
    assert {tuple(r) for r in dims["model"].collect()} == {("Axe-M1", "Axe", 1), ("PLAIN", "PLAIN", 2)}
