"""The load as one entry point: extract, silver, dimensions, fact, mark.

Writes go in the order bronze, silver, dimensions, fact, mark, and each is
repeatable: silver replaces its batch's partition, the dimensions are upserts
that a rerun leaves unchanged, the fact only adds rows it does not hold yet,
and the mark is recorded last. A run that stops after any write can simply be
run again.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.cursor import cursor_range, max_cursor
from starloom.plans.dimensions import stacked_members, upsert_dimensions
from starloom.plans.fact import (
    date_ranges, fact_grain, merge_fact, resolve_fact, unequal_rows, with_date_range,
)
from starloom.plans.marks import advance_needed, capture_bounds, current_mark, late_sales, mark_row
from starloom.plans.silver import BATCH_COLUMN, SILVER_TABLE, batch_id, silver_rows
from starloom.schema import (
    CONTROL_SCHEMA, CURSOR, DIMENSIONS, FACT_COLUMNS, FACT_SCHEMA, SALES_COLUMNS, SILVER_SCHEMA,
)
from starloom.sources.store import Warehouse

BRONZE_TABLE = "car_sales"
FACT_BATCH_TABLE = "fact_batch"
FACT_TABLE = "fact_sales"
CONTROL_TABLE = "load_marks"
LATE_BATCH = "late"

# The fact is stored by stretches of dates. The column's name tells its rows from sums by key.
ROWS_BY, SUMS_BY = "date_range", "sums_date_range"

STEPS = ("bronze", "silver", "dimensions", "fact", "mark")


class StopRun(RuntimeError):
    """Raised to stop a run after a given write (used to exercise restarts)."""


@dataclass
class RunResult:
    lo: str | None
    hi: str | None
    batch: str | None
    fact: DataFrame | None
    silver: DataFrame | None = None
    dims: dict[str, DataFrame] = field(default_factory=dict)
    wrote: bool = False


def read_dims(wh: Warehouse) -> dict[str, DataFrame]:
    return {s.name: wh.read("gold", s.table, s.schema) for s in DIMENSIONS}


def read_silver(wh: Warehouse, batches: list[str] | None = None) -> DataFrame:
    return wh.read_partitioned("silver", SILVER_TABLE, SILVER_SCHEMA, BATCH_COLUMN, batches)


def read_fact(wh: Warehouse, ranges: list[int | None] | None = None) -> DataFrame:
    """The stored fact, or only its parts for some stretches of dates (see ``plans.fact.date_ranges``)."""
    return wh.read_parts("gold", FACT_TABLE, FACT_SCHEMA, ranges)


def read_marks(wh: Warehouse) -> DataFrame:
    return wh.read("control", CONTROL_TABLE, CONTROL_SCHEMA)


def extract(source: DataFrame, lo: str | None, hi: str | None) -> DataFrame:
    """Source rows with ``lo < Date_ID <= hi``, the twelve sales columns, duplicates kept."""
    return source.where(cursor_range(CURSOR, lo, hi)).select(*SALES_COLUMNS)


def upsert_dims(wh: Warehouse, silver_batch: DataFrame) -> dict[str, DataFrame]:
    """Upsert all four stored dimensions from one silver batch and store them."""
    if any(wh.exists("gold", s.table) for s in DIMENSIONS):
        stored = {s.name: wh.read("gold", s.table, s.stored_schema) for s in DIMENSIONS}
    else:
        stored = None
    upserted = upsert_dimensions(stored, stacked_members(silver_batch, DIMENSIONS), DIMENSIONS)
    return {s.name: wh.replace("gold", s.table, upserted[s.name]).select(*s.columns) for s in DIMENSIONS}


def store_fact(wh: Warehouse, fact: DataFrame, how: str = "append") -> None:
    """Bring the stored fact up to date with ``fact``, reading and writing only the dates it has.

    ``append`` adds the rows that aren't stored yet, ``merge`` keeps sums by the four keys and replaces those of
    ``fact``'s keys, and ``rebuild`` stores ``fact`` as the whole. Each can be repeated.
    """
    if how == "rebuild":
        wh.write_parts("gold", FACT_TABLE, with_date_range(fact, ROWS_BY), ROWS_BY)
    elif how == "append":
        new = unequal_rows(fact, read_fact(wh, date_ranges(fact)))
        wh.write_parts("gold", FACT_TABLE, with_date_range(new.select(*FACT_COLUMNS), ROWS_BY), ROWS_BY, "add")
    elif how == "merge":
        summed = (wh.parts("gold", FACT_TABLE) or (SUMS_BY,))[0] == SUMS_BY
        merged = merge_fact(read_fact(wh, date_ranges(fact) if summed else None), fact)
        wh.write_parts("gold", FACT_TABLE, with_date_range(merged, SUMS_BY), SUMS_BY, "changed" if summed else "all")
    else:
        raise ValueError(f"unknown fact mode {how!r}")


def add_sales(wh: Warehouse, sales: DataFrame, batch: str, fact_mode: str = "append", late: bool = False,
              stop_after: str | None = None) -> RunResult:
    """Carry a batch of sales through silver, the dimensions and the fact. The mark stays.

    The batch is stored under its name and can be loaded again, which changes nothing. ``late`` sales
    may have dates that the fact holds already, so its sums by key are taken anew from all of silver for these dates.
    """
    wh.write_partition("silver", SILVER_TABLE, silver_rows(sales), BATCH_COLUMN, batch)
    silver = read_silver(wh, [batch])
    _maybe_stop(stop_after, "silver")
    dims = upsert_dims(wh, silver)
    _maybe_stop(stop_after, "dimensions")
    # Joined and deduplicated once; the load and the caller read the stored batch.
    fact = wh.replace("bronze", FACT_BATCH_TABLE, resolve_fact(silver, dims))
    if fact_mode == "rebuild":
        store_fact(wh, resolve_fact(read_silver(wh), dims), fact_mode)
    elif fact_mode == "merge" and late:
        dates = silver.select(F.col(CURSOR).alias("_date")).distinct()
        whole = read_silver(wh)
        store_fact(wh, resolve_fact(whole.join(dates, whole[CURSOR].eqNullSafe(dates["_date"]), "left_semi"), dims), fact_mode)
    else:
        store_fact(wh, fact, fact_mode)
    _maybe_stop(stop_after, "fact")
    return RunResult(None, None, batch, fact, silver, dims, wrote=True)


def refresh_star(source: DataFrame, wh: Warehouse, source_name: str = "car_sales",
                 fact_mode: str = "append", hi: str | None = None, stop_after: str | None = None,
                 recorded_at: _dt.datetime | None = None) -> RunResult:
    """One incremental run of the star against the state stored in ``wh``.

    The mark and the source maximum (or the given ``hi``) are captured once.
    ``fact_mode`` is ``append`` (stored fact plus the batch's new rows),
    ``rebuild`` (the whole fact from all of silver, deduplicated) or ``merge``
    (upsert at the grain of the four keys). With nothing above the mark,
    nothing is written and the fact is empty.
    """
    spark = source.sparkSession
    wh.ensure_layers()
    hi_given = hi is not None
    if hi_given:
        lo = current_mark(read_marks(wh), source_name).first()["last_load"]
    else:
        lo, hi = capture_bounds(source, read_marks(wh), source_name, CURSOR)
    if not advance_needed(lo, hi):
        return RunResult(lo, hi, None, spark.createDataFrame([], FACT_SCHEMA), dims=read_dims(wh))
    recorded_at = recorded_at or _dt.datetime.now(_dt.timezone.utc)
    batch = batch_id(lo)

    bronze_rows = extract(source, lo, hi)
    # With hi the source maximum and hi > lo, the row holding hi is in the
    # batch, so only a given hi can leave the batch empty.
    if hi_given and bronze_rows.isEmpty():
        wh.append("control", CONTROL_TABLE, mark_row(spark, source_name, hi, recorded_at))
        return RunResult(lo, hi, batch, spark.createDataFrame([], FACT_SCHEMA), dims=read_dims(wh), wrote=True)
    bronze = wh.replace("bronze", BRONZE_TABLE, bronze_rows)
    _maybe_stop(stop_after, "bronze")

    run = add_sales(wh, bronze, batch, fact_mode, stop_after=stop_after)
    wh.append("control", CONTROL_TABLE, mark_row(spark, source_name, hi, recorded_at))
    run.lo, run.hi = lo, hi
    return run


def backfill_star(source: DataFrame, wh: Warehouse, source_name: str = "car_sales", fact_mode: str = "append") -> RunResult:
    """Carry the sales that every run missed, since they arrived after the mark had passed them, into the star.

    They form one silver batch of their own, which grows from backfill to backfill. Members get their names
    by date, so a late sale restores no old name. The mark stays, and a repeated backfill changes nothing.
    """
    # Found once and kept for the load, as finding them reads the whole source.
    late = late_sales(source, read_marks(wh), source_name).select(*SALES_COLUMNS).checkpoint()
    if late.isEmpty():
        return RunResult(None, None, None, source.sparkSession.createDataFrame([], FACT_SCHEMA), dims=read_dims(wh))
    return add_sales(wh, late, LATE_BATCH, fact_mode, late=True)


def initial_load(source: DataFrame, wh: Warehouse, source_name: str = "car_sales",
                 recorded_at: _dt.datetime | None = None, fact_mode: str = "append") -> RunResult:
    """First run with no stored state: silver, dimensions and fact from the whole source.

    The fact is written once, already deduplicated (with ``merge``, as sums by key), and the mark (the
    greatest cursor) is recorded last. A warehouse that holds a mark of the
    source or later batches is refused, since their rows would be loaded twice; a
    first load that stopped can be repeated.
    """
    spark = source.sparkSession
    wh.ensure_layers()
    if (current_mark(read_marks(wh), source_name).first()["last_load"] is not None
            or set(wh.partition_values("silver", SILVER_TABLE, BATCH_COLUMN)) - {batch_id(None)}):
        raise ValueError(f"{wh.root} already holds loads of {source_name}; use refresh_star")
    hi = max_cursor(source, CURSOR).first()["max_date"]
    recorded_at = recorded_at or _dt.datetime.now(_dt.timezone.utc)
    batch = batch_id(None)
    wh.write_partition("silver", SILVER_TABLE, silver_rows(extract(source, None, hi)), BATCH_COLUMN, batch)
    silver = read_silver(wh, [batch])
    dims = upsert_dims(wh, silver)
    fact = resolve_fact(silver, dims)
    if fact_mode == "merge":
        wh.write_parts("gold", FACT_TABLE, with_date_range(fact_grain(fact), SUMS_BY), SUMS_BY)
    else:
        store_fact(wh, fact, "rebuild")
    fact = read_fact(wh)
    if hi is not None:
        wh.append("control", CONTROL_TABLE, mark_row(spark, source_name, hi, recorded_at))
    return RunResult(None, hi, batch, fact, silver, dims, wrote=True)


def seed_state(wh: Warehouse, control: DataFrame | None = None,
               dims: dict[str, DataFrame] | None = None) -> None:
    """Adopt existing control rows and dimensions as the warehouse's first versions."""
    wh.ensure_layers()
    if control is not None:
        wh.seed("control", CONTROL_TABLE, control.select(*CONTROL_SCHEMA.fieldNames()))
    for spec in DIMENSIONS:
        if dims and spec.name in dims:
            wh.seed("gold", spec.table, dims[spec.name].select(*spec.columns))


def _maybe_stop(stop_after: str | None, step: str) -> None:
    if stop_after == step:
        raise StopRun(f"stopped after the {step} write")


def with_run_no(df: DataFrame, run_no: int) -> DataFrame:
    return df.select(F.lit(run_no).cast("int").alias("run_no"), *df.columns)
