"""The high-water mark kept in an append-only control table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.cursor import max_cursor
from starloom.schema import CONTROL_SCHEMA


def current_mark(control: DataFrame, source_name: str = "car_sales") -> DataFrame:
    """One row, ``last_load``: the greatest non-NULL mark recorded for the source.

    The table is append-only, so an older value recorded later never lowers
    the mark. NULL means no lower bound.
    """
    return control.where(F.col("source_name") == F.lit(source_name)).agg(
        F.max("last_load").cast(T.StringType()).alias("last_load"))


def mark_recorded_at(control: DataFrame, mark: str | None, source_name: str = "car_sales"):
    """Earliest time the given mark value was recorded for the source, or None."""
    if mark is None:
        return None
    row = (control.where((F.col("source_name") == F.lit(source_name)) & (F.col("last_load") == F.lit(mark)))
                  .agg(F.min("recorded_at").alias("t")).first())
    return row["t"]


def capture_bounds(source: DataFrame, control: DataFrame, source_name: str = "car_sales",
                   cursor: str = "Date_ID") -> tuple[str | None, str | None]:
    """Read the mark and the source maximum once, as literals for this run.

    Both single-row aggregates are answered by one Spark job (a union of the
    two). Collecting them fixes the bounds: a lazy ``max`` would be
    re-evaluated and could take rows inserted while the run is going.
    """
    both = (current_mark(control, source_name).select(F.lit("lo").alias("bound"), F.col("last_load").alias("value"))
            .unionByName(max_cursor(source, cursor).select(F.lit("hi").alias("bound"),
                                                           F.col("max_date").cast(T.StringType()).alias("value"))))
    got = {r["bound"]: r["value"] for r in both.collect()}
    return got.get("lo"), got.get("hi")


def late_sales(source: DataFrame, control: DataFrame, source_name: str = "car_sales") -> DataFrame:
    """Source rows inserted after a recorded mark had reached their cursor, so that no run took them."""
    marks = control.where((F.col("source_name") == source_name) & F.col("last_load").isNotNull()).select("last_load", "recorded_at")
    # One row per day, so the time at which each day was closed is a small table.
    days = source.select(F.col("Date_ID").alias("_day")).where("_day is not null").distinct()
    closed = days.join(F.broadcast(marks), F.col("last_load") >= F.col("_day")).groupBy("_day").agg(F.min("recorded_at").alias("_closed"))
    return source.join(closed, source["Date_ID"] == closed["_day"]).where("loaded_at > _closed").select(*source.columns)


def mark_row(spark, source_name: str, hi: str, recorded_at) -> DataFrame:
    return spark.createDataFrame([(source_name, hi, recorded_at)], CONTROL_SCHEMA)


def advance_needed(lo: str | None, hi: str | None) -> bool:
    """A new mark is recorded only when it moves forward."""
    return hi is not None and (lo is None or hi > lo)


def advanced_control(control: DataFrame, lo: str | None, hi: str | None, source_name: str,
                     recorded_at) -> DataFrame:
    """The control table after the run: unchanged rows, plus the new mark if it moves forward."""
    if not advance_needed(lo, hi):
        return control.select(*CONTROL_SCHEMA.fieldNames())
    return control.select(*CONTROL_SCHEMA.fieldNames()).unionByName(
        mark_row(control.sparkSession, source_name, hi, recorded_at))
