"""Replaying the recorded marks as successive runs, in one pass over the source.

Run ``k`` sees the source as it stood when mark ``k`` was recorded and takes
the cursors above mark ``k-1`` up to mark ``k``; a final run takes the rest.
Run-by-run, every run would scan the whole source again. Here each row is
assigned to its run at once: the distinct cursor values (one per day) are
matched to the runs' ranges, rows join that small map by cursor and keep only
those inserted by their run's time.

Dimension keys come out as the runs would give them. A run numbers its new
members after the greatest key so far, in natural-key order, and stored keys
never change. So a member's key is its rank by (first run it appears in,
natural key), numbered in one distributed pass. Attributes are those of each
member's latest run, as successive type-1 overwrites leave them.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.derive import derive_prefix, derive_ratio, ranked_value
from starloom.operators.cursor import max_cursor
from starloom.operators.dedup import dedup_rows
from starloom.operators.keys import assign_dense_keys
from starloom.plans.silver import batch_id
from starloom.schema import CONTROL_SCHEMA, DIMENSIONS, FACT_COLUMNS, NAME_DATE, SALES_COLUMNS

RUN_WIDTH = 10
BATCHES_TABLE, FACTS_TABLE = "replayed_batches", "replayed_facts"


def kept_marks(control: DataFrame, source_name: str = "car_sales") -> list[tuple[str, _dt.datetime]]:
    """Recorded marks in recording order, skipping any not above every earlier one.

    The control table holds one row per run, so this list stays small.
    """
    rows = (control.where((F.col("source_name") == source_name) & F.col("last_load").isNotNull())
                   .orderBy("recorded_at", "last_load").select("last_load", "recorded_at").collect())
    kept, best = [], None
    for r in rows:
        if best is None or r["last_load"] > best:
            kept.append((r["last_load"], r["recorded_at"]))
            best = r["last_load"]
    return kept


def run_table(spark, marks: list[tuple[str, _dt.datetime]], final_hi: str | None) -> DataFrame:
    """One row per run: ``run_no, lo, hi, as_of`` (no time limit for the final run)."""
    runs, lo = [], None
    for k, (mark, at) in enumerate(marks, start=1):
        runs.append((k, lo, mark, at))
        lo = mark
    runs.append((len(marks) + 1, lo, final_hi, None))
    schema = "run_no int, lo string, hi string, as_of timestamp"
    return spark.createDataFrame(runs, schema)


def assign_runs(source: DataFrame, runs: DataFrame) -> DataFrame:
    """Source rows with the ``run_no`` that extracts them; rows no run extracts are dropped."""
    dates = source.select("Date_ID").where(F.col("Date_ID").isNotNull()).distinct()
    date_runs = dates.join(runs,
                           (F.col("lo").isNull() | (F.col("Date_ID") > F.col("lo"))) & (F.col("Date_ID") <= F.col("hi")))
    # One row for each day, so the source need not be shuffled for it.
    return (source.join(F.broadcast(date_runs), "Date_ID")
                  .where(F.col("as_of").isNull() | (F.col("loaded_at") <= F.col("as_of")))
                  .select("run_no", "lo", *SALES_COLUMNS))


def replay(source: DataFrame, control: DataFrame, wh=None, source_name: str = "car_sales"):
    """The runs' batch facts with ``run_no``, plus the final dimensions and silver.

    With a warehouse, silver (one partition per run, named after its lower
    bound), the four dimensions, the fact and every run's mark are stored.
    """
    spark = source.sparkSession
    marks = kept_marks(control, source_name)
    final_hi = max_cursor(source).first()["max_date"]
    runs = run_table(spark, marks, final_hi)
    rows = assign_runs(source, runs)
    # Each run's silver batch: its distinct rows, with the derived columns.
    silver = (dedup_rows(rows, ["run_no", "lo", *SALES_COLUMNS], source.count())
              .withColumn("model_name", derive_prefix("Model_ID"))
              .withColumn("revenue_per_unit", derive_ratio("Revenue", "Units_Sold")))
    if wh is not None:
        # Members, silver and the facts all read the batches, so they are computed once.
        silver = wh.replace("bronze", BATCHES_TABLE, silver)
    order = F.concat(F.lpad(F.col("run_no").cast("string"), RUN_WIDTH, "0"), F.col("Date_ID"))
    members = []
    for s in DIMENSIONS:
        g = silver.where(F.col(s.natural_key).isNotNull()).groupBy(s.natural_key)
        aggs = [F.min("run_no").alias("_first")]
        if s.attribute:
            aggs.append(F.max(ranked_value(s.attribute, order)).alias("_last"))
        m = g.agg(*aggs)
        attr = F.when(F.col("_last.has_value"), F.col("_last.value")) if s.attribute else F.lit(None).cast(T.StringType())
        date = F.substring("_last.order", RUN_WIDTH + 1, 1000) if s.attribute else F.lit(None).cast(T.StringType())
        members.append(m.select(F.lit(s.name).alias("_dim"), F.col(s.natural_key).alias("_nk"), attr.alias("_attr"), date.alias(NAME_DATE),
                                F.concat(F.lpad(F.col("_first").cast("string"), RUN_WIDTH, "0"),
                                         F.col(s.natural_key)).alias("_order")))
    keyed = assign_dense_keys(reduce(DataFrame.unionByName, members), "_order", {s.name: 1 for s in DIMENSIONS},
                              "_key", group="_dim")
    dims = {}
    for s in DIMENSIONS:
        cols = [F.col("_nk").alias(s.natural_key)] + ([F.col("_attr").alias(s.attribute)] if s.attribute else [])
        dims[s.name] = keyed.where(F.col("_dim") == s.name).select(*cols, F.col("_key").alias(s.surrogate_key),
                                                                         *([NAME_DATE] if s.attribute else []))
    if wh is not None:
        dims = {s.name: wh.replace("gold", s.table, dims[s.name]) for s in DIMENSIONS}
    dims = {s.name: dims[s.name].select(*s.columns) for s in DIMENSIONS}
    fact = _facts_per_run(silver, dims)
    if wh is not None:
        fact = wh.replace("bronze", FACTS_TABLE, fact)
        _store(wh, silver, fact, marks, final_hi, source_name)
    return fact, dims, silver


def _facts_per_run(silver: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    cols = ["run_no", *FACT_COLUMNS]
    out = silver.select("run_no", *[c for c in silver.columns if c != "run_no"])
    for s in DIMENSIONS:
        lookup = dims[s.name].where(F.col(s.natural_key).isNotNull()).select(
            F.col(s.natural_key).alias("_nk"), F.col(s.surrogate_key))
        out = out.join(lookup, out[s.natural_key] == lookup["_nk"], "left").drop("_nk")
    return dedup_rows(out.select(*cols), cols, silver.count())


def _store(wh, silver, fact, marks, final_hi, source_name) -> None:
    from starloom.plans.refresh import BATCH_COLUMN, CONTROL_TABLE, SILVER_TABLE, store_fact

    wh.ensure_layers()
    base = wh.path("silver", SILVER_TABLE)
    (silver.withColumn(BATCH_COLUMN, F.coalesce(F.col("lo"), F.lit(batch_id(None))))
           .drop("run_no", "lo")
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(BATCH_COLUMN).parquet(base))
    store_fact(wh, dedup_rows(fact, FACT_COLUMNS), "rebuild")
    recorded = [(source_name, m, at) for m, at in marks]
    if final_hi is not None and (not marks or final_hi > marks[-1][0]):
        recorded.append((source_name, final_hi, _dt.datetime.now(_dt.timezone.utc)))
    if recorded:
        wh.append("control", CONTROL_TABLE, wh.spark.createDataFrame(recorded, CONTROL_SCHEMA))
