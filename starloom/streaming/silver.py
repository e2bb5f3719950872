"""Source rows streamed into silver, deduplicated across micro-batches.

A micro-batch is compared with the rows of its own dates that silver holds, so the stream
keeps no state of its own: the checkpoint stays small however long the history gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.dedup import new_rows
from starloom.plans.refresh import BATCH_COLUMN, SILVER_TABLE, read_silver
from starloom.plans.silver import with_derived_columns
from starloom.schema import CURSOR, SALES_COLUMNS, SILVER_SCHEMA
from starloom.sources.store import Warehouse

UNITS_TABLE = "units_by_year_branch"


def store_new_rows(wh: Warehouse, sales: DataFrame, batch: str) -> DataFrame:
    """Add the distinct rows of ``sales`` that silver doesn't hold yet, as its partition ``batch``, and return them.

    What the partition held before is replaced, so a batch can be repeated.
    """
    dates = sales.agg(F.min(CURSOR).alias("lo"), F.max(CURSOR).alias("hi")).first()
    known = wh.read_partitioned("silver", SILVER_TABLE, SILVER_SCHEMA, BATCH_COLUMN, but=batch).where(
        F.col(CURSOR).isNull() | F.col(CURSOR).between(dates["lo"], dates["hi"]))
    wh.write_partition("silver", SILVER_TABLE, with_derived_columns(new_rows(sales, known, SALES_COLUMNS)), BATCH_COLUMN, batch)
    return read_silver(wh, [batch])


def _start(stream: DataFrame, write, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()


def start_silver_stream(stream: DataFrame, wh: Warehouse, checkpoint: str,
                        trigger_once: bool = False) -> StreamingQuery:
    """Start moving a stream of source rows into the silver layer of ``wh``."""
    wh.ensure_layers()
    return _start(stream, lambda batch, epoch_id: store_new_rows(wh, batch, f"stream-{epoch_id:09d}"), checkpoint, trigger_once)


def add_totals(totals: DataFrame | None, rows: DataFrame, epoch_id: int) -> DataFrame:
    """``totals`` of units per year and branch name with those of ``rows`` added: ``Year, BranchName, Total_Units_Sold, before, epoch``.

    ``before`` is a total without the micro-batch ``epoch``. A replayed micro-batch starts from it, and so counts once.
    """
    new = rows.select("Year", "BranchName", F.lit(None).cast("long").alias("before"), F.col("Units_Sold").alias("new"))
    if totals is not None:
        before = F.when(F.col("epoch") == epoch_id, F.col("before")).otherwise(F.col("Total_Units_Sold"))
        new = new.unionByName(totals.select("Year", "BranchName", before.alias("before"), F.lit(None).cast("long").alias("new")))
    both = new.groupBy("Year", "BranchName").agg(F.sum("before").alias("before"), F.sum("new").alias("new"))
    return both.select("Year", "BranchName", F.coalesce(F.col("before") + F.col("new"), "before", "new").alias("Total_Units_Sold"),
                       "before", F.lit(epoch_id).cast("long").alias("epoch"))


def start_units_dashboard(stream: DataFrame, wh: Warehouse, checkpoint: str, table: str = UNITS_TABLE,
                          trigger_once: bool = False) -> StreamingQuery:
    """Keep silver and a gold table of units per year and branch name current as rows arrive."""
    wh.ensure_layers()

    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = store_new_rows(wh, batch, f"stream-{epoch_id:09d}")
        wh.replace("gold", table, add_totals(wh.read("gold", table) if wh.exists("gold", table) else None, rows, epoch_id))

    return _start(stream, write, checkpoint, trigger_once)
