"""Dimensions upserted per micro-batch of the source stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.refresh import upsert_dims
from starloom.plans.silver import with_derived_columns
from starloom.schema import SALES_COLUMNS
from starloom.sources.store import Warehouse


def start_dim_upserts(stream: DataFrame, wh: Warehouse, checkpoint: str,
                      trigger_once: bool = False) -> StreamingQuery:
    """Upsert the four stored dimensions of ``wh`` from every micro-batch.

    New members get keys as soon as they appear. An upsert with the same
    batch changes nothing, so a replayed micro-batch is harmless.
    """
    wh.ensure_layers()

    def write(batch: DataFrame, epoch_id: int) -> None:
        # Repeated sales name the same members, so they needn't be removed.
        if not batch.isEmpty():
            upsert_dims(wh, with_derived_columns(batch.select(*SALES_COLUMNS)))

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()
