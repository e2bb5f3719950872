"""The whole star kept current from the source stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.refresh import add_sales
from starloom.sources.store import Warehouse


def start_star_refresh(stream: DataFrame, wh: Warehouse, checkpoint: str, trigger_once: bool = False) -> StreamingQuery:
    """Carry every micro-batch through silver, the dimensions and the fact of ``wh``, late rows included.

    All tables are written under the micro-batch's name, and each write can be repeated: silver replaces
    the micro-batch, members keep their keys and take the names of their latest date, and the fact
    adds only rows that it lacks. So a micro-batch that stopped halfway is simply replayed.
    """
    wh.ensure_layers()

    def write(batch: DataFrame, epoch_id: int) -> None:
        if not batch.isEmpty():
            add_sales(wh, batch, f"stream-{epoch_id:09d}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()
