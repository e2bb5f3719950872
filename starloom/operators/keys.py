"""Surrogate keys: the next free key and dense numbering of new members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# monotonically_increasing_id() keeps the partition index above bit 33.
_PARTITION_SHIFT = 33


def next_key(dim: DataFrame, key: str) -> int:
    """Greatest stored surrogate key plus 1, or 1 for an empty dimension.

    A single-row aggregate; only that one value reaches the driver.
    """
    row = dim.agg(F.coalesce(F.max(key), F.lit(0)).alias("m")).first()
    return int(row["m"]) + 1


def next_key_frame(dim: DataFrame, key: str) -> DataFrame:
    """:func:`next_key` as a one-row DataFrame with column ``next_key``."""
    return dim.agg((F.coalesce(F.max(key), F.lit(0).cast(T.LongType())) + F.lit(1)).cast(T.LongType())
                   .alias("next_key"))


def assign_dense_keys(df: DataFrame, order_by: str, start, key: str, group: str | None = None,
                      num_partitions: int | None = None) -> DataFrame:
    """Number the rows ``start, start+1, ...`` in ascending ``order_by``.

    With ``group``, numbering restarts per group value and ``start`` maps each
    group to its first key, so several dimensions are numbered in one pass.
    ``order_by`` must be unique (within its group) and non-NULL.

    A global ``row_number`` would send every row through one task. Instead the
    rows are range-partitioned and sorted on ``(group, order_by)``, and the
    result is checkpointed, so the sampled ranges and the order inside each
    partition are fixed. A count per partition and group (at most partitions
    times groups rows) gives each partition's offset; a row's key is that
    offset plus its position inside the partition. The keys are the same at
    any partition count.
    """
    gcol = F.col(group) if group else F.lit("")
    starts = start if isinstance(start, dict) else None
    sort_cols = [gcol.asc(), F.col(order_by).asc()]
    grouped = df.withColumn("_grp", gcol.cast(T.StringType()))
    # Without a given count, adaptive execution sizes the range partitions;
    # coalescing merges neighbouring ranges, so their order is kept.
    ranged = ((grouped.repartitionByRange(num_partitions, *sort_cols) if num_partitions
               else grouped.repartitionByRange(*sort_cols))
                .sortWithinPartitions(*sort_cols)
                .checkpoint(eager=True))
    placed = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    counts = placed.groupBy("_part", "_grp").agg(F.count(F.lit(1)).alias("n")).collect()
    by_part: dict[int, list[tuple[str, int]]] = {}
    for r in counts:
        by_part.setdefault(r["_part"], []).append((r["_grp"], r["n"]))
    done: dict[str, int] = {}
    bases: list[tuple[int, str, int]] = []
    for part in sorted(by_part):
        before = 0
        for grp, cnt in sorted(by_part[part], key=lambda x: x[0].encode("utf-8")):
            first = starts[grp] if starts is not None else start
            bases.append((part, grp, first + done.get(grp, 0) - before))
            before += cnt
            done[grp] = done.get(grp, 0) + cnt
    if not bases:
        return ranged.withColumn(key, F.lit(None).cast(T.LongType())).drop("_grp")
    # One row per partition and group, so small enough to broadcast.
    offsets = df.sparkSession.createDataFrame(bases, "_part int, _grp string, _base long")
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast(T.LongType()), _PARTITION_SHIFT)
    return (placed.join(F.broadcast(offsets), ["_part", "_grp"])
            .select(*df.columns, (F.col("_base") + local).alias(key)))
