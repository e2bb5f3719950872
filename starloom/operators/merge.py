"""Type-1 upserts expressed as joins, since Parquet has no ``MERGE``.

The semantics follow ``MERGE``: a target row with no match is kept; a target
row matched by one source row takes all the source's values, NULLs included;
a target row matched by several source rows is an error; unmatched source
rows are inserted; a NULL in a key column never matches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class AmbiguousMergeError(ValueError):
    """A target row would be updated by more than one source row."""


def _key_match(t: DataFrame, s: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [t[k] == s[k] for k in keys])


def check_unambiguous(target: DataFrame, source: DataFrame, keys: list[str]) -> None:
    """Raise :class:`AmbiguousMergeError` when a target row matches several source rows."""
    dup = (source.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
                 .groupBy(*keys).count().where(F.col("count") > 1).drop("count"))
    clash = dup.join(target.select(*keys).distinct(), keys, "left_semi").first()
    if clash is not None:
        raise AmbiguousMergeError(f"target rows match several source rows, e.g. {clash.asDict()}")


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str], check: bool = True) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``keys``; never deletes target rows.

    The result has ``target``'s columns; ``source`` must carry all of them.
    """
    if check:
        check_unambiguous(target, source, keys)
    cols = target.columns
    t = target.alias("t")
    s = source.select(*cols).withColumn("_matched", F.lit(True)).alias("s")
    cond = _key_match(t, s, keys)
    kept_or_updated = t.join(s, cond, "left").select(*[
        F.when(F.col("s._matched"), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols
    ])
    inserted = s.join(t, cond, "left_anti").select(*cols)
    return kept_or_updated.unionByName(inserted)
