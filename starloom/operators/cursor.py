"""The incremental cursor: its maximum and the half-open extraction range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def max_cursor(df: DataFrame, cursor: str = "Date_ID", alias: str = "max_date") -> DataFrame:
    """One row: the greatest non-NULL ``cursor``; NULL when there is none.

    Text compares by code point (Spark's binary string order).
    """
    return df.agg(F.max(cursor).alias(alias))


def cursor_range(cursor: str | Column, lo, hi) -> Column:
    """``lo < cursor <= hi``; no lower bound when ``lo`` is None.

    A NULL cursor never passes, and when ``hi`` is None nothing passes. The
    bounds are literals, so the predicate reaches the Parquet or JDBC scan.
    """
    c = F.col(cursor) if isinstance(cursor, str) else cursor
    if hi is None:
        return F.lit(False)
    cond = c <= F.lit(hi)
    if lo is not None:
        cond = (c > F.lit(lo)) & cond
    return cond


def filter_cursor_range(df: DataFrame, cursor: str, lo, hi) -> DataFrame:
    return df.where(cursor_range(cursor, lo, hi))
