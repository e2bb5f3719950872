"""Removing and reporting repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FEW_CODES = 1 << 21  # hashes of 8 bytes that every executor can hold
_ROWS_A_TASK = 500_000  # whose distinct ones a task remembers, with some 450 bytes for each sale


def _gathered(df: DataFrame, columns: list[str], rows: int) -> DataFrame:
    """``df`` shuffled so that equal rows meet. More ``rows`` make more tasks, not larger ones."""
    tasks = rows // _ROWS_A_TASK + 1
    # Few rows are left to adaptive execution.
    return df.repartition(*([tasks] if tasks > df.sparkSession.sparkContext.defaultParallelism else []), *columns)


def dedup_rows(df: DataFrame, columns: list[str] | None = None, rows: int | None = None) -> DataFrame:
    """Each distinct row once; NULLs count as equal.

    Rows are shuffled first, so a task remembers the distinct rows of one shuffle partition. There are more partitions
    for more ``rows``: about as many as ``df`` has, counted if not given. Removing copies before the shuffle, too, would
    have every task remember all it reads, and sales are rarely repeated. Copies of a row meet in one task, which keeps one of them.
    """
    columns = columns or df.columns
    return _gathered(df.select(*columns), columns, df.count() if rows is None else rows).distinct()


def new_rows(df: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
    """Each distinct row of ``df`` that ``stored`` doesn't hold; NULLs count as equal.

    Hashes are compared first. A row whose hash occurs once is new and stays in its task. Only the others,
    and the stored rows with the same hashes, are shuffled and compared in full. With too many of them for
    the executors to know, all of ``df`` is, but still no stored row with another hash.
    """
    code = F.xxhash64(*columns).alias("_code")
    codes = df.select(code, F.lit(1).alias("_own")).unionByName(stored.select(code, F.lit(0).alias("_own")))
    shared = codes.groupBy("_code").agg(F.sum("_own").alias("_own"), F.count(F.lit(1)).alias("_n")).where("_own > 0 and _n > 1").checkpoint()
    found, rows = shared.agg(F.count(F.lit(1)), F.coalesce(F.sum("_own"), F.lit(0))).first()
    if found <= _FEW_CODES:
        shared = F.broadcast(shared)
    known = stored.select(*columns, code).join(shared, "_code", "left_semi").select(*columns)
    if found <= _FEW_CODES:
        coded = df.select(*columns, code)
        alone = coded.join(shared, "_code", "left_anti").select(*columns)
        return alone.unionByName(dedup_rows(coded.join(shared, "_code", "left_semi"), columns, rows).subtract(known))
    both = df.select(*columns, F.lit(False).alias("_stored")).unionByName(known.withColumn("_stored", F.lit(True)))
    return _gathered(both, columns, df.count()).groupBy(*columns).agg(F.max("_stored").alias("_stored")).where(~F.col("_stored")).select(*columns)


def repeated_rows(df: DataFrame, columns: list[str], distinct_of: str | None = None,
                  count_alias: str = "copies", distinct_alias: str = "inserts") -> DataFrame:
    """Groups of rows equal over ``columns`` that occur more than once.

    ``count_alias`` is the group's row count; with ``distinct_of``,
    ``distinct_alias`` counts that column's distinct values in the group.
    """
    aggs = [F.count(F.lit(1)).alias(count_alias)]
    if distinct_of:
        aggs.append(F.count_distinct(F.col(distinct_of)).alias(distinct_alias))
    return df.groupBy(*columns).agg(*aggs).where(F.col(count_alias) > 1)
