"""The fact table: silver rows with surrogate keys, stored without repeats."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.derive import derive_ratio
from starloom.operators.dedup import dedup_rows, new_rows
from starloom.operators.star import join_star_keys
from starloom.schema import DIMENSIONS, FACT_COLUMNS, FACT_KEYS

DATES_PER_PART = 30


def resolve_fact(silver: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows of ``silver``: measures plus surrogate keys, each distinct row once.

    Sales that differ only in columns the fact does not carry collapse, so
    fact totals can be below silver totals.
    """
    return dedup_rows(join_star_keys(silver, dims), FACT_COLUMNS, silver.count())


def unequal_rows(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Each distinct row of ``new`` with no equal row (NULLs equal) in ``stored``."""
    return new_rows(new, stored, FACT_COLUMNS)


def with_date_range(fact: DataFrame, name: str) -> DataFrame:
    """``fact`` with the number of its stretch of date keys, by which it is stored."""
    return fact.withColumn(name, F.floor(F.col("dim_date_key") / DATES_PER_PART).cast("long"))


def date_ranges(fact: DataFrame) -> list[int | None]:
    """The stretches of date keys that ``fact`` has; at most one for each day."""
    return [r[0] for r in with_date_range(fact, "part").select("part").distinct().collect()]


def fact_grain(fact: DataFrame) -> DataFrame:
    """The fact summed to the grain of its four keys (NULL keys grouped together).

    ``revenue_per_unit`` is recomputed as the quotient of the sums.
    """
    return (fact.groupBy(*FACT_KEYS)
                .agg(F.sum("Revenue").cast(T.LongType()).alias("Revenue"),
                     F.sum("Units_Sold").cast(T.LongType()).alias("Units_Sold"))
                .withColumn("revenue_per_unit", derive_ratio("Revenue", "Units_Sold"))
                .select(*FACT_COLUMNS))


def merge_fact(target: DataFrame, batch_fact: DataFrame) -> DataFrame:
    """Upsert the batch into the fact on its four keys, both at that grain.

    Matched key combinations take the batch's measures (replaced, not added);
    the rest are inserted. An incremental batch brings new dates only, so
    what it matches was written by an earlier attempt at the same batch: NULL
    keys are equal here, and a rerun replaces those rows, too.
    """
    batch = fact_grain(batch_fact)
    grain = fact_grain(target)
    same = reduce(lambda a, b: a & b, [grain[k].eqNullSafe(batch[k]) for k in FACT_KEYS])
    return grain.join(batch, same, "left_anti").unionByName(batch)


def unresolved_keys(fact: DataFrame) -> DataFrame:
    """Per dimension, the number of fact rows whose key is NULL (0 when none)."""
    counts = fact.agg(*[F.count(F.when(F.col(d.surrogate_key).isNull(), 1)).alias(d.name) for d in DIMENSIONS])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(d.name).alias("dimension"), F.col(d.name).cast(T.LongType()).alias("rows"))
        for d in DIMENSIONS
    ])).alias("r")).select("r.dimension", "r.rows")
