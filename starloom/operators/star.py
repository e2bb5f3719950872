"""Joins between sales rows and the dimensions of the star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.schema import DIMENSIONS, FACT_COLUMNS, MEASURES, DimensionSpec


def join_key_lookup(rows: DataFrame, dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Left equi-join that adds ``spec.surrogate_key`` by exact natural-key match.

    A row is never dropped; a NULL or unknown natural key gives a NULL key.
    The planner picks the join: a dimension read from Parquet has an exact
    size estimate, so it is broadcast only under
    ``spark.sql.autoBroadcastJoinThreshold`` (re-checked at run time by
    adaptive execution) and shuffled otherwise.
    """
    lookup = dim.where(F.col(spec.natural_key).isNotNull()).select(
        F.col(spec.natural_key).alias("_nk"), F.col(spec.surrogate_key))
    return (rows.join(lookup, rows[spec.natural_key] == lookup["_nk"], "left").drop("_nk"))


def join_star_keys(silver: DataFrame, dims: dict[str, DataFrame],
                   specs: tuple[DimensionSpec, ...] = DIMENSIONS) -> DataFrame:
    """Swap the natural keys of ``silver`` for surrogate keys, one left join per dimension.

    Returns the fact columns: the measures and one key per dimension.
    """
    out = silver.select(*MEASURES, *[s.natural_key for s in specs])
    for spec in specs:
        out = join_key_lookup(out, dims[spec.name], spec)
    return out.select(*FACT_COLUMNS)


def attach_natural_keys(fact: DataFrame, dims: dict[str, DataFrame],
                        specs: tuple[DimensionSpec, ...] = DIMENSIONS) -> DataFrame:
    """Replace each surrogate key of ``fact`` by its member's natural key."""
    return describe_fact(fact, dims, specs).select(*MEASURES, *[s.natural_key for s in specs])


def describe_fact(fact: DataFrame, dims: dict[str, DataFrame],
                  specs: tuple[DimensionSpec, ...] = DIMENSIONS) -> DataFrame:
    """The measures of ``fact`` with the natural keys, then the names, of its members."""
    out = fact
    for spec in specs:
        lookup = dims[spec.name].select(F.col(spec.surrogate_key).alias("_sk"), *spec.columns[:-1])
        out = out.join(lookup, out[spec.surrogate_key] == lookup["_sk"], "left").drop("_sk", spec.surrogate_key)
    return out.select(*MEASURES, *[s.natural_key for s in specs], *[s.attribute for s in specs if s.attribute])
