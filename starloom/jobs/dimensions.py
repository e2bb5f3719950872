"""Jobs of the dimension step: upserts, first builds and checks of stored keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.common import (
    DIM_SQL_SPECS, INITIAL_STAR_SQL, SILVER_BATCH_SQL, STORED_DIMS, current_silver_batch, dims_sql,
    fresh_warehouse, whole_silver,
)
from starloom.operators.keys import next_key_frame
from starloom.plans.dimensions import (
    incoming_members, key_findings, members_union, name_changes, upsert_dimension,
    stacked_members, upsert_dimensions,
)
from starloom.schema import BRANCH, DATE, DEALER, DIMENSIONS, MODEL, DimensionSpec
from starloom.sources.tables import read_dimension


def _build_dim(spark: SparkSession, folder: str, spec: DimensionSpec) -> DataFrame:
    wh = fresh_warehouse(spark, f"dim_{spec.name}")
    wh.ensure_layers()
    stored = wh.seed("gold", spec.table, read_dimension(spark, folder, spec)).select(*spec.columns)
    upserted = upsert_dimension(stored, incoming_members(current_silver_batch(spark, folder), spec), spec)
    return wh.replace("gold", spec.table, upserted).select(*spec.columns)


def build_dim_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the branch dimension from the current silver batch."""
    return _build_dim(spark, folder, BRANCH)


def build_dim_dealer(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the dealer dimension from the current silver batch."""
    return _build_dim(spark, folder, DEALER)


def build_dim_model(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the model dimension from the current silver batch."""
    return _build_dim(spark, folder, MODEL)


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Add the current batch's new date ids to the date dimension."""
    return _build_dim(spark, folder, DATE)


def dim_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored branches and dealers whose name the current batch overwrites."""
    silver = current_silver_batch(spark, folder)
    parts = [name_changes(read_dimension(spark, folder, s), incoming_members(silver, s), s) for s in (BRANCH, DEALER)]
    return parts[0].unionByName(parts[1])


def next_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The next free surrogate key of each stored dimension."""
    return reduce(DataFrame.unionByName, [
        next_key_frame(read_dimension(spark, folder, s), s.surrogate_key)
        .select(F.lit(s.name).alias("dimension"), "next_key")
        for s in DIMENSIONS
    ])


def check_dim_keys(spark: SparkSession, folder: str) -> DataFrame:
    """NULL natural keys and repeated natural or surrogate keys in the stored dimensions."""
    return reduce(DataFrame.unionByName, [key_findings(read_dimension(spark, folder, s), s) for s in DIMENSIONS])


def build_initial_dims(spark: SparkSession, silver: DataFrame, wh=None) -> dict[str, DataFrame]:
    """All four dimensions from scratch over ``silver``, keys dense from 1 in key order."""
    built = upsert_dimensions(None, stacked_members(silver))
    if wh is None:
        return built
    return {s.name: wh.replace("gold", s.table, built[s.name]) for s in DIMENSIONS}


def initial_dims(spark: SparkSession, folder: str) -> DataFrame:
    """First build of the four dimensions over the whole source, in one member listing."""
    wh = fresh_warehouse(spark, "dims")
    wh.ensure_layers()
    return members_union(build_initial_dims(spark, whole_silver(spark, folder), wh))


# Reference SQL (DuckDB) for the jobs above.
def _build_dim_sql(name: str) -> str:
    key, attr, sk = next((k, a, s) for n, k, a, s, _t in DIM_SQL_SPECS if n == name)
    cols = ", ".join(c for c in (key, attr, sk) if c)
    return f"WITH {SILVER_BATCH_SQL},\n{dims_sql('silver', STORED_DIMS)}\nSELECT {cols} FROM d_{name}"


BUILD_DIM_BRANCH_SQL = _build_dim_sql("branch")
BUILD_DIM_DEALER_SQL = _build_dim_sql("dealer")
BUILD_DIM_MODEL_SQL = _build_dim_sql("model")
BUILD_DIM_DATE_SQL = _build_dim_sql("date")

DIM_ATTRIBUTE_CHANGES_SQL = f"""WITH {SILVER_BATCH_SQL},
{dims_sql('silver', STORED_DIMS)}
SELECT 'branch' AS dimension, d.Branch_ID AS natural_key, d.dim_branch_key AS surrogate_key,
       d.BranchName AS old_name, i.BranchName AS new_name
FROM dim_branch d JOIN inc_branch i ON d.Branch_ID = i.Branch_ID
WHERE d.BranchName IS DISTINCT FROM i.BranchName
UNION ALL
SELECT 'dealer', d.Dealer_ID, d.dim_dealer_key, d.DealerName, i.DealerName
FROM dim_dealer d JOIN inc_dealer i ON d.Dealer_ID = i.Dealer_ID
WHERE d.DealerName IS DISTINCT FROM i.DealerName"""

NEXT_SURROGATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS dimension, CAST(coalesce(max({s}), 0) + 1 AS BIGINT) AS next_key FROM {t}"
    for n, _k, _a, s, t in DIM_SQL_SPECS)

CHECK_DIM_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS dimension, 'null_natural_key' AS problem, CAST(NULL AS VARCHAR) AS value, count(*) AS rows
FROM {t} WHERE {k} IS NULL HAVING count(*) > 0
UNION ALL
SELECT '{n}', 'duplicate_natural_key', CAST({k} AS VARCHAR), count(*) FROM {t}
WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1
UNION ALL
SELECT '{n}', 'duplicate_surrogate_key', CAST({s} AS VARCHAR), count(*) FROM {t}
WHERE {s} IS NOT NULL GROUP BY {s} HAVING count(*) > 1"""
    for n, k, _a, s, t in DIM_SQL_SPECS)

INITIAL_DIMS_SQL = f"WITH {INITIAL_STAR_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS dimension, {k} AS natural_key, {a or 'CAST(NULL AS VARCHAR)'} AS attribute, "
    f"{s} AS surrogate_key FROM d_{n}"
    for n, k, a, s, _t in DIM_SQL_SPECS)

__all__ = [
    "build_dim_branch", "build_dim_dealer", "build_dim_model", "build_dim_date", "dim_attribute_changes",
    "next_surrogate_keys", "check_dim_keys", "initial_dims", "build_initial_dims",
]
