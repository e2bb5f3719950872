"""Shared plumbing of the jobs: the current batch and a fresh warehouse."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.marks import capture_bounds
from starloom.plans.refresh import extract
from starloom.plans.silver import silver_rows
from starloom.schema import SALES_COLUMNS
from starloom.sources.store import Warehouse, new_run_dir
from starloom.sources.tables import read_control, read_source

SOURCE_NAME = "car_sales"


def fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A warehouse of its own: new folder, new catalog schema names."""
    tag = uuid.uuid4().hex[:10]
    return Warehouse(spark, new_run_dir(spark, label), prefix=f"{label}_{tag}_")


def bounds(spark: SparkSession, folder: str) -> tuple[str | None, str | None]:
    """The stored mark and the source maximum, each captured once."""
    return capture_bounds(read_source(spark, folder), read_control(spark, folder), SOURCE_NAME)


def current_batch(spark: SparkSession, folder: str) -> tuple[DataFrame, str | None, str | None]:
    """The rows the next run extracts: above the mark, up to the source maximum."""
    lo, hi = bounds(spark, folder)
    return extract(read_source(spark, folder), lo, hi), lo, hi


def current_silver_batch(spark: SparkSession, folder: str) -> DataFrame:
    batch, _, _ = current_batch(spark, folder)
    return silver_rows(batch)


def whole_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver of a first run: every source row with a cursor, deduplicated."""
    source = read_source(spark, folder)
    return silver_rows(source.where(source["Date_ID"].isNotNull()).select(*SALES_COLUMNS))


# Reference SQL building blocks, written for DuckDB over the input tables
# registered as views under their names. They state the results the jobs
# must produce, independently of the Spark plans.
SALES_COLS_SQL = ("Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, Day, Month, Year, "
                  "BranchName, DealerName, Product_Name")

BOUNDS_SQL = f"""bounds AS (
  SELECT (SELECT max(last_load) FROM load_marks WHERE source_name = 'car_sales') AS lo,
         (SELECT max(Date_ID) FROM car_sales) AS hi
)"""

BATCH_SQL = f"""{BOUNDS_SQL},
batch AS (
  SELECT {SALES_COLS_SQL} FROM car_sales, bounds
  WHERE Date_ID <= bounds.hi AND (bounds.lo IS NULL OR Date_ID > bounds.lo)
)"""


def silver_sql(rows: str) -> str:
    """Distinct rows of ``rows`` with the two derived silver columns."""
    return f"""SELECT {SALES_COLS_SQL},
       split_part(Model_ID, '-', 1) AS model_name,
       CAST(Revenue AS DOUBLE) / CAST(NULLIF(Units_Sold, 0) AS DOUBLE) AS revenue_per_unit
FROM (SELECT DISTINCT {SALES_COLS_SQL} FROM {rows})"""


SILVER_BATCH_SQL = f"""{BATCH_SQL},
silver AS ({silver_sql('batch')})"""

WHOLE_SILVER_SQL = f"""silver AS ({silver_sql('(SELECT * FROM car_sales WHERE Date_ID IS NOT NULL)')})"""


def incoming_sql(silver: str, key: str, attr: str | None) -> str:
    """Latest attribute per non-NULL natural key of ``silver``."""
    if attr is None:
        return f"SELECT DISTINCT {key} FROM {silver} WHERE {key} IS NOT NULL"
    return (f"SELECT {key}, first({attr} ORDER BY Date_ID DESC NULLS LAST, {attr} DESC NULLS LAST) AS {attr} "
            f"FROM {silver} WHERE {key} IS NOT NULL GROUP BY {key}")


def upsert_sql(stored: str, incoming: str, key: str, attr: str | None, sk: str) -> str:
    """Type-1 upsert of ``incoming`` into ``stored``; new keys follow the greatest stored key."""
    if attr is None:
        kept = f"SELECT {key}, {sk} FROM {stored}"
        new_cols = f"i.{key}"
    else:
        kept = (f"SELECT d.{key}, CASE WHEN i.{key} IS NOT NULL THEN i.{attr} ELSE d.{attr} END AS {attr}, d.{sk} "
                f"FROM {stored} d LEFT JOIN {incoming} i ON d.{key} = i.{key}")
        new_cols = f"i.{key}, i.{attr}"
    return f"""{kept}
UNION ALL
SELECT {new_cols}, CAST(m.m + row_number() OVER (ORDER BY i.{key}) AS BIGINT) AS {sk}
FROM {incoming} i, (SELECT coalesce(max({sk}), 0) AS m FROM {stored}) m
WHERE NOT EXISTS (SELECT 1 FROM {stored} d WHERE d.{key} = i.{key})"""


# (name, natural key, attribute, surrogate key, stored table) of the four dimensions.
DIM_SQL_SPECS = (
    ("branch", "Branch_ID", "BranchName", "dim_branch_key", "dim_branch"),
    ("dealer", "Dealer_ID", "DealerName", "dim_dealer_key", "dim_dealer"),
    ("model", "Model_ID", "model_name", "dim_model_key", "dim_model"),
    ("date", "Date_ID", None, "dim_date_key", "dim_date"),
)


def dims_sql(silver: str, stored: dict[str, str] | None, suffix: str = "") -> str:
    """CTEs ``inc_<dim>{suffix}`` and ``d_<dim>{suffix}``: dimensions upserted from ``silver``.

    ``stored`` maps a dimension to the relation holding its stored rows;
    a dimension without one starts empty.
    """
    parts = []
    for name, key, attr, sk, _table in DIM_SQL_SPECS:
        src = (stored or {}).get(name)
        if src is None:
            cols = f"CAST(NULL AS VARCHAR) AS {key}" + (f", CAST(NULL AS VARCHAR) AS {attr}" if attr else "")
            src = f"(SELECT {cols}, CAST(NULL AS BIGINT) AS {sk} WHERE false)"
        parts.append(f"inc_{name}{suffix} AS ({incoming_sql(silver, key, attr)})")
        parts.append(f"d_{name}{suffix} AS ({upsert_sql(src, f'inc_{name}{suffix}', key, attr, sk)})")
    return ",\n".join(parts)


def fact_sql(silver: str, suffix: str = "") -> str:
    """Distinct fact rows of ``silver`` against the ``d_<dim>{suffix}`` CTEs."""
    return f"""SELECT DISTINCT s.Revenue, s.Units_Sold, s.revenue_per_unit,
       b.dim_branch_key, de.dim_dealer_key, m.dim_model_key, dt.dim_date_key
FROM {silver} s
LEFT JOIN d_branch{suffix} b ON s.Branch_ID = b.Branch_ID
LEFT JOIN d_dealer{suffix} de ON s.Dealer_ID = de.Dealer_ID
LEFT JOIN d_model{suffix} m ON s.Model_ID = m.Model_ID
LEFT JOIN d_date{suffix} dt ON s.Date_ID = dt.Date_ID"""


STORED_DIMS = {name: table for name, _k, _a, _s, table in DIM_SQL_SPECS}

INITIAL_STAR_SQL = f"""{WHOLE_SILVER_SQL},
{dims_sql('silver', None)},
fact AS ({fact_sql('silver')})"""
