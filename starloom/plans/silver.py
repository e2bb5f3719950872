"""Silver: each extracted batch deduplicated, with two derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.derive import cast_to_string, derive_prefix, derive_ratio
from starloom.operators.dedup import dedup_rows
from starloom.schema import SALES_COLUMNS, SALES_SCHEMA, SILVER_COLUMNS
from starloom.sources.store import Warehouse
from starloom.sources.tables import query_path, read_matching_files

SILVER_TABLE = "car_sales"
BATCH_COLUMN = "batch"
INITIAL_BATCH = "initial"


def batch_id(lo: str | None) -> str:
    """Silver keeps a batch under its lower bound, which a retry cannot move."""
    return INITIAL_BATCH if lo is None else lo


def silver_rows(batch: DataFrame) -> DataFrame:
    """Distinct sales rows of a batch plus ``model_name`` and ``revenue_per_unit``.

    Rows count as equal over the twelve sales columns with NULLs equal, so
    copies that differ only in ``Day`` stay apart. Duplicates are removed
    within the batch only.
    """
    return with_derived_columns(dedup_rows(batch, SALES_COLUMNS))


def with_derived_columns(sales: DataFrame) -> DataFrame:
    """Sales rows as silver holds them, repeated ones included."""
    return (sales.withColumn("model_name", derive_prefix("Model_ID"))
                 .withColumn("revenue_per_unit", derive_ratio("Revenue", "Units_Sold"))
                 .select(*SILVER_COLUMNS))


def files_to_silver(wh: Warehouse, pattern: str, batch: str) -> DataFrame:
    """Build the silver batch ``batch`` from all bronze files that ``pattern`` matches, and read it back by its path."""
    rows = silver_rows(read_matching_files(wh.spark, pattern, SALES_SCHEMA))
    wh.write_partition("silver", SILVER_TABLE, rows, BATCH_COLUMN, batch)
    return query_path(wh.spark, f"{wh.path('silver', SILVER_TABLE)}/{BATCH_COLUMN}={batch}")


def units_as_text(silver: DataFrame) -> DataFrame:
    """Silver rows for display with ``Units_Sold`` as decimal text."""
    return silver.withColumn("Units_Sold", cast_to_string("Units_Sold")).select(*SILVER_COLUMNS)


def late_rows_batch_id(lo: str) -> str:
    return f"backfill-{lo}"


def units_by_year_branch(silver: DataFrame) -> DataFrame:
    """Units sold per year and branch name, largest totals first within each year.

    NULL year or name forms its own group; names compare exactly.
    """
    return (silver.groupBy("Year", "BranchName")
                  .agg(F.sum("Units_Sold").alias("Total_Units_Sold"))
                  .orderBy(F.col("Year").asc_nulls_first(),
                           F.col("Total_Units_Sold").desc_nulls_last(),
                           F.col("BranchName").asc_nulls_first()))
