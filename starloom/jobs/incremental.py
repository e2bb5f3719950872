"""Jobs of the extraction and silver steps, and the reports over silver."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.common import (
    BATCH_SQL, BOUNDS_SQL, SALES_COLS_SQL, SILVER_BATCH_SQL, SOURCE_NAME, WHOLE_SILVER_SQL, current_batch,
    current_silver_batch, fresh_warehouse, silver_sql, whole_silver,
)
from starloom.operators.cursor import max_cursor
from starloom.operators.dedup import dedup_rows, repeated_rows
from starloom.plans import marks
from starloom.plans.refresh import (
    BATCH_COLUMN, BRONZE_TABLE, CONTROL_TABLE, SILVER_TABLE, read_marks, read_silver,
)
from starloom.plans.silver import batch_id, late_rows_batch_id, silver_rows, units_as_text, units_by_year_branch as _units
from starloom.schema import SALES_COLUMNS, SALES_SCHEMA, SILVER_SCHEMA, SOURCE_SCHEMA
from starloom.sources.tables import read_control, read_source


def read_load_mark(spark: SparkSession, folder: str) -> DataFrame:
    """The current high-water mark of the sales source (NULL: no lower bound)."""
    return marks.current_mark(read_control(spark, folder), SOURCE_NAME)


def source_max_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """The greatest cursor of the source, the upper bound of the next extraction."""
    return max_cursor(read_source(spark, folder))


def advance_load_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Append the captured upper bound to a copy of the control table if it moves forward."""
    wh = fresh_warehouse(spark, "mark")
    wh.ensure_layers()
    wh.seed("control", CONTROL_TABLE, read_control(spark, folder))
    return advance_mark(wh, read_source(spark, folder))


def advance_mark(wh, source: DataFrame, recorded_at: _dt.datetime | None = None) -> DataFrame:
    """Record the source maximum as the new mark unless it would not move forward.

    The control table is only ever appended to; calling this again with the
    same inputs adds nothing.
    """
    lo = marks.current_mark(read_marks(wh), SOURCE_NAME).first()["last_load"]
    hi = max_cursor(source).first()["max_date"]
    if marks.advance_needed(lo, hi):
        at = recorded_at or _dt.datetime.now(_dt.timezone.utc)
        wh.append("control", CONTROL_TABLE, marks.mark_row(wh.spark, SOURCE_NAME, hi, at))
    return read_marks(wh)


def extract_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Land the rows above the mark, up to the captured maximum, as the bronze batch."""
    batch, _, _ = current_batch(spark, folder)
    wh = fresh_warehouse(spark, "bronze")
    wh.ensure_layers()
    if batch.isEmpty():
        return spark.createDataFrame([], SALES_SCHEMA)
    return wh.replace("bronze", BRONZE_TABLE, batch).select(*SALES_COLUMNS)


def missed_rows(source: DataFrame, control: DataFrame, source_name: str = SOURCE_NAME) -> DataFrame:
    """Source rows the strict cursor never extracts, with a reason.

    ``null_cursor``: no cursor at all. ``late``: the cursor is at or below the
    mark, but the row was inserted after that mark was first recorded.
    """
    lo = marks.current_mark(control, source_name).first()["last_load"]
    t = marks.mark_recorded_at(control, lo, source_name)
    reason = F.when(F.col("Date_ID").isNull(), F.lit("null_cursor"))
    if lo is not None:
        reason = reason.when((F.col("Date_ID") <= F.lit(lo)) & (F.col("loaded_at") > F.lit(t)), F.lit("late"))
    return (source.select(*SOURCE_SCHEMA.fieldNames(), reason.alias("reason"))
                  .where(F.col("reason").isNotNull()))


def missed_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    return missed_rows(read_source(spark, folder), read_control(spark, folder))


def build_silver_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the current batch, derive its columns and store it as its own silver batch."""
    wh = fresh_warehouse(spark, "silver")
    wh.ensure_layers()
    return _store_silver_batch(spark, folder, wh)


def _store_silver_batch(spark: SparkSession, folder: str, wh) -> DataFrame:
    batch, lo, _ = current_batch(spark, folder)
    name = batch_id(lo)
    wh.write_partition("silver", SILVER_TABLE, silver_rows(batch), BATCH_COLUMN, name)
    return read_silver(wh, [name])


def initial_silver_load(spark: SparkSession, folder: str) -> DataFrame:
    """Silver from the whole source on a first run, stored as the initial batch."""
    wh = fresh_warehouse(spark, "silver")
    wh.ensure_layers()
    name = batch_id(None)
    wh.write_partition("silver", SILVER_TABLE, whole_silver(spark, folder), BATCH_COLUMN, name)
    return read_silver(wh, [name])


def rerun_silver_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run the silver step twice for one batch; silver still holds it once."""
    wh = fresh_warehouse(spark, "silver")
    wh.ensure_layers()
    _store_silver_batch(spark, folder, wh)
    _store_silver_batch(spark, folder, wh)
    return read_silver(wh)


def backfill_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Store the late rows the cursor skipped as a separate silver batch; the mark stays."""
    source, control = read_source(spark, folder), read_control(spark, folder)
    lo = marks.current_mark(control, SOURCE_NAME).first()["last_load"]
    wh = fresh_warehouse(spark, "backfill")
    wh.ensure_layers()
    if lo is None:
        return spark.createDataFrame([], SILVER_SCHEMA)
    late = missed_rows(source, control).where(F.col("reason") == "late").select(*SALES_COLUMNS)
    name = late_rows_batch_id(lo)
    wh.write_partition("silver", SILVER_TABLE, silver_rows(late), BATCH_COLUMN, name)
    return read_silver(wh, [name])


def cast_units_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Whole silver for display, with units sold as text."""
    return units_as_text(whole_silver(spark, folder))


def units_by_year_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold per year and branch name over all of silver."""
    return _units(whole_silver(spark, folder))


def units_by_year_branch_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The same report on the current incremental batch only."""
    return _units(current_silver_batch(spark, folder))


def duplicate_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sales occurring more than once in the source, with copies and distinct insert times."""
    return repeated_rows(read_source(spark, folder), SALES_COLUMNS, "loaded_at")


def conflicting_member_names(spark: SparkSession, folder: str) -> DataFrame:
    """Branches and dealers that appear under more than one name in the source."""
    from starloom.functions.derive import latest_value

    source = read_source(spark, folder)
    parts = []
    for dim, key, name in (("branch", "Branch_ID", "BranchName"), ("dealer", "Dealer_ID", "DealerName")):
        parts.append(
            source.where(F.col(key).isNotNull())
                  .groupBy(F.col(key).alias("natural_key"))
                  .agg(F.array_sort(F.collect_set(name)).alias("names"),
                       latest_value(name, "Date_ID").alias("latest_name"))
                  .withColumn("n_names", F.size("names").cast("bigint"))
                  .where(F.col("n_names") >= 2)
                  .select(F.lit(dim).alias("dimension"), "natural_key", "names", "n_names", "latest_name"))
    return parts[0].unionByName(parts[1])


def dedup_stored_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store the source as a table, then rewrite it in place without repeated rows."""
    wh = fresh_warehouse(spark, "dedup")
    wh.ensure_layers()
    wh.seed("bronze", "car_sales_stored", read_source(spark, folder))
    return dedup_table(wh, "bronze", "car_sales_stored")


def dedup_table(wh, layer: str, table: str) -> DataFrame:
    """Remove rows repeated in every column and make the result the table's new version.

    The old version stays readable until the new one is complete.
    """
    return wh.replace(layer, table, dedup_rows(wh.read(layer, table)))


# Reference SQL (DuckDB) for the jobs above.
READ_LOAD_MARK_SQL = "SELECT max(last_load) AS last_load FROM load_marks WHERE source_name = 'car_sales'"

SOURCE_MAX_CURSOR_SQL = "SELECT max(Date_ID) AS max_date FROM car_sales"

EXTRACT_INCREMENTAL_SQL = f"WITH {BATCH_SQL} SELECT * FROM batch"

MISSED_ROWS_SQL = f"""WITH {BOUNDS_SQL},
t AS (SELECT min(recorded_at) AS t FROM load_marks, bounds
      WHERE source_name = 'car_sales' AND last_load = bounds.lo)
SELECT {SALES_COLS_SQL}, loaded_at,
       CASE WHEN Date_ID IS NULL THEN 'null_cursor' ELSE 'late' END AS reason
FROM car_sales, bounds, t
WHERE Date_ID IS NULL OR (Date_ID <= bounds.lo AND loaded_at > t.t)"""

SILVER_BATCH_ROWS_SQL = f"WITH {SILVER_BATCH_SQL} SELECT * FROM silver"

INITIAL_SILVER_SQL = f"WITH {WHOLE_SILVER_SQL} SELECT * FROM silver"

BACKFILL_LATE_ROWS_SQL = f"""WITH late AS ({MISSED_ROWS_SQL})
{silver_sql("(SELECT * FROM late WHERE reason = 'late')")}"""

CAST_UNITS_TO_TEXT_SQL = f"""WITH {WHOLE_SILVER_SQL}
SELECT Branch_ID, Dealer_ID, Model_ID, Revenue, CAST(Units_Sold AS VARCHAR) AS Units_Sold, Date_ID, Day, Month,
       Year, BranchName, DealerName, Product_Name, model_name, revenue_per_unit FROM silver"""


def units_report_sql(silver_cte: str) -> str:
    return f"""WITH {silver_cte}
SELECT Year, BranchName, CAST(sum(Units_Sold) AS BIGINT) AS Total_Units_Sold
FROM silver GROUP BY Year, BranchName
ORDER BY Year ASC NULLS FIRST, Total_Units_Sold DESC NULLS LAST, BranchName ASC NULLS FIRST"""


UNITS_BY_YEAR_BRANCH_SQL = units_report_sql(WHOLE_SILVER_SQL)

UNITS_BY_YEAR_BRANCH_BATCH_SQL = units_report_sql(SILVER_BATCH_SQL)

DUPLICATE_SOURCE_ROWS_SQL = f"""SELECT {SALES_COLS_SQL}, count(*) AS copies, count(DISTINCT loaded_at) AS inserts
FROM car_sales GROUP BY ALL HAVING count(*) > 1"""

CONFLICTING_MEMBER_NAMES_SQL = """WITH m AS (
  SELECT 'branch' AS dimension, Branch_ID AS natural_key, BranchName AS name, Date_ID FROM car_sales
  UNION ALL
  SELECT 'dealer', Dealer_ID, DealerName, Date_ID FROM car_sales
)
SELECT dimension, natural_key, list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names,
       CAST(count(DISTINCT name) AS BIGINT) AS n_names,
       first(name ORDER BY Date_ID DESC NULLS LAST, name DESC NULLS LAST) AS latest_name
FROM m WHERE natural_key IS NOT NULL
GROUP BY dimension, natural_key HAVING count(DISTINCT name) >= 2"""

DEDUP_STORED_TABLE_SQL = "SELECT DISTINCT * FROM car_sales"
