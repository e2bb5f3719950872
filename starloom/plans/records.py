"""A star fed by numbered sale records, of which the source may deliver new versions.

Silver keeps the current version of every record by its number. New versions replace the old ones there, and the
fact is taken anew for the stretches of dates that an old or new version has, though they lie below any mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.derive import derive_prefix, derive_ratio
from starloom.plans.fact import DATES_PER_PART, resolve_fact, with_date_range
from starloom.plans.refresh import BRONZE_TABLE, FACT_TABLE, ROWS_BY, store_fact, upsert_dims
from starloom.schema import CURSOR, SALES_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA
from starloom.sources.store import Warehouse

RECORDS_TABLE, NUMBER, NUMBERS = "sale_records", "sale_no", "number_range"
NUMBERS_PER_PART = 10_000_000
_SCHEMA = T.StructType([T.StructField(NUMBER, T.LongType())] + SILVER_SCHEMA.fields)


def _records(sales: DataFrame) -> DataFrame:
    """Numbered sales with silver's columns. Sales without a date are not taken."""
    return (sales.where(F.col(CURSOR).isNotNull() & F.col(NUMBER).isNotNull()).select(NUMBER, *SALES_COLUMNS)
            .withColumn("model_name", derive_prefix("Model_ID")).withColumn("revenue_per_unit", derive_ratio("Revenue", "Units_Sold"))
            .select(NUMBER, *SILVER_COLUMNS))


def _with_number_range(records: DataFrame) -> DataFrame:
    return records.withColumn(NUMBERS, F.floor(F.col(NUMBER) / NUMBERS_PER_PART).cast("long"))


def load_records(sales: DataFrame, wh: Warehouse) -> dict[str, DataFrame]:
    """First load of numbered sales (column ``sale_no``, unique): silver, the dimensions and the fact. Returns the dimensions."""
    wh.ensure_layers()
    # Sales are stored in about the order of their numbers, so a task has few ranges and no shuffle is needed.
    wh.write_parts("silver", RECORDS_TABLE, _with_number_range(_records(sales)), NUMBERS, gather=False)
    records = wh.read_parts("silver", RECORDS_TABLE, _SCHEMA)
    dims = upsert_dims(wh, records)
    store_fact(wh, resolve_fact(records, dims), "rebuild")
    return dims


def replace_records(sales: DataFrame, wh: Warehouse) -> dict[str, DataFrame]:
    """Put new versions of numbered sales in the place of the old ones, and return the dimensions.

    An old fact row stays only if a current sale still gives it. Silver is written last: until then it tells which
    dates the old versions had, so a run that stopped can be repeated. A second run changes nothing.
    """
    new = wh.replace("bronze", BRONZE_TABLE, _records(sales))
    touched = [r[0] for r in _with_number_range(new).select(NUMBERS).distinct().collect()]
    numbers = new.select(NUMBER)
    old = wh.read_parts("silver", RECORDS_TABLE, _SCHEMA, touched)
    dims = upsert_dims(wh, new)
    changed = old.join(numbers, NUMBER, "left_semi").select(CURSOR).unionByName(new.select(CURSOR)).distinct()
    days = dims["date"].withColumn("_range", F.floor(F.col("dim_date_key") / DATES_PER_PART).cast("long"))
    ranges = [r[0] for r in days.join(changed, CURSOR, "left_semi").select("_range").distinct().collect()]
    current = wh.read_parts("silver", RECORDS_TABLE, _SCHEMA).join(numbers, NUMBER, "left_anti").unionByName(new)
    fact = resolve_fact(current.join(days.where(F.col("_range").isin(ranges)), CURSOR, "left_semi"), dims)
    wh.write_parts("gold", FACT_TABLE, with_date_range(fact, ROWS_BY), ROWS_BY, "changed", ranges)
    wh.write_parts("silver", RECORDS_TABLE, _with_number_range(old.join(numbers, NUMBER, "left_anti").unionByName(new)), NUMBERS, "changed")
    return dims
