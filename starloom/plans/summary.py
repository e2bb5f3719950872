"""The gold summary by branch, dealer and model, kept up to date by every load.

Sums are stored by member keys and stretch of dates. A load sums anew only the stretches that it
touched, and the summary with all subtotals is taken from these sums. Names are looked up last, so a renamed
member's earlier sales move with it, and a repeated load changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.plans.fact import date_ranges, with_date_range
from starloom.plans.refresh import read_dims, read_fact
from starloom.plans.reports import cube_of_sums, member_sums
from starloom.schema import BRANCH, DEALER, MODEL
from starloom.sources.store import Warehouse

SUMS_TABLE, CUBE_TABLE, RANGE = "member_sums", "sales_cube", "date_range"
_SUMS_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in (
    BRANCH.surrogate_key, DEALER.surrogate_key, MODEL.surrogate_key, "Revenue", "Units_Sold", "n")])


def update_sales_cube(wh: Warehouse, loaded: DataFrame | None = None) -> DataFrame:
    """Bring the stored summary up to date after a load and return it.

    ``loaded`` is the load's own fact rows, which tell the dates to sum again; without it all are.
    """
    ranges = None if loaded is None else date_ranges(loaded)
    sums = member_sums(with_date_range(read_fact(wh, ranges), RANGE), (RANGE,))
    wh.write_parts("gold", SUMS_TABLE, sums, RANGE, "all" if ranges is None else "changed")
    return wh.replace("gold", CUBE_TABLE, cube_of_sums(wh.read_parts("gold", SUMS_TABLE, _SUMS_SCHEMA), read_dims(wh)))
