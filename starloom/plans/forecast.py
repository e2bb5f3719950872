"""Next month's units per branch from the monthly sales history.

The history is small once aggregated (one row per branch and month), so the
per-branch model runs as ordinary grouped aggregates and windows over those
monthly rows; no sale-level group ever lands whole in one task.

Model: a least-squares trend line over a branch's whole history, times the
share by which all branches together are above or below their trends in the
calendar month that follows. The yearly pattern is common to the branches, as a
single branch has few years to learn it from. Months without sales count as zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def monthly_units(silver: DataFrame) -> DataFrame:
    """``Branch_ID, month_index, units``: units per branch and calendar month.

    ``month_index`` is ``Year * 12 + Month - 1``. Every month from a branch's
    first sale up to the latest month of the whole history is present,
    zero-filled.
    """
    rows = silver.where(F.col("Branch_ID").isNotNull() & F.col("Year").isNotNull() & F.col("Month").isNotNull())
    idx = (F.col("Year") * 12 + F.col("Month") - 1).cast(T.IntegerType())
    sold = rows.groupBy("Branch_ID", idx.alias("month_index")).agg(
        F.coalesce(F.sum("Units_Sold"), F.lit(0)).cast(T.LongType()).alias("units"))
    last = sold.agg(F.max("month_index")).first()[0]
    if last is None:
        return sold
    spans = (sold.groupBy("Branch_ID").agg(F.min("month_index").alias("first_month"))
                 .select("Branch_ID", F.explode(F.sequence("first_month", F.lit(last))).alias("month_index")))
    return (spans.join(sold, ["Branch_ID", "month_index"], "left")
                 .select("Branch_ID", "month_index", F.coalesce("units", F.lit(0)).cast(T.LongType()).alias("units")))


def forecast_next_month(monthly: DataFrame) -> DataFrame:
    """One row per branch: the forecast for the month after the latest month."""
    month = F.col("month_index")
    fitted = monthly.groupBy("Branch_ID").agg(
        F.max(month).alias("last_month"), F.count(F.lit(1)).cast(T.LongType()).alias("history_months"),
        F.coalesce(F.regr_slope("units", "month_index"), F.lit(0.0)).alias("slope"),
        F.avg("units").alias("mean"), F.avg(month).alias("middle"),
        F.max_by("units", month).cast(T.LongType()).alias("last_month_units"))
    trend = lambda at: F.greatest(F.lit(0.0), F.col("mean") + F.col("slope") * (at - F.col("middle")))
    seasons = (monthly.join(fitted, "Branch_ID").groupBy((month % 12).alias("season"))
               .agg((F.sum("units") / F.sum(trend(month))).alias("factor")))
    nxt = F.col("last_month") + 1
    return (fitted.withColumn("season", nxt % 12).join(seasons, "season", "left")
                  .select("Branch_ID", F.floor(nxt / 12).cast(T.IntegerType()).alias("forecast_year"),
                          (nxt % 12 + 1).cast(T.IntegerType()).alias("forecast_month"),
                          (trend(nxt) * F.coalesce("factor", F.lit(1.0))).alias("units_forecast"),
                          "history_months", "last_month_units"))
