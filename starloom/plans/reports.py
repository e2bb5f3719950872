"""Warehouse queries on the star: measures by dimension attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from starloom.schema import BRANCH, DATE, DEALER, MODEL, DimensionSpec


def _lookup(dims: dict[str, DataFrame], spec: DimensionSpec, cols: list[str]) -> DataFrame:
    return dims[spec.name].select(F.col(spec.surrogate_key).alias(f"_{spec.name}_sk"), *cols)


def _sums(extra=()):
    return [F.sum("Revenue").cast(T.LongType()).alias("total_revenue"),
            F.sum("Units_Sold").cast(T.LongType()).alias("total_units"), *extra]


def star_aggregate(fact: DataFrame, dims: dict[str, DataFrame], by: list[str],
                   measures: tuple[str, ...] = ("Revenue", "Units_Sold")) -> DataFrame:
    """Sums of fact measures grouped by any dimension attributes or keys.

    ``by`` names columns of the dimensions (``BranchName``, ``Dealer_ID``,
    ``model_name``, ``Date_ID``, ...) or of the fact. Only the dimensions
    that supply a grouping column are joined, each by its surrogate key; a
    NULL key or attribute is a group of its own. Adds ``fact_rows``.
    """
    from starloom.schema import DIMENSIONS

    out = fact
    for spec in DIMENSIONS:
        wanted = [c for c in by if c in dims[spec.name].columns and c != spec.surrogate_key]
        if wanted:
            d = dims[spec.name].select(F.col(spec.surrogate_key).alias(f"_{spec.name}_sk"), *wanted)
            out = out.join(d, out[spec.surrogate_key] == d[f"_{spec.name}_sk"], "left")
    aggs = [F.sum(m).alias(f"total_{m.lower()}") for m in measures] + [F.count(F.lit(1)).alias("fact_rows")]
    return out.groupBy(*by).agg(*aggs)


def revenue_by_branch_model(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Revenue and units by branch name and model name; a NULL key or name is its own group."""
    b = _lookup(dims, BRANCH, ["BranchName"])
    m = _lookup(dims, MODEL, ["model_name"])
    pairs = fact.groupBy("dim_branch_key", "dim_model_key").agg(F.sum("Revenue").alias("Revenue"), F.sum("Units_Sold").alias("Units_Sold"))
    joined = (pairs.join(b, pairs["dim_branch_key"] == b["_branch_sk"], "left")
                   .join(m, pairs["dim_model_key"] == m["_model_sk"], "left"))
    return joined.groupBy("BranchName", "model_name").agg(*_sums())


def sales_cube(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Revenue, units and fact rows for every subset of branch, dealer and model name.

    ``by_branch``, ``by_dealer`` and ``by_model`` tell a subtotal's NULL from a
    missing name. The fact is summed per key combination before the names are joined.
    """
    return cube_of_sums(member_sums(fact), dims)


def member_sums(fact: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The fact's measures and number of rows ``n`` per branch, dealer and model key, and per ``by``."""
    return fact.groupBy(*by, *[spec.surrogate_key for spec in (BRANCH, DEALER, MODEL)]).agg(
        F.sum("Revenue").cast("long").alias("Revenue"), F.sum("Units_Sold").cast("long").alias("Units_Sold"), F.count(F.lit(1)).alias("n"))


def cube_of_sums(sums: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """:func:`sales_cube` from :func:`member_sums`, which may hold several rows per combination of keys."""
    names = {"branch": (BRANCH, "BranchName"), "dealer": (DEALER, "DealerName"), "model": (MODEL, "model_name")}
    out = sums.groupBy(*[spec.surrogate_key for spec, _ in names.values()]).agg(
        F.sum("Revenue").alias("Revenue"), F.sum("Units_Sold").alias("Units_Sold"), F.sum("n").alias("n"))
    for spec, name in names.values():
        d = _lookup(dims, spec, [name])
        out = out.join(d, out[spec.surrogate_key] == d[f"_{spec.name}_sk"], "left")
    columns = [name for _, name in names.values()]
    return out.cube(*columns).agg(*[(F.grouping(name) == 0).alias(f"by_{key}") for key, (_, name) in names.items()],
                                  *_sums([F.sum("n").cast(T.LongType()).alias("fact_rows")])).select(
        *[f"by_{key}" for key in names], *columns, "total_revenue", "total_units", "fact_rows")


def monthly_trend(silver: DataFrame, branches: DataFrame) -> DataFrame:
    """Per branch and month: revenue, units, revenue of the year so far, and growth on the year before."""
    months = (silver.where("Branch_ID is not null and Year is not null and Month is not null")
              .groupBy("Branch_ID", "Year", "Month").agg(F.sum("Revenue").cast(T.LongType()).alias("revenue"),
                                                         F.sum("Units_Sold").cast(T.LongType()).alias("units")))
    year = Window.partitionBy("Branch_ID", "Year").orderBy("Month")
    same_month = Window.partitionBy("Branch_ID", "Month").orderBy("Year").rangeBetween(-1, -1)
    before = F.col("revenue_year_before")
    return (months.withColumn("revenue_to_date", F.sum("revenue").over(year))
            .withColumn("revenue_year_before", F.sum("revenue").over(same_month))
            .withColumn("growth", (F.col("revenue") - before).cast("double") / F.nullif(before, F.lit(0)).cast("double"))
            .join(branches.where("Branch_ID is not null").select("Branch_ID", "BranchName"), "Branch_ID", "left")
            .select("Branch_ID", "Year", "Month", "BranchName", "revenue", "units", "revenue_to_date", "revenue_year_before", "growth"))


def revenue_by_dealer(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Revenue, units and fact rows per dealer key, NULL key as one group.

    Measures are summed per key first and the dealer's id and name are
    joined to that small result.
    """
    per_key = fact.groupBy("dim_dealer_key").agg(*_sums([F.count(F.lit(1)).alias("fact_rows")]))
    d = _lookup(dims, DEALER, ["Dealer_ID", "DealerName"])
    return (per_key.join(d, per_key["dim_dealer_key"] == d["_dealer_sk"], "left")
                   .select("dim_dealer_key", "Dealer_ID", "DealerName", "total_revenue", "total_units",
                           "fact_rows"))


def revenue_by_date(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Revenue, units and fact rows per date key, with its opaque ``Date_ID``."""
    per_key = fact.groupBy("dim_date_key").agg(*_sums([F.count(F.lit(1)).alias("fact_rows")]))
    d = _lookup(dims, DATE, ["Date_ID"])
    return (per_key.join(d, per_key["dim_date_key"] == d["_date_sk"], "left")
                   .select("dim_date_key", "Date_ID", "total_revenue", "total_units", "fact_rows"))
