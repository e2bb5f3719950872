"""Jobs that load the fact and the whole star, and the warehouse queries on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.jobs.common import (
    INITIAL_STAR_SQL, SILVER_BATCH_SQL, SOURCE_NAME, STORED_DIMS, current_silver_batch, dims_sql,
    fact_sql, fresh_warehouse, silver_sql,
)
from starloom.operators.star import attach_natural_keys, describe_fact
from starloom.plans import marks
from starloom.plans.fact import fact_grain, resolve_fact, unresolved_keys
from starloom.plans.refresh import (
    StopRun, initial_load, read_fact, read_silver, refresh_star, seed_state, store_fact, upsert_dims,
)
from starloom.plans.refresh import backfill_star as backfill
from starloom.plans.replay import replay
from starloom.plans.reports import monthly_trend, revenue_by_branch_model, revenue_by_date, revenue_by_dealer, sales_cube
from starloom.plans.summary import update_sales_cube
from starloom.schema import DIMENSIONS, FACT_KEYS
from starloom.sources.tables import read_control, read_dimension, read_source, snapshot_at


def _stored_state(spark: SparkSession, folder: str, label: str):
    wh = fresh_warehouse(spark, label)
    seed_state(wh, read_control(spark, folder), {s.name: read_dimension(spark, folder, s) for s in DIMENSIONS})
    return wh


def resolve_batch_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows of the current silver batch against the upserted dimensions."""
    wh = _stored_state(spark, folder, "resolve")
    silver = current_silver_batch(spark, folder)
    return resolve_fact(silver, upsert_dims(wh, silver))


def unresolved_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per dimension, the current run's fact rows that found no surrogate key."""
    return unresolved_keys(resolve_batch_fact(spark, folder))


def initial_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """First run with no stored state: silver, dimensions and fact, then the mark."""
    wh = fresh_warehouse(spark, "initial")
    return initial_load(read_source(spark, folder), wh).fact


def refresh_star_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled incremental run against the stored mark and dimensions."""
    wh = _stored_state(spark, folder, "refresh")
    return refresh_star(read_source(spark, folder), wh).fact


def resume_refresh_after_failure(spark: SparkSession, folder: str, stop_after: str = "fact") -> DataFrame:
    """An incremental run stopped after one of its writes, then run again to completion."""
    wh = _stored_state(spark, folder, "resume")
    source = read_source(spark, folder)
    try:
        refresh_star(source, wh, stop_after=stop_after)
    except StopRun:
        pass
    return refresh_star(source, wh).fact


def two_runs(spark: SparkSession, folder: str, fact_mode: str, label: str, after_first=lambda wh: None):
    """Run 1: the first load over the source as of the stored mark. Run 2: the rest.

    The source as of the mark is every row inserted by the time the current
    mark was first recorded.
    """
    source, control = read_source(spark, folder), read_control(spark, folder)
    lo = marks.current_mark(control, SOURCE_NAME).first()["last_load"]
    t1 = marks.mark_recorded_at(control, lo, SOURCE_NAME)
    wh = fresh_warehouse(spark, label)
    first = initial_load(snapshot_at(source, t1) if t1 is not None else source.where(F.lit(False)), wh,
                         recorded_at=t1, fact_mode=fact_mode)
    after_first(wh)
    second = refresh_star(source, wh, fact_mode=fact_mode)
    return wh, first, second


def backfill_star(spark: SparkSession, folder: str) -> DataFrame:
    """The whole fact by natural keys and names, after two runs and a backfill of the sales that both missed."""
    wh, _, _ = two_runs(spark, folder, "append", "backfill")
    run = backfill(read_source(spark, folder), wh)
    return describe_fact(read_fact(wh), run.dims)


def maintain_sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The stored summary by branch, dealer and model after two runs and a backfill, updated by each."""
    wh, _, second = two_runs(spark, folder, "append", "cube_loads", after_first=update_sales_cube)
    update_sales_cube(wh, second.fact)
    return update_sales_cube(wh, backfill(read_source(spark, folder), wh).fact)


def merge_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The second batch upserted into the first load's fact on its four keys."""
    wh, _, _ = two_runs(spark, folder, "merge", "merge")
    return read_fact(wh)


def rebuild_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rebuilt from all of silver after the second batch, deduplicated."""
    wh, _, _ = two_runs(spark, folder, "rebuild", "rebuild")
    return read_fact(wh)


def fact_with_natural_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The rebuilt fact with natural keys in place of surrogate keys."""
    wh, _, second = two_runs(spark, folder, "rebuild", "natkeys")
    return attach_natural_keys(read_fact(wh), second.dims)


def replay_mark_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the star by replaying every recorded mark as its own run, in order.

    Run k sees the source as it stood when mark k was recorded and extracts
    up to that mark; a final run takes the rest. Keys are those the runs,
    each building on the previous one's dimensions, would assign; see
    ``plans.replay``. Returns every run's batch fact with ``run_no``.
    """
    wh = fresh_warehouse(spark, "replay")
    fact, _, _ = replay(read_source(spark, folder), read_control(spark, folder), wh)
    return fact


def _initial_star(spark: SparkSession, folder: str, label: str):
    wh = fresh_warehouse(spark, label)
    return initial_load(read_source(spark, folder), wh)


def reconcile_silver_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and measure totals of silver beside those of the fact after a first load."""
    run = _initial_star(spark, folder, "reconcile")

    def totals(df: DataFrame, prefix: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast(T.LongType()).alias(f"{prefix}_rows"),
                      F.sum("Revenue").cast(T.LongType()).alias(f"{prefix}_revenue"),
                      F.sum("Units_Sold").cast(T.LongType()).alias(f"{prefix}_units"))

    both = (totals(run.silver, "silver").withColumn("_side", F.lit(0))
            .unionByName(totals(run.fact, "fact").withColumn("_side", F.lit(1)), allowMissingColumns=True))
    cols = ["silver_rows", "silver_revenue", "silver_units", "fact_rows", "fact_revenue", "fact_units"]
    return both.agg(*[F.max(c).alias(c) for c in cols])


def fact_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of fact rows after a first load."""
    run = _initial_star(spark, folder, "count")
    return run.fact.agg(F.count(F.lit(1)).cast(T.LongType()).alias("fact_rows"))


def fact_grain_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """The fact that merge loads keep summed to its keys, beside the sums of a rebuilt fact."""
    wh, _, second = two_runs(spark, folder, "merge", "grain_merge")
    merged = read_fact(wh).select(*FACT_KEYS, "Revenue", "Units_Sold", "revenue_per_unit")
    # Silver and the dimensions don't depend on the fact's mode, so the fact is rebuilt from those of the merge loads.
    rebuilt_wh = fresh_warehouse(spark, "grain_rebuild")
    rebuilt_wh.ensure_layers()
    store_fact(rebuilt_wh, resolve_fact(read_silver(wh), second.dims), "rebuild")
    rebuilt = fact_grain(read_fact(rebuilt_wh)).select(
        *FACT_KEYS, F.col("Revenue").alias("rebuilt_revenue"), F.col("Units_Sold").alias("rebuilt_units"))
    # Both sides have each combination once, NULLs included, so a grouped union pairs them.
    both = merged.unionByName(rebuilt, allowMissingColumns=True)
    return both.groupBy("dim_date_key", "dim_branch_key", "dim_dealer_key", "dim_model_key").agg(
        *[F.max(c).alias(c) for c in ("Revenue", "Units_Sold", "revenue_per_unit", "rebuilt_revenue", "rebuilt_units")])


def star_sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """All subtotals of revenue and units by branch, dealer and model name on the first-load star."""
    run = _initial_star(spark, folder, "cube")
    return sales_cube(run.fact, run.dims)


def branch_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue and units per branch with running totals and growth on the year before."""
    run = _initial_star(spark, folder, "trend")
    return monthly_trend(run.silver, run.dims["branch"])


def star_revenue_by_branch_model(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and units by branch name and model name on the first-load star."""
    run = _initial_star(spark, folder, "report")
    return revenue_by_branch_model(run.fact, run.dims)


def star_revenue_by_dealer(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and fact rows per dealer on the first-load star."""
    run = _initial_star(spark, folder, "report")
    return revenue_by_dealer(run.fact, run.dims)


def star_revenue_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """The daily sales series on the first-load star."""
    run = _initial_star(spark, folder, "report")
    return revenue_by_date(run.fact, run.dims)



# Reference SQL (DuckDB) for the jobs above.
RESOLVE_BATCH_FACT_SQL = f"""WITH {SILVER_BATCH_SQL},
{dims_sql('silver', STORED_DIMS)}
{fact_sql('silver')}"""

UNRESOLVED_FACT_KEYS_SQL = f"""WITH f AS ({RESOLVE_BATCH_FACT_SQL})
SELECT 'branch' AS dimension, count(*) FILTER (WHERE dim_branch_key IS NULL) AS rows FROM f
UNION ALL SELECT 'dealer', count(*) FILTER (WHERE dim_dealer_key IS NULL) FROM f
UNION ALL SELECT 'model', count(*) FILTER (WHERE dim_model_key IS NULL) FROM f
UNION ALL SELECT 'date', count(*) FILTER (WHERE dim_date_key IS NULL) FROM f"""

INITIAL_STAR_LOAD_SQL = f"WITH {INITIAL_STAR_SQL} SELECT * FROM fact"

RECONCILE_SILVER_FACT_SQL = f"""WITH {INITIAL_STAR_SQL}
SELECT s.silver_rows, s.silver_revenue, s.silver_units, f.fact_rows, f.fact_revenue, f.fact_units
FROM (SELECT count(*) AS silver_rows, CAST(sum(Revenue) AS BIGINT) AS silver_revenue,
             CAST(sum(Units_Sold) AS BIGINT) AS silver_units FROM silver) s,
     (SELECT count(*) AS fact_rows, CAST(sum(Revenue) AS BIGINT) AS fact_revenue,
             CAST(sum(Units_Sold) AS BIGINT) AS fact_units FROM fact) f"""

FACT_ROW_COUNT_SQL = f"WITH {INITIAL_STAR_SQL} SELECT count(*) AS fact_rows FROM fact"

STAR_REVENUE_BY_BRANCH_MODEL_SQL = f"""WITH {INITIAL_STAR_SQL}
SELECT b.BranchName, m.model_name, CAST(sum(f.Revenue) AS BIGINT) AS total_revenue,
       CAST(sum(f.Units_Sold) AS BIGINT) AS total_units
FROM fact f LEFT JOIN d_branch b ON f.dim_branch_key = b.dim_branch_key
LEFT JOIN d_model m ON f.dim_model_key = m.dim_model_key
GROUP BY b.BranchName, m.model_name"""

STAR_REVENUE_BY_DEALER_SQL = f"""WITH {INITIAL_STAR_SQL}
SELECT f.dim_dealer_key, d.Dealer_ID, d.DealerName, CAST(sum(f.Revenue) AS BIGINT) AS total_revenue,
       CAST(sum(f.Units_Sold) AS BIGINT) AS total_units, count(*) AS fact_rows
FROM fact f LEFT JOIN d_dealer d ON f.dim_dealer_key = d.dim_dealer_key
GROUP BY f.dim_dealer_key, d.Dealer_ID, d.DealerName"""

STAR_REVENUE_BY_DATE_SQL = f"""WITH {INITIAL_STAR_SQL}
SELECT f.dim_date_key, d.Date_ID, CAST(sum(f.Revenue) AS BIGINT) AS total_revenue,
       CAST(sum(f.Units_Sold) AS BIGINT) AS total_units, count(*) AS fact_rows
FROM fact f LEFT JOIN d_date d ON f.dim_date_key = d.dim_date_key
GROUP BY f.dim_date_key, d.Date_ID"""

_NAMED_FACT_SQL = """SELECT f.Revenue, f.Units_Sold, b.BranchName, de.DealerName, m.model_name
FROM fact f LEFT JOIN d_branch b ON f.dim_branch_key = b.dim_branch_key
LEFT JOIN d_dealer de ON f.dim_dealer_key = de.dim_dealer_key LEFT JOIN d_model m ON f.dim_model_key = m.dim_model_key"""

STAR_SALES_CUBE_SQL = f"""WITH {INITIAL_STAR_SQL}, named AS ({_NAMED_FACT_SQL})
SELECT grouping(BranchName) = 0 AS by_branch, grouping(DealerName) = 0 AS by_dealer, grouping(model_name) = 0 AS by_model,
       BranchName, DealerName, model_name, CAST(sum(Revenue) AS BIGINT) AS total_revenue,
       CAST(sum(Units_Sold) AS BIGINT) AS total_units, count(*) AS fact_rows
FROM named GROUP BY CUBE (BranchName, DealerName, model_name)"""

BRANCH_MONTHLY_TREND_SQL = f"""WITH {INITIAL_STAR_SQL},
months AS (SELECT Branch_ID, Year, Month, CAST(sum(Revenue) AS BIGINT) AS revenue, CAST(sum(Units_Sold) AS BIGINT) AS units
           FROM silver WHERE Branch_ID IS NOT NULL AND Year IS NOT NULL AND Month IS NOT NULL GROUP BY ALL)
SELECT m.Branch_ID, m.Year, m.Month, b.BranchName, m.revenue, m.units,
       (SELECT CAST(sum(e.revenue) AS BIGINT) FROM months e
        WHERE e.Branch_ID = m.Branch_ID AND e.Year = m.Year AND e.Month <= m.Month) AS revenue_to_date,
       p.revenue AS revenue_year_before,
       CAST(m.revenue - p.revenue AS DOUBLE) / CAST(nullif(p.revenue, 0) AS DOUBLE) AS growth
FROM months m LEFT JOIN months p ON p.Branch_ID = m.Branch_ID AND p.Year = m.Year - 1 AND p.Month = m.Month
LEFT JOIN d_branch b ON b.Branch_ID = m.Branch_ID"""

TWO_RUNS_SQL = f"""mk AS (SELECT max(last_load) AS lo FROM load_marks WHERE source_name = 'car_sales'),
t1 AS (SELECT min(recorded_at) AS t1 FROM load_marks, mk WHERE source_name = 'car_sales' AND last_load = mk.lo),
run1 AS (SELECT car_sales.* FROM car_sales, t1 WHERE loaded_at <= t1.t1),
hi1 AS (SELECT max(Date_ID) AS hi1 FROM run1),
silver1 AS ({silver_sql('(SELECT * FROM run1 WHERE Date_ID IS NOT NULL)')}),
{dims_sql('silver1', None, '1')},
batch2 AS (SELECT car_sales.* FROM car_sales, hi1
           WHERE Date_ID <= (SELECT max(Date_ID) FROM car_sales) AND (hi1.hi1 IS NULL OR Date_ID > hi1.hi1)),
silver2 AS ({silver_sql('batch2')}),
{dims_sql('silver2', {n: f'd_{n}1' for n in STORED_DIMS}, '2')},
fact1 AS ({fact_sql('silver1', '1')}),
fact2 AS ({fact_sql('silver2', '2')}),
rebuilt AS ({fact_sql('(SELECT * FROM silver1 UNION ALL SELECT * FROM silver2)', '2')})"""

_GRAIN = """SELECT dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key,
       CAST(sum(Revenue) AS BIGINT) AS Revenue, CAST(sum(Units_Sold) AS BIGINT) AS Units_Sold
FROM {0} GROUP BY dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key"""

def described_sql(fact: str = "fact") -> str:
    """Fact rows with the natural keys and names of their members."""
    return f"""SELECT f.Revenue, f.Units_Sold, f.revenue_per_unit, b.Branch_ID, de.Dealer_ID, m.Model_ID, dt.Date_ID,
       b.BranchName, de.DealerName, m.model_name
FROM {fact} f LEFT JOIN d_branch b ON f.dim_branch_key = b.dim_branch_key LEFT JOIN d_dealer de ON f.dim_dealer_key = de.dim_dealer_key
LEFT JOIN d_model m ON f.dim_model_key = m.dim_model_key LEFT JOIN d_date dt ON f.dim_date_key = dt.dim_date_key"""


# Two runs and a backfill give the same star as one load of everything.
BACKFILL_STAR_SQL = f"WITH {INITIAL_STAR_SQL} {described_sql()}"

MERGE_FACT_SALES_SQL = f"""WITH {TWO_RUNS_SQL},
g1 AS ({_GRAIN.format('fact1')}),
g2 AS ({_GRAIN.format('fact2')}),
merged AS (
  SELECT * FROM g2
  UNION ALL
  SELECT * FROM g1 WHERE NOT EXISTS (
    SELECT 1 FROM g2 WHERE g2.dim_branch_key = g1.dim_branch_key AND g2.dim_dealer_key = g1.dim_dealer_key
      AND g2.dim_model_key = g1.dim_model_key AND g2.dim_date_key = g1.dim_date_key)
)
SELECT Revenue, Units_Sold, CAST(Revenue AS DOUBLE) / CAST(NULLIF(Units_Sold, 0) AS DOUBLE) AS revenue_per_unit,
       dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key
FROM merged"""

REBUILD_FACT_SALES_SQL = f"WITH {TWO_RUNS_SQL} SELECT * FROM rebuilt"

FACT_WITH_NATURAL_KEYS_SQL = f"""WITH {TWO_RUNS_SQL}
SELECT f.Revenue, f.Units_Sold, f.revenue_per_unit, b.Branch_ID, d.Dealer_ID, m.Model_ID, dt.Date_ID
FROM rebuilt f
LEFT JOIN d_branch2 b ON f.dim_branch_key = b.dim_branch_key
LEFT JOIN d_dealer2 d ON f.dim_dealer_key = d.dim_dealer_key
LEFT JOIN d_model2 m ON f.dim_model_key = m.dim_model_key
LEFT JOIN d_date2 dt ON f.dim_date_key = dt.dim_date_key"""


def _replay_dim_sql(key: str, sk: str) -> str:
    return (f"SELECT {key}, CAST(row_number() OVER (ORDER BY min(run_no), {key}) AS BIGINT) AS {sk} "
            f"FROM silver WHERE {key} IS NOT NULL GROUP BY {key}")


REPLAY_MARK_HISTORY_SQL = f"""WITH h AS (
  SELECT last_load, recorded_at,
         max(last_load) OVER (ORDER BY recorded_at, last_load
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best
  FROM load_marks WHERE source_name = 'car_sales' AND last_load IS NOT NULL
),
kept AS (
  SELECT last_load AS hi, recorded_at AS as_of, row_number() OVER (ORDER BY recorded_at, last_load) AS run_no
  FROM h WHERE prev_best IS NULL OR last_load > prev_best
),
runs AS (
  SELECT run_no, lag(hi) OVER (ORDER BY run_no) AS lo, hi, as_of FROM kept
  UNION ALL
  SELECT (SELECT count(*) FROM kept) + 1, (SELECT max(hi) FROM kept), (SELECT max(Date_ID) FROM car_sales), NULL
),
picked AS (
  SELECT r.run_no, s.* FROM car_sales s JOIN runs r
    ON (r.lo IS NULL OR s.Date_ID > r.lo) AND s.Date_ID <= r.hi AND (r.as_of IS NULL OR s.loaded_at <= r.as_of)
),
silver AS (
  SELECT DISTINCT run_no, Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, Day, Month, Year,
         BranchName, DealerName, Product_Name,
         split_part(Model_ID, '-', 1) AS model_name,
         CAST(Revenue AS DOUBLE) / CAST(NULLIF(Units_Sold, 0) AS DOUBLE) AS revenue_per_unit
  FROM picked
),
b AS ({_replay_dim_sql('Branch_ID', 'dim_branch_key')}),
d AS ({_replay_dim_sql('Dealer_ID', 'dim_dealer_key')}),
m AS ({_replay_dim_sql('Model_ID', 'dim_model_key')}),
t AS ({_replay_dim_sql('Date_ID', 'dim_date_key')})
SELECT DISTINCT CAST(s.run_no AS INTEGER) AS run_no, s.Revenue, s.Units_Sold, s.revenue_per_unit,
       b.dim_branch_key, d.dim_dealer_key, m.dim_model_key, t.dim_date_key
FROM silver s
LEFT JOIN b ON s.Branch_ID = b.Branch_ID
LEFT JOIN d ON s.Dealer_ID = d.Dealer_ID
LEFT JOIN m ON s.Model_ID = m.Model_ID
LEFT JOIN t ON s.Date_ID = t.Date_ID"""
