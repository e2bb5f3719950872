"""Each job against reference SQL run by DuckDB on the same tables."""

import os

import pytest

from starloom.jobs import dimensions as D
from starloom.jobs import incremental as I
from starloom.jobs import star as S
from starloom.plans.dimensions import DimensionKeyError
from tests.oracle import assert_same_rows

CASES = [
    (I.read_load_mark, I.READ_LOAD_MARK_SQL),
    (I.source_max_cursor, I.SOURCE_MAX_CURSOR_SQL),
    (I.extract_incremental, I.EXTRACT_INCREMENTAL_SQL),
    (I.missed_source_rows, I.MISSED_ROWS_SQL),
    (I.build_silver_batch, I.SILVER_BATCH_ROWS_SQL),
    (I.initial_silver_load, I.INITIAL_SILVER_SQL),
    (I.rerun_silver_batch, I.SILVER_BATCH_ROWS_SQL),
    (I.backfill_late_rows, I.BACKFILL_LATE_ROWS_SQL),
    (I.cast_units_to_text, I.CAST_UNITS_TO_TEXT_SQL),
    (I.units_by_year_branch_batch, I.UNITS_BY_YEAR_BRANCH_BATCH_SQL),
    (I.duplicate_source_rows, I.DUPLICATE_SOURCE_ROWS_SQL),
    (I.conflicting_member_names, I.CONFLICTING_MEMBER_NAMES_SQL),
    (I.dedup_stored_table, I.DEDUP_STORED_TABLE_SQL),
    (D.build_dim_branch, D.BUILD_DIM_BRANCH_SQL),
    (D.build_dim_dealer, D.BUILD_DIM_DEALER_SQL),
    (D.build_dim_model, D.BUILD_DIM_MODEL_SQL),
    (D.build_dim_date, D.BUILD_DIM_DATE_SQL),
    (D.dim_attribute_changes, D.DIM_ATTRIBUTE_CHANGES_SQL),
    (D.next_surrogate_keys, D.NEXT_SURROGATE_KEYS_SQL),
    (D.check_dim_keys, D.CHECK_DIM_KEYS_SQL),
    (D.initial_dims, D.INITIAL_DIMS_SQL),
    (S.resolve_batch_fact, S.RESOLVE_BATCH_FACT_SQL),
    (S.unresolved_fact_keys, S.UNRESOLVED_FACT_KEYS_SQL),
    (S.initial_star_load, S.INITIAL_STAR_LOAD_SQL),
    (S.refresh_star_incremental, S.RESOLVE_BATCH_FACT_SQL),
    (S.reconcile_silver_fact, S.RECONCILE_SILVER_FACT_SQL),
    (S.fact_row_count, S.FACT_ROW_COUNT_SQL),
    (S.star_revenue_by_branch_model, S.STAR_REVENUE_BY_BRANCH_MODEL_SQL),
    (S.star_revenue_by_dealer, S.STAR_REVENUE_BY_DEALER_SQL),
    (S.star_revenue_by_date, S.STAR_REVENUE_BY_DATE_SQL),
    (S.backfill_star, S.BACKFILL_STAR_SQL),
    (S.merge_fact_sales, S.MERGE_FACT_SALES_SQL),
    (S.rebuild_fact_sales, S.REBUILD_FACT_SALES_SQL),
    (S.fact_with_natural_keys, S.FACT_WITH_NATURAL_KEYS_SQL),
    (S.star_sales_cube, S.STAR_SALES_CUBE_SQL),
    (S.maintain_sales_cube, S.STAR_SALES_CUBE_SQL),
    (S.branch_monthly_trend, S.BRANCH_MONTHLY_TREND_SQL),
    (S.replay_mark_history, S.REPLAY_MARK_HISTORY_SQL),
]

# Jobs that must refuse the odd tables, whose stored dimensions repeat natural keys.
REFUSE_ON_ODD = {"build_dim_branch", "build_dim_dealer", "build_dim_model", "build_dim_date",
                 "resolve_batch_fact", "unresolved_fact_keys", "refresh_star_incremental"}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small, job, sql):
    assert_same_rows(job(spark, small), small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, data_dir, job, sql):
    odd = os.path.join(data_dir, "odd")
    if job.__name__ in REFUSE_ON_ODD:
        with pytest.raises(DimensionKeyError):
            job(spark, odd).collect()
    else:
        assert_same_rows(job(spark, odd), odd, sql)


def test_report_order(spark, small):
    """The report is ordered by year (NULL first), then total descending, then name."""
    assert_same_rows(I.units_by_year_branch(spark, small), small, I.UNITS_BY_YEAR_BRANCH_SQL, ordered=True)
