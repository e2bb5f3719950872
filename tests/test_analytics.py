"""Estimates against exact answers, and the forecast on held-out months."""

import numpy as np
from pyspark.sql import functions as F
from starloom.jobs.common import whole_silver
from starloom.plans.forecast import forecast_next_month, monthly_units


def test_forecast_beats_repeating_a_month(spark, data_dir):
    """Over six held-out months: better than last month's units, and than those a year before."""
    monthly = monthly_units(whole_silver(spark, f"{data_dir}/sf0.01")).cache()
    units = {(r.Branch_ID, r.month_index): r.units for r in monthly.collect()}
    last = max(m for _, m in units)
    errors = []
    for month in range(last - 5, last + 1):
        for r in forecast_next_month(monthly.where(F.col("month_index") < month)).collect():
            actual, a_year_ago = units[r.Branch_ID, month], units.get((r.Branch_ID, month - 12))
            assert r.forecast_year * 12 + r.forecast_month - 1 == month
            if a_year_ago is not None:
                errors.append([abs(x - actual) for x in (r.units_forecast, units[r.Branch_ID, month - 1], a_year_ago)])
    ours, same_as_last, same_as_last_year = np.mean(errors, axis=0)
    assert ours < same_as_last and ours < same_as_last_year
