"""Physical plan checks: no cartesian products, filters reach the scan,
column pruning, and Python workers only where exact numerics need them."""

from __future__ import annotations

import pytest

from statpanel.plans import cpi, fx, jobs, marts, retail


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [cpi.cpi_change_history, cpi.cpi_bulletin, cpi.retail_deflators,
                                 cpi.inflation_comparison, jobs.province_jobs_changes,
                                 jobs.employment_bulletin, fx.fx_asof_cpi, fx.fx_bulletin,
                                 retail.real_retail_sales, retail.product_prices,
                                 retail.retail_sales_correlation, marts.monthly_indicator_grid,
                                 jobs.restrict_jobs_to_cpi_span])
def test_no_cartesian_product(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_filters_and_pruning_reach_the_scan(spark, small_dir):
    text = plan_text(fx.fx_trailing_days(spark, small_dir))
    assert "PushedFilters: [IsNotNull(day), GreaterThanOrEqual(day" in text
    text = plan_text(marts.month_labels_es(spark, small_dir))
    assert "ReadSchema: struct<period:date>" in text


def test_python_only_where_needed(spark, small_dir):
    assert "ArrowEvalPython" not in plan_text(cpi.cpi_change_history(spark, small_dir))
    assert "BatchEvalPython" not in plan_text(jobs.real_wage_by_province(spark, small_dir))
