"""Every job with reference SQL gives the same rows as its SQL run by DuckDB,
on the smallest tables and on the tables with odd rows (nulls, repeats,
repeated keys)."""

from __future__ import annotations

import pytest

from oracle_compare import compare
from statpanel.plans import budget, cpi, forecasts, fx, jobs, living, marts, poverty, reloads, retail, streams, survey, workbook_panels
from statpanel.plans.oracles import oracle_queries

JOBS = {
    "living_survey_tables": living.living_survey_tables,
    "cpi_lake_load": cpi.cpi_lake_load,
    "cpi_change_history": cpi.cpi_change_history,
    "cpi_bulletin": cpi.cpi_bulletin,
    "cpi_category_rankings": cpi.cpi_category_rankings,
    "cpi_national_weighted_index": cpi.cpi_national_weighted_index,
    "inflation_comparison": cpi.inflation_comparison,
    "cpi_compounded_rates": cpi.cpi_compounded_rates,
    "cpi_series_profile": cpi.cpi_series_profile,
    "cpi_release_revisions": cpi.cpi_release_revisions,
    "area_cpi_extrapolate": cpi.area_cpi_extrapolate,
    "retail_deflators": cpi.retail_deflators,
    "cpi_regions_wide": cpi.cpi_regions_wide,
    "cpi_upsert": cpi.cpi_upsert,
    "cpi_named_view": cpi.cpi_named_view,
    "retail_panel_load": retail.retail_panel_load,
    "real_retail_sales": retail.real_retail_sales,
    "real_retail_changes": retail.real_retail_changes,
    "retail_sales_correlation": retail.retail_sales_correlation,
    "retail_sales_zscore": retail.retail_sales_zscore,
    "retail_log_rates": retail.retail_log_rates,
    "product_prices": retail.product_prices,
    "retail_reload_if_grown": retail.retail_reload_if_grown,
    "retail_release_diff": retail.retail_release_diff,
    "sheet_cell_slice": retail.sheet_cell_slice,
    "anchor_blocks": retail.anchor_blocks,
    "stride_blocks": retail.stride_blocks,
    "cut_at_blank": retail.cut_at_blank,
    "promote_header": retail.promote_header,
    "transpose_grid": retail.transpose_grid,
    "drop_empty": retail.drop_empty,
    "printed_month_check": retail.printed_month_check,
    "cell_numbers_parse": retail.cell_numbers_parse,
    "parse_month_labels": retail.parse_month_labels,
    "excel_serial_dates": retail.excel_serial_dates,
    "stack_tables": retail.stack_retail_and_prices,
    "jobs_sales_join": retail.jobs_sales_join,
    "dept_jobs_load": jobs.dept_jobs_load,
    "dept_jobs_named_view": jobs.dept_jobs_named_view,
    "province_jobs_monthly": jobs.province_jobs_monthly,
    "province_jobs_changes": jobs.province_jobs_changes,
    "province_jobs_peak": jobs.province_jobs_peak,
    "sector_job_shares": jobs.sector_job_shares,
    "employment_regional": jobs.employment_regional,
    "employment_bulletin": jobs.employment_bulletin,
    "dept_jobs_constraints": jobs.dept_jobs_constraints,
    "real_wage_by_province": jobs.real_wage_by_province,
    "wage_bulletin": jobs.wage_bulletin,
    "dept_jobs_append_tail": jobs.dept_jobs_append_tail,
    "dept_jobs_replace_years": jobs.dept_jobs_replace_years,
    "department_names_normalized": jobs.department_names_normalized,
    "province_label_codes": jobs.province_label_codes,
    "province_jobs_filled": jobs.province_jobs_filled,
    "department_wage_zscore": jobs.department_wage_zscore,
    "top_departments": jobs.top_departments,
    "latest_province_rows": jobs.latest_province_rows,
    "period_parts": jobs.period_parts,
    "append_if_moved": jobs.append_if_moved,
    "restrict_to_span": jobs.restrict_jobs_to_cpi_span,
    "fx_quote_ingest": fx.fx_quote_ingest,
    "fx_bulletin": fx.fx_bulletin,
    "fx_append_after_max": fx.fx_append_after_max,
    "fx_trailing_days": fx.fx_trailing_days,
    "fx_daily_changes": fx.fx_daily_changes,
    "fx_trend_labels": fx.fx_trend_labels,
    "fx_new_keys": fx.fx_new_keys,
    "fx_asof_cpi": fx.fx_asof_cpi,
    "cut_decimals": fx.fx_cut_decimals,
    "fx_gap": fx.fx_gap,
    "load_summary": marts.load_summary,
    "monthly_indicator_grid": marts.monthly_indicator_grid,
    "series_export": marts.series_export,
    "month_labels_es": marts.month_labels_es,
    "budget_statements": budget.budget_statements,
    "survey_tables": survey.survey_tables,
    "indicator_board": survey.indicator_board,
    "survey_status_gate": survey.survey_status_gate,
    "ragged_rows": survey.ragged_rows,
    "parse_percent_cells": survey.parse_percent_cells,
    "implied_decimals": survey.implied_decimals,
    "parse_day_first_dates": survey.parse_day_first_dates,
    "market_expectations": forecasts.market_expectations,
    "forecast_first_per_key": forecasts.forecast_first_per_key,
    "forecast_extended": forecasts.forecast_extended,
    "cpi_ingest_stream": streams.cpi_ingest_stream,
    "fx_quotes_stream": streams.fx_quotes_stream,
    "jobs_growth_contributions": jobs.jobs_growth_contributions,
    "forecast_accuracy": forecasts.forecast_accuracy,
    "product_price_changes": retail.product_price_changes,
    "airport_yearly_traffic": workbook_panels.airport_yearly_traffic,
    "wage_purchasing_power": poverty.wage_purchasing_power,
    "price_reload_log": reloads.price_reload_log,
    "jobs_extract_stream": streams.jobs_extract_stream,
}
SQL = oracle_queries()


def test_every_sql_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_small(spark, small_dir, name):
    assert compare(JOBS[name](spark, small_dir), SQL[name], small_dir) == []


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_odd_rows(spark, odd_dir, name):
    assert compare(JOBS[name](spark, odd_dir), SQL[name], odd_dir) == []
