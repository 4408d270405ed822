"""Physical plans: no Cartesian products, nested-loop joins or Python evaluation."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root
from tidyspark.plans import audit, layoff_queries, layoffs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")

QUERIES = [
    "clean_layoffs", "clean_layoffs_as_written", "numbered_staging", "find_duplicates", "duplicate_group_summary",
    "company_trim_preview", "rows_for_company", "crypto_prefix_rows", "measureless_rows", "missing_industry_rows",
    "fill_candidates", "distinct_countries", "unparseable_values", "cleaning_stage_counts", "raw_quality_profile",
    "industry_spelling_map", "country_spelling_map", "company_name_variants", "near_duplicate_events",
    "max_measures", "date_range", "shutdowns_by_funding", "total_by_company", "total_by_country",
    "total_by_industry", "total_by_year", "total_by_stage", "total_by_quarter", "monthly_running_total",
    "total_by_company_year", "company_rank_within_year", "top_companies_per_year", "ratio_ranking_desc",
    "ratio_ranking_asc", "repeat_companies", "avg_pct_by_stage", "ratio_by_country", "shutdowns_by_industry",
    "company_profile", "country_year_totals", "stage_year_totals", "industry_share_by_year",
    "top_industries_per_year", "country_monthly_running_total", "trailing_three_month_totals",
    "country_yoy_change", "kpi_rollup", "shutdowns_by_country_year", "median_pct_by_industry", "raw_csv_load",
    "csv_quarantine", "csv_file_report", "redelivered_files", "feed_upsert_latest", "event_revision_history",
    "approx_distinct_companies", "approx_pct_quantiles_by_stage", "approx_layoff_quantiles_by_industry",
    "approx_top_companies_by_events", "fuzzy_company_matches",
]


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_cross_product_or_python(spark, name, capsys):
    df = getattr(layoff_queries, name)(spark, os.path.join(data_root(), "sf0.001"))
    df.explain()
    plan = capsys.readouterr().out
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


@pytest.mark.parametrize("query", [audit.crypto_prefix_rows, audit.missing_industry_rows])
def test_input_files_are_not_sorted_whole(spark, capsys, query):
    row = ("Acme", "Oslo", None, 10, "0.1", "1/2/2023", "Seed", "Norway", 5)
    query(spark.createDataFrame([row], layoffs.RAW_SCHEMA)).explain()
    assert "Sort" not in capsys.readouterr().out.rsplit("Exchange", 1)[1]


def test_top_k_limits_before_the_shuffle(spark, capsys):
    layoff_queries.top_companies_per_year(spark, os.path.join(data_root(), "sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reports_read_only_needed_columns(spark, capsys):
    layoff_queries.total_by_country(spark, os.path.join(data_root(), "sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<total_laid_off:int,country:string>" in plan
