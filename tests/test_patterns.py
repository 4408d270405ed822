"""Waves, competitors, earlier values, levels, spans and nowcasts on rows worked out by hand or by brute force."""

from __future__ import annotations

import math
import os
import random
from datetime import date
from itertools import combinations

from tests.compare import duckdb_rows
from tests.conftest import data_root
from tidyspark.plans import insights, layoff_queries, layoffs, models, patterns, sketches
from tidyspark.plans.layoff_sql import MONTHLY_TOTALS_NOWCAST_SQL


def clean_rows(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(c) for c in layoffs.RAW_COLUMNS) for r in rows], layoffs.CLEAN_SCHEMA)


def test_waves_join_events_sixty_days_apart(spark):
    days = [("Acme", date(2022, 1, 1), 5), ("ACME", date(2022, 3, 2), None), ("acme", date(2022, 5, 2), None), ("Acme", None, 9), (None, date(2022, 1, 1), 1)]
    rows = patterns.layoff_waves(clean_rows(spark, [{"company": c, "date": d, "total_laid_off": n} for c, d, n in days])).collect()
    # 60 days from 1 January to 2 March, 61 from there to 2 May
    assert sorted(tuple(r) for r in rows) == [
        ("ACME", 1, date(2022, 1, 1), date(2022, 3, 2), 60, 2, 5), ("ACME", 2, date(2022, 5, 2), date(2022, 5, 2), 0, 1, None),
    ]


def test_competitors_within_thirty_days(spark):
    days = [("A", date(2022, 1, 1), 1), ("A", date(2022, 2, 20), 2), ("B", date(2022, 1, 31), 10), ("B", date(2022, 1, 31), None), ("C", date(2022, 3, 23), None)]
    rows = patterns.competitor_layoffs_nearby(clean_rows(spark, [{"company": c, "industry": "x", "date": d, "total_laid_off": n} for c, d, n in days])).collect()
    assert sorted(tuple(r)[:1] + tuple(r)[2:] for r in rows) == [
        ("A", date(2022, 1, 1), 1, 2, 10), ("A", date(2022, 2, 20), 1, 2, 10), ("B", date(2022, 1, 31), 1, 2, 3), ("C", date(2022, 3, 23), 0, 0, None),
    ]


def test_fills_only_from_earlier_or_equal_dates(spark):
    rows = [
        {"company": "a", "date": date(2022, 1, 1), "stage": "Seed", "funds_raised_millions": 3},
        {"company": "A", "date": date(2022, 1, 1), "stage": "Angel", "funds_raised_millions": 7},
        {"company": "A", "date": date(2022, 2, 1), "total_laid_off": 1},
        {"company": "A", "date": date(2022, 3, 1), "stage": "IPO"},
        {"company": "A", "date": date(2021, 1, 1), "total_laid_off": 2},
        {"company": "A", "total_laid_off": 3},
        {"date": date(2022, 2, 1), "total_laid_off": 4},
    ]
    filled = patterns.fill_from_earlier_events(clean_rows(spark, rows)).collect()
    got = {r.total_laid_off: (r.stage, r.funds_raised_millions, r.stage_from, r.funds_from) for r in filled if r.total_laid_off}
    first = date(2022, 1, 1)
    assert len(filled) == 7
    assert got == {1: ("Angel", 7, first, first), 2: (None,) * 4, 3: (None,) * 4, 4: (None,) * 4}
    assert [(r.funds_raised_millions, r.stage_from, r.funds_from) for r in filled if r.stage == "IPO"] == [(7, None, first)]


def cheapest_division(values: list[int]) -> list[int]:
    """Try every division."""
    n = len(values)
    per_cut = 3 * sum((b - a) ** 2 for a, b in zip(values[:-1], values[1:])) / (n - 1) / 2 * math.log(n)
    options = []
    for k in range(n // 3):
        for cuts in combinations(range(3, n - 2), k):
            ends = [0, *cuts, n]
            runs = [values[a:b] for a, b in zip(ends[:-1], ends[1:])]
            if min(map(len, runs)) >= 3:
                options.append((sum(sum((v - sum(r) / len(r)) ** 2 for v in r) for r in runs) + per_cut * k, k, list(cuts)))
    least = min(options)[0]
    return min((k, cuts) for cost, k, cuts in options if cost <= least * (1 + 1e-9) + 1e-9)[1]


def test_level_breaks_equal_brute_force():
    rng = random.Random(8)
    assert patterns.level_breaks([7] * 20) == [] and patterns.level_breaks([1, 9, 1, 9, 1]) == []
    assert patterns.level_breaks([10, 11, 9, 10, 11, 50, 51, 49, 50, 52, 20, 21, 19, 20]) == [5, 10]
    for _ in range(60):
        values = [rng.choice([0, 40]) + rng.randrange(12) for _ in range(rng.randrange(6, 15))]
        assert patterns.level_breaks(values) == cheapest_division(values), values


def test_level_breaks_of_a_series_with_empty_months(spark):
    rows = [{"industry": "x", "date": date(2022, m, 3), "total_laid_off": 100 + m % 2} for m in range(7, 13)]
    rows += [{"industry": "y", "date": date(2022, 1, 1)}]
    found = patterns.layoff_level_breaks(clean_rows(spark, rows)).collect()
    assert sorted((r.level, r.industry, r.month, r.mean_before, r.mean_after) for r in found if r.level == "all") == [("all", None, "2022-07", 0.0, 100.5)]
    assert [(r.industry, r.month) for r in found if r.level == "industry"] == [("x", "2022-07")]


def test_median_of_any_span_within_its_rank_error(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["Seed", "seed", "IPO", None]), date(2022, rng.choice([1, 1, 1, 2, 5]), 3), rng.randrange(1, 10_000)) for _ in range(30_000)]
    clean = spark.createDataFrame(rows, "stage string, date date, p int").selectExpr("stage", "date", "CAST(p / 10000 AS DECIMAL(5,4)) AS percentage_laid_off")
    spans = sketches.median_pct_any_span(sketches.stage_month_summaries(clean)).collect()
    assert len(spans) == 3 * 6
    for r in spans:
        name = lambda s: s and s.lower()
        values = sorted(p for s, d, p in rows if name(s) == name(r.stage) and r.from_month <= d.strftime("%Y-%m") <= r.to_month)
        wanted, got = math.ceil(len(values) / 2), int(r.median_pct * 10_000)
        assert r.n == len(values) and got in values
        assert values.index(got) + 1 - 0.01 * r.n <= wanted <= len(values) - values[::-1].index(got) + 0.01 * r.n


def test_median_of_few_rows_is_exact(spark):
    clean = spark.sql("SELECT 'a' stage, date'2022-01-05' date, CAST(id / 100 AS DECIMAL(5,4)) percentage_laid_off FROM range(1, 100)")
    assert [float(r.median_pct) for r in sketches.median_pct_any_span(sketches.stage_month_summaries(clean)).collect()] == [0.5]


def test_shares_of_a_year_with_negative_counts(spark):
    rows = [{"industry": i, "date": date(2022, 1, 1), "total_laid_off": n} for i, n in (("a", 100), ("b", -95), ("c", None))]
    shares = {r.industry: r.share for r in insights.industry_share_by_year(clean_rows(spark, rows)).collect()}
    assert shares == {"a": 20, "b": -19, "c": None}


def test_no_risk_where_there_is_nothing_to_learn_from(spark):
    rows = [{"company": c, "date": date(2022, 1, d), "stage": "Seed", "country": "X", "industry": "y", "total_laid_off": 5} for c, d in (("A", 1), ("B", 9))]
    scores, _ = models.shutdown_risk(clean_rows(spark, rows))
    assert sorted((r.company, r.risk) for r in scores.collect()) == [("A", None), ("B", None)]


def test_nowcast_equals_reference_sql(spark):
    for folder in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root(), folder)
        names, want = duckdb_rows(data_dir, MONTHLY_TOTALS_NOWCAST_SQL)
        df = layoff_queries.monthly_totals_nowcast(spark, data_dir)
        got = {r.month: r for r in df.collect()}
        assert df.columns == names and len(got) == len(want)
        for month, age, known, factor, expected in want:
            assert (got[month].age, got[month].known_total) == (age, known)
            assert math.isclose(got[month].factor, factor, rel_tol=1e-9) and math.isclose(got[month].expected_total, expected, rel_tol=1e-9)
