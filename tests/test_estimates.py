"""Sketches, matching and models: tolerance, brute force and held-out accuracy."""

from __future__ import annotations

import datetime
import math
import os
import unicodedata

from pyspark.sql import functions as F

from tests.compare import duckdb_rows
from tests.conftest import data_root
from tidyspark.plans import layoffs, models, sketches
from tidyspark.plans.layoff_sql import CLEAN_CTES
from tidyspark.plans.reports import monthly_totals
from tidyspark.streaming import feed_streams


def _folder(name="sf0.01"):
    return os.path.join(data_root(), name)


def _clean(spark, folder="sf0.01"):
    return layoffs.clean(layoffs.read_events(spark, os.path.join(_folder(folder), "layoff_events.parquet")))


def _k(c):
    return f"lower(strip_accents({c}))"


def test_approx_distinct_companies_within_tolerance(spark):
    got = {(r.country, r.year): r.companies for r in sketches.approx_distinct_companies(_clean(spark)).collect()}
    _, exact = duckdb_rows(_folder(), f"""WITH {CLEAN_CTES}
        SELECT min(min(country)) OVER (PARTITION BY {_k('country')}), CAST(year(date) AS INTEGER),
               count(DISTINCT {_k('company')}) FROM clean
        WHERE date IS NOT NULL AND company IS NOT NULL GROUP BY {_k('country')}, year(date)""")
    assert len(got) == len(exact)
    for country, year, n in exact:
        est = got[(country, year)]
        assert est >= 1 and abs(est - n) <= max(0.05 * n, 1)


def _rank_ok(values, q, got):
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_approx_quantiles_rank_error(spark):
    clean = _clean(spark)
    got = {r.industry: r for r in sketches.approx_layoff_quantiles_by_industry(clean).collect()}
    vals = {}
    for r in clean.where("total_laid_off IS NOT NULL").select("industry", "total_laid_off").collect():
        key = None if r.industry is None else r.industry.lower()
        vals.setdefault(key, []).append(r.total_laid_off)
    for label, row in got.items():
        v = sorted(vals[None if label is None else label.lower()])
        assert row.n == len(v)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            assert _rank_ok(v, q, getattr(row, name)), (label, name)


def test_approx_top_companies(spark):
    clean = _clean(spark)
    top = sketches.approx_top_companies_by_events(clean, 20).collect()
    _, exact = duckdb_rows(_folder(), f"WITH {CLEAN_CTES} SELECT count(*) FROM clean GROUP BY {_k('company')}")
    counts = sorted((r[0] for r in exact), reverse=True)
    assert len(top) == 20
    assert [r.est_events for r in top] == counts[:20]


def test_stream_approx_companies_within_tolerance(spark, tmp_path):
    feed = os.path.join(_folder(), "layoff_feed.parquet")
    got = {r.month: r for r in feed_streams.stream_approx_distinct_companies(spark, feed, str(tmp_path)).collect()}
    _, exact = duckdb_rows(_folder(), f"""SELECT strftime(received_at, '%Y-%m'), count(*),
        count(DISTINCT {_k("trim(company, ' ')")}) FROM (SELECT DISTINCT * FROM layoff_feed) GROUP BY 1""")
    assert len(got) == len(exact)
    for month, messages, n in exact:
        assert got[month].messages == messages
        assert abs(got[month].companies - n) <= max(0.05 * n, 1)


def _jaccard(a, b):
    ga = {a[i:i + 3] for i in range(len(a) - 2)}
    gb = {b[i:i + 3] for i in range(len(b) - 2)}
    return len(ga & gb) / len(ga | gb)


def _fold(text):
    """Case- and accent-folded text (equal to the collation on these tables)."""
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()


def test_imputation_beats_country_baseline(spark):
    predictions, _, accuracy = models.industry_imputation(_clean(spark))
    acc = {r.predictor: r.accuracy for r in accuracy.collect()}
    assert acc["model"] >= acc["country_majority_baseline"]
    assert predictions.where("is_holdout").count() > 0
    assert predictions.where("predicted_industry IS NULL").count() == 0


def test_forecast_of_a_steady_series_is_steady(spark):
    rows = [("Acme", "X", "Retail", 10, None, datetime.date(2022, 1 + m, 1), "Seed", "Peru", 1) for m in range(12)]
    # made up for the test: a mistyped date far ahead must not move the months
    rows.append(("Acme", "X", "Retail", 999, None, datetime.date(2922, 1, 1), "Seed", "Peru", 1))
    clean = spark.createDataFrame(rows, layoffs.CLEAN_SCHEMA)
    out = {(r.level, r.country, r.month): r.forecast_laid_off for r in models.monthly_forecast(clean, horizon=2).collect()}
    assert set(out) == {(*k, m) for k in [("all", None), ("country", "Peru")] for m in ("2023-01", "2023-02")}
    assert all(math.isclose(v, 10.0) for v in out.values())


def test_forecast_beats_same_month_last_year(spark):
    clean = _clean(spark).cache()
    actual = {r.month: r.total_off for r in monthly_totals(clean).collect()}
    error = naive = 0
    for cut in (datetime.date(2022, 12, 31), datetime.date(2023, 6, 30), datetime.date(2023, 12, 31), datetime.date(2024, 6, 30)):
        ahead = models.monthly_forecast(clean.where(F.col("date") <= cut)).where("level = 'all'").collect()
        assert len(ahead) == 6 and all(r.forecast_laid_off > 0 for r in ahead)
        for r in ahead:
            year_before = f"{int(r.month[:4]) - 1}{r.month[4:]}"
            error += abs(r.forecast_laid_off - actual[r.month])
            naive += abs(actual[year_before] - actual[r.month])
    assert error < naive, (error, naive)


def test_shutdown_risk_scores_every_company_and_beats_chance(spark):
    clean = _clean(spark)
    scores, evaluation = models.shutdown_risk(clean)
    assert scores.count() == clean.select(F.collate("company", "UNICODE_CI_AI")).distinct().count()
    # 0.5 is what guessing gives
    assert evaluation.first().test_auc > 0.6
