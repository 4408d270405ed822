"""Small cases of the cleaning job and its reports, with results worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tidyspark.plans import layoffs, reports

# Made up for this test.
ROWS = [
    ("Acme", "Austin", "Retail", 100, "0.1", "1/15/2022", "Series B", "United States", 200),
    ("Acme", "Austin", "Retail", 100, "0.1", "1/15/2022", "Series B", "United States", 200),
    ("Acme", "Austin", "Retail", 100, "0.1", "6/15/2022", "Series B", "United States", 200),
    (" Acme", "Austin", "Retail", 100, "0.1", "1/15/2022", "Series B", "United States.", 200),
    ("Acme", "Boston", "", 201, "0.25", "03/06/2023", "Series B", "United States", 200),
    ("Coinlet", "Berlin", "Crypto Currency", 50, "1", "11/9/2022", "Seed", "Germany", 10),
    ("Dexo", "Berlin", "cryptocurrency", 50, "0.99995", "11/30/2022", "Seed", "Germany..", 0),
    ("Café Uno", "Paris", "Food", 30, None, "2/1/2023", "Series A", "France", None),
    ("cafe uno", "Paris", "Food", 30, None, "2/1/2023", "Series A", "France", None),
    ("Elm", "Oslo", "Travel", None, None, "4/4/2022", "Post-IPO", "Norway", 900),
    ("Elm", "Oslo", None, 40, "0.05", "4/5/2022", "Post-IPO", "Norway", 900),
    ("Fern", "Lima", None, None, "1", "7/7/2023", None, "Peru", None),
    ("Gale", "Pune", "Media", 20, "0.2", None, "Series A", "India", 3),
    ("Gale", "Pune", "Finance", 10, "0.12345", "8/8/2022", "Series A", "India", 3),
    ("Gale", "Pune", "", 10, "0.3", "9/9/2022", "Series A", "India", 3),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, layoffs.RAW_SCHEMA)


@pytest.fixture(scope="module")
def clean(raw):
    return layoffs.clean(raw).cache()


def test_row_counts(raw, clean):
    assert layoffs.through_step(raw, 1).count() == 13
    assert layoffs.through_step(raw, 1, as_written=True).count() == 12
    assert clean.count() == 12


def test_values(clean):
    rows = {(r.company, r.date): r for r in clean.collect()}
    assert rows["Acme", date(2023, 3, 6)].industry == "Retail"  # from other rows of the company
    assert rows["Elm", date(2022, 4, 5)].industry == "Travel"  # its donor has no measure and is gone
    assert rows["Gale", date(2022, 9, 9)].industry == "Finance"  # the smaller of two
    assert rows["Fern", date(2023, 7, 7)].industry is None
    assert rows["Dexo", date(2022, 11, 30)][2:8] == ("Crypto", 50, Decimal("1.0000"), date(2022, 11, 30), "Seed", "Germany")
    assert rows["Gale", date(2022, 8, 8)].percentage_laid_off == Decimal("0.1235")
    assert ("Café Uno", date(2023, 2, 1)) in rows and ("cafe uno", date(2023, 2, 1)) not in rows


def test_totals(clean):
    companies = {r.company: r.total_laid_off for r in reports.total_by_company(clean).collect()}
    assert companies.pop("Café Uno", None) == 30
    assert companies == {"Acme": 501, "Coinlet": 50, "Dexo": 50, "Elm": 40, "Gale": 40, "Fern": None}
    months = [tuple(r)[1:] for r in reports.monthly_running_total(clean).orderBy("month").collect()]
    assert months == [(200, 200), (40, 240), (100, 340), (10, 350), (10, 360), (100, 460), (30, 490), (201, 691), (None, 691)]


@pytest.mark.parametrize("text,expected", [("NULL", None), ("15%", None), ("", None), (" 0.25", Decimal("0.2500")), ("0.5\n", None), ("1.0", Decimal("1.0000"))])
def test_percentages(spark, text, expected):
    row = ("Acme", None, " ", 5, text, "2/30/2022", None, None, -3)
    found = layoffs.clean(spark.createDataFrame([row], layoffs.RAW_SCHEMA)).collect()
    assert [tuple(r) for r in found] == [("Acme", None, " ", 5, expected, None, None, None, -3)]


def test_no_rows_and_no_company(spark):
    assert layoffs.clean(spark.createDataFrame([], layoffs.RAW_SCHEMA)).count() == 0
    donor, other = (None, "Rome", "Retail", 1, None, None, None, None, None), (None, "Rome", None, 2, None, None, None, None, None)
    found = layoffs.clean(spark.createDataFrame([donor, other], layoffs.RAW_SCHEMA)).collect()
    assert sorted((r.total_laid_off, r.industry) for r in found) == [(1, "Retail"), (2, None)]
