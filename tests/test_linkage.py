"""Reports of one layoff under another name, date or count, planted among events that are different."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np

from tests.test_patterns import clean_rows
from tidyspark.plans.linkage import likely_same_events, match_odds


def test_weights_follow_the_data():
    # the third value agrees as often among different events, so it must not decide
    patterns = np.array([[0, 0, 0], [0, 0, 1], [1, 1, 0], [1, 1, 1], [0, -1, 0]])
    unrelated = np.array([[1, 1, 0], [1, 1, 1], [0, 1, 0], [1, 0, 1]])
    odds = match_odds(patterns, np.array([50.0, 50, 400, 400, 5]), unrelated, np.array([450.0, 450, 50, 50]))
    assert (odds[[0, 1]] > 0.95).all() and (odds[[2, 3]] < 0.05).all()
    assert 0.3 < odds[4] < 0.9  # one agreement that a tenth of different events share, and a missing value
    assert abs(odds[0] - odds[1]) < 0.1


def test_planted_reports_are_found(spark):
    rng = random.Random(5)
    names = ["".join(rng.choice("abcdefghijklmnop") for _ in range(8)).title() for _ in range(150)]
    events = []
    for i in range(1200):
        home = random.Random(names[i % 150])
        events.append({
            "company": names[i % 150], "location": home.choice(["Oslo", "Rome", "Bern"]), "industry": home.choice(["Food", "Media", "Retail"]),
            "total_laid_off": rng.choice([10, 20, 50, 100, 200, 500]), "percentage_laid_off": None, "date": date(2020, 1, 1) + timedelta(rng.randrange(1400)),
            "stage": rng.choice(["Seed", "IPO", "Series A"]), "country": "X", "funds_raised_millions": rng.randrange(500),
        })
    planted = set()
    reports = []
    for i in rng.sample(range(1200), 150):
        event = events[i]
        way = ("date", "count", "name")[i % 3]
        changed = {
            "date": {"date": event["date"] + timedelta(rng.choice([-2, -1, 1, 2]))},
            "count": {"total_laid_off": event["total_laid_off"] + 1},
            "name": {"company": event["company"] + " Inc"},
        }[way]
        reports.append(event | changed)
        seen = [(e["company"], e["date"], e["total_laid_off"]) for e in (event, event | changed)]
        planted.add((way, *sorted(seen)))
    found = likely_same_events(clean_rows(spark, events + reports)).collect()
    pairs = {(r.differs, *sorted([(r.company, r.date, r.total_laid_off), (r.other_company, r.other_date, r.other_total_laid_off)])) for r in found}
    caught = len(pairs & planted)
    assert caught >= 0.9 * len(planted) and caught >= 0.9 * len(pairs), (caught, len(planted), len(pairs))


def test_missing_values_and_no_rows(spark):
    assert likely_same_events(clean_rows(spark, [])).count() == 0
    rows = [{"total_laid_off": 1}, {"company": "a", "location": "b"}, {"company": "a", "location": "b", "date": date(2022, 1, 1)}]
    assert likely_same_events(clean_rows(spark, rows * 2)).count() == 0


def test_neighbours_are_found_once(spark):
    # made up for the test: two reports that differ in one head only
    rows = [{"company": "Acme", "location": "Oslo", "date": date(2022, 1, 1), "total_laid_off": n} for n in (100, 101)]
    read = likely_same_events(clean_rows(spark, rows)).inputFiles()
    assert read and all("/likely_same_events/" in file for file in read)  # the result comes from pairs that are written, not from another search
