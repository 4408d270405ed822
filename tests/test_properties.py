"""Property tests on generated rows (small alphabets so that case, accent and
NULL variants of the same value collide often)."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidyspark.operators.dedup import keep_first, surplus_copies
from tidyspark.operators.fill import fill_from_peers
from tidyspark.operators.grouping import group_collated
from tidyspark.plans import layoffs, reports

NAMES = st.sampled_from(["acme", "Acme", "ACME", "Ácme", " acme", "beta", "Beta", None])
SMALL = st.one_of(st.none(), st.integers(min_value=0, max_value=3))
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(NAMES, NAMES, SMALL), min_size=0, max_size=25))
def test_kept_plus_surplus_is_the_input(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, n int")
    assert keep_first(df).count() + surplus_copies(df).count() == len(rows)


@SETTINGS
@given(st.lists(st.tuples(NAMES, st.sampled_from(["Retail", "Food", "", None])), min_size=0, max_size=25))
def test_fill_keeps_rows_and_known_values(spark, rows):
    df = spark.createDataFrame(rows, "company string, industry string").withColumn("_i", F.monotonically_increasing_id())
    filled = fill_from_peers(df, "industry", ["company"]).collect()
    assert len(filled) == len(rows)
    before = {r._i: r.industry for r in df.collect()}
    for r in filled:
        if before[r._i] is not None:
            assert r.industry == before[r._i]
        elif r.company is None:
            assert r.industry is None


@SETTINGS
@given(st.lists(st.tuples(NAMES, SMALL), min_size=1, max_size=25), st.integers(min_value=1, max_value=5))
def test_grouping_survives_repartitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, v int")
    aggs = {"n": ("count", "*"), "s": ("sum", "v")}
    a = sorted(map(tuple, group_collated(df, ["k"], aggs).collect()), key=repr)
    b = sorted(map(tuple, group_collated(df.repartition(parts), ["k"], aggs).collect()), key=repr)
    assert a == b


DATES = st.one_of(st.none(), st.dates(min_value=datetime.date(2021, 1, 1), max_value=datetime.date(2022, 12, 31)))


@SETTINGS
@given(st.lists(st.tuples(NAMES, SMALL, DATES), min_size=1, max_size=25))
def test_last_running_total_is_the_dated_sum(spark, rows):
    data = [(c, "X", "Retail", n, None, d, "Seed", "Peru", 1) for c, n, d in rows]
    clean = spark.createDataFrame(data, layoffs.CLEAN_SCHEMA)
    out = reports.monthly_running_total(clean).collect()
    dated = [n for _, n, d in rows if d is not None and n is not None]
    if out:
        assert out[-1].rolling_total == (sum(dated) if dated else None)
