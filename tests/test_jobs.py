"""Jobs that publish tables: reruns, views over appended rows, lookups, merges."""

from __future__ import annotations

import datetime
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import normalize
from tests.conftest import data_root
from tidyspark.plans import jobs, layoffs
from tidyspark.plans.feed import read_feed
from tidyspark.sources.tables import publish


def _small(spark):
    return layoffs.read_events(spark, os.path.join(data_root(), "sf0.001", "layoff_events.parquet"))


def test_publish_replaces_and_never_appends(spark, workdir):
    df = spark.range(5)
    publish(df, workdir, "t_publish_twice")
    out = publish(df, workdir, "t_publish_twice")
    assert out.count() == 5
    assert len([d for d in os.listdir(os.path.join(workdir, "t_publish_twice")) if d.startswith("v")]) == 2


def test_staging_rerun_keeps_the_same_rows(spark, workdir):
    raw = _small(spark)
    jobs.staging_snapshot(raw, workdir, "t_staging")
    again = jobs.staging_snapshot(raw, workdir, "t_staging")
    assert normalize(tuple(r) for r in again.collect()) == normalize(tuple(r) for r in raw.collect())


def test_kpi_view_sees_appended_rows(spark, workdir):
    clean = jobs.write_clean_table(_small(spark), workdir, "t_clean_view", "t_unparseable_view")
    view = jobs.publish_kpi_view(spark, "t_clean_view", "t_kpi_view")
    before = view.count()
    clean.limit(3).write.insertInto("t_clean_view")
    assert spark.table("t_kpi_view").count() == before + 3
    row = spark.table("t_kpi_view").where("layoffs_per_million_raised IS NOT NULL").first()
    assert row.layoffs_per_million_raised is not None


def test_lookup_prunes_years_and_returns_the_bag(spark, workdir, capsys):
    clean = layoffs.clean(_small(spark))
    back = jobs.lookup_layout_write(clean, workdir, "t_lookup")
    assert normalize(tuple(r) for r in back.collect()) == normalize(tuple(r) for r in clean.collect())
    found = jobs.filtered_lookup(spark, datetime.date(2022, 1, 1), datetime.date(2022, 12, 31),
                                 country="UNITED STATES", table="t_lookup")
    found.explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(year" in plan and "PushedFilters: [IsNotNull(date)" in plan
    want = clean.where(F.year("date") == 2022).where(F.lower("country") == "united states")
    assert normalize(tuple(r) for r in found.collect()) == normalize(tuple(r) for r in want.collect())


def _files_that_can_match(folder: str, column: str, value) -> float:
    """The share of the Parquet files whose statistics allow ``value``."""
    files = list(Path(folder).rglob("*.parquet"))
    opened = 0
    for file in files:
        footer = pq.ParquetFile(file)
        at = footer.schema_arrow.names.index(column)
        groups = [footer.metadata.row_group(i).column(at).statistics for i in range(footer.num_row_groups)]
        opened += any(g.has_min_max and g.min <= value <= g.max for g in groups)
    return opened / len(files)


def test_lookup_by_any_column_opens_few_files(spark, workdir):
    clean = layoffs.clean(layoffs.read_events(spark, os.path.join(data_root(), "sf0.01", "layoff_events.parquet")))
    clean = clean.where(F.year("date") == 2023).persist()
    jobs.lookup_layout_write(clean, workdir, "t_lookup_files", files=256)
    shares = {}
    for column in ("country", "industry", "stage", "date"):
        values = clean.where(F.col(column).isNotNull()).groupBy(column).count().orderBy(F.desc("count")).limit(8).collect()
        shares[column] = sum(_files_that_can_match(f"{workdir}/t_lookup_files", column, r[0]) for r in values) / len(values)
    clean.unpersist()
    assert max(shares.values()) < 0.45, shares


def test_incremental_merge_is_idempotent(spark, workdir):
    base = os.path.join(data_root(), "sf0.001")
    events = _small(spark)
    feed = read_feed(spark, os.path.join(base, "layoff_feed.parquet"))
    once = jobs.incremental_feed_merge(spark, events, feed, workdir, table="t_merge")
    first = normalize(tuple(r) for r in once.collect())
    again = jobs.incremental_feed_merge(spark, events, feed, workdir, table="t_merge")
    assert normalize(tuple(r) for r in again.collect()) == first
    full = layoffs.clean(events.unionByName(feed.dropDuplicates(["feed_id"]).select(*layoffs.RAW_COLUMNS)))
    assert first == normalize(tuple(r) for r in full.collect())


def _partition_locations(spark, table):
    out = {}
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        spec = row.partition.replace("=", " = ")
        desc = spark.sql(f"DESCRIBE FORMATTED {table} PARTITION ({spec})").collect()
        out[row.partition] = next(r.data_type for r in desc if r.col_name == "Location")
    return out


def test_small_merge_rewrites_only_touched_buckets(spark, workdir):
    base = os.path.join(data_root(), "sf0.001")
    events = _small(spark)
    feed = read_feed(spark, os.path.join(base, "layoff_feed.parquet"))
    times = sorted(r.received_at for r in feed.select("received_at").distinct().collect())
    first_cut, second_cut = times[len(times) // 2], times[len(times) // 2 + 3]
    jobs.incremental_feed_merge(spark, events, feed, workdir, cutoff=first_cut, table="t_small_merge")
    before = _partition_locations(spark, "t_small_merge")
    jobs.incremental_feed_merge(spark, events, feed, workdir, cutoff=second_cut, table="t_small_merge")
    after = _partition_locations(spark, "t_small_merge")
    changed = [p for p in after if before.get(p) != after[p]]
    assert 0 < len(changed) <= 4
    assert len(changed) < len(after) // 2


@pytest.mark.parametrize("stopped_at", [1, 2])
def test_first_merge_stopped_before_a_swap_loses_nothing(spark, workdir, monkeypatch, stopped_at):
    events = _small(spark)
    feed = read_feed(spark, f"{data_root()}/sf0.001/layoff_feed.parquet")
    table, swap, calls = f"t_stopped_{stopped_at}", jobs.swap_buckets, []

    def stopping(*args):
        calls.append(args)
        if len(calls) == stopped_at:
            raise RuntimeError("stopped")
        swap(*args)

    monkeypatch.setattr(jobs, "swap_buckets", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.incremental_feed_merge(spark, events, feed, workdir, table=table)
    resumed = jobs.incremental_feed_merge(spark, events, feed, workdir, table=table)
    whole = jobs.incremental_feed_merge(spark, events, feed, workdir, table=f"{table}_whole")
    assert resumed.count() == whole.count() and resumed.exceptAll(whole).count() == 0
