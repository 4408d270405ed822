"""Streaming jobs: results do not depend on batching, and a restart from the
checkpoint neither loses nor repeats a message."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import duckdb_rows, normalize
from tests.conftest import data_root
from tidyspark.plans.layoff_sql import STREAM_COMPANY_EVENT_COUNTS_SQL, STREAM_MONTHLY_TOTALS_SQL
from tidyspark.streaming import feed_streams


def _feed_parts(spark, parts: int = 3):
    feed = spark.read.parquet(os.path.join(data_root(), "sf0.001", "layoff_feed.parquet"))
    ordered = feed.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at", "feed_id")))
    return [ordered.where(F.col("_part") == i + 1).drop("_part") for i in range(parts)]


def _deliver(parts, inbox: str, upto: int) -> None:
    for i in range(upto):
        target = os.path.join(inbox, f"part-{i:03d}")
        if not os.path.exists(target):
            parts[i].coalesce(1).write.parquet(target)


def test_restart_gives_the_same_totals(spark, tmp_path):
    parts = _feed_parts(spark)
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    root = str(tmp_path / "job")
    want = normalize(duckdb_rows(os.path.join(data_root(), "sf0.001"), STREAM_MONTHLY_TOTALS_SQL)[1])
    for upto in (1, 2, 3):
        _deliver(parts, inbox, upto)
        out = feed_streams.stream_monthly_totals(spark, inbox + "/*/*.parquet", root)
    assert normalize([tuple(r) for r in out.collect()]) == want
    # a further run with nothing new changes nothing
    again = feed_streams.stream_monthly_totals(spark, inbox + "/*/*.parquet", root)
    assert normalize([tuple(r) for r in again.collect()]) == want


def test_replays_across_batches_count_once(spark, tmp_path):
    parts = _feed_parts(spark, 2)
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    _deliver(parts, inbox, 2)
    # deliver the first part again under another name: every id in it is a replay
    parts[0].coalesce(1).write.parquet(os.path.join(inbox, "part-replay"))
    root = str(tmp_path / "job")
    out = feed_streams.stream_company_event_counts(spark, inbox + "/*/*.parquet", root)
    want = normalize(duckdb_rows(os.path.join(data_root(), "sf0.001"), STREAM_COMPANY_EVENT_COUNTS_SQL)[1])
    assert normalize([tuple(r) for r in out.collect()]) == want
    dedup = feed_streams.feed_replay_dedup(spark, inbox + "/*/*.parquet", str(tmp_path / "dedup"))
    assert dedup.count() == dedup.select("feed_id").distinct().count()


def _changes(spark, root: str) -> dict[int, list]:
    """The rows that each batch with messages wrote."""
    out: dict[int, list] = {}
    for row in spark.read.parquet(f"{root}/changes").collect():
        out.setdefault(row.batch_id, []).append(row)
    return out


def _feed_file(spark, inbox: str, name: str, rows: list[tuple]) -> None:
    """Messages made up for the test: (feed_id, received_at, company, date, total, percentage)."""
    values = ", ".join(f"({i}, TIMESTAMP_NTZ'{at}', '{c}', '{d}', {n}, '{p}')" for i, at, c, d, n, p in rows)
    spark.sql(f"""SELECT CAST(a AS BIGINT) feed_id, b received_at, 'news' source, c company, 'here' location, 'x' industry, e total_laid_off,
                  f percentage_laid_off, d date, 'Seed' stage, 'Z' country, 1 funds_raised_millions FROM VALUES {values} t(a, b, c, d, e, f)""").coalesce(1).write.parquet(f"{inbox}/{name}")


def test_a_batch_writes_only_what_it_changes(spark, tmp_path):
    inbox, jobs = str(tmp_path / "inbox"), {n: str(tmp_path / n) for n in ("months", "alerts", "current")}
    run = {"months": feed_streams.stream_monthly_totals, "alerts": feed_streams.stream_shutdown_alerts, "current": feed_streams.stream_current_events}
    _feed_file(spark, inbox, "a", [(1, "2022-01-05 10:00", "Acme", "1/3/2022", 5, "1"), (2, "2022-02-05 10:00", "Beta", "2/3/2022", 7, "1")])
    for name, root in jobs.items():
        run[name](spark, f"{inbox}/*/*.parquet", root)
    # a replay, a later report of a known shutdown, an earlier one, and another month
    _feed_file(spark, inbox, "b", [(1, "2022-01-05 10:00", "Acme", "1/3/2022", 5, "1"), (3, "2022-03-01 10:00", "Acme", "1/3/2022", 6, "1"),
                                   (4, "2022-02-04 10:00", "Beta", "2/3/2022", 8, "1"), (5, "2022-03-05 10:00", "Gamma", "3/3/2022", 9, "0.5")])
    results = {name: run[name](spark, f"{inbox}/*/*.parquet", root).collect() for name, root in jobs.items()}
    second = {name: _changes(spark, root)[max(_changes(spark, root))] for name, root in jobs.items()}
    assert sorted(r.month for r in second["months"]) == ["2022-01", "2022-02", "2022-03"]
    assert [r.company for r in second["alerts"]] == ["Beta"]
    assert sorted((r.company, r.feed_id) for r in results["alerts"]) == [("Acme", 1), ("Beta", 4)]
    assert sorted((r.company, r.feed_id, r.total_laid_off, r.versions) for r in results["current"]) == [("Acme", 3, 6, 2), ("Beta", 2, 7, 2), ("Gamma", 5, 9, 1)]
    # one more message: the other months and events are not written again, nor is anything by a run without messages
    _feed_file(spark, inbox, "c", [(6, "2022-03-06 10:00", "Gamma", "3/3/2022", 10, "0.5")])
    for _ in range(2):
        for name, root in jobs.items():
            run[name](spark, f"{inbox}/*/*.parquet", root)
    last = {name: _changes(spark, root) for name, root in jobs.items()}
    assert [(r.month, r.messages, r.total_off) for r in last["months"][max(last["months"])]] == [("2022-03", 2, 19)]
    assert [(r.company, r.versions) for r in last["current"][max(last["current"])]] == [("Gamma", 2)]
    assert sum(len(rows) for rows in last["alerts"].values()) == 3
