"""Inputs that change or lie beside others of a similar name."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from tidyspark.functions.parse import parse_decimal, parse_mdy_date
from tidyspark.plans import layoff_queries as lq
from tidyspark.streaming.feed_streams import read_feed_stream


def test_overwritten_events_give_a_new_clean_table(spark, small_dir, workdir):
    events = lq.raw_events(spark, small_dir)
    path = f"{workdir}/layoff_events.parquet"
    events.limit(50).coalesce(1).write.parquet(path)
    before = lq.clean_layoffs(spark, workdir).count()
    events.coalesce(1).write.mode("overwrite").parquet(path)
    assert lq.clean_layoffs(spark, workdir).count() == lq.clean_layoffs(spark, small_dir).count() > before


def test_feed_stream_reads_only_the_named_file(spark, small_dir, workdir):
    feed = spark.read.parquet(lq.feed_path(small_dir))
    feed.write.parquet(f"{workdir}/feed.parquet")
    feed.withColumn("feed_id", F.col("feed_id") + 1_000_000).write.parquet(f"{workdir}/feed.parquet.old")
    stream = read_feed_stream(spark, f"{workdir}/feed.parquet")
    query = stream.writeStream.format("memory").queryName("named_feed").option("checkpointLocation", f"{workdir}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("named_feed").count() == feed.select("feed_id").distinct().count()


def test_line_breaks_are_no_part_of_numbers_and_dates(spark):
    df = spark.createDataFrame([("0.5", "1/2/2022"), ("0.5\n", "1/2/2022\n"), ("0.5\r", "1/2/2022\r")], "n string, d string")
    rows = df.select(parse_decimal("n").alias("n"), parse_mdy_date("d").alias("d")).collect()
    assert [r.n for r in rows] == [Decimal("0.5000"), None, None]
    assert [r.d is None for r in rows] == [False, True, True]


def test_a_stream_goes_on_when_old_feed_files_are_deleted(spark, small_dir, workdir):
    feed = spark.read.parquet(lq.feed_path(small_dir))
    folder = Path(workdir) / "layoff_feed.parquet"
    feed.where("feed_id % 2 = 0").coalesce(1).write.parquet(str(folder))
    lq.stream_shutdown_alerts(spark, workdir)
    old = list(folder.glob("part-*"))
    feed.where("feed_id % 2 = 1").coalesce(1).write.mode("append").parquet(str(folder))
    for file in old:
        file.unlink()
    alerts = lq.stream_shutdown_alerts(spark, workdir)
    whole = lq.stream_shutdown_alerts(spark, small_dir)
    assert alerts.count() == whole.count() and alerts.exceptAll(whole).count() == 0


def test_two_folders_keep_outputs_of_their_own(spark, small_dir, workdir):
    lq.feed_messages(spark, small_dir).limit(200).coalesce(1).write.parquet(f"{workdir}/layoff_feed.parquet")
    for job in (lq.feed_upsert_latest, lq.late_feed_rows):
        mine = job(spark, small_dir)
        before = mine.count()
        assert job(spark, workdir).count() < before == job(spark, small_dir).count() == mine.count()
