"""Structured Streaming jobs over arriving feed messages.

Every job reads the feed as a file stream, drops replayed messages with a
``feed_id`` deduplication whose state lives in the checkpoint, and writes its
output so that a restart from the checkpoint neither loses nor repeats a
message:

* row outputs go to a file sink (exactly once through the sink's log) or,
  when a job writes several outputs, through ``foreachBatch`` into one folder
  per batch id, overwritten if the batch is replayed;
* aggregate outputs run in update mode: each batch writes only the groups that
  its messages changed, into its batch folder, and readers take the newest row
  of each group.

No watermark limits lateness: every message updates its month, hour or
company however late it arrives, so the state grows with the number of
distinct ids and groups.  For very large feeds configure a disk-backed state
store (RocksDB) on the cluster.

Groups that compare text case- and accent-insensitively keep binary
spellings as state keys (state stores need binary-stable keys) and merge the
spellings under the collation when the result is read.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidyspark.functions.parse import parse_decimal, parse_mdy_date
from tidyspark.functions.text import CI_AI, ci, strip_spaces
from tidyspark.plans import layoffs
from tidyspark.plans.feed import FEED_SCHEMA, clean_message_columns, conform_feed, unparseable_messages

CLEAN_FEED_COLUMNS = ["feed_id", "received_at", *layoffs.RAW_COLUMNS]


def stream_path(path: str) -> str:
    """A file-stream path for ``path``: a folder or single file, matched by a glob.

    A stream reads single files only by a glob; with the last character as a
    class of one, the glob matches this name and no longer one.
    """
    exact = path.rstrip("/")
    return path if any(ch in path for ch in "*?[") else f"{exact[:-1]}[{exact[-1]}]"


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of messages, replays removed by ``feed_id``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform_feed(reader.parquet(stream_path(path))).dropDuplicates(["feed_id"])


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def run_change_job(
    spark: SparkSession,
    aggregated: DataFrame,
    keys: Sequence[str],
    root: str,
    skip_known: bool = False,
) -> DataFrame:
    """Run a streaming aggregation to the end of the available input and return its current rows.

    Every batch adds only the rows of ``keys`` that it changed to the change log
    ``changes``; with ``skip_known``, only rows that the log doesn't hold yet.  A
    batch repeated after a stop replaces its own folder, so nothing is there
    twice.  By the time the log is read, all batches have been written whole.
    """
    log = f"{root.rstrip('/')}/changes"
    schema = StructType([*aggregated.schema.fields, StructField("batch_id", LongType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if skip_known:
            earlier = session.read.schema(schema).parquet(log).where(F.col("batch_id") < batch_id)
            known = earlier.select(*[F.col(c).alias(f"_{c}") for c in batch.columns])
            batch = batch.join(known, reduce(and_, [batch[c].eqNullSafe(known[f"_{c}"]) for c in batch.columns]), "left_anti")
        batch.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")

    # so that the log can be read before the first message
    spark.createDataFrame([], aggregated.schema).write.mode("ignore").parquet(f"{log}/batch_id=-1")
    _run(aggregated.writeStream.outputMode("update").foreachBatch(write), f"{root.rstrip('/')}/checkpoint")
    changes = spark.read.schema(schema).parquet(log)
    values = [c for c in aggregated.columns if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_latest"))
    return latest.select(*[F.col(c) if c in keys else F.col("_latest")[c].alias(c) for c in aggregated.columns])


# ------------------------------------------------------------------ jobs


def feed_replay_dedup(spark: SparkSession, feed_path: str, root: str) -> DataFrame:
    """Write each message id exactly once to a file sink; returns the sink."""
    data = f"{root.rstrip('/')}/data"
    writer = read_feed_stream(spark, feed_path).writeStream.format("parquet").option("path", data).outputMode("append")
    _run(writer, f"{root.rstrip('/')}/checkpoint")
    return spark.read.parquet(data)


def stream_clean_feed(spark: SparkSession, feed_path: str, root: str) -> DataFrame:
    """Clean each new message with the row-local cleaning steps and append it once.

    Messages with neither head count nor percentage are dropped; messages whose
    date or percentage text fails to parse are also listed in ``failed``.
    """
    root = root.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            unparseable_messages(batch).write.mode("overwrite").parquet(f"{root}/failed/batch_id={batch_id}")
            layoffs.clean_stream_rows(batch).select(*CLEAN_FEED_COLUMNS).write.mode("overwrite").parquet(
                f"{root}/clean/batch_id={batch_id}"
            )
        finally:
            batch.unpersist()

    _run(read_feed_stream(spark, feed_path).writeStream.foreachBatch(write), f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/clean").drop("batch_id")


def triage(messages: DataFrame, clean: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """Each message's standing beside the clean table: no_key, new, known or revised.

    Clean rows are first reduced to one row per event and to one per event and
    counts, so a message never meets more than one row of either.
    """
    counts = ["total_laid_off", "percentage_laid_off"]

    def keyed(rows: DataFrame) -> DataFrame:
        return rows.withColumns({"_c": ci("company", collation), "_l": ci(F.coalesce("location", F.lit("")), collation),
                                 "_no_l": F.col("location").isNull()})

    key = ["_c", "_l", "_no_l", "date"]
    events = keyed(clean.where(F.col("company").isNotNull() & F.col("date").isNotNull()))
    totals = events.groupBy(*key).agg(F.max("total_laid_off").alias("known_total"), F.lit(True).alias("_event"))
    same = events.groupBy(*key, *counts).agg(F.lit(True).alias("_same")).withColumnsRenamed({c: f"_{c}" for c in counts})
    rows = keyed(clean_message_columns(messages, collation)).join(totals, key, "left")
    equal = [rows[k] == same[k] for k in key] + [rows[c].eqNullSafe(same[f"_{c}"]) for c in counts]
    status = (
        F.when(F.col("company").isNull() | rows["date"].isNull(), "no_key")
        .when(F.col("_event").isNull(), "new")
        .when(F.col("_same"), "known")
        .otherwise("revised")
    )
    return rows.join(same, equal, "left").select("feed_id", "received_at", "total_laid_off", status.alias("status"),
                                                 "known_total")


def stream_feed_triage(spark: SparkSession, feed_path: str, clean: DataFrame, root: str) -> DataFrame:
    """Sort each new message into new, revised or known events; every message is written once."""
    out = f"{root.rstrip('/')}/triage"

    def write(batch: DataFrame, batch_id: int) -> None:
        triage(batch, clean).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    _run(read_feed_stream(spark, feed_path).writeStream.foreachBatch(write), f"{root.rstrip('/')}/checkpoint")
    return spark.read.parquet(out).drop("batch_id")


def stream_monthly_totals(spark: SparkSession, feed_path: str, root: str) -> DataFrame:
    """Messages and people laid off per event month, late messages included."""
    msgs = read_feed_stream(spark, feed_path).withColumn("_d", parse_mdy_date("date"))
    agg = (
        msgs.where(F.col("_d").isNotNull())
        .groupBy(F.date_format("_d", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("messages"), F.sum("total_laid_off").alias("total_off"))
    )
    return run_change_job(spark, agg, ["month"], root)


def _company(df: DataFrame) -> DataFrame:
    return df.withColumn("company", strip_spaces("company"))


def merge_company_counts(per_spelling: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """Merge per-spelling company counts under the collation (smallest spelling labels)."""
    return per_spelling.groupBy(ci("company", collation).alias("_k")).agg(
        F.min("company").alias("company"),
        F.sum("messages").alias("messages"),
        F.sum("total_reported").alias("total_reported"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    ).drop("_k")


def company_counts_frame(msgs: DataFrame) -> DataFrame:
    """Per trimmed binary spelling: messages, reported head count, first and last arrival."""
    return _company(msgs).groupBy("company").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("total_laid_off").alias("total_reported"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def stream_company_event_counts(spark: SparkSession, feed_path: str, root: str) -> DataFrame:
    """Running per-company message counts and reported head counts."""
    counts = company_counts_frame(read_feed_stream(spark, feed_path))
    return merge_company_counts(run_change_job(spark, counts, ["company"], root))


def shutdown_alerts_frame(msgs: DataFrame) -> DataFrame:
    """Per trimmed spelling and event date: the earliest full-shutdown message."""
    rows = _company(msgs.where(parse_decimal("percentage_laid_off") == 1)).withColumn("event_date", parse_mdy_date("date"))
    first = F.min(F.struct("received_at", "feed_id")).alias("_first")
    return rows.groupBy("company", "event_date").agg(first)


def merge_shutdown_alerts(per_spelling: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """One alert per company group and event date, with the company as its earliest message spells it."""
    first = F.min(F.struct("_first.received_at", "_first.feed_id", "company")).alias("_first")
    merged = per_spelling.groupBy(ci("company", collation).alias("_k"), "event_date").agg(first)
    return merged.select("_first.company", "event_date", "_first.feed_id", "_first.received_at")


def stream_shutdown_alerts(spark: SparkSession, feed_path: str, root: str) -> DataFrame:
    """One alert per company and event date: its first full-shutdown message."""
    alerts = shutdown_alerts_frame(read_feed_stream(spark, feed_path))
    return merge_shutdown_alerts(run_change_job(spark, alerts, ["company", "event_date"], root, skip_known=True))


def current_events_frame(messages: DataFrame) -> DataFrame:
    """Per spelling of an event key: its latest message and how many there were."""
    msgs = clean_message_columns(messages).where(F.col("company").isNotNull() & F.col("date").isNotNull())
    values = ["received_at", "feed_id", "industry", "total_laid_off", "percentage_laid_off", "stage", "country", "funds_raised_millions"]
    return msgs.groupBy("company", "location", "date").agg(F.max(F.struct(*values)).alias("latest"), F.count(F.lit(1)).alias("versions"))


def stream_current_events(spark: SparkSession, feed_path: str, root: str, collation: str | None = CI_AI) -> DataFrame:
    """One current version per event key, kept up as messages arrive: the latest message (ties: larger id) wins.

    A batch writes the events that its messages report and no others.
    """
    keys = ["company", "location", "date"]
    spellings = run_change_job(spark, current_events_frame(read_feed_stream(spark, feed_path)), keys, root)
    newest = F.max(F.struct("latest.received_at", "latest.feed_id", "company", "location", "latest")).alias("_newest")
    events = spellings.groupBy(ci("company", collation).alias("_c"), ci("location", collation).alias("_l"), "date").agg(
        newest, F.sum("versions").alias("versions")
    )
    return events.select(
        "_newest.company", "_newest.location", "date",
        *[F.col("_newest.latest")[c].alias(c) for c in ("industry", "total_laid_off", "percentage_laid_off", "stage", "country",
                                                        "funds_raised_millions", "feed_id", "received_at")],
        "versions",
    )


def hourly_counts_frame(msgs: DataFrame) -> DataFrame:
    return msgs.groupBy(F.window("received_at", "1 hour").start.alias("window_start"), "source").agg(
        F.count(F.lit(1)).alias("messages")
    )


def stream_source_hourly_counts(spark: SparkSession, feed_path: str, root: str) -> DataFrame:
    """Messages per source in hourly tumbling windows of arrival time."""
    return run_change_job(spark, hourly_counts_frame(read_feed_stream(spark, feed_path)), ["window_start", "source"], root)


def approx_companies_frame(msgs: DataFrame, rsd: float = 0.01, collation: str | None = CI_AI) -> DataFrame:
    """Per arrival month: exact messages and a sketch estimate of distinct companies.

    The HyperLogLog sketch hashes the collated company, so spellings that
    differ only in case or accents count once; NULL companies are not counted.
    """
    return _company(msgs).groupBy(F.date_format("received_at", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct(ci("company", collation), rsd).alias("companies"),
    )


def stream_approx_distinct_companies(spark: SparkSession, feed_path: str, root: str) -> DataFrame:
    return run_change_job(spark, approx_companies_frame(read_feed_stream(spark, feed_path)), ["month"], root)
