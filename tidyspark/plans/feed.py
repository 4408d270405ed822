"""Batch jobs over the layoff feed: messages reporting layoff events.

A message has ``feed_id``, ``received_at``, ``source`` and the nine event
columns.  A replayed message repeats a ``feed_id`` with identical values, so
every job first keeps one row per ``feed_id``; re-sends and revisions carry
new ids and are separate messages.  The event key of a message is its
trimmed company and location (compared case- and accent-insensitively) and
its parsed date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType
from pyspark.sql.window import WindowSpec

from tidyspark.functions.numeric import exact_ratio
from tidyspark.functions.parse import parse_decimal, parse_mdy_date
from tidyspark.functions.text import CI_AI, ci
from tidyspark.operators.windows import month_index
from tidyspark.plans import layoffs

FEED_SCHEMA = StructType(
    [
        StructField("feed_id", LongType(), True),
        StructField("received_at", TimestampNTZType(), True),
        StructField("source", StringType(), True),
        *layoffs.RAW_SCHEMA.fields,
    ]
)
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]
EVENT_COLUMNS = layoffs.RAW_COLUMNS


def conform_feed(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields])


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read feed messages (Parquet)."""
    return conform_feed(spark.read.parquet(path))


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per ``feed_id``; copies with the same id are identical."""
    return conform_feed(feed).dropDuplicates(["feed_id"])


def clean_message_columns(messages: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """The row-local cleaning steps (trim, Crypto, country dots, date, blank
    industry, percentage) applied to each message; no rows are dropped."""
    out = layoffs.standardize_text(messages, collation)
    out = layoffs.parse_dates(out)
    out = layoffs.blank_industry_to_null(out)
    return layoffs.parse_percentages(out)


def late_feed_rows(feed: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Messages received more than ``max_lag_days`` after their event date."""
    msgs = distinct_messages(feed).withColumn("event_date", parse_mdy_date("date"))
    lag = F.datediff(F.to_date("received_at"), F.col("event_date"))
    return msgs.where(F.col("event_date").isNotNull() & (lag > max_lag_days)).select(
        "feed_id", "received_at", "event_date", lag.cast("int").alias("lag_days"), "company", "source"
    )


def _keyed(feed: DataFrame, collation: str | None) -> DataFrame:
    msgs = clean_message_columns(distinct_messages(feed), collation)
    return msgs.where(F.col("company").isNotNull() & F.col("date").isNotNull())


def feed_upsert_latest(feed: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """One current version per event key: the latest message (ties: larger id) wins.

    Runs as one aggregation with map-side combine, so a busy company does not
    pile up in one task; ``versions`` counts the distinct messages of the key.
    """
    msgs = _keyed(feed, collation)
    cols = ["company", "location", "date", "industry", "total_laid_off", "percentage_laid_off", "stage", "country",
            "funds_raised_millions"]
    latest = msgs.groupBy(
        ci("company", collation).alias("_c"), ci("location", collation).alias("_l"), F.col("date").alias("_d")
    ).agg(
        F.max(F.struct("received_at", "feed_id", *cols)).alias("_m"),
        F.count(F.lit(1)).alias("versions"),
    )
    return latest.select(*[F.col("_m")[c].alias(c) for c in cols], F.col("_m.feed_id").alias("feed_id"),
                         F.col("_m.received_at").alias("received_at"), "versions")


def _event_order(collation: str | None) -> tuple[list[Column], WindowSpec]:
    """The event key, and each event's messages in order of arrival."""
    key = [ci("company", collation), ci("location", collation), F.col("date")]
    return key, Window.partitionBy(*key).orderBy("received_at", "feed_id")


def _with_version_starts(feed: DataFrame, collation: str | None) -> DataFrame:
    """Messages with an event key; ``_new`` marks those whose counts differ from the event's message before."""
    _, w = _event_order(collation)
    changed = (
        F.lag("feed_id").over(w).isNull()
        | ~F.col("total_laid_off").eqNullSafe(F.lag("total_laid_off").over(w))
        | ~F.col("percentage_laid_off").eqNullSafe(F.lag("percentage_laid_off").over(w))
    )
    return _keyed(feed, collation).withColumn("_new", changed)


def event_revision_history(feed: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """Validity intervals of the reported counts of each event.

    Per event key, messages in (received_at, feed_id) order start a new
    version when their head count or percentage differs from the previous
    message (NULL equal to NULL); the version stays valid until the next one.
    """
    _, w = _event_order(collation)
    flagged = _with_version_starts(feed, collation).withColumn("_first_company", F.first("company").over(w)).withColumn(
        "_first_location", F.first("location").over(w)
    )
    starts = flagged.where("_new")
    versions = starts.withColumn("version", F.row_number().over(w).cast("int")).withColumn(
        "valid_to", F.lead("received_at").over(w)
    )
    return versions.select(
        F.col("_first_company").alias("company"), F.col("_first_location").alias("location"), "date", "version",
        "feed_id", "total_laid_off", "percentage_laid_off", F.col("received_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def feed_source_scorecard(feed: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """Per source: its messages, the events it reported first, how soon, and how many of those were revised later."""
    key, _ = _event_order(collation)
    messages = _with_version_starts(feed, collation)
    first = F.min(F.struct("received_at", "feed_id", "source")).alias("_first")
    events = messages.groupBy(*[k.alias(f"_key_{i}") for i, k in enumerate(key)]).agg(
        first, F.min("date").alias("date"), F.count_if("_new").alias("_versions")
    )
    sent = messages.groupBy(F.col("source").alias("_source")).agg(F.count(F.lit(1)).alias("messages"))
    reported = events.groupBy(F.col("_first.source").alias("source")).agg(
        F.count(F.lit(1)).alias("first_reports"),
        F.count_if(F.col("_versions") > 1).alias("revised"),
        F.median(F.date_diff(F.to_date("_first.received_at"), "date")).alias("median_delay_days"),
    )
    return sent.join(reported, F.col("_source").eqNullSafe(F.col("source")), "left").select(
        F.col("_source").alias("source"), "messages", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("first_reports", "revised")],
        exact_ratio("revised", "first_reports", 4, "decimal(5,4)").alias("revised_share"), "median_delay_days",
    )


def monthly_totals_as_known(history: DataFrame) -> DataFrame:
    """Per event month and later calendar month: the versions then in force and their head count.

    ``history`` holds the rows of :func:`event_revision_history`.  A version
    counts from the month it starts in and stops counting in the month the
    next one starts in, so each adds one to its first month and takes one from
    its last, and running sums give every month between.  The months of an
    event month run from its first version to the last month of the history.
    """
    total = F.col("total_laid_off").cast("bigint")
    steps = history.select(
        F.trunc("date", "month").alias("_month"),
        total.alias("_total"),
        F.inline(F.array(
            F.struct(F.trunc(F.to_date("valid_from"), "month").alias("_as_of"), F.lit(1).alias("_sign")),
            F.struct(F.trunc(F.to_date("valid_to"), "month").alias("_as_of"), F.lit(-1).alias("_sign")),
        )),
    ).where(F.col("_as_of").isNotNull())
    changes = steps.groupBy("_month", "_as_of").agg(
        F.sum("_sign").alias("_events"),
        F.sum(F.when(F.col("_total").isNotNull(), F.col("_sign"))).alias("_counted"),
        F.sum(F.col("_sign") * F.col("_total")).alias("_off"),
    )
    last = changes.agg(F.max("_as_of")).scalar()
    months = changes.groupBy("_month").agg(F.min("_as_of").alias("_first")).select(
        "_month", F.explode(F.sequence("_first", last, F.expr("INTERVAL 1 MONTH"))).alias("_as_of")
    )
    so_far = Window.partitionBy("_month").orderBy("_as_of")
    known = months.join(changes, ["_month", "_as_of"], "left").select(
        F.date_format("_month", "yyyy-MM").alias("month"),
        F.date_format("_as_of", "yyyy-MM").alias("as_of"),
        F.sum("_events").over(so_far).alias("events"),
        F.sum("_counted").over(so_far).alias("_with_total"),
        F.sum("_off").over(so_far).alias("_total_off"),
    )
    return known.select("month", "as_of", "events",
                        F.when(F.col("_with_total") > 0, F.col("_total_off")).alias("total_off"))


def monthly_totals_nowcast(known: DataFrame) -> DataFrame:
    """What each month's total will come to, if it goes on growing as earlier months did at the same age.

    ``known`` holds the rows of :func:`monthly_totals_as_known`.  Growth from one
    age to the next is taken over all months that have both; a month's factor is
    the product of the growth still ahead of it.
    """
    age = (month_index(F.col("as_of")) - month_index(F.col("month"))).alias("age")
    totals = known.select("month", age, F.coalesce("total_off", F.lit(0)).alias("_total")).where("age >= 0")
    by_age = Window.partitionBy("month").orderBy("age")
    following = F.when(F.lead("age").over(by_age) == F.col("age") + 1, F.lead("_total").over(by_age))
    pairs = totals.withColumn("_next", following).where("_next IS NOT NULL")
    growth = pairs.groupBy(F.col("age").alias("_age")).agg(F.coalesce(F.try_divide(F.sum("_next"), F.sum("_total")), F.lit(1.0)).alias("_growth"))
    # one row per age
    growth = growth.withColumn("_factor", F.product("_growth").over(Window.orderBy(F.desc("_age"))))
    latest = totals.groupBy("month").agg(F.max(F.struct("age", "_total")).alias("_latest"))
    return latest.join(growth, F.col("_latest.age") == F.col("_age"), "left").select(
        "month", "_latest.age", F.col("_latest._total").alias("known_total"), F.coalesce("_factor", F.lit(1.0)).alias("factor")
    ).withColumn("expected_total", F.col("known_total") * F.col("factor"))


def consolidated_events(events: DataFrame, csv_events: DataFrame, feed: DataFrame,
                        collation: str | None = CI_AI) -> DataFrame:
    """One current record per event key over the raw table, the CSV files and the feed.

    The latest message decides the counts of an event; one that no message
    reports takes the report with the largest head count, then percentage.
    One aggregation with map-side combine, so busy companies collapse early.
    """
    no_message = [F.lit(None).cast("timestamp_ntz").alias("received_at"), F.lit(None).cast("bigint").alias("feed_id")]

    def reports(rows: DataFrame, source: str, message: list) -> DataFrame:
        return rows.select(*EVENT_COLUMNS, *message, F.lit(source).alias("_source"))

    every = reports(events, "table", no_message).unionByName(reports(csv_events, "csv", no_message)).unionByName(
        reports(distinct_messages(feed), "feed", [F.col("received_at"), F.col("feed_id")])
    )
    keyed = layoffs.clean_stream_rows(every, collation).where(F.col("company").isNotNull() & F.col("date").isNotNull())
    counts = ["total_laid_off", "percentage_laid_off"]
    in_source = {name: F.max(F.col("_source") == name) for name in ("table", "csv", "feed")}
    merged = keyed.groupBy(
        ci("company", collation).alias("_c"), ci("location", collation).alias("_l"), F.col("date")
    ).agg(
        F.min("company").alias("company"),
        F.min("location").alias("location"),
        F.max(F.when(F.col("_source") == "feed", F.struct("received_at", "feed_id", *counts))).alias("_message"),
        F.max(F.struct(*counts)).alias("_largest"),
        F.count(F.lit(1)).alias("reports"),
        *[seen.alias(f"in_{name}") for name, seen in in_source.items()],
        F.min("total_laid_off").alias("min_total"),
        F.max("total_laid_off").alias("max_total"),
    )
    current = [F.when(F.col("in_feed"), F.col("_message")[c]).otherwise(F.col("_largest")[c]).alias(c) for c in counts]
    return merged.select("company", "location", "date", *current, "reports", "in_table", "in_csv", "in_feed",
                         "min_total", "max_total")


def clean_table_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Clean rows whose number of copies differs between two versions of the clean table."""
    both = before.select(*EVENT_COLUMNS, F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(
        after.select(*EVENT_COLUMNS, F.lit(0).alias("_b"), F.lit(1).alias("_a"))
    )
    counted = both.groupBy(*EVENT_COLUMNS).agg(F.sum("_b").alias("copies_before"), F.sum("_a").alias("copies_after"))
    return counted.where(F.col("copies_before") != F.col("copies_after"))


def unparseable_messages(clean_or_raw: DataFrame) -> DataFrame:
    """Messages whose date or percentage text fails to parse."""
    return clean_or_raw.where(
        (F.col("date").isNotNull() & parse_mdy_date("date").isNull())
        | (
            F.col("percentage_laid_off").isNotNull()
            & (F.col("percentage_laid_off") != "NULL")
            & parse_decimal("percentage_laid_off").isNull()
        )
    )
