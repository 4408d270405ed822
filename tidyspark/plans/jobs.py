"""Jobs that write tables: staging, clean table, KPI view, lookup copy, refreshes.

Outputs are published with :func:`tidyspark.sources.tables.publish`, so each
run writes a complete new version and a rerun after a failure simply
publishes again.  Table names default to a ``layoffs_`` prefix in the current
catalog database.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyspark.functions.numeric import exact_ratio, shutdown_flag
from tidyspark.functions.text import CI_AI, ci
from tidyspark.operators.curve import curve_place
from tidyspark.plans import audit, layoffs, reports
from tidyspark.plans.feed import distinct_messages
from tidyspark.sources.csv_lines import load_lines
from tidyspark.sources.tables import publish, version_path

STAGING_TABLE = "layoffs_staging"
CLEAN_TABLE = "layoffs_clean"
UNPARSEABLE_TABLE = "layoffs_unparseable"
LOOKUP_TABLE = "layoffs_lookup"

KPI_COLUMNS = [
    "company", "location", "industry", "country", "stage", "date", "year", "quarter", "total_laid_off",
    "pct_laid_off", "funds_per_million", "full_shutdown", "layoffs_per_million_raised",
]


def staging_snapshot(raw: DataFrame, root: str, table: str = STAGING_TABLE) -> DataFrame:
    """Copy the raw rows unchanged into a staging table of the raw schema."""
    return publish(layoffs.conform_raw(raw), root, table)


def write_clean_table(
    raw: DataFrame,
    root: str,
    table: str = CLEAN_TABLE,
    unparseable_table: str = UNPARSEABLE_TABLE,
    as_written: bool = False,
) -> DataFrame:
    """Stage the raw rows, clean them and publish the clean table.

    The cleaning reads the staging copy, never the original; the rows whose
    date or percentage text fails to parse are published beside it for review.
    The deduplicated rows are published too: filling industries passes over them
    three times.
    """
    staged = staging_snapshot(raw, root, f"{table}_staging")
    publish(audit.unparseable_rows(staged), root, unparseable_table)
    kept = publish(layoffs.through_step(staged, 1, as_written), root, f"{table}_deduplicated")
    return publish(layoffs.clean(kept, as_written=as_written, deduplicated=True), root, table)


def kpi_view_frame(clean: DataFrame) -> DataFrame:
    """The 13 KPI columns over clean rows."""
    return clean.select(
        "company", "location", "industry", "country", "stage", "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        "total_laid_off",
        F.col("percentage_laid_off").alias("pct_laid_off"),
        F.col("funds_raised_millions").alias("funds_per_million"),
        shutdown_flag("percentage_laid_off").alias("full_shutdown"),
        F.when(
            (F.col("funds_raised_millions") > 0) & F.col("total_laid_off").isNotNull(),
            exact_ratio("total_laid_off", "funds_raised_millions", 4),
        ).cast("decimal(14,4)").alias("layoffs_per_million_raised"),
    )


# Definition of the published KPI view; it reads the clean table by name, so
# rows appended to the table show up in the view.
KPI_VIEW_SQL = """
CREATE OR REPLACE VIEW {view} AS
SELECT company, location, industry, country, stage, `date`,
       year(`date`) AS year, quarter(`date`) AS quarter, total_laid_off,
       percentage_laid_off AS pct_laid_off, funds_raised_millions AS funds_per_million,
       CASE WHEN percentage_laid_off = 1 THEN 'YES' ELSE 'NO' END AS full_shutdown,
       CAST(CASE WHEN funds_raised_millions > 0 AND total_laid_off IS NOT NULL
                 THEN round(CAST(total_laid_off AS DECIMAL(20,0)) / CAST(funds_raised_millions AS DECIMAL(20,0)), 4)
            END AS DECIMAL(14,4)) AS layoffs_per_million_raised
FROM {table}
"""


def publish_kpi_view(spark: SparkSession, table: str = CLEAN_TABLE, view: str | None = None) -> DataFrame:
    """Create or replace the KPI view (``<table>_summary``) over a clean catalog table."""
    view = view or f"{table}_summary"
    spark.sql(KPI_VIEW_SQL.format(view=view, table=table))
    return spark.table(view)


# ---------------------------------------------------------------- lookups

LOOKUP_TEXT = ["country", "industry", "stage"]


def lookup_values(clean: DataFrame) -> DataFrame:
    """(column, value, place): the distinct countries, industries and stages, with the share of rows whose value comes before.

    Values stand in binary order, like the smallest and largest value that Parquet keeps of each file.
    """
    columns = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in LOOKUP_TEXT])
    counts = clean.select(F.inline(columns)).where("value IS NOT NULL").groupBy("column", "value").agg(F.count(F.lit(1)).alias("_n"))
    up_to = F.sum("_n").over(Window.partitionBy("column").orderBy("value"))
    return counts.select("column", "value", ((up_to - F.col("_n")) / F.sum("_n").over(Window.partitionBy("column"))).alias("place"))


def lookup_layout_write(clean: DataFrame, root: str, table: str = LOOKUP_TABLE, files: int | None = None) -> DataFrame:
    """Write the clean rows laid out for lookups by date, country, industry and stage.

    Files are partitioned by the year of ``date``, so a date-range lookup only
    opens matching years.  Inside each year rows follow a space-filling curve
    over country, industry, stage and day, so every file holds a small range of
    each of the four, and a lookup by any of them skips most files by their
    Parquet statistics.  ``files`` sets over how many files the rows are spread;
    by default Spark decides.  A small dictionary of the distinct text values is
    written beside the copy, so lookups can turn a case-insensitive value into
    the exact spellings that Parquet can filter on.  Returns the nine clean
    columns read back.
    """
    spark = clean.sparkSession
    values = lookup_values(clean)
    # The dictionary comes first and keeps earlier spellings, so lookups find
    # all rows in the old copy as well as in the new one.
    if spark.catalog.tableExists(f"{table}_values"):
        earlier = spark.table(f"{table}_values")
        values = values.unionByName(earlier.join(values, ["column", "value"], "left_anti"))
    values = publish(values, root, f"{table}_values")
    placed = clean
    for c in LOOKUP_TEXT:
        own = values.where(F.col("column") == c).select(F.col("value").alias(f"_{c}"), F.col("place").alias(f"_place_{c}"))
        placed = placed.join(own, F.col(c) == F.col(f"_{c}"), "left")
    places = [F.coalesce((F.dayofyear("date") - 1) / 366, F.lit(0.0)), *[F.coalesce(f"_place_{c}", F.lit(0.0)) for c in LOOKUP_TEXT]]
    placed = placed.select(*layoffs.RAW_COLUMNS, F.year("date").alias("year"), curve_place(places).alias("_place"))
    ranges = ["year", "_place"]
    laid_out = placed.repartitionByRange(files, *ranges) if files else placed.repartitionByRange(*ranges)
    publish(laid_out.sortWithinPartitions(*ranges).drop("_place"), root, table, partition_by=["year"])
    return spark.table(table).select(*layoffs.RAW_COLUMNS)


def filtered_lookup(
    spark: SparkSession,
    date_from: datetime.date,
    date_to: datetime.date,
    country: str | None = None,
    industry: str | None = None,
    stage: str | None = None,
    table: str = LOOKUP_TABLE,
    collation: str | None = CI_AI,
) -> DataFrame:
    """Clean rows dated in ``[date_from, date_to]`` with the given country, industry and stage.

    Text values match case- and accent-insensitively with spaces counting;
    ``None`` means any.  The year filter prunes partitions, the date filter
    and the exact spellings (looked up in the small value dictionary) reach
    the Parquet reader, and the collated comparison is applied on top.
    """
    rows = spark.table(table).where(
        F.col("year").between(date_from.year, date_to.year) & F.col("date").between(F.lit(date_from), F.lit(date_to))
    )
    wanted = {"country": country, "industry": industry, "stage": stage}
    values = spark.table(f"{table}_values")
    for column, value in wanted.items():
        if value is None:
            continue
        spellings = [
            r.value
            for r in values.where((F.col("column") == column) & (ci("value", collation) == ci(F.lit(value), collation)))
            .select("value")
            .collect()
        ]
        rows = rows.where(F.col(column).isin(spellings) & (ci(column, collation) == ci(F.lit(value), collation)))
    return rows.select(*layoffs.RAW_COLUMNS)


# ---------------------------------------------------------------- refreshes


def analysis_refresh(
    spark: SparkSession,
    root: str,
    clean_table: str = CLEAN_TABLE,
    names: Sequence[str] | None = None,
    prefix: str | None = None,
    parallel: int = 4,
) -> DataFrame:
    """Rebuild the standard reports from the existing clean table.

    The clean table is read once (persisted for the run) and never cleaned
    again; each report is published as ``<prefix><name>`` (by default
    ``<clean table>_report_<name>``), replacing the previous version.  Up to ``parallel`` reports are written at the same
    time (each is a small job, so together they keep the cluster busy).
    Returns (report, rows) read back from the published reports.
    """
    clean = spark.table(clean_table).persist(StorageLevel.MEMORY_AND_DISK)
    names = list(names or reports.STANDARD_REPORTS)
    prefix = prefix or f"{clean_table}_report_"

    def build(name: str) -> None:
        publish(reports.STANDARD_REPORTS[name](clean), root, f"{prefix}{name}")

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            for done in [pool.submit(build, name) for name in names]:
                done.result()
    finally:
        clean.unpersist()
    counts = [
        spark.table(f"{prefix}{name}").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
        for name in names
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def full_refresh(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    clean_table: str = CLEAN_TABLE,
    report_names: Sequence[str] | None = None,
) -> DataFrame:
    """From delivered CSV lines to every published output; safe to rerun.

    Publishes, in order: the quarantine of bad lines, the raw table, the
    staging copy and clean table (with the unparseable texts), the KPI view,
    the lookup copy and the standard reports.  Each output is a new complete
    version, so a run stopped midway leaves readers on the previous outputs
    and a rerun ends with the same outputs.  Returns the clean table.
    """
    good, quarantine = load_lines(lines, layoffs.RAW_SCHEMA)
    publish(quarantine, root, f"{clean_table}_quarantine")
    raw = publish(good, root, f"{clean_table}_raw")
    clean = write_clean_table(raw, root, clean_table)
    publish_kpi_view(spark, clean_table)
    lookup_layout_write(clean, root, f"{clean_table}_lookup")
    names = list(report_names or [n for n in reports.STANDARD_REPORTS if n != "ratio_ranking_asc"])
    analysis_refresh(spark, root, clean_table, names)
    return spark.table(clean_table)


# Company buckets of the merged tables; size them so a bucket holds about
# one to two gigabytes of rows.
MERGE_BUCKETS = 64
BUCKETED_RAW = "company STRING, location STRING, industry STRING, total_laid_off INT, percentage_laid_off STRING, " \
    "date STRING, stage STRING, country STRING, funds_raised_millions INT"
BUCKETED_CLEAN = "company STRING, location STRING, industry STRING, total_laid_off INT, " \
    "percentage_laid_off DECIMAL(5,4), date DATE, stage STRING, country STRING, funds_raised_millions INT"


def _bucket_of_label(label_col, buckets: int):
    return F.pmod(F.xxhash64(label_col), F.lit(buckets)).cast("int")


def assign_buckets(
    rows: DataFrame, registry: DataFrame, collation: str | None, buckets: int
) -> tuple[DataFrame, DataFrame]:
    """(rows with ``_bucket``, registry rows of company groups seen for the first time).

    A company group (trimmed company, compared under the collation) keeps the
    bucket it got when it was first seen, even if a smaller spelling arrives
    later.  NULL companies share bucket -1.  Matching runs on the distinct
    trimmed spellings only, then joins back on the binary spelling.
    """
    spellings = rows.select(F.trim("company").alias("_spelling")).where(F.col("_spelling").isNotNull()).distinct()
    known = spellings.join(registry, ci("_spelling", collation) == ci("key", collation), "left")
    fresh = known.where(F.col("bucket").isNull()).select("_spelling")
    fresh_groups = fresh.groupBy(ci("_spelling", collation).alias("_k")).agg(F.min("_spelling").alias("key"))
    new_registry = fresh_groups.select("key", _bucket_of_label(F.col("key"), buckets).alias("bucket"))
    fresh_mapped = fresh.join(fresh_groups, ci("_spelling", collation) == F.col("_k")).select(
        "_spelling", _bucket_of_label(F.col("key"), buckets).alias("bucket")
    )
    mapping = known.where(F.col("bucket").isNotNull()).select("_spelling", "bucket").unionByName(fresh_mapped)
    bucketed = rows.join(mapping, F.trim(rows["company"]) == mapping["_spelling"], "left").select(
        *rows.columns, F.coalesce(F.col("bucket"), F.lit(-1)).alias("_bucket")
    )
    return bucketed, new_registry


def ensure_bucketed_table(spark: SparkSession, root: str, name: str, schema: str) -> None:
    if spark.catalog.tableExists(name):
        return
    base = f"{root.rstrip('/')}/{name}/base"
    spark.createDataFrame([], f"{schema}, _bucket int").write.mode("overwrite").partitionBy("_bucket").parquet(base)
    spark.sql(f"CREATE TABLE {name} ({schema}, _bucket INT) USING parquet PARTITIONED BY (_bucket) LOCATION '{base}'")


def swap_buckets(spark: SparkSession, name: str, data: DataFrame, root: str, buckets: list[int]) -> None:
    """Write ``data`` (all rows of ``buckets``) as new partition versions and point the table at them."""
    path = version_path(root, name)
    # rows of a bucket come together in a few large files; a large bucket is split over many tasks
    data.hint("rebalance", "_bucket").write.mode("errorifexists").partitionBy("_bucket").parquet(path)
    existing = {int(r.partition.split("=")[1]) for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    if not existing:
        # the first version holds every bucket: register it in one step
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.recoverPartitions(name)
        spark.catalog.refreshTable(name)
        return
    written = {r._bucket for r in spark.read.schema(data.schema).parquet(path).select("_bucket").distinct().collect()}
    for b in buckets:
        if b in written and b in existing:
            spark.sql(f"ALTER TABLE {name} PARTITION (_bucket={b}) SET LOCATION '{path}/_bucket={b}'")
        elif b in written:
            spark.sql(f"ALTER TABLE {name} ADD PARTITION (_bucket={b}) LOCATION '{path}/_bucket={b}'")
        elif b in existing:
            spark.sql(f"ALTER TABLE {name} DROP PARTITION (_bucket={b})")
    spark.catalog.refreshTable(name)


def cleaned_buckets(raw: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """Clean the raw rows of whole buckets; every clean row keeps its company's ``_bucket``."""
    recleaned = layoffs.clean(raw.select(*layoffs.RAW_COLUMNS), collation=collation)
    spelling_bucket = raw.select(F.trim("company").alias("_spelling"), "_bucket").distinct()
    return recleaned.join(
        spelling_bucket, recleaned["company"].eqNullSafe(spelling_bucket["_spelling"]), "left"
    ).select(*layoffs.RAW_COLUMNS, F.coalesce("_bucket", F.lit(-1)).alias("_bucket"))


def incremental_feed_merge(
    spark: SparkSession,
    events: DataFrame,
    feed: DataFrame,
    root: str,
    cutoff: datetime.datetime | None = None,
    table: str = "layoffs_merged",
    collation: str | None = CI_AI,
    buckets: int = MERGE_BUCKETS,
) -> DataFrame:
    """Merge feed messages received up to ``cutoff`` into the clean table.

    The raw bag (events plus merged messages, with ``feed_id``) and the clean
    table are partitioned into company buckets: every cleaning step is local
    to a company group (its duplicates and industry donors) or to a row, and
    a group never spans two buckets, so a merge re-cleans and rewrites only
    the buckets its new messages touch.  Each touched partition is written as
    a new version and swapped in by location, the clean table first and the
    raw table last; the raw table's ``feed_id`` values are the merged ids, so
    a run stopped at any point is completed by rerunning, and merging the
    same messages again changes nothing.  A KPI view over the table shows
    the merged rows.
    """
    raw_table, registry_table = f"{table}_raw", f"{table}_companies"
    # written once both tables hold the events; until then a rerun starts from nothing
    loaded_table = f"{table}_loaded"
    first_run = not spark.catalog.tableExists(loaded_table)
    ensure_bucketed_table(spark, root, raw_table, f"{BUCKETED_RAW}, feed_id BIGINT")
    ensure_bucketed_table(spark, root, table, BUCKETED_CLEAN)
    if not spark.catalog.tableExists(registry_table):
        publish(spark.createDataFrame([], "key string, bucket int"), root, registry_table)

    raw_before = spark.table(raw_table).where(F.lit(not first_run))
    msgs = distinct_messages(feed)
    if cutoff is not None:
        msgs = msgs.where(F.col("received_at") <= F.lit(cutoff))
    merged_ids = raw_before.select("feed_id").where(F.col("feed_id").isNotNull())
    incoming = msgs.join(merged_ids, "feed_id", "left_anti").select(*layoffs.RAW_COLUMNS, "feed_id")
    if first_run:
        incoming = layoffs.conform_raw(events).withColumn("feed_id", F.lit(None).cast("bigint")).unionByName(incoming)

    registry = spark.table(registry_table)
    bucketed, new_groups = assign_buckets(incoming, registry, collation, buckets)
    # cleaning passes over its rows several times; from files it shuffles them only once
    arrived = publish(bucketed, root, f"{table}_arrived")
    # the set of touched buckets is at most MERGE_BUCKETS numbers
    touched = sorted(r._bucket for r in arrived.select("_bucket").distinct().collect())
    if touched:
        publish(registry.unionByName(new_groups), root, registry_table)
        raw_after = raw_before.where(F.col("_bucket").isin(touched)).unionByName(arrived)
        swap_buckets(spark, table, cleaned_buckets(raw_after, collation), root, touched)
        swap_buckets(spark, raw_table, raw_after, root, touched)
    if first_run:
        publish(spark.range(1).select(F.current_timestamp().alias("loaded_at")), root, loaded_table)
    publish_kpi_view(spark, table)
    return spark.table(table).select(*layoffs.RAW_COLUMNS)
