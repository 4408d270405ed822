"""Entry points over a folder of layoff tables.

Each function takes a Spark session and the folder that holds the raw tables
(``layoff_events.parquet``, ``layoff_feed.parquet``, ``layoff_csv_lines.parquet``)
and returns a DataFrame.  Report entry points read the folder's published
clean table, which the cleaning job writes the first time it is needed; entry
points of jobs that must keep their output (staging tables, the CSV load,
current events, clusters, models) publish it under the workspace and return
what they wrote.
"""

from __future__ import annotations

import datetime
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.plans import audit, deliveries, entities, feed, insights, jobs, layoffs, linkage, models, patterns, reports, rules, sketches
from tidyspark.sources import csv_lines as csv
from tidyspark.sources.tables import publish
from tidyspark.sources.workspace import run_id, workspace_root
from tidyspark.streaming import feed_streams as streams


def events_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/layoff_events.parquet"


def feed_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/layoff_feed.parquet"


def csv_lines_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/layoff_csv_lines.parquet"


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return layoffs.read_events(spark, events_path(data_dir))


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A short digest of the files under ``path``: a new, renamed or overwritten file changes it."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)  # one row per file; no content is read
    files = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    return hashlib.sha1(f"{path} {tuple(files.first())}".encode()).hexdigest()[:16]


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table of a folder's raw events, written once and shared by all reports.

    The cleaning job (staging copy, unparseable texts, clean table) runs the
    first time a folder's events are asked for in a session and publishes
    ``layoffs_clean_<digest of the input files>``; later reports read that
    table instead of cleaning again.
    """
    raw = raw_events(spark, data_dir)
    table = f"layoffs_clean_{input_fingerprint(spark, events_path(data_dir))}"
    if not spark.catalog.tableExists(table):
        jobs.write_clean_table(raw, workspace_root(spark), table, f"{table}_unparseable")
    return spark.table(table)


# ------------------------------------------------------------ cleaning views


def clean_layoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table (nine columns, clean types)."""
    return clean_events(spark, data_dir)


def clean_layoffs_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table with the eight-column duplicate key (date left out), published."""
    raw = raw_events(spark, data_dir)
    table = f"layoffs_clean_as_written_{input_fingerprint(spark, events_path(data_dir))}"
    return publish(layoffs.clean(raw, as_written=True), workspace_root(spark), table)


def numbered_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with its duplicate ordinal, published as the numbered staging table."""
    raw = raw_events(spark, data_dir)
    table = f"layoffs_numbered_staging_{input_fingerprint(spark, events_path(data_dir))}"
    return publish(audit.numbered_staging(raw), workspace_root(spark), table)


def find_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.find_duplicates(raw_events(spark, data_dir))


def duplicate_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.duplicate_group_summary(raw_events(spark, data_dir))


def company_trim_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.company_trim_preview(raw_events(spark, data_dir))


def rows_for_company(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Rows of one company; without ``name``, the company with the most raw rows."""
    raw = raw_events(spark, data_dir)
    return audit.rows_for_company(raw, name if name is not None else audit.busiest_company(raw))


def crypto_prefix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.crypto_prefix_rows(raw_events(spark, data_dir))


def measureless_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.measureless_rows(raw_events(spark, data_dir))


def missing_industry_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.missing_industry_rows(raw_events(spark, data_dir))


def fill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.fill_candidates(raw_events(spark, data_dir))


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.distinct_countries(raw_events(spark, data_dir))


def unparseable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.unparseable_values(raw_events(spark, data_dir))


def cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.cleaning_stage_counts(raw_events(spark, data_dir))


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.raw_quality_profile(raw_events(spark, data_dir))


def industry_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.industry_spelling_map(raw_events(spark, data_dir))


def country_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.country_spelling_map(raw_events(spark, data_dir))


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.company_name_variants(raw_events(spark, data_dir))


def near_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.near_duplicate_events(clean_events(spark, data_dir))


# ------------------------------------------------------------------ reports


def max_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.max_measures(clean_events(spark, data_dir))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.date_range(clean_events(spark, data_dir))


def shutdowns_by_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.shutdowns_by_funding(clean_events(spark, data_dir))


def total_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_by_company(clean_events(spark, data_dir))


def total_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_by_country(clean_events(spark, data_dir))


def total_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_by_industry(clean_events(spark, data_dir))


def total_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_by_year(clean_events(spark, data_dir))


def total_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_by_stage(clean_events(spark, data_dir))


def total_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_by_quarter(clean_events(spark, data_dir))


def monthly_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_running_total(clean_events(spark, data_dir))


def total_by_company_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_by_company_year(clean_events(spark, data_dir))


def company_rank_within_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.company_rank_within_year(clean_events(spark, data_dir))


def top_companies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_companies_per_year(clean_events(spark, data_dir))


def ratio_ranking_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ratio_ranking_desc(clean_events(spark, data_dir))


def ratio_ranking_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ratio_ranking_asc(clean_events(spark, data_dir))


def repeat_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repeat_companies(clean_events(spark, data_dir))


def avg_pct_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_pct_by_stage(clean_events(spark, data_dir))


def ratio_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ratio_by_country(clean_events(spark, data_dir))


def shutdowns_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.shutdowns_by_industry(clean_events(spark, data_dir))


# ------------------------------------------------------------ more reports


def company_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.company_profile(clean_events(spark, data_dir))


def repeat_layoff_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.repeat_layoff_cohorts(clean_events(spark, data_dir))


def country_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.country_year_totals(clean_events(spark, data_dir))


def stage_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.stage_year_totals(clean_events(spark, data_dir))


def industry_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.industry_share_by_year(clean_events(spark, data_dir))


def top_industries_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.top_industries_per_year(clean_events(spark, data_dir))


def country_monthly_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.country_monthly_running_total(clean_events(spark, data_dir))


def trailing_three_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.trailing_three_month_totals(clean_events(spark, data_dir))


def country_yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.country_yoy_change(clean_events(spark, data_dir))


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.kpi_rollup(jobs.kpi_view_frame(clean_events(spark, data_dir)))


def shutdowns_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.shutdowns_by_country_year(clean_events(spark, data_dir))


def median_pct_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.median_pct_by_industry(clean_events(spark, data_dir))


# ---------------------------------------------------------- patterns and rules


def layoff_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.layoff_waves(clean_events(spark, data_dir))


def competitor_layoffs_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.competitor_layoffs_nearby(clean_events(spark, data_dir))


def fill_from_earlier_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.fill_from_earlier_events(clean_events(spark, data_dir))


def layoff_level_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.layoff_level_breaks(clean_events(spark, data_dir))


def almost_kept_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.almost_kept_rules(clean_events(spark, data_dir))


# --------------------------------------------------------- delivered CSV files


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(csv_lines_path(data_dir))


def _load_csv(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Publish the raw table and the quarantine of a folder's CSV lines; return their names."""
    lines = csv_lines(spark, data_dir)
    stem = f"layoffs_csv_{input_fingerprint(spark, csv_lines_path(data_dir))}"
    good, quarantine = csv.load_lines(lines, layoffs.RAW_SCHEMA)
    root = workspace_root(spark)
    publish(quarantine, root, f"{stem}_quarantine")
    publish(good, root, f"{stem}_raw")
    return f"{stem}_raw", f"{stem}_quarantine"


def raw_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good records of the delivered CSV lines, published as the nine-column raw table."""
    raw_table, _ = _load_csv(spark, data_dir)
    return spark.table(raw_table)


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are neither headers, blank nor good records, published beside the raw table."""
    _, quarantine_table = _load_csv(spark, data_dir)
    return spark.table(quarantine_table)


def csv_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv.file_report(csv_lines(spark, data_dir), layoffs.RAW_SCHEMA)


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv.redelivered_files(csv_lines(spark, data_dir))


def csv_file_rollback(spark: SparkSession, data_dir: str, file_name: str | None = None) -> DataFrame:
    """The clean table of events and CSV files after taking one delivery back (default: the last file by name)."""
    lines = csv_lines(spark, data_dir)
    inputs = [input_fingerprint(spark, path(data_dir)) for path in (events_path, csv_lines_path)]
    table = f"layoffs_deliveries_{'_'.join(inputs)}"
    root = workspace_root(spark)
    deliveries.load_deliveries(spark, raw_events(spark, data_dir), lines, root, table)
    return deliveries.withdraw_delivery(spark, lines, root, table, file_name)


# ------------------------------------------------------- jobs that write tables


def staging_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging copy of the raw events and read it back."""
    table = f"layoffs_staging_{input_fingerprint(spark, events_path(data_dir))}"
    return jobs.staging_snapshot(raw_events(spark, data_dir), workspace_root(spark), table)


def clean_table_name(spark: SparkSession, data_dir: str) -> str:
    """Name of the published clean table of a folder's events (written if missing)."""
    clean_events(spark, data_dir)
    return f"layoffs_clean_{input_fingerprint(spark, events_path(data_dir))}"


def kpi_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the KPI view over the folder's clean table and read the view."""
    return jobs.publish_kpi_view(spark, clean_table_name(spark, data_dir))


def lookup_layout_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lookup copy of the clean table and read it back."""
    table = f"{clean_table_name(spark, data_dir)}_lookup"
    return jobs.lookup_layout_write(clean_events(spark, data_dir), workspace_root(spark), table)


def filtered_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events of 2022 and 2023 in the United States, any industry and stage; the lookup copy is written if missing."""
    table = f"{clean_table_name(spark, data_dir)}_lookup"
    if not spark.catalog.tableExists(table):
        lookup_layout_write(spark, data_dir)
    return jobs.filtered_lookup(
        spark, datetime.date(2022, 1, 1), datetime.date(2023, 12, 31), country="united states", table=table
    )


def analysis_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every standard report from the folder's existing clean table."""
    return jobs.analysis_refresh(spark, workspace_root(spark), clean_table_name(spark, data_dir))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end run from the delivered CSV lines; returns the clean table."""
    return jobs.full_refresh(spark, csv_lines(spark, data_dir), workspace_root(spark), f"layoffs_refreshed_{path_name(data_dir)}")


# ----------------------------------------------------------------- the feed


def path_name(path: str) -> str:
    """A short name of a folder or file, for outputs that go on when files are added to it or old ones deleted."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:16]


def _stream_root(spark: SparkSession, data_dir: str, job: str) -> str:
    """Where a job keeps its progress on a feed, so that a later call reads only new files."""
    return f"{workspace_root(spark)}/streams/{job}/{path_name(feed_path(data_dir))}"


def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.read_feed(spark, feed_path(data_dir))


def feed_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.feed_replay_dedup(spark, feed_path(data_dir), _stream_root(spark, data_dir, "feed_replay_dedup"))


def stream_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_clean_feed(spark, feed_path(data_dir), _stream_root(spark, data_dir, "stream_clean_feed"))


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_monthly_totals(spark, feed_path(data_dir), _stream_root(spark, data_dir, "stream_monthly_totals"))


def stream_company_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_company_event_counts(spark, feed_path(data_dir), _stream_root(spark, data_dir, "company_counts"))


def stream_shutdown_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_shutdown_alerts(spark, feed_path(data_dir), _stream_root(spark, data_dir, "shutdown_alerts"))


def stream_source_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_source_hourly_counts(spark, feed_path(data_dir), _stream_root(spark, data_dir, "hourly_counts"))


def stream_approx_distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_approx_distinct_companies(spark, feed_path(data_dir), _stream_root(spark, data_dir, "approx_companies"))


def stream_feed_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed message sorted into new, revised and known events of the clean table."""
    root = _stream_root(spark, data_dir, "feed_triage")
    return streams.stream_feed_triage(spark, feed_path(data_dir), clean_events(spark, data_dir), root)


def feed_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every reported event; a later call takes in only new messages."""
    return streams.stream_current_events(spark, feed_path(data_dir), _stream_root(spark, data_dir, "current_events"))


def event_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.event_revision_history(feed_messages(spark, data_dir))


def monthly_totals_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each event month's total looked at the end of every later month."""
    return feed.monthly_totals_as_known(event_revision_history(spark, data_dir))


def monthly_totals_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each month's total will come to once late and revised reports are in."""
    return feed.monthly_totals_nowcast(monthly_totals_as_known(spark, data_dir))


def feed_source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_source_scorecard(feed_messages(spark, data_dir))


def consolidated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per event over the raw table, the CSV files and the feed, published."""
    csv_events, _ = csv.load_lines(csv_lines(spark, data_dir), layoffs.RAW_SCHEMA)
    merged = feed.consolidated_events(raw_events(spark, data_dir), csv_events, feed_messages(spark, data_dir))
    return publish(merged, workspace_root(spark), f"layoffs_consolidated_{path_name(data_dir)}")


def clean_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows that merging the feed adds or withdraws, published."""
    changes = feed.clean_table_changes(clean_events(spark, data_dir), incremental_feed_merge(spark, data_dir))
    return publish(changes, workspace_root(spark), f"layoffs_clean_changes_{path_name(data_dir)}")


def late_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages more than 30 days late, published to a quarantine table and read back."""
    late = feed.late_feed_rows(feed_messages(spark, data_dir))
    return publish(late, workspace_root(spark), f"layoffs_feed_late_{path_name(data_dir)}")


def incremental_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed in two runs (up to the middle arrival time, then all) and
    return the merged clean table; a later call merges only new messages."""
    msgs = feed_messages(spark, data_dir)
    bounds = msgs.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    table = f"layoffs_merge_{input_fingerprint(spark, events_path(data_dir))}_{path_name(feed_path(data_dir))}"
    root = workspace_root(spark)
    events = raw_events(spark, data_dir)
    if bounds.lo is not None:
        middle = bounds.lo + (bounds.hi - bounds.lo) / 2
        jobs.incremental_feed_merge(spark, events, msgs, root, cutoff=middle, table=table)
    return jobs.incremental_feed_merge(spark, events, msgs, root, cutoff=None, table=table)


# ------------------------------------------------------------------ sketches


def approx_distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_companies(clean_events(spark, data_dir))


def approx_pct_quantiles_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_pct_quantiles_by_stage(clean_events(spark, data_dir))


def approx_layoff_quantiles_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_layoff_quantiles_by_industry(clean_events(spark, data_dir))


def median_pct_any_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median percentage per stage over every span of months; the summaries it needs are published first."""
    clean = clean_events(spark, data_dir)
    table = f"{clean_table_name(spark, data_dir)}_stage_months"
    return sketches.median_pct_any_span(publish(sketches.stage_month_summaries(clean), workspace_root(spark), table))


def approx_top_companies_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_companies_by_events(clean_events(spark, data_dir))


# ------------------------------------------------------------------ entities


def fuzzy_company_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.fuzzy_company_matches(raw_events(spark, data_dir))


def likely_same_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return linkage.likely_same_events(clean_events(spark, data_dir))


def company_alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias clusters, published as the spelling-to-cluster table and read back."""
    root = workspace_root(spark)
    clusters = entities.company_alias_clusters(raw_events(spark, data_dir), work_dir=f"{root}/components/{run_id()}")
    return publish(clusters, root, f"layoffs_company_clusters_{path_name(data_dir)}")


# -------------------------------------------------------------------- models


def industry_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for holdout and unfilled rows; the model and its accuracy
    beside the baseline's are published next to them."""
    predictions, model, accuracy = models.industry_imputation(clean_events(spark, data_dir))
    root = workspace_root(spark)
    publish(model, root, f"layoffs_industry_model_{path_name(data_dir)}")
    publish(accuracy, root, f"layoffs_industry_model_{path_name(data_dir)}_accuracy")
    return predictions


def shutdown_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, _ = models.shutdown_risk(clean_events(spark, data_dir))
    return scores


def monthly_layoff_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.monthly_forecast(clean_events(spark, data_dir))
