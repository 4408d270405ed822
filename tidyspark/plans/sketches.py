"""Approximate reports for very large tables: distinct counts, quantiles, top-k.

The sketches are Spark's built-in mergeable aggregates (HyperLogLog,
Greenwald-Khanna quantile summaries), so each runs in one pass with
map-side partial aggregation and a bounded state per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyspark.functions.text import CI_AI, ci
from tidyspark.operators.grouping import group_collated
from tidyspark.operators.labels import with_group_label

# log2 of HyperLogLog buckets: about 0.8 % relative standard error
HLL_LG_K = 14
# quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY
QUANTILE_ACCURACY = 10_000
# values that a mergeable quantile sketch keeps: exact up to so many rows, then about 0.2 % rank error
KLL_K = 2000


def approx_distinct_companies(clean: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """Estimated distinct companies per country group and year.

    Sketches are built per binary country spelling and year (hashing the
    collated company, so case and accent variants count once), then unioned
    per country group.
    """
    rows = clean.where(F.col("date").isNotNull() & F.col("company").isNotNull()).withColumn("year", F.year("date"))
    partial = rows.groupBy("country", "year").agg(F.hll_sketch_agg(ci("company", collation), HLL_LG_K).alias("_s"))
    merged = partial.groupBy(ci("country", collation).alias("_k"), "year").agg(
        F.min("country").alias("country"), F.hll_union_agg("_s").alias("_s")
    ).withColumn("country", F.min("country").over(Window.partitionBy("_k")))
    return merged.select("country", "year", F.greatest(F.hll_sketch_estimate("_s"), F.lit(1)).alias("companies"))


def _quantiles(clean: DataFrame, key: str, value: str, qs: Sequence[float], names: Sequence[str], typ: str) -> DataFrame:
    rows = with_group_label(clean.where(F.col(value).isNotNull()).select(key, value), key)
    out = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, list(qs), QUANTILE_ACCURACY).alias("_q"),
    )
    return out.select(key, "n", *[F.col("_q")[i].cast(typ).alias(n) for i, n in enumerate(names)])


def approx_pct_quantiles_by_stage(clean: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of the percentage per stage."""
    return _quantiles(clean, "stage", "percentage_laid_off", [0.5, 0.9], ["p50", "p90"], "decimal(5,4)")


def approx_layoff_quantiles_by_industry(clean: DataFrame) -> DataFrame:
    """Approximate quartiles and 99th percentile of head counts per industry."""
    return _quantiles(
        clean, "industry", "total_laid_off", [0.25, 0.5, 0.75, 0.99], ["p25", "p50", "p75", "p99"], "int"
    )


def approx_top_companies_by_events(clean: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` company groups with the most events.

    Counts are combined map-side per spelling and merged per group, so the
    only data moved is one row per spelling; the top ``k`` are then taken with
    a per-partition top-k and a final merge (no global sort).
    """
    counts = group_collated(clean, ["company"], {"est_events": ("count", "*")})
    return counts.orderBy(F.col("est_events").desc(), F.col("company").asc_nulls_first()).limit(k)


def stage_month_summaries(clean: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """(stage, month, n, summary): a mergeable quantile sketch of the percentages of each stage and month.

    A row per stage and month, of some kilobytes at most, stands for all events.
    """
    value = "percentage_laid_off"
    rows = with_group_label(clean.select("stage", "date", value), "stage", collation=collation).where(f"date IS NOT NULL AND {value} IS NOT NULL")
    return rows.groupBy("stage", F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(F.col(value).cast("double"), F.lit(KLL_K)).alias("summary")
    )


def median_pct_any_span(summaries: DataFrame) -> DataFrame:
    """The median percentage of each stage over every span of months, from ``stage_month_summaries`` alone.

    For each first month the later summaries are merged one after the other, so a
    span costs one merge however long it is.
    """
    months = summaries.select("stage", F.col("month").alias("to_month"), "n", "summary")
    begins = summaries.groupBy(F.col("stage").alias("_stage")).agg(F.collect_set("month").alias("_months"))  # one short list per stage
    spans = months.join(begins, F.col("stage").eqNullSafe(F.col("_stage"))).select(
        "stage", F.explode(F.filter("_months", lambda m: m <= F.col("to_month"))).alias("from_month"), "to_month", "n", "summary"
    )
    so_far = Window.partitionBy("stage", "from_month").orderBy("to_month")
    merged = spans.select("stage", "from_month", "to_month", F.sum("n").over(so_far).alias("n"), F.kll_merge_agg_double("summary").over(so_far).alias("_merged"))
    median = F.kll_sketch_get_quantile_double("_merged", F.lit(0.5)).cast("decimal(5,4)").alias("median_pct")
    return merged.select("stage", "from_month", "to_month", "n", median)
