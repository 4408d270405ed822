"""Inspection and audit queries around the cleaning job.

These are the checks a person runs while cleaning: which rows are surplus
copies, what a trim would change, which rows have no measure or no industry,
which spellings get merged, and which texts fail to parse.  Each takes the
raw event table and works on the intermediate table the cleaning steps
produce at that point (see :func:`tidyspark.plans.layoffs.through_step`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyspark.functions.parse import parse_decimal, parse_mdy_date
from tidyspark.functions.text import CI_AI, blank_to_null, canonical_prefix, ci, ci_startswith, strip_spaces
from tidyspark.operators import dedup, fill
from tidyspark.operators.grouping import distinct_collated, group_collated
from tidyspark.plans.layoffs import (
    CRYPTO_PREFIX,
    INT_COLUMNS,
    RAW_COLUMNS,
    clean,
    conform_raw,
    through_step,
)

N = "total_laid_off"
PCT = "percentage_laid_off"


def numbered_staging(raw: DataFrame) -> DataFrame:
    """Every raw row with ``row_num``, its ordinal in its duplicate group."""
    return dedup.number_duplicates(conform_raw(raw), RAW_COLUMNS)


def find_duplicates(raw: DataFrame) -> DataFrame:
    """The surplus copies (``row_num > 1``) that deduplication deletes."""
    return dedup.surplus_copies(conform_raw(raw), RAW_COLUMNS)


def duplicate_group_summary(raw: DataFrame) -> DataFrame:
    """Kept row, ``copies`` and binary ``spellings`` of every duplicate group."""
    return dedup.duplicate_groups(conform_raw(raw), RAW_COLUMNS)


def company_trim_preview(raw: DataFrame) -> DataFrame:
    """Each deduplicated row's company beside its trimmed form."""
    rows = through_step(conform_raw(raw), 1)
    return rows.select("company", strip_spaces("company").alias("trimmed_company"))


def busiest_company(raw: DataFrame) -> DataFrame:
    """One row: the raw company spelling with the most rows (ties: smallest)."""
    counts = raw.where(F.col("company").isNotNull()).groupBy("company").agg(F.count(F.lit(1)).alias("_rows"))
    return counts.orderBy(F.col("_rows").desc(), "company").limit(1).select(F.col("company").alias("_name"))


def rows_for_company(raw: DataFrame, name: str | DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """Every raw row whose company equals ``name`` under the collation.

    ``name`` is a text or a one-row DataFrame whose single column holds it.
    Spaces count, and a NULL company never matches.
    """
    raw = conform_raw(raw)
    if isinstance(name, str):
        return raw.where(ci("company", collation) == ci(F.lit(name), collation))
    one = name.select(F.col(name.columns[0]).alias("_name"))
    return raw.join(F.broadcast(one), ci("company", collation) == ci("_name", collation), "inner").select(*RAW_COLUMNS)


def crypto_prefix_rows(raw: DataFrame) -> DataFrame:
    """Rows whose industry starts with ``Crypto`` before merging, by company."""
    rows = through_step(conform_raw(raw), 2)
    return rows.where(ci_startswith("industry", CRYPTO_PREFIX)).orderBy(F.col("company").asc_nulls_first())


def measureless_rows(raw: DataFrame) -> DataFrame:
    """Rows with neither head count nor percentage: the rows step 8 deletes."""
    rows = through_step(conform_raw(raw), 7)
    return rows.where(F.col(N).isNull() & F.col(PCT).isNull())


def missing_industry_rows(raw: DataFrame) -> DataFrame:
    """Rows whose industry is NULL or exactly ``''`` after step 6."""
    rows = through_step(conform_raw(raw), 6)
    return rows.where(F.col("industry").isNull() | (F.col("industry") == ""))


def fill_candidates(raw: DataFrame) -> DataFrame:
    """Each row missing its industry paired with every donor of its company and location."""
    rows = through_step(conform_raw(raw), 6)
    return fill.fill_candidates(rows, "industry", ["company", "location"], donor_name="donor_industry")


def distinct_countries(raw: DataFrame) -> DataFrame:
    """Distinct countries after trailing dots are removed."""
    rows = through_step(conform_raw(raw), 4)
    return distinct_collated(rows, ["country"])


def date_fails(c: Column) -> Column:
    return c.isNotNull() & parse_mdy_date(c).isNull()


def percentage_fails(c: Column) -> Column:
    return c.isNotNull() & (c != "NULL") & parse_decimal(c).isNull()


def unparseable_values(raw: DataFrame) -> DataFrame:
    """Raw date and percentage texts that cannot be converted, with row counts."""
    raw = conform_raw(raw)
    dates = raw.where(date_fails(F.col("date"))).groupBy(F.col("date").alias("value")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    pcts = raw.where(percentage_fails(F.col(PCT))).groupBy(F.col(PCT).alias("value")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return dates.select(F.lit("date").alias("column"), "value", "rows").unionByName(
        pcts.select(F.lit(PCT).alias("column"), "value", "rows")
    )


def unparseable_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose date or percentage text the cleaning cannot convert."""
    raw = conform_raw(raw)
    return raw.where(date_fails(F.col("date")) | percentage_fails(F.col(PCT)))


def cleaning_stage_counts(raw: DataFrame) -> DataFrame:
    """Row counts and totals at each checkpoint of the cleaning job.

    The deduplicated table is one plan shared by every later checkpoint, so
    Spark reuses its exchange instead of deduplicating again.
    """
    raw = conform_raw(raw)
    after1 = through_step(raw, 1)
    after6 = through_step(raw, 6)
    after7 = through_step(raw, 7)
    cleaned = clean(raw)

    def checkpoint(name: str, value: Column, df: DataFrame) -> DataFrame:
        return df.agg(value.cast("bigint").alias("value")).select(F.lit(name).alias("checkpoint"), "value")

    null_ind = F.count_if(F.col("industry").isNull())
    parts = [
        checkpoint("raw", F.count(F.lit(1)), raw),
        checkpoint("deduplicated", F.count(F.lit(1)), after1),
        checkpoint("null_industry_before_fill", null_ind, after6),
        checkpoint("null_industry_after_fill", null_ind, after7),
    ]
    last = cleaned.agg(
        F.count(F.lit(1)).alias("clean"),
        F.count_if(F.col("date").isNull()).alias("null_date"),
        F.coalesce(F.sum(N), F.lit(0)).alias("sum_total_laid_off"),
    ).select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(k).alias("checkpoint"), F.col(k).cast("bigint").alias("value"))
                    for k in ("clean", "null_date", "sum_total_laid_off")
                ]
            )
        ).alias("_c")
    ).select("_c.checkpoint", "_c.value")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.unionByName(last)


PADDED_PATTERN = r"^[ \t\r\n]|[ \t\r\n]$"


def raw_quality_profile(raw: DataFrame) -> DataFrame:
    """Nulls, blanks, padded text, distinct values and unusable values per raw column."""
    raw = conform_raw(raw)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in RAW_COLUMNS:
        col = F.col(c)
        text = c not in INT_COLUMNS
        if c == "date":
            invalid = F.count_if(date_fails(col))
        elif c == PCT:
            invalid = F.count_if(percentage_fails(col))
        elif not text:
            invalid = F.count_if(col < 0)
        else:
            invalid = F.lit(0)
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__nulls"),
            (F.count_if(col == "") if text else F.lit(0)).alias(f"{c}__blanks"),
            (F.count_if(col.rlike(PADDED_PATTERN)) if text else F.lit(0)).alias(f"{c}__padded"),
            F.count_distinct(col).alias(f"{c}__distinct_values"),
            invalid.alias(f"{c}__invalid"),
        ]
    wide = raw.agg(*aggs)
    metrics = ["nulls", "blanks", "padded", "distinct_values", "invalid"]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col("_rows").cast("bigint").alias("rows"),
                *[F.col(f"{c}__{m}").cast("bigint").alias(m) for m in metrics],
            )
            for c in RAW_COLUMNS
        ]
    )
    return wide.select(F.explode(rows).alias("_p")).select("_p.*")


def industry_spelling_map(raw: DataFrame) -> DataFrame:
    """Every raw industry spelling, what cleaning turns it into, and its rows."""
    counts = conform_raw(raw).groupBy(F.col("industry").alias("raw_industry")).agg(F.count(F.lit(1)).alias("rows"))
    cleaned = blank_to_null(canonical_prefix("raw_industry", CRYPTO_PREFIX))
    return counts.select("raw_industry", cleaned.alias("clean_industry"), "rows")


def country_spelling_map(raw: DataFrame) -> DataFrame:
    """Every raw country spelling, its form without trailing dots, and its rows."""
    counts = conform_raw(raw).groupBy(F.col("country").alias("raw_country")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_country", F.rtrim("raw_country", F.lit(".")).alias("clean_country"), "rows")


def company_name_variants(raw: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """Raw company spellings that name the same company once trimmed and folded."""
    spellings = (
        conform_raw(raw)
        .where(F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_stripped", strip_spaces("company"))
    )
    grouped = spellings.groupBy(ci("_stripped", collation).alias("_key")).agg(
        F.min("_stripped").alias("canonical"),
        F.sort_array(F.collect_list("company")).alias("variants"),
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("_spellings"),
    )
    return grouped.where(F.col("_spellings") >= 2).select("canonical", "variants", "rows")


EVENT_KEY = ["company", "location", "industry", N, PCT, "stage", "country", "funds_raised_millions"]


def near_duplicate_events(clean_rows: DataFrame) -> DataFrame:
    """Clean events equal on everything but the date, with two or more dates."""
    dated = clean_rows.where(F.col("date").isNotNull())
    per_date = group_collated(dated, [*EVENT_KEY, "date"], {"rows": ("count", "*")}, label_scope="key")
    groups = group_collated(
        per_date,
        EVENT_KEY,
        {
            "first_date": ("min", "date"),
            "last_date": ("max", "date"),
            "distinct_dates": ("count", "*"),
            "rows": ("sum", "rows"),
        },
        label_scope="key",
    )
    return groups.where(F.col("distinct_dates") >= 2)
