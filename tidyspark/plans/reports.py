"""Standard reports over the clean layoff table.

Every function takes the clean table (nine columns, clean types) and returns
a lazy DataFrame.  Text groups (company, country, industry, stage) are
formed case- and accent-insensitively with spaces counting, labelled by their
smallest spelling in binary order, and NULL is a group of its own.  Sums stay
NULL when every value is NULL; they are never turned into zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyspark.functions.numeric import exact_ratio, mean_exact
from tidyspark.operators.grouping import group_collated
from tidyspark.operators.windows import dense_rank_desc_bucketed, running_total, top_k_dense

N = "total_laid_off"
PCT = "percentage_laid_off"
FUNDS = "funds_raised_millions"


def max_measures(clean: DataFrame) -> DataFrame:
    """Largest head count and largest percentage, each on its own."""
    return clean.agg(
        F.max(N).alias("max_total_laid_off"),
        F.max(PCT).alias("max_percentage_laid_off"),
    )


def date_range(clean: DataFrame) -> DataFrame:
    """First and last event date."""
    return clean.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def shutdowns_by_funding(clean: DataFrame) -> DataFrame:
    """Events that laid off the whole workforce, best funded first."""
    return clean.where(F.col(PCT) == 1).orderBy(F.col(FUNDS).desc_nulls_last())


def total_by(clean: DataFrame, key: str) -> DataFrame:
    """People laid off per text group, largest first, NULL totals last."""
    out = group_collated(clean, [key], {N: ("sum", N)})
    return out.orderBy(F.col(N).desc_nulls_last(), F.col(key).asc_nulls_last())


def total_by_company(clean: DataFrame) -> DataFrame:
    return total_by(clean, "company")


def total_by_country(clean: DataFrame) -> DataFrame:
    return total_by(clean, "country")


def total_by_industry(clean: DataFrame) -> DataFrame:
    return total_by(clean, "industry")


def total_by_stage(clean: DataFrame) -> DataFrame:
    return total_by(clean, "stage")


def total_by_year(clean: DataFrame) -> DataFrame:
    """People laid off per calendar year, latest first, the NULL year last."""
    out = clean.groupBy(F.year("date").alias("year")).agg(F.sum(N).alias(N))
    return out.orderBy(F.col("year").desc_nulls_last())


def total_by_quarter(clean: DataFrame) -> DataFrame:
    """People laid off per year and quarter in time order, the NULL group first."""
    out = (
        clean.where(F.col(N).isNotNull())
        .groupBy(F.year("date").alias("year"), F.quarter("date").alias("quarter"))
        .agg(F.sum(N).alias(N))
    )
    return out.orderBy(F.col("year").asc_nulls_first(), F.col("quarter").asc_nulls_first())


def monthly_totals(clean: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``total_off`` per ``yyyy-MM`` month of dated rows (and text ``keys``)."""
    dated = clean.where(F.col("date").isNotNull()).withColumn("month", F.date_format("date", "yyyy-MM"))
    return group_collated(dated, [*keys, "month"], {"total_off": ("sum", N)})


def monthly_running_total(clean: DataFrame) -> DataFrame:
    """Monthly totals with a cumulative total that never resets.

    The window runs over one row per month, so it needs no partitioning.
    """
    months = monthly_totals(clean)
    return running_total(months, "month", "total_off", "rolling_total").orderBy("month")


def total_by_company_year(clean: DataFrame) -> DataFrame:
    """People laid off per company and calendar year (``years``)."""
    with_year = clean.withColumn("years", F.year("date"))
    return group_collated(with_year, ["company", "years"], {N: ("sum", N)})


def company_rank_within_year(clean: DataFrame) -> DataFrame:
    """Dense rank of every company within its year by yearly layoffs.

    Ranked in value buckets, so a year with very many companies is not
    ranked by a single task.
    """
    yearly = total_by_company_year(clean).where(F.col("years").isNotNull())
    return dense_rank_desc_bucketed(yearly, ["years"], N, "ranking_laid_offs")


def top_companies_per_year(clean: DataFrame, k: int = 5) -> DataFrame:
    """Companies holding the ``k`` highest yearly totals, ties included.

    The rank filter is pushed below the shuffle by Spark (a per-partition
    group limit), so only candidate rows of each year are exchanged.
    """
    yearly = total_by_company_year(clean).where(F.col("years").isNotNull())
    ranked = top_k_dense(yearly, ["years"], N, "ranking_laid_offs", k)
    return ranked.orderBy("years", "ranking_laid_offs", "company")


def ratio_ranking(clean: DataFrame, ascending: bool = False) -> DataFrame:
    """Per event, people laid off per million raised, rounded to 2 places."""
    rows = clean.where((F.col(FUNDS) > 0) & F.col(N).isNotNull()).select(
        "company", FUNDS, N, exact_ratio(N, FUNDS, 2, "decimal(20,2)").alias("layoffs_per_million")
    )
    order = F.col("layoffs_per_million")
    return rows.orderBy(order.asc() if ascending else order.desc())


def ratio_ranking_desc(clean: DataFrame) -> DataFrame:
    return ratio_ranking(clean, ascending=False)


def ratio_ranking_asc(clean: DataFrame) -> DataFrame:
    return ratio_ranking(clean, ascending=True)


def repeat_companies(clean: DataFrame, more_than: int = 2) -> DataFrame:
    """Companies with more than ``more_than`` events, most events first."""
    out = group_collated(clean, ["company"], {"layoff_events": ("count", "*"), "total": ("sum", N)})
    return out.where(F.col("layoff_events") > more_than).orderBy(F.col("layoff_events").desc(), "company")


def avg_pct_by_stage(clean: DataFrame) -> DataFrame:
    """Exact mean percentage (2 places) and total per stage, highest mean first."""
    rows = clean.where(F.col(PCT).isNotNull() & F.col("stage").isNotNull())
    out = group_collated(rows, ["stage"], {"_sum": ("sum", PCT), "_n": ("count", "*"), "total": ("sum", N)})
    return out.select(
        "stage", mean_exact("_sum", "_n", 2, "decimal(5,2)").alias("avg_pct"), "total"
    ).orderBy(F.col("avg_pct").desc(), "stage")


def ratio_by_country(clean: DataFrame) -> DataFrame:
    """Layoffs per million raised per country, highest first."""
    rows = clean.where(F.col(N).isNotNull() & (F.col(FUNDS) > 0))
    out = group_collated(rows, ["country"], {N: ("sum", N), "total_funding": ("sum", FUNDS)})
    return out.select(
        "country", N, "total_funding", exact_ratio(N, "total_funding", 2, "decimal(20,2)").alias("ratio")
    ).orderBy(F.col("ratio").desc(), F.col("country").asc_nulls_last())


def shutdowns_by_industry(clean: DataFrame) -> DataFrame:
    """Full-shutdown events per industry, most first."""
    rows = clean.where(F.col(PCT) == 1)
    out = group_collated(rows, ["industry"], {"companies_shutdown": ("count", "*")})
    return out.orderBy(F.col("companies_shutdown").desc(), F.col("industry").asc_nulls_last())


# Reports rebuilt by the analysis refresh, in the order the analysis runs them.
STANDARD_REPORTS = {
    "max_measures": max_measures,
    "shutdowns_by_funding": shutdowns_by_funding,
    "total_by_company": total_by_company,
    "date_range": date_range,
    "total_by_country": total_by_country,
    "total_by_industry": total_by_industry,
    "total_by_year": total_by_year,
    "total_by_stage": total_by_stage,
    "monthly_running_total": monthly_running_total,
    "top_companies_per_year": top_companies_per_year,
    "ratio_ranking_desc": ratio_ranking_desc,
    "ratio_ranking_asc": ratio_ranking_asc,
    "repeat_companies": repeat_companies,
    "total_by_quarter": total_by_quarter,
    "avg_pct_by_stage": avg_pct_by_stage,
    "ratio_by_country": ratio_by_country,
    "shutdowns_by_industry": shutdowns_by_industry,
}
