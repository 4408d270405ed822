"""Further reports over the clean layoff table.

Breakdowns by country, stage and industry per year, moving and per-country
running totals, year-over-year change, KPI subtotals for BI tools, and exact
medians.  Grouping rules are the same as in :mod:`tidyspark.plans.reports`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyspark.functions.numeric import exact_ratio, mean_exact
from tidyspark.functions.text import CI_AI, ci
from tidyspark.operators.grouping import group_collated
from tidyspark.operators.windows import dense_rank_desc, month_index, running_total
from tidyspark.plans.reports import monthly_totals

N = "total_laid_off"
PCT = "percentage_laid_off"
FUNDS = "funds_raised_millions"


def company_profile(clean: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """One summary row per company group.

    Three aggregation levels, each on a smaller input: binary (company,
    industry) pairs, then collated (company, industry) groups, then collated
    companies, where counting industry labels gives distinct industries.
    """
    rows = clean.withColumn("_shutdown", F.coalesce(F.col(PCT) == 1, F.lit(False)))
    pairs = rows.groupBy("company", "industry").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(N).alias(N),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max(PCT).alias("max_percentage_laid_off"),
        F.max("_shutdown").alias("any_shutdown"),
        F.max(FUNDS).alias("max_funds_raised_millions"),
    )
    merge = [
        F.sum("events").alias("events"),
        F.sum(N).alias(N),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.max("max_percentage_laid_off").alias("max_percentage_laid_off"),
        F.max("any_shutdown").alias("any_shutdown"),
        F.max("max_funds_raised_millions").alias("max_funds_raised_millions"),
    ]
    by_industry = pairs.groupBy(ci("company", collation).alias("_c"), ci("industry", collation).alias("_i")).agg(
        F.min("company").alias("company"), F.min("industry").alias("industry"), *merge
    )
    out = by_industry.groupBy("_c").agg(
        F.min("company").alias("company"), *merge, F.count("industry").alias("industries")
    )
    return out.select(
        "company", "events", N, "first_date", "last_date", "max_percentage_laid_off", "any_shutdown",
        "max_funds_raised_millions", "industries",
    )


def repeat_layoff_cohorts(clean: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """Per quarter of companies' first layoffs: the share that had laid off again, quarter by quarter.

    Rows of a company on one date are one layoff.  Only the first two dates of
    each company matter, so the rank limit drops all others before the shuffle.
    """
    days = clean.where(F.col("company").isNotNull() & F.col("date").isNotNull()).select("company", "date").distinct()
    layoffs = days.groupBy(ci("company", collation).alias("_c"), "date").agg(F.count(F.lit(1)).alias("_spellings"))
    place = F.row_number().over(Window.partitionBy("_c").orderBy("date"))
    first_two = layoffs.withColumn("_n", place).where(F.col("_n") <= 2)
    quarter = F.year("date") * 4 + F.quarter("date") - 1
    companies = first_two.groupBy("_c").agg(
        F.min(quarter).alias("_cohort"), F.max(F.when(F.col("_n") == 2, quarter)).alias("_second")
    )
    last = days.agg(F.max(quarter)).scalar()
    sizes = companies.groupBy("_cohort").agg(F.count(F.lit(1)).alias("companies"))
    followed = sizes.select("*", F.explode(F.sequence(F.lit(0), last - F.col("_cohort"))).alias("quarters_since"))
    repeats = companies.where(F.col("_second").isNotNull()).groupBy(
        "_cohort", (F.col("_second") - F.col("_cohort")).alias("quarters_since")
    ).agg(F.count(F.lit(1)).alias("_repeats"))
    so_far = Window.partitionBy("_cohort").orderBy("quarters_since")
    again = F.coalesce(F.sum("_repeats").over(so_far), F.lit(0)).alias("again")
    out = followed.join(repeats, ["_cohort", "quarters_since"], "left").select("*", again)
    return out.select(
        F.floor(F.col("_cohort") / 4).cast("int").alias("cohort_year"),
        (F.col("_cohort") % 4 + 1).alias("cohort_quarter"),
        "quarters_since", "companies", "again",
        exact_ratio("again", "companies", 4, "decimal(5,4)").alias("again_share"),
    )


def _year_totals(clean: DataFrame, key: str) -> DataFrame:
    with_year = clean.withColumn("year", F.year("date"))
    return group_collated(with_year, [key, "year"], {"events": ("count", "*"), N: ("sum", N)})


def country_year_totals(clean: DataFrame) -> DataFrame:
    """Events and people laid off per country and year."""
    return _year_totals(clean, "country")


def stage_year_totals(clean: DataFrame) -> DataFrame:
    """Events and people laid off per funding stage and year."""
    return _year_totals(clean, "stage")


def _dated_year_totals(clean: DataFrame, key: str) -> DataFrame:
    dated = clean.where(F.col("date").isNotNull()).withColumn("year", F.year("date"))
    return group_collated(dated, ["year", key], {N: ("sum", N)})


def industry_share_by_year(clean: DataFrame) -> DataFrame:
    """Each industry's share of the year's layoffs, 4 places; with negative head counts below 0 or above 1."""
    totals = _dated_year_totals(clean, "industry")
    year_total = F.sum(N).over(Window.partitionBy("year"))
    return totals.select(
        "year", "industry", N, exact_ratio(N, year_total, 4, "decimal(23,4)").alias("share")
    )


def top_industries_per_year(clean: DataFrame, k: int = 5) -> DataFrame:
    """Industries holding the ``k`` highest yearly totals, ties included."""
    ranked = dense_rank_desc(_dated_year_totals(clean, "industry"), ["year"], N, "ranking")
    return ranked.where(F.col("ranking") <= k).orderBy("year", "ranking", "industry")


def country_monthly_running_total(clean: DataFrame) -> DataFrame:
    """Monthly totals per country with a running total within each country."""
    months = monthly_totals(clean, ("country",))
    return running_total(months, "month", "total_off", "rolling_total", partition_by=["country"]).orderBy(
        "country", "month"
    )


def trailing_three_month_totals(clean: DataFrame) -> DataFrame:
    """Monthly totals with a moving total over the month and the two before it.

    The range frame works on a calendar month number, so months without rows
    still count as part of the three-month span.
    """
    months = monthly_totals(clean).withColumn("_m", month_index(F.col("month")))
    w = Window.orderBy("_m").rangeBetween(-2, 0)
    return months.select("month", "total_off", F.sum("total_off").over(w).alias("trailing_three_months")).orderBy(
        "month"
    )


def country_yoy_change(clean: DataFrame) -> DataFrame:
    """Year-over-year change of people laid off per country."""
    totals = _dated_year_totals(clean, "country")
    w = Window.partitionBy("country").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag(N).over(w))
    out = totals.select("country", "year", N, prev.alias("prev_total"))
    change = F.col(N) - F.col("prev_total")
    return out.select(
        "country", "year", N, "prev_total", change.alias("change"),
        exact_ratio(change, "prev_total", 4, "decimal(20,4)").alias("change_ratio"),
    )


def kpi_rollup(view: DataFrame) -> DataFrame:
    """Subtotals of the KPI view by (year, quarter, country), (year, quarter), year and overall.

    Rows are first reduced to one per (year, quarter, country group); the
    rollup then runs on that small table.
    """
    base = group_collated(
        view.withColumn("_shut", F.when(F.col("full_shutdown") == "YES", 1))
        .withColumn("_lpm", F.col("layoffs_per_million_raised")),
        ["year", "quarter", "country"],
        {
            "events": ("count", "*"),
            N: ("sum", N),
            "shutdowns": ("count", "_shut"),
            "_lpm_sum": ("sum", "_lpm"),
            "_lpm_n": ("count", "_lpm"),
        },
    )
    rolled = base.rollup("year", "quarter", "country").agg(
        F.grouping_id().alias("_gid"),
        F.sum("events").alias("events"),
        F.sum(N).alias(N),
        F.sum("shutdowns").alias("shutdowns"),
        F.sum("_lpm_sum").alias("_lpm_sum"),
        F.sum("_lpm_n").alias("_lpm_n"),
    )
    level = (
        F.when(F.col("_gid") == 0, "country")
        .when(F.col("_gid") == 1, "quarter")
        .when(F.col("_gid") == 3, "year")
        .otherwise("all")
    )
    return rolled.select(
        level.alias("level"), "year", "quarter", "country", "events", N, "shutdowns",
        # a narrow sum type leaves 18 fractional digits in the quotient, so the
        # single rounding to 4 places is exact
        mean_exact(F.col("_lpm_sum").cast("decimal(24,4)"), "_lpm_n", 4, "decimal(18,4)").alias(
            "avg_layoffs_per_million"
        ),
    )


def shutdowns_by_country_year(clean: DataFrame) -> DataFrame:
    """Full shutdowns per country and year and their share of its events."""
    rows = clean.withColumn("year", F.year("date")).withColumn("_shut", F.when(F.col(PCT) == 1, 1))
    out = group_collated(rows, ["country", "year"], {"shutdowns": ("count", "_shut"), "events": ("count", "*")})
    return out.where(F.col("shutdowns") > 0).select(
        "country", "year", "shutdowns", "events",
        exact_ratio("shutdowns", "events", 4, "decimal(5,4)").alias("shutdown_share"),
    )


def median_pct_by_industry(clean: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """Exact median percentage per industry group.

    Values are counted per distinct percentage first (at most a few thousand
    per industry), and the middle positions are found with a cumulative count
    over those distinct values, never over the rows themselves.
    """
    rows = clean.where(F.col(PCT).isNotNull())
    counts = group_collated(rows, ["industry", PCT], {"_cnt": ("count", "*")}, collation)
    groups = ci("industry", collation)
    w = Window.partitionBy(groups).orderBy(PCT).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum("_cnt").over(w)).withColumn("_n", F.sum("_cnt").over(Window.partitionBy(groups)))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    prev = F.col("_cum") - F.col("_cnt")
    picked = cum.groupBy(groups.alias("_g")).agg(
        F.min("industry").alias("industry"),
        F.first("_n").alias("n"),
        F.max(F.when((prev < lo) & (lo <= F.col("_cum")), F.col(PCT))).alias("_a"),
        F.max(F.when((prev < hi) & (hi <= F.col("_cum")), F.col(PCT))).alias("_b"),
    )
    return picked.select("industry", "n", ((F.col("_a") + F.col("_b")) / 2).cast("decimal(6,5)").alias("median_pct"))
