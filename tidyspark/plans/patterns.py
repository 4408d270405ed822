"""Patterns in time: waves of layoffs, layoffs at competitors, values known from earlier events, lasting changes of level.

Every function takes the clean table.  Text groups are formed case- and
accent-insensitively and named by their smallest spelling over the whole table, as
in :mod:`tidyspark.plans.reports`.  No event is paired with another: neighbours in
time are found in windows over one row per company and date, so a company with a
tenth of all events adds no more rows than it has dates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyspark.functions.text import CI_AI
from tidyspark.operators.labels import with_group_label

N = "total_laid_off"


def layoff_waves(clean: DataFrame, most_days: int = 60, collation: str | None = CI_AI) -> DataFrame:
    """Each company's events joined into waves, in which no event is more than ``most_days`` after the one before."""
    named = with_group_label(clean.select("company", "date", N), "company", collation=collation)
    days = named.where("company IS NOT NULL AND date IS NOT NULL").groupBy("company", "date").agg(
        F.count(F.lit(1)).alias("events"), F.sum(N).alias(N)
    )
    by_date = Window.partitionBy("company").orderBy("date")
    goes_on = F.coalesce(F.date_diff("date", F.lag("date").over(by_date)) <= most_days, F.lit(False))
    begun = days.withColumn("_begins", F.when(goes_on, 0).otherwise(1))
    numbered = begun.withColumn("wave", F.sum("_begins").over(by_date).cast("int"))
    return numbered.groupBy("company", "wave").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.date_diff(F.max("date"), F.min("date")).alias("days"),
        F.sum("events").alias("events"),
        F.sum(N).alias(N),
    )


def competitor_layoffs_nearby(clean: DataFrame, days: int = 30, collation: str | None = CI_AI) -> DataFrame:
    """Per company, industry and date: the layoffs of the industry's other companies at most ``days`` before or after.

    The others' events are those of the industry less the company's own, both
    summed over the days around.  Companies are counted without listing them: each
    counts for its industry from ``days`` before an event until ``days`` after, and
    times that overlap count as one, so a running sum of beginnings less ends has
    the number of companies on every day.
    """
    named = with_group_label(clean.select("company", "industry", "date", N), "company", collation=collation)
    named = with_group_label(named, "industry", collation=collation).where("company IS NOT NULL AND industry IS NOT NULL AND date IS NOT NULL")
    sums = ["_events", "_counted", "_total"]
    own = named.groupBy("company", "industry", F.unix_date("date").alias("_day")).agg(
        F.count(F.lit(1)).alias("_events"), F.count(N).alias("_counted"), F.coalesce(F.sum(N), F.lit(0)).alias("_total")
    )
    in_turn = Window.partitionBy("company", "industry").orderBy("_day")
    around = in_turn.rangeBetween(-days, days)
    apart = lambda other: F.coalesce(F.abs(F.col("_day") - other) > 2 * days, F.lit(True))
    own = own.select(
        "*", *[F.sum(c).over(around).alias(f"_own{c}") for c in sums],
        apart(F.lag("_day").over(in_turn)).alias("_begins"), apart(F.lead("_day").over(in_turn)).alias("_ends"),
    )

    def step(day: Column, change: int, counts: Sequence[Column]) -> Column:
        return F.struct(day.alias("_day"), F.lit(change).alias("_change"), *[c.cast("bigint").alias(n) for c, n in zip(counts, sums, strict=True)])

    nothing = [F.lit(0)] * 3
    steps = F.array(
        step(F.col("_day"), 0, [F.col(c) for c in sums]),
        F.when(F.col("_begins"), step(F.col("_day") - days, 1, nothing)),
        F.when(F.col("_ends"), step(F.col("_day") + days + 1, -1, nothing)),
    )
    by_day = own.select("industry", F.inline(F.filter(steps, lambda s: s.isNotNull()))).groupBy("industry", "_day").agg(
        *[F.sum(c).alias(c) for c in ["_change", *sums]]
    )
    in_industry = Window.partitionBy("industry").orderBy("_day")
    by_day = by_day.select(
        "industry", "_day", F.sum("_change").over(in_industry).alias("_companies"),
        *[F.sum(c).over(in_industry.rangeBetween(-days, days)).alias(f"_all{c}") for c in sums],
    )
    others = {c: F.col(f"_all{c}") - F.col(f"_own{c}") for c in sums}
    return own.join(by_day, ["industry", "_day"]).select(
        "company", "industry", F.date_from_unix_date("_day").alias("date"),
        (F.col("_companies") - 1).alias("competitors"),
        others["_events"].alias("competitor_events"),
        F.when(others["_counted"] > 0, others["_total"]).alias("competitor_total"),
    )


def fill_from_earlier_events(clean: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """Clean rows whose missing stage and funding come from the company's nearest event on or before their date.

    If the events of that date differ, the smallest stage and the largest funding
    count.  ``stage_from`` and ``funds_from`` are the dates of the values taken.
    Only rows that miss a value are joined, to one row per company and date.
    """
    rows = with_group_label(clean, "company", "_company", collation)
    can_fill = (F.col("stage").isNull() | F.col("funds_raised_millions").isNull()) & F.col("company").isNotNull() & F.col("date").isNotNull()
    so_far = Window.partitionBy("_company").orderBy("date")

    def latest(column: str) -> Column:
        return F.last(F.when(F.col(column).isNotNull(), F.struct(F.col(column).alias("value"), "date")), ignorenulls=True).over(so_far)

    days = rows.where("company IS NOT NULL AND date IS NOT NULL").groupBy("_company", "date").agg(
        F.min("stage").alias("stage"), F.max("funds_raised_millions").alias("funds_raised_millions")
    )
    known = days.select("_company", "date", latest("stage").alias("_stage"), latest("funds_raised_millions").alias("_funds"))
    names = clean.columns
    filled = rows.where(can_fill).join(known, ["_company", "date"], "left")
    values = {"stage": F.coalesce("stage", "_stage.value"), "funds_raised_millions": F.coalesce("funds_raised_millions", "_funds.value")}
    filled = filled.select(
        *[values.get(c, F.col(c)).alias(c) for c in names],
        F.when(F.col("stage").isNull(), F.col("_stage.date")).alias("stage_from"),
        F.when(F.col("funds_raised_millions").isNull(), F.col("_funds.date")).alias("funds_from"),
    )
    no_date = F.lit(None).cast("date")
    return rows.where(~can_fill).select(*names, no_date.alias("stage_from"), no_date.alias("funds_from")).unionByName(filled)


def level_breaks(values: Sequence[int], shortest: int = 3) -> list[int]:
    """Where a series is best cut into runs of a level of their own, each at least ``shortest`` values long.

    A division costs the squared distances from the runs' means, and for every cut
    three times the variance that neighbouring values suggest, times the log of
    the length.  Of equally cheap divisions the one with fewest cuts wins, then
    the one with the earliest.  Costs come from running sums of whole numbers.
    """
    n = len(values)
    if n < 2 * shortest:
        return []
    sums, squares = [0], [0]
    for value in values:
        sums.append(sums[-1] + value)
        squares.append(squares[-1] + value * value)
    noise = sum((b - a) ** 2 for a, b in zip(values[:-1], values[1:], strict=True)) / (n - 1) / 2
    per_cut = 3 * noise * math.log(n)

    def spread(start: int, end: int) -> float:
        return ((end - start) * (squares[end] - squares[start]) - (sums[end] - sums[start]) ** 2) / (end - start)

    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for end in range(shortest, n + 1):
        options = []
        for start, (cost, cuts) in best.items():
            if end - start >= shortest:
                options.append((cost + spread(start, end) + (per_cut if start else 0.0), cuts + [start] if start else cuts))
        least = min(cost for cost, _ in options)
        equal = [option for option in options if option[0] - least <= 1e-9 * abs(least)]
        best[end] = min(equal, key=lambda option: (len(option[1]), option[1]))
    return best[n][1]


def layoff_level_breaks(clean: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """The months in which monthly layoffs moved to another level, overall and per industry.

    Each series has one value per month of the table, so it fits into one task
    however many events there are.
    """
    month = (F.year("date") * 12 + F.month("date") - 1).alias("_month")
    dated = with_group_label(clean.select("industry", "date", N), "industry", collation=collation).where("date IS NOT NULL")
    by_industry = dated.groupBy("industry", month).agg(F.coalesce(F.sum(N), F.lit(0)).alias("_total"))
    overall = by_industry.groupBy("_month").agg(F.sum("_total").alias("_total"))
    series = by_industry.select(F.lit("industry").alias("level"), "industry", "_month", "_total").unionByName(
        overall.select(F.lit("all").alias("level"), F.lit(None).cast("string").alias("industry"), "_month", "_total")
    )
    first, last = dated.agg(F.min(month), F.max(month)).first()

    def find(rows: pa.Table) -> pa.Table:
        values = [0] * (last - first + 1)
        for place, total in zip(rows["_month"].to_pylist(), rows["_total"].to_pylist(), strict=True):
            values[place - first] = total
        cuts = level_breaks(values)
        ends = [0, *cuts, len(values)]
        means = [sum(values[a:b]) / (b - a) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return pa.table({
            "level": pa.array([rows["level"][0].as_py()] * len(cuts), pa.string()),
            "industry": pa.array([rows["industry"][0].as_py()] * len(cuts), pa.string()),
            "month": pa.array([f"{(first + cut) // 12:04d}-{(first + cut) % 12 + 1:02d}" for cut in cuts], pa.string()),
            "mean_before": pa.array(means[:-1], pa.float64()), "mean_after": pa.array(means[1:], pa.float64()),
        })

    return series.groupBy("level", "industry").applyInArrow(find, "level string, industry string, month string, mean_before double, mean_after double")
