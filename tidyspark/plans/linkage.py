"""Clean events that are probably one layoff, reported with another name, date or count.

Two reports of one layoff are taken to differ in one of the three.  The other two,
and the location, put them next to each other in a sorted group, so each event is
compared with one neighbour per way of differing and no pairs are formed within a
group.  How much each agreement counts is learned from the data: expectation-
maximisation over the few patterns of agreement splits the neighbours into same and
different events (Fellegi and Sunter's model of record linkage).  How often different
events agree by chance shows in pairs drawn at random from one company or location.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyspark.functions.text import CI_AI
from tidyspark.operators.labels import GROUP, add_binary_keys, with_group
from tidyspark.sources.tables import version_path
from tidyspark.sources.workspace import workspace_root

#: Per way of differing: what both reports share, and what neighbours are sorted by.
WAYS = {
    "date": (["company", "location", "_count"], ["date"]),
    "count": (["company", "location", "date"], ["total_laid_off", "percentage_laid_off"]),
    "name": (["location", "date", "_count"], ["company"]),
}
TEXT = ("company", "location", "industry", "stage")
#: Parts that a company's or location's events are dealt into to draw unrelated pairs, so that no task gets all of a large one.
PARTS = 32


def match_odds(patterns: np.ndarray, counts: np.ndarray, unrelated: np.ndarray, unrelated_counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """The probability, for each pattern of agreement, that its pairs are matches.

    ``patterns`` has a row per pattern and a column per compared value: 0 for full
    agreement, higher for less, -1 where a value is missing, which says nothing.
    ``unrelated`` has the patterns of pairs that differ, which show how often values
    agree by chance.  Learning starts from matches that mostly agree, and that start
    keeps the weight of five pairs, so that a few odd pairs don't turn it around.
    """
    sizes = [int(column.max(initial=1)) + 1 for column in np.concatenate([patterns, unrelated]).T]
    levels = lambda rows: [(column[:, None] == np.arange(size)).astype(float) for column, size in zip(rows.T, sizes, strict=True)]
    share_of = lambda weights: weights / weights.sum()
    expected = [share_of(0.25 ** np.arange(size)) for size in sizes]
    by_chance = [share_of(unrelated_counts @ level + 1) for level in levels(unrelated)]
    compared, same, share = levels(patterns), expected, 0.2
    odds = np.zeros(len(patterns))
    for _ in range(steps):
        weight = sum(level @ np.log(s / c) for level, s, c in zip(compared, same, by_chance, strict=True))
        odds = 1 / (1 + (1 - share) / share * np.exp(-weight))
        same = [share_of(counts * odds @ level + 5 * e) for level, e in zip(compared, expected, strict=True)]
        share = (counts @ odds + 1) / (counts.sum() + 5)
    return odds


def _level(difference: Column, limits: Sequence[float]) -> Column:
    """0 up to the first limit, 1 up to the second and so on; -1 for a missing difference."""
    level = F.when(difference.isNull(), -1)
    for i, limit in enumerate(limits):
        level = level.when(difference <= limit, i)
    return level.otherwise(len(limits))


def agreement(way: str) -> list[Column]:
    """How far an event and its neighbour ``_other`` agree, as levels."""
    def other(column: str) -> Column:
        return F.col(f"_other.{column}")

    def apart(a: Column, b: Column) -> Column:
        return F.abs(a - b) / F.greatest(F.abs(a), F.abs(b), F.lit(1))

    names = F.lower("company"), F.lower(other("company"))
    within = names[0].startswith(names[1]) | names[1].startswith(names[0])
    distance = F.levenshtein(*names) / F.greatest(F.length(names[0]), F.length(names[1]), F.lit(1))
    days = _level(F.abs(F.date_diff("date", other("date"))), [3, 14, 45])
    free = {
        "date": [days],
        # a company's unrelated events seldom share their day, so sharing it counts
        "count": [days, _level(apart(F.col("total_laid_off"), other("total_laid_off")), [0.1, 0.3])],
        "name": [_level(F.when(within, 0.0).otherwise(distance), [0.25, 0.5])],
    }
    equal = [F.col(c) == other(c) for c in ("_same_industry", "_same_stage")]
    equal += [F.col("funds_raised_millions") == other("funds_raised_millions")]
    if way != "count":  # without a head count, the share of staff is what both have in common already
        equal += [F.when(F.col("total_laid_off").isNotNull(), F.col("percentage_laid_off") == other("percentage_laid_off"))]
    return free[way] + [_level((~e).cast("int"), [0]) for e in equal]


def reported_events(clean: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """Clean rows as events: those that agree on company, location, date and counts are one.

    ``_place`` is a number of each event's own, which orders events at random.
    """
    keys = ["company", "location", "date", "total_laid_off", "percentage_laid_off"]
    grouped = with_group(clean.select(*keys, "industry", "stage", "funds_raised_millions"), keys, collation).groupBy(*GROUP, *keys[2:])
    events = grouped.agg(*[F.min(c).alias(c) for c in TEXT], F.max("funds_raised_millions").alias("funds_raised_millions")).drop(*GROUP)
    count = F.coalesce(F.col("total_laid_off").cast("string"), F.concat("percentage_laid_off", F.lit(" share")))
    return events.select("*", F.xxhash64(*events.columns).alias("_place"), count.alias("_count"))


def likely_same_events(clean: DataFrame, least: float = 0.9, collation: str | None = CI_AI) -> DataFrame:
    """Pairs of events that are one layoff with a probability of ``least`` or more.

    An event is not compared in ways that need a value it lacks.  ``differs``
    says what the reports disagree on: date, count or name.  Events and neighbours
    are passed over several times, so both are written to the workspace first.
    """
    spark = clean.sparkSession
    folder = version_path(workspace_root(spark), "likely_same_events")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    reported = written(reported_events(clean, collation), "reported")
    events = written(add_binary_keys(reported, TEXT, collation).drop("industry", "stage"), "events")
    shown = ["company", "date", "total_laid_off", "percentage_laid_off"]
    found = []
    differ = {"date": F.col("date") != F.col("_other.date"), "count": F.lit(True), "name": F.col("_same_company") != F.col("_other._same_company")}
    compared = F.struct(*shown, "funds_raised_millions", "_same_company", "_same_industry", "_same_stage")
    key = lambda c: F.col(f"_same_{c}" if c in TEXT else c)

    def patterns(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        rows = pairs.groupBy("_pattern").count().collect()  # at most a few hundred patterns, however many pairs
        width = len(agreement(way))
        return np.array([r["_pattern"] for r in rows], int).reshape(-1, width), np.array([r["count"] for r in rows], float)

    for way, (shared, order) in WAYS.items():
        present = events.where(" AND ".join(f"{c} IS NOT NULL" for c in shared + order[:1]))
        together = Window.partitionBy(*map(key, shared)).orderBy(*order, "_place")
        at_random = Window.partitionBy(key(shared[0]), F.pmod("_place", F.lit(PARTS))).orderBy("_place")
        pairs, unrelated = (
            present.withColumn("_other", F.lag(compared).over(w)).where(F.col("_other").isNotNull() & differ[way]).withColumn("_pattern", F.array(*agreement(way)))
            for w in (together, at_random)
        )
        pairs = written(pairs.select("location", *shown, *[F.col(f"_other.{c}").alias(f"other_{c}") for c in shown], "_pattern"), way)
        seen, counts = patterns(pairs)
        odds = match_odds(seen, counts, *patterns(unrelated))
        likely = [(pattern.tolist(), float(p)) for pattern, p in zip(seen, odds, strict=True) if p >= least]
        judged = pairs.join(F.broadcast(spark.createDataFrame(likely, "_pattern array<int>, probability double")), "_pattern")
        found.append(judged.select(F.lit(way).alias("differs"), "location", *shown, *[f"other_{c}" for c in shown], "probability"))
    return found[0].unionByName(found[1]).unionByName(found[2])
