"""Duplicate detection and removal.

A duplicate group is a set of rows equal on the key columns, text compared
under the collation and NULL equal to NULL.  Within a group, rows are ordered
by optional leading expressions and then by every column in binary order,
NULLs first; the first row is the one that is kept.

No window ever runs over a group's copies: a single group of copies may hold
a large share of the table, so the kept row is found with a
``min(struct(...))`` aggregate (combined map-side before the shuffle), and
row numbers are produced from per-spelling counts (a window over the few
distinct spellings of a group), with hot spellings split into chunks that
are spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyspark.functions.text import CI_AI
from tidyspark.operators.grouping import key_column
from tidyspark.operators.labels import GROUP, with_group
from tidyspark.operators.replicate import DEFAULT_CHUNK_ROWS, expand_ranges


#: Parts of all groups whose sizes are looked at.
SHARES = 1024
#: Rows beyond the usual that mark a part as holding a very large group.
CROWD = 500_000


def _group_keys(df: DataFrame, keys: Sequence[str], collation: str | None) -> list[Column]:
    return [key_column(df, k, collation).alias(f"_key_{i}") for i, k in enumerate(keys)]


def keep_first(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    order_by: Sequence[Column] = (),
    collation: str | None = CI_AI,
) -> DataFrame:
    """Keep the first row of each duplicate group; columns and types unchanged.

    The kept row needs a sort-based aggregate, so rows are grouped by two numbers
    instead of their text, and dealt out by them first: a task then sorts its share
    of the groups once, however large the input files are.  Only where groups are
    very large are their copies combined before they are dealt out.
    """
    cols = df.columns
    order = [c.alias(f"_order_{i}") for i, c in enumerate(order_by)] + [F.col(c) for c in cols]
    grouped = with_group(df, list(keys or cols), collation)
    first = lambda rows: rows.groupBy(*GROUP).agg(F.min(F.struct(*order)).alias("_kept"))
    share = F.pmod(GROUP[0], F.lit(SHARES))
    # at most SHARES small rows
    sizes = {r.share: r["count"] for r in grouped.groupBy(share.alias("share")).count().collect()}
    large = [s for s, n in sizes.items() if n > CROWD + 2 * sum(sizes.values()) / SHARES]
    kept = first(grouped.where(~share.isin(large)).repartition(*GROUP))
    if large:
        kept = kept.unionByName(first(grouped.where(share.isin(large))))
    return kept.select(*[F.col("_kept")[c].alias(c) for c in cols])


def spelling_counts(df: DataFrame, keys: Sequence[str] | None = None, collation: str | None = CI_AI) -> DataFrame:
    """Distinct binary rows with their copy count ``_n`` and group offset ``_before``.

    ``_before`` is the number of rows of the same duplicate group that sort
    before this spelling, so its copies are numbered ``_before + 1 .. _before + _n``.
    The window runs over distinct spellings of one group, not over its copies.
    """
    cols = df.columns
    counted = with_group(df, list(keys or cols), collation).groupBy(*GROUP, *cols).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col(c).asc_nulls_first() for c in cols]
    w = Window.partitionBy(*GROUP).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return counted.select(*cols, "_n", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))


def _expand(counts: DataFrame, cols: Sequence[str], first_num: int, chunk_rows: int) -> DataFrame:
    """Turn (spelling, _before, _n) rows back into numbered rows >= ``first_num``."""
    spans = counts.select(
        *cols,
        F.greatest(F.col("_before") + 1, F.lit(first_num)).alias("_lo"),
        (F.col("_before") + F.col("_n")).alias("_hi"),
    )
    numbered = expand_ranges(spans, "_lo", "_hi", "row_num", chunk_rows)
    return numbered.select(*cols, F.col("row_num").cast("int").alias("row_num"))


def number_duplicates(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    collation: str | None = CI_AI,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Every row with ``row_num``, its ordinal within its duplicate group.

    Rows identical in binary are interchangeable, so each is regenerated from
    its distinct spelling and copy count.
    """
    cols = df.columns
    return _expand(spelling_counts(df, keys, collation), cols, 1, chunk_rows)


def surplus_copies(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    collation: str | None = CI_AI,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Rows with ``row_num > 1``: the copies that deduplication deletes."""
    cols = df.columns
    return _expand(spelling_counts(df, keys, collation), cols, 2, chunk_rows)


def duplicate_groups(df: DataFrame, keys: Sequence[str] | None = None, collation: str | None = CI_AI) -> DataFrame:
    """One row per group of two or more rows: the kept row, ``copies`` and ``spellings``."""
    cols = df.columns
    keys = list(keys or cols)
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    grouped = counted.groupBy(*_group_keys(counted, keys, collation)).agg(
        F.min(F.struct(*cols)).alias("_kept"),
        F.sum("_n").alias("copies"),
        F.count(F.lit(1)).alias("spellings"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        *[F.col("_kept")[c].alias(c) for c in cols], "copies", "spellings"
    )
