"""Filling missing values from related rows.

A row missing a value takes it from other rows of the same entity (for
example, the industry of a company).  Donors are reduced to one value per
entity before the join, so rows never multiply, and the join runs on the
collated key; at run time adaptive execution broadcasts the donor table when
it is small and splits a hot entity's partition when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyspark.functions.text import CI_AI
from tidyspark.operators.grouping import is_text, key_column
from tidyspark.operators.labels import add_binary_keys
from tidyspark.operators.replicate import DEFAULT_CHUNK_ROWS, replicate


def fill_from_peers(
    df: DataFrame, column: str, keys: Sequence[str], collation: str | None = CI_AI, spellings: DataFrame | None = None
) -> DataFrame:
    """Fill NULLs of ``column`` with the smallest (binary) non-NULL value among
    rows whose ``keys`` are equal under the collation.

    A row with a NULL key never matches.  Row count and order of columns are
    unchanged; rows without a donor keep their NULL.  Only rows that miss the
    value take part in the join.  ``spellings`` may name a table with at least the
    same keys that is quicker to read.
    """
    text = [k for k in keys if is_text(df, k)]
    same = [f"_same_{k}" if k in text else k for k in keys]
    known = df.where(F.col(column).isNotNull())
    keyed = lambda rows: add_binary_keys(rows, text, collation, spellings=df if spellings is None else spellings)
    # the distinct values of a key are few, and counting them needs no sort
    donors = keyed(known.select(*keys, column)).dropna(subset=list(keys)).select(*[F.col(k).alias(f"_donor_key_{i}") for i, k in enumerate(same)], column)
    donors = donors.distinct().groupBy(*[f"_donor_key_{i}" for i in range(len(keys))]).agg(F.min(column).alias("_donor"))
    missing = keyed(df.where(F.col(column).isNull()))
    filled = missing.join(donors, [F.col(k) == F.col(f"_donor_key_{i}") for i, k in enumerate(same)], "left")
    return known.unionByName(filled.select(*[F.col("_donor").alias(c) if c == column else F.col(c) for c in df.columns]))


def fill_candidates(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    missing_blank: bool = True,
    donor_name: str | None = None,
    collation: str | None = CI_AI,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Every (missing row, donor row) pair with equal ``keys``, for inspection.

    A row is missing its value when it is NULL (or ``''`` when
    ``missing_blank``); a donor has a non-NULL value.  Every pair counts, so
    repeated donors give repeated rows.  Output: the keys and value of the
    missing row and ``donor_<column>``.

    The pairs are not formed row by row: missing rows and donors are first
    counted per distinct spelling, the small spelling tables are joined, and
    each spelling pair is expanded to its multiplicity in parallel chunks.
    """
    keys = list(keys)
    donor_name = donor_name or f"donor_{column}"
    missing_cond = F.col(column).isNull()
    if missing_blank:
        missing_cond = missing_cond | (F.col(column) == "")
    missing = df.where(missing_cond).groupBy(*keys, column).agg(F.count(F.lit(1)).alias("_m"))
    donors = (
        df.where(F.col(column).isNotNull())
        .groupBy(*[F.col(k).alias(f"_d_{i}") for i, k in enumerate(keys)], F.col(column).alias(donor_name))
        .agg(F.count(F.lit(1)).alias("_d"))
    )
    cond = [key_column(df, k, collation) == key_column(donors, f"_d_{i}", collation) for i, k in enumerate(keys)]
    pairs = missing.join(donors, on=cond, how="inner").select(
        *keys, column, donor_name, (F.col("_m") * F.col("_d")).alias("_pairs")
    )
    return replicate(pairs, "_pairs", chunk_rows)
