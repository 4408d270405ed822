"""Group labels for text columns compared under a collation.

A collation group is labelled by its smallest spelling in binary order.  The
label is binary-stable: two values are equal under the collation exactly when
their labels are equal, so later joins and aggregations can use ordinary
binary hashing and sorting instead of comparing strings with the collator.

Labels come from a small dictionary per column, built from that column's
distinct values (one narrow scan, an aggregation and a window).  Only the
entries whose label differs from the value (case and accent variants that
are not the smallest spelling) are joined back onto the rows; every other
value is its own label.  At run time adaptive execution broadcasts that
variant table when it is small and shuffles it otherwise.  Collator work is therefore proportional to
the number of distinct spellings, not to the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyspark.functions.text import CI_AI, ci, folded, special
from tidyspark.operators.grouping import is_text

#: Two numbers that stand for a group of equal rows.
GROUP = ["_group_1", "_group_2"]


def label_name(column: str) -> str:
    return f"_label_{column}"


def label_dictionary(df: DataFrame, column: str, collation: str | None = CI_AI) -> DataFrame:
    """Distinct values ``_value`` of one column with their ``_label``; only that column is read."""
    values = df.select(F.col(column).alias("_value")).distinct()
    return values.withColumn("_label", F.min("_value").over(Window.partitionBy(ci("_value", collation))))


def add_group_labels(df: DataFrame, columns: Sequence[str], collation: str | None = CI_AI) -> DataFrame:
    """Add ``_label_<column>`` for each text column."""
    out = df
    for c in columns:
        # Most values are their own label; only the others need a lookup, and
        # that much smaller table is what gets joined (broadcast when small).
        variants = label_dictionary(df, c, collation).where(~F.col("_value").eqNullSafe(F.col("_label")))
        variants = variants.select(F.col("_value").alias(f"_value_{c}"), F.col("_label").alias(label_name(c)))
        out = out.join(variants, out[c] == variants[f"_value_{c}"], "left").drop(f"_value_{c}")
        out = out.withColumn(label_name(c), F.coalesce(F.col(label_name(c)), F.col(c)))
    return out


def with_group_label(df: DataFrame, column: str, label: str | None = None, collation: str | None = CI_AI) -> DataFrame:
    """Add ``label`` (default: replace ``column``) holding the group label of ``column``."""
    labelled = add_group_labels(df, [column], collation)
    if label:
        return labelled.withColumnRenamed(label_name(column), label)
    return labelled.select(*[F.col(label_name(c)).alias(c) if c == column else F.col(c) for c in df.columns])


def special_spellings(df: DataFrame, columns: Sequence[str], collation: str) -> DataFrame:
    """(_value, _same): the special spellings in any of the text columns and one text for all that are equal to them.

    That is the folded plain spelling if the columns hold one, so plain text never needs a lookup.
    """
    values = df.select(F.explode(F.array(*columns)).alias("_value"))
    found = values.where(special("_value")).distinct()
    found = found.withColumn("_first", F.min("_value").over(Window.partitionBy(ci("_value", collation))))
    plain = values.where(F.col("_value").isNotNull() & ~special("_value")).select(folded("_value").alias("_plain")).distinct()
    return found.join(plain, ci("_value", collation) == ci("_plain", collation), "left").select("_value", F.coalesce("_plain", "_first").alias("_same"))


def add_binary_keys(
    df: DataFrame, columns: Sequence[str], collation: str | None = CI_AI, prefix: str = "_same_", spellings: DataFrame | None = None
) -> DataFrame:
    """Add ``<prefix><column>`` per text column: equal exactly where the column is equal under the collation, and binary for the default one.

    The collator, which a JVM's tasks have to share, only sees distinct spellings,
    and only rows with a special spelling look their keys up.  ``spellings`` is a
    table with at least the texts of ``df`` in these columns, for when that is
    quicker to read.
    """
    if collation != CI_AI or not columns:
        return df.select("*", *[ci(c, collation).alias(f"{prefix}{c}") for c in columns])
    spellings = df if spellings is None else spellings
    keyed = df.select("*", *[folded(c).alias(f"{prefix}{c}") for c in columns])
    # one row each time; few tables hold special text, and each column that does costs a join
    if not spellings.agg(F.max(special(F.concat_ws(" ", *columns)))).first()[0]:
        return keyed
    held = spellings.agg(*[F.max(special(c)).alias(c) for c in columns]).first()
    mixed = [c for c in columns if held[c]]
    in_row = reduce(Column.__or__, [special(c) for c in mixed])
    plain = keyed.where(~in_row)
    looked_up, same = df.where(in_row), special_spellings(spellings, mixed, collation)
    for c in mixed:
        own = same.select(F.col("_value").alias(f"_value_{c}"), F.col("_same").alias(f"_found_{c}"))
        looked_up = looked_up.join(own, F.col(c) == F.col(f"_value_{c}"), "left")
    return plain.unionByName(looked_up.select(*df.columns, *[(F.coalesce(f"_found_{c}", folded(c)) if c in mixed else folded(c)).alias(f"{prefix}{c}") for c in columns]))


def with_group(df: DataFrame, keys: Sequence[str], collation: str | None = CI_AI) -> DataFrame:
    """Add the columns ``GROUP``, equal where all keys are, text compared under the collation and NULL equal to NULL.

    They are a 128-bit hash of the keys, which is far quicker to sort and move than
    text.  Hashing skips NULLs, so which keys are NULL is hashed as well.
    """
    text = [k for k in keys if is_text(df, k)]
    if collation in (None, CI_AI):
        keyed, name = add_binary_keys(df, text, collation), "_same_{}".format
    else:
        keyed, name = add_group_labels(df, text, collation), label_name
    values = [F.col(name(k) if k in text else k) for k in keys]
    missing = F.concat(*[F.when(v.isNull(), "1").otherwise("0") for v in values])
    return keyed.select(*df.columns, *[F.xxhash64(F.lit(i), missing, *values).alias(g) for i, g in enumerate(GROUP)])
