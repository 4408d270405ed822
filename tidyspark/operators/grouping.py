"""Grouping under a text collation, without losing hash aggregation.

Grouping directly on a collated key makes Spark fall back to a sort-based
aggregate that compares strings with the collator.  Sums, counts, minima and
maxima are decomposable, so :func:`group_collated` first aggregates on the
*binary* values (hash aggregate with map-side combine, so a hot key collapses
before the shuffle) and then merges the much smaller result under the
collation.  Each text key is labelled by its smallest spelling in binary order,
and NULL forms one group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidyspark.functions.text import CI_AI, ci

# aggregate kind -> (first phase on binary keys, merge of first-phase results)
_PHASES = {
    "sum": (F.sum, F.sum),
    "count": (F.count, F.sum),
    "min": (F.min, F.min),
    "max": (F.max, F.max),
}


def is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def key_column(df: DataFrame, name: str, collation: str | None = CI_AI) -> Column:
    """Grouping key of a column: collated when it is text, the value otherwise."""
    return ci(name, collation) if is_text(df, name) else F.col(name)


def group_collated(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, tuple[str, Column | str]],
    collation: str | None = CI_AI,
    exact_keys: Sequence[str] = ("month",),
    label_scope: str = "group",
) -> DataFrame:
    """Group ``df`` by ``keys`` and compute decomposable aggregates.

    ``aggs`` maps an output name to ``(kind, column)`` where kind is ``sum``,
    ``count``, ``min`` or ``max``; ``count`` of ``'*'`` counts rows.  Text keys
    are compared under ``collation`` and labelled by their smallest binary
    spelling; ``exact_keys`` are text keys compared binary (such as generated
    ``yyyy-MM`` labels).  Output columns: the keys, then the aggregates.

    ``label_scope`` decides which rows a label is taken over: ``"group"``
    (default) labels each text key by the smallest spelling of its whole
    collation group in the input, so a company keeps one name across the
    years it is reported in; ``"key"`` takes the smallest spelling within
    each output row's full key.
    """
    keys = list(keys)
    first = []
    merged = []
    for name, (kind, column) in aggs.items():
        if kind not in _PHASES:
            raise ValueError(f"unsupported aggregate kind {kind!r}")
        part, merge = _PHASES[kind]
        if kind == "count" and isinstance(column, str) and column == "*":
            column = F.lit(1)
        first.append(part(column).alias(name))
        merged.append(merge(F.col(name)).alias(name))

    partial = df.groupBy(*keys).agg(*first)
    text_keys = [k for k in keys if is_text(df, k) and k not in exact_keys] if collation else []
    if not text_keys:
        return partial.select(*keys, *aggs.keys())

    group_keys = [
        (key_column(partial, k, collation) if k in text_keys else F.col(k)).alias(f"_key_{i}")
        for i, k in enumerate(keys)
    ]
    labels = [F.min(k).alias(k) for k in text_keys]
    out = partial.groupBy(*group_keys).agg(*labels, *merged)
    if label_scope == "group" and len(text_keys) < len(keys):
        # one row per group and other key here, so these windows are small
        for i, k in enumerate(keys):
            if k in text_keys:
                out = out.withColumn(k, F.min(k).over(Window.partitionBy(f"_key_{i}")))
    for i, k in enumerate(keys):
        if k not in text_keys:
            out = out.withColumnRenamed(f"_key_{i}", k)
    return out.select(*keys, *aggs.keys())


def distinct_collated(df: DataFrame, keys: Sequence[str], collation: str | None = CI_AI) -> DataFrame:
    """Distinct values of ``keys`` under the collation, labelled by the smallest spelling."""
    return group_collated(df, keys, {"_rows": ("count", "*")}, collation).drop("_rows")
