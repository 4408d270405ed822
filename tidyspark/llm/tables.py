"""Small helpers that the corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyspark.sources.workspace import workspace_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared job folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no more than its own tasks, and nothing is computed twice.
    """
    path = f"{workspace_root(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_key(text: str | Column = "text") -> Column:
    """A 64-bit key of a text; equal texts have equal keys, and null counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def repeated(df: DataFrame, column: str, among: DataFrame | None = None) -> DataFrame:
    """The rows of ``df`` whose number in ``column`` stands in two or more rows of ``among`` (by default ``df``).

    Numbers are counted with map-side combining first, so one number in a third
    of all rows stays cheap.  They are counted by their complement: the counts
    are then dealt out anew for the join, and only between two freshly dealt
    sides can Spark split a number with very many rows over several tasks.
    """
    flipped = (df if among is None else among).select(F.bitwise_not(column).alias("_flipped"))
    often = flipped.groupBy("_flipped").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    return df.join(often.select(F.bitwise_not("_flipped").alias(column)), column, "left_semi")
