"""Deal documents to shards by jump consistent hashing.

A document's shard follows from its key and the number of shards alone, so no
table of assignments is kept.  When one shard is appended, a document either
stays where it is or moves to the new shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyspark.llm.tables import stored, unused_name

_STEP = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard, 0 to ``n_shards - 1``, of each 64-bit key."""
    state = keys.astype(np.uint64)
    shard, following = np.zeros(len(state), np.int64), np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = following[moving]
        state[moving] = state[moving] * _STEP + np.uint64(1)
        jump = float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1.0)
        following[moving] = ((shard[moving] + 1) * jump).astype(np.int64)
        moving = moving[following[moving] < n_shards]
    return shard


def shard_of(key: str | Column, n_shards: int) -> Column:
    """Column expression: the shard of ``key``, any column type.  Null is a key like any other."""
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")

    @F.arrow_udf("int")
    def shard(hashed: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashed.to_numpy().view(np.uint64), n_shards).astype(np.int32))

    return shard(F.xxhash64(key))


def with_shard(docs: DataFrame, n_shards: int, key: str = "doc_id", column: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row.  A column of that name is replaced."""
    return docs.withColumn(column, shard_of(key, n_shards))


def with_slots(rows: DataFrame, shard: str, slot: str = "slot") -> DataFrame:
    """Number the rows of every shard 0, 1, 2 ... without bringing a shard into one task.

    Each task numbers the rows it has for each shard; a small table of rows by
    task and shard then gives the number at which each task starts.  The rows
    are stored in between, because both steps must see the same tasks.
    """
    task, place = unused_name(rows, "_task"), unused_name(rows, "_place")
    tagged = rows.withColumn(task, F.spark_partition_id()).withColumn(place, F.lit(0).cast("long"))
    at = rows.columns.index(shard)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        for batch in batches:
            shards = batch.column(at).to_numpy(zero_copy_only=False)
            places = np.zeros(len(shards), np.int64)
            for value in np.unique(shards):
                here = np.flatnonzero(shards == value)
                places[here] = seen.get(value, 0) + np.arange(len(here))
                seen[value] = seen.get(value, 0) + len(here)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(places)], batch.schema.names)

    numbered = stored(tagged.mapInArrow(number, tagged.schema), "slots")
    earlier = Window.partitionBy(shard).orderBy(task).rowsBetween(Window.unboundedPreceding, -1)
    before = unused_name(numbered, "_before")
    starts = (
        numbered.groupBy(shard, task)
        .agg(F.count(F.lit(1)).alias(before))
        .withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    )
    return numbered.join(starts, [shard, task]).withColumn(slot, F.col(place) + F.col(before)).drop(task, place, before)
