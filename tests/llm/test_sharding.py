from collections import Counter

import numpy as np

from tests.llm.samples import documents
from tidyspark.llm.sharding import jump_hash, shard_of, with_shard, with_slots


def jump_one(key: int, shards: int) -> int:
    """The published algorithm, one key at a time."""
    b, j = -1, 0
    while j < shards:
        b = j
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        j = int((b + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return b


def test_matches_the_published_algorithm():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 500, dtype=np.uint64) * np.uint64(2)
    for shards in (1, 2, 24, 1000):
        assert jump_hash(keys, shards).tolist() == [jump_one(int(k), shards) for k in keys]


def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(20_000).select(shard_of("id", 24).alias("a"), shard_of("id", 25).alias("b")).collect()
    assert all(r.a == r.b or r.b == 24 for r in rows)
    assert 0.02 < sum(r.b == 24 for r in rows) / len(rows) < 0.06
    assert max(Counter(r.a for r in rows).values()) < 1.2 * len(rows) / 24


def test_slots_are_gapless_with_repeated_and_null_keys(spark):
    ids = [None, None, *range(50), *([7] * 60)]
    docs = documents(spark, ["t"] * len(ids), ids)
    rows = with_slots(with_shard(docs, 5), "shard").collect()
    assert len(rows) == len(ids)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({r.shard for r in rows if r.doc_id == 7}) == 1


def test_empty_table(spark):
    assert with_slots(with_shard(documents(spark, []), 5), "shard").count() == 0
