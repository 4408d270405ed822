"""Entity matching: similar names and transitive clusters of linked values.

``similar_names`` is an exact set-similarity join on character 3-grams.  Grams
are ordered rarest first.  Two sets whose Jaccard index reaches ``t`` have at
least ``t|x|`` grams in common, so the first ``k`` of these lie within the first
``|x| - ceil(t|x|) + k`` grams of each.  Names are therefore joined on every
choice of ``k`` grams from there.  One gram alone is shared by a growing part of
all names; several rare ones together are shared by few but similar names.  Each
candidate is verified on the full gram sets, so no pair that does not qualify is
reported.

``connected_components`` labels each node with the smallest node it is
linked to through any number of edges, by repeated min-label propagation
with pointer jumping, cutting the lineage with reliable checkpoints.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How many grams are joined on, by the number of grams of the shorter name: longer names have more choices.
JOINED_GRAMS = [(24, 5), (40, 3), (400, 2)]
#: Choices of grams that a task holds at once.
CHOICES_AT_ONCE = 500_000


def gram_sets(names: DataFrame, column: str, n: int = 3) -> DataFrame:
    """(name, grams): the distinct substrings of ``n`` consecutive characters."""
    grams = F.expr(f"array_distinct(transform(sequence(1, length({column}) - {n - 1}), i -> substring({column}, i, {n})))")
    return names.where(F.length(column) >= n).select(F.col(column).alias("name"), grams.alias("grams"))


@lru_cache(maxsize=1024)
def gram_choices(size: int, num: int, den: int) -> list[np.ndarray]:
    """The places of the grams that a name of ``size`` grams is joined on: an array per number of grams, with a row per choice."""
    least = lambda n: -(-n * num // den)  # grams in common with any similar name, at least
    joined = {min(next((k for most, k in JOINED_GRAMS if n <= most), 1), least(n)) for n in range(least(size), size + 1)}
    return [np.array([*combinations(range(size - least(size) + k), k)]) for k in sorted(joined)]


def _rare_grams(num: int, den: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From (id, grams), rarest first, to a row (rare, id, size) per choice of grams; ``rare`` is the sum of their hashes."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch["id"].to_numpy(), batch["grams"]
            sizes = lists.value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                grams = lists.take(pa.array(rows)).flatten().to_numpy().reshape(-1, size)
                for places in gram_choices(size, num, den):
                    step = max(1, CHOICES_AT_ONCE // len(places))
                    for at in range(0, len(rows), step):
                        rare = sum(grams[at : at + step, column] for column in places.T).ravel()
                        own = np.repeat(ids[rows[at : at + step]], len(places))
                        yield pa.RecordBatch.from_arrays([pa.array(rare), pa.array(own), pa.array(np.full(len(own), size, np.int32))], ["rare", "id", "size"])

    return choose


def similar_candidates(sets: DataFrame, num: int, den: int) -> DataFrame:
    """(id_a, id_b): hashes of the names in ``sets`` that have enough rare grams in common to be compared."""
    exploded = sets.select(F.xxhash64("name").alias("id"), F.explode(F.transform("grams", lambda g: F.xxhash64(g))).alias("gram"))
    often = exploded.groupBy("gram").agg(F.count(F.lit(1)).alias("_often"))
    ordered = exploded.join(often, "gram").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("_often", "gram"))).alias("_grams"))
    rare = ordered.select("id", F.col("_grams.gram").alias("grams")).mapInArrow(_rare_grams(num, den), "rare bigint, id bigint, size int")
    a, b = (rare.select("rare", F.col("id").alias(f"id_{x}"), F.col("size").alias(f"_s{x}")) for x in "ab")
    alike = (F.col("_sb") * den >= F.col("_sa") * num) & (F.col("_sa") * den >= F.col("_sb") * num)
    # each name has many choices, so Spark would take them for small enough to broadcast
    return a.join(b.hint("merge"), "rare").where((F.col("id_a") < F.col("id_b")) & alike).select("id_a", "id_b").distinct()


def similar_names(names: DataFrame, column: str, num: int = 4, den: int = 5, n: int = 3) -> DataFrame:
    """Pairs (name_a < name_b) whose gram sets have Jaccard index >= num/den, with ``similarity``.

    Names and grams are joined by 64-bit hashes and only then looked up.
    """
    sets = gram_sets(names.select(column).distinct(), column, n)
    found = similar_candidates(sets, num, den)
    for x in "ab":
        found = found.join(sets.select(F.xxhash64("name").alias(f"id_{x}"), F.col("name").alias(f"_{x}"), F.col("grams").alias(f"_g{x}")), f"id_{x}")
    scored = found.select(
        F.least("_a", "_b").alias("name_a"), F.greatest("_a", "_b").alias("name_b"),
        F.size(F.array_intersect("_ga", "_gb")).alias("_i"),
        F.size(F.array_union("_ga", "_gb")).alias("_u"),
    )
    return scored.where(F.col("_i") * den >= F.col("_u") * num).select(
        "name_a", "name_b", (F.col("_i") / F.col("_u")).cast("double").alias("similarity")
    )


def _cut_lineage(df: DataFrame, work_dir: str | None, step: str) -> DataFrame:
    """Materialise ``df`` reliably: a checkpoint, or a Parquet copy in ``work_dir``."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint()
    if not work_dir:
        raise RuntimeError("set a checkpoint folder or pass work_dir")
    path = f"{work_dir.rstrip('/')}/{step}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def connected_components(nodes: DataFrame, edges: DataFrame, work_dir: str | None = None) -> DataFrame:
    """(node, component): component is the smallest node reachable from ``node``.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` (either
    direction).  Iterates until no label changes; every iteration's labels
    are checkpointed (or written under ``work_dir`` when the session has no
    checkpoint folder), so the lineage stays short and a lost executor only
    costs one iteration.
    """
    links = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = _cut_lineage(links.where(F.col("src") != F.col("dst")).distinct(), work_dir, "links")
    labels = _cut_lineage(nodes.select("node", F.col("node").alias("label")).distinct(), work_dir, "labels_0")
    step = 0
    while True:
        step += 1
        from_neighbours = links.join(labels, links.src == labels.node).select(F.col("dst").alias("node"), "label")
        stepped = labels.unionByName(from_neighbours).groupBy("node").agg(F.min("label").alias("label"))
        # pointer jumping: take the label of the label
        hop = stepped.select(F.col("node").alias("_hop_node"), F.col("label").alias("_hop_label"))
        jumped = _cut_lineage(
            stepped.join(hop, stepped.label == hop._hop_node, "left").select(
                "node", F.least("label", F.coalesce("_hop_label", "label")).alias("label")
            ),
            work_dir,
            f"labels_{step}",
        )
        before = labels.select("node", F.col("label").alias("_before"))
        changed = jumped.join(before, "node").where(F.col("label") != F.col("_before")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
