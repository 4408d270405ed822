"""Near-duplicate embeddings by tile products of 8-bit vectors.

Vectors are compared within their label.  Equal vectors are compared once and
counted.  Each label is cut into tiles; every two tiles meet in one task, which
multiplies the vectors rounded to 8-bit integers.  Rounding errors are known per
vector, so a product comes with a rigorous bound on its error: only pairs that
may reach the threshold are multiplied again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.tables import stored
from tidyspark.operators.matching import connected_components

#: Distinct vectors in a tile.
TILE = 1024
#: Pairs multiplied in double precision at a time.
EXACT_PAIRS = 1 << 15


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(integers -127 .. 127, their scale, length of what rounding took away) of each unit vector."""
    scale = np.abs(unit).max(axis=1, initial=0) / 127
    whole = np.rint(unit / scale[:, None])
    lost = np.sqrt(((unit - whole * scale[:, None]) ** 2).sum(axis=1))
    return whole.astype(np.int8), scale, lost


def similar_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` (unit vectors, doubles) whose product is at least ``threshold``."""
    (a, scale_a, lost_a), (b, scale_b, lost_b) = quantise(left), quantise(right)
    product = np.zeros((len(a), len(b)))
    for start in range(0, a.shape[1], 1024):  # sums of 1024 such products are exact in single precision
        part = slice(start, start + 1024)
        product += a[:, part].astype(np.float32) @ b[:, part].astype(np.float32).T
    product *= scale_a[:, None] * scale_b
    # |xy - x'y'| <= |x - x'| |y| + |x'| |y - y'|, with |y| = 1 and |x'| <= 1 + |x - x'|
    product += lost_a[:, None] + (1 + lost_a[:, None]) * lost_b + 1e-9
    i, j = np.nonzero(product >= threshold)
    exact = [np.einsum("ij,ij->i", left[i[s : s + EXACT_PAIRS]], right[j[s : s + EXACT_PAIRS]]) for s in range(0, len(i), EXACT_PAIRS)]
    linked = np.concatenate([np.zeros(0), *exact]) >= threshold
    return i[linked], j[linked]


def _compare(threshold: float):
    def compare(group: pa.Table) -> pa.Table:
        number, tile, copies = (group[c].to_numpy() for c in ("number", "tile", "copies"))
        vectors = np.array(group["vector"].combine_chunks().flatten(), np.float64).reshape(len(number), -1)
        # scaled by the largest component first, so that squares neither overflow nor vanish
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.sqrt((vectors**2).sum(axis=1, keepdims=True))
        low, high = tile.min(), tile.max()
        left, right = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        if low == high and not group["same"][0].as_py():
            left = left[:0]  # the other tile is empty; a tile meets itself in a group of its own
        i, j = similar_pairs(vectors[left], vectors[right], threshold)
        i, j = left[i], right[j]
        i, j = i[i != j], j[i != j]
        links = np.bincount(i, copies[j], len(number))
        if low != high:
            links += np.bincount(j, copies[i], len(number))
        # one link to the smallest vector of each local group stands for all its pairs
        root = np.arange(len(number))
        while True:
            new = root.copy()
            np.minimum.at(new, i, root[j])
            np.minimum.at(new, j, root[i])
            new = new[new]
            if (new == root).all():
                break
            root = new
        some = np.flatnonzero(links)
        return pa.table({"number": number[some], "links": links[some].astype(np.int64), "near": number[root[some]]})

    return compare


def near_vectors(vectors: DataFrame, threshold: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(key, n_links, component_id, kept) for each row of ``vectors``.

    n_links counts the other rows of the same label whose cosine is at least
    ``threshold``; component_id is the smallest key reachable over links, the
    row's own included.  Rows without a label, and vectors that are null, empty,
    zero or hold a null or non-finite component, link with nothing.  Vectors of
    different lengths do not link.
    """
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(F.col(label).isNotNull() & finite & F.exists(x, lambda v: v != 0), F.lit(False))
    rows = vectors.select(F.col(key).alias("key"), F.when(usable, F.xxhash64(label, x)).alias("number"), F.col(label).alias("label"), x.alias("vector"))
    distinct = rows.where("number is not null").groupBy("number").agg(
        F.count(F.lit(1)).alias("copies"), F.min("key").alias("first"), F.any_value("label").alias("label"), F.any_value("vector").alias("vector")
    )
    distinct = stored(distinct.withColumn("size", F.size("vector")), "distinct-vectors")
    tiles = distinct.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("tiles"))
    tiled = distinct.join(tiles, ["label", "size"]).withColumn("tile", F.pmod("number", "tiles"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    meeting = tiled.select("number", "copies", "vector", "tile", "label", "size", other.alias("other")).select(
        "number", "copies", "vector", "tile", (F.col("tile") == F.col("other")).alias("same"),
        F.struct("label", "size", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b")).alias("tiles"),
    )
    found = stored(meeting.groupBy("tiles").applyInArrow(_compare(threshold), "number long, links long, near long"), "near-vectors")
    counts = found.groupBy("number").agg(F.sum("links").alias("links"))
    links = found.where("number != near").select(F.col("number").alias("src"), F.col("near").alias("dst")).distinct()
    groups = connected_components(found.select(F.col("number").alias("node")).distinct(), links)
    members = distinct.select("number", "copies", "first").join(counts, "number", "left")
    members = members.join(groups.withColumnRenamed("node", "number"), "number", "left").withColumn("component", F.coalesce("component", "number"))
    least = members.groupBy("component").agg(F.min("first").alias("component_id"))
    members = members.join(least, "component").select("number", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    out = rows.select("key", "number").join(members, "number", "left")
    component = F.when(F.col("number").isNull(), F.col("key")).otherwise(F.col("component_id"))
    return out.select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("key").eqNullSafe(component).alias("kept"),
    )
