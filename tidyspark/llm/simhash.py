"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has a bit for each of 64 hash bits, set where more than half of
the text's word shingles have it set.  Two fingerprints within ``distance`` bits
of each other link their documents; linked documents form a group.

Comparing every fingerprint with every other would grow with the square of the
corpus.  A fingerprint is cut into ``pieces`` pieces instead: within
``distance`` differing bits, at least ``pieces - distance`` pieces are equal, so
only fingerprints that agree on such a choice of pieces meet.  Where they meet,
a table of their Hamming distances to reference fingerprints discards each pair
whose distances to any reference differ by more than ``distance`` (the triangle
inequality), and the survivors are verified bit by bit.  No link is lost.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyspark.llm.tables import stored, unused_name
from tidyspark.llm.words import LOWER, mix
from tidyspark.operators.matching import connected_components

#: Fingerprints whose distances to all others are tabled.
PIVOTS = mix(np.arange(1, 17, dtype=np.uint64))
#: Fingerprints that agree on some pieces meet in tiles of about this many.
TILE = 1024
#: Rows that a task compares at a time.
GROUP_ROWS = 8192

_LOWER = LOWER.tobytes()
_EVERY_EIGHTH = np.uint64(0x0101010101010101)


def _majority(hashes: np.ndarray) -> int:
    """Bits set in over half of the hashes."""
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 255):  # a byte counts to 255
        part = hashes[start : start + 255]
        for k in range(8):
            sums = (part >> np.uint64(k) & _EVERY_EIGHTH).sum(dtype=np.uint64)
            counts[k::8] += np.frombuffer(int(sums).to_bytes(8, "little"), np.uint8)
    return int((1 << np.flatnonzero(2 * counts > len(hashes)).astype(object)).sum()) if len(hashes) else 0


def text_fingerprint(text: str | None, shingle: int = 4) -> int:
    """The unsigned fingerprint of one text; 0 for a text without words."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *(ends[: max(len(words) - shingle, 0)]).tolist()]
    stops = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    return _majority(np.array([digest(line[a:b], 42) for a, b in zip(starts, stops, strict=True)], np.uint64))


def fingerprint(text: str | Column = "text", shingle: int = 4) -> Column:
    """Column expression: the fingerprint of a text as a signed 64-bit number."""

    @F.arrow_udf(T.LongType())
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([text_fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return of(text)


def near_pairs(meeting: np.ndarray, prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Places of linked fingerprints that stand under the same ``meeting`` number.

    ``meeting`` is sorted.  A pair is left out where pairs already given
    connect its two ends, so there are fewer pairs than places.
    """
    pivots = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    root = np.arange(len(prints))
    pairs = []
    here, apart = np.arange(len(prints)), 0
    while len(here):
        apart += 1
        here = here[here + apart < len(prints)]
        here = here[meeting[here] == meeting[here + apart]]
        new = here[root[here] != root[here + apart]]
        new = new[np.abs(pivots[new, 0] - pivots[new + apart, 0]) <= distance]
        new = new[np.abs(pivots[new] - pivots[new + apart]).max(axis=1, initial=0) <= distance]
        new = new[np.bitwise_count(prints[new] ^ prints[new + apart]) <= distance]
        for a in new.tolist():
            x, y = a, a + apart
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            if x != y:
                root[max(x, y)] = min(x, y)
                pairs.append((a, a + apart))
        while len(new) and (root != root[root]).any():
            root = root[root]
    return pairs


def link(prints: DataFrame, distance: int = 4, pieces: int = 6) -> DataFrame:
    """Links (src, dst) that connect all fingerprints within ``distance`` bits, not every such pair.

    ``prints`` has the distinct fingerprints in a column ``print``.  More pieces
    make fewer chance meetings at the cost of more rows; 6 suit tens of
    millions of fingerprints, 8 suit billions.
    """
    if pieces <= distance:
        raise ValueError("pieces must exceed distance")
    edges = [64 * i // pieces for i in range(pieces + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen) for chosen in combinations(range(pieces), pieces - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    meetings = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    rows = prints.select("print", F.explode(meetings).alias("meeting"))
    # A meeting of many is cut into tiles; every two tiles meet in a group of their own.
    crowded = rows.groupBy("meeting").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > TILE)
    crowded = crowded.select("meeting", F.ceil(F.col("_n") / TILE).cast("int").alias("_tiles"))
    rows = rows.join(crowded, "meeting", "left").withColumn("_tiles", F.coalesce("_tiles", F.lit(1)))
    rows = rows.withColumn("_tile", F.pmod(F.xxhash64("print"), F.col("_tiles")))
    tiles = F.transform(F.sequence(F.lit(0), F.col("_tiles") - 1), lambda t: F.xxhash64("meeting", F.least(t, "_tile"), F.greatest(t, "_tile")))
    rows = rows.select("print", F.explode(tiles).alias("meeting"))
    groups = max(1, prints.count() * len(masks) // GROUP_ROWS)

    def compare(group: pa.Table) -> pa.Table:
        meeting, values = group["meeting"].to_numpy(), group["print"].to_numpy()
        order = np.argsort(meeting, kind="stable")
        meeting, values = meeting[order], values[order]
        pairs = np.array(near_pairs(meeting, values.view(np.uint64), distance), np.int64).reshape(-1, 2)
        return pa.table({"src": values[pairs[:, 0]], "dst": values[pairs[:, 1]]})

    return rows.groupBy(F.pmod("meeting", F.lit(groups)).alias("_group")).applyInArrow(compare, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, key: str = "doc_id", pieces: int = 6) -> DataFrame:
    """(key, fingerprint, component_id) for each row of ``docs``.

    component_id is the smallest key among all documents reachable over links,
    the row's own included; null only where every such key is null.  Null and
    empty texts have fingerprint 0 and link like any other.  See ``link`` for ``pieces``.
    """
    prints = stored(docs.select(F.col(key).alias("key"), fingerprint("text", shingle).alias("print")), "fingerprints")
    first = stored(prints.groupBy("print").agg(F.min("key").alias("_first")), "distinct-fingerprints")
    links = stored(link(first.select("print"), distance, pieces), "links")
    nodes = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    groups = connected_components(nodes, links).withColumnRenamed("node", "print")
    grouped = first.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = grouped.groupBy("component").agg(F.min("_first").alias("component_id"))
    members = grouped.select("print", "component").join(least, "component").select("print", "component_id")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return prints.join(members, "print").select(F.col("key").alias(key), digits, "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, key: str = "doc_id", pieces: int = 6) -> DataFrame:
    """The rows of ``docs`` whose key is their group's smallest, one row for each group.

    Only keys move between tasks, and of the texts only those whose key stands
    in several rows.  Of a group without any key one row stays.
    """
    groups = near_duplicates(docs.select(key, "text"), shingle, distance, key, pieces)
    head, rows = unused_name(docs, "_head"), unused_name(docs, "_rows")
    heads = groups.where(F.col(key).eqNullSafe(F.col("component_id"))).groupBy(F.col(key).alias(head)).agg(F.count(F.lit(1)).alias(rows))
    heads = stored(heads, "group-heads")
    same = docs[key].eqNullSafe(F.col(head))
    # there are about as many heads as documents, so this side is never broadcast
    single = docs.join(heads.where((F.col(rows) == 1) & F.col(head).isNotNull()).hint("merge"), same, "left_semi")
    several = docs.join(heads.where((F.col(rows) > 1) | F.col(head).isNull()), same, "left_semi")
    return single.unionByName(several.dropDuplicates([key]))
