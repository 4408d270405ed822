"""Keep only the first occurrence of every long byte string of a corpus.

Each run of ``window`` bytes has an anchor: of the byte groups in it the first
with the smallest hash, with what stands before or after it up to half of the rest
of the run.  Equal strings have equal anchors, so only around anchors that stand in
several places can strings repeat.  Of equal texts around an anchor only the first
is looked at further.  The others are brought together by anchor, and a suffix array
puts equal strings next to each other; all but the first in document order are
removed.

An anchor with very many different surroundings, such as the edge of a passage
that a large part of the corpus quotes, is not given to one task: its surroundings
are cut into tiles.  A suffix array settles what repeats inside a tile, and only
the first place of every distinct string of a tile is compared with other tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.suffixes import suffix_array
from tidyspark.llm.tables import repeated, stored, text_key
from tidyspark.llm.words import BYTE_VALUE, RunHashes, blocks, covered, ranges, text_buffer

#: Surroundings of one anchor that a single task sorts at most.
CROWD = 2048
#: Bytes of text that a task works on at a time; it needs some 60 bytes of memory for each.
BLOCK_BYTES = 1 << 20
#: Surroundings that a task sorts at a time.
GROUP_ROWS = 2048


def anchor_size(window: int, group: int) -> int:
    """Bytes of an anchor: a group, and half of what else a string holds; there is room for that on one side at least."""
    return group + (window - group) // 2


def _string_anchors(data: np.ndarray, offsets: np.ndarray, window: int, group: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start of each string of ``window`` bytes inside a text, its anchor's place, hashes of all runs as long as an anchor)."""
    runs = RunHashes(BYTE_VALUE[data])
    hashes = runs.every(group)
    reach = window - group + 1
    starts = ranges(offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0))
    wide = runs.every(anchor_size(window, group))
    if not len(starts):
        return starts, starts, wide
    least, at, span = hashes, np.arange(len(hashes), dtype=np.int32), 1
    while span < reach:
        step = min(span, reach - span)
        right = least[step:] < least[:-step]
        least, at = np.where(right, least[step:], least[:-step]), np.where(right, at[step:], at[:-step])
        span += step
    at, beside = at[starts].astype(np.int64), anchor_size(window, group) - group
    return starts, np.where(at - starts >= beside, at - beside, at), wide


def _anchors(window: int, group: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", BLOCK_BYTES):
            data, offsets = text_buffer(block.column("text"))
            _, at, hashes = _string_anchors(data, offsets, window, group)
            at = at[np.concatenate([[True], at[1:] != at[:-1]])] if len(at) else at
            text = np.searchsorted(offsets, at, side="right") - 1
            yield pa.record_batch({
                "anchor": hashes[at].view(np.int64), "key": block.column("key").to_numpy()[text], "place": (at - offsets[text]).astype(np.int32),
            })

    return find


def _later_copy(block: pa.RecordBatch) -> pa.Array:
    """Which rows have a text that a document before them has too."""
    first = pa.compute.fill_null(pa.compute.equal(block.column("id"), block.column("head")), False)
    return pa.compute.and_(pa.compute.is_valid(block.column("head")), pa.compute.invert(first))


def _surroundings(window: int, group: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The strings of each shared anchor, as one piece of text; of equal texts only the first document's."""
        for block in blocks(batches, "text", BLOCK_BYTES):
            block = block.filter(pa.compute.invert(_later_copy(block)))
            data, offsets = text_buffer(block.column("text"))
            starts, at, hashes = _string_anchors(data, offsets, window, group)
            row = np.asarray(pa.compute.list_parent_indices(block.column("places")))
            shared = np.zeros(len(data) + 1, bool)
            shared[offsets[row] + np.asarray(block.column("places").flatten())] = True
            kept = shared[at]
            starts, at = starts[kept], at[kept]
            first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])) if len(at) else at
            begin, stop = starts[first], starts[np.append(first[1:], len(at))[: len(first)] - 1] + window
            text = np.searchsorted(offsets, begin, side="right") - 1
            raw = data.tobytes()
            yield pa.record_batch({
                "anchor": hashes[at[first]].view(np.int64), "id": block.column("id").take(pa.array(text)), "key": block.column("key").to_numpy()[text],
                "start": (begin - offsets[text]).astype(np.int32), "at": (at[first] - begin).astype(np.int32),
                "piece": pa.array([raw[a:b] for a, b in zip(begin.tolist(), stop.tolist(), strict=True)], pa.binary()),
            })

    return cut


def _runs(key: np.ndarray, start: np.ndarray) -> dict[str, np.ndarray]:
    """Consecutive starts of one text as (key, low, high), high exclusive."""
    new = np.concatenate([[True], (key[1:] != key[:-1]) | (start[1:] != start[:-1] + 1)])[: len(key)]
    first = np.flatnonzero(new)
    return {"key": key[first], "low": start[first], "high": start[np.append(first[1:], len(key))[: len(first)] - 1] + 1}


def _shared_reach(runs: RunHashes, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, group: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """How many bytes before and after its anchor each piece has in common with another, rounded down to quarters.

    Pieces are low to high in the text behind ``runs``, with anchors at ``anchor``.
    """
    reach = np.zeros((2, len(anchor)), np.int64)
    for part in range(1, 5):
        step = (window - group) * part // 4
        for side, (start, end) in enumerate(((anchor - step, anchor + group), (anchor, anchor + group + step))):
            inside = np.flatnonzero((start >= low) & (end <= high))
            _, number, count = np.unique(runs.of(start[inside], end[inside]), return_inverse=True, return_counts=True)
            reach[side, inside[count[number] > 1]] = step
    return reach[0], reach[1]


def later_strings(order: np.ndarray, start: np.ndarray, at: np.ndarray, pieces: list[bytes], window: int, group: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(piece, offset, whether it also stands earlier) of each string of ``window`` bytes.

    ``order`` is the rank of each piece's document, ``start`` the piece's place
    there, and ``at`` the place of its anchor of ``group`` bytes in the piece.
    """
    number: dict[tuple[int, bytes], int] = {}
    same = np.array([number.setdefault(k, len(number)) for k in zip(at.tolist(), pieces, strict=True)], np.int64)
    if not len(same):
        return same, same, same.astype(bool)
    data = np.frombuffer(b"".join(piece for _, piece in number), np.uint8)
    sizes = np.array([len(piece) for _, piece in number], np.int64)
    begins = np.cumsum(sizes) - sizes
    # the first place of each distinct piece, and of each string in it
    place = order.astype(np.int64) << 32 | start
    first = np.full(len(number), np.iinfo(np.int64).max)
    np.minimum.at(first, same, place)
    least = np.repeat(first - begins, sizes) + np.arange(len(data))
    # a string found in two pieces reaches no further from the anchor than both have in common
    anchor = begins + np.array([a for a, _ in number], np.int64)
    before, after = _shared_reach(RunHashes(BYTE_VALUE[data]), anchor, begins, begins + sizes, group, window)
    slack = -(-(window - group) // 4)
    low = np.maximum(begins, anchor - before - slack)
    high = np.minimum(begins + sizes, anchor + group + after + slack)
    used = np.flatnonzero(high - low >= window)
    if len(used):
        width = (high - low)[used] + 1
        ends = np.cumsum(width) - 1
        where = ranges(low[used], width)
        text = data[np.minimum(where, len(data) - 1)].astype(np.int64) + 1
        text[ends] = 0  # ends a piece
        string = np.zeros(len(text), bool)
        string[ranges(ends + 1 - width, width - window)] = True
        suffixes = suffix_array(text)
        suffixes = suffixes[string[suffixes]]
        hashes = RunHashes(text.astype(np.uint64)).of(suffixes, suffixes + window)
        new = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        where = where[suffixes]
        least[where] = np.repeat(np.minimum.reduceat(least[where], new), np.diff(np.append(new, len(where))))
    strings = np.maximum(sizes - window + 1, 0)[same]
    piece, offset = np.repeat(np.arange(len(same)), strings), ranges(np.zeros(len(same), np.int64), strings)
    later = place[piece] + offset > least[begins[same][piece] + offset]
    return piece, offset, later


def _sorted(rows: pa.Table, window: int, group: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``later_strings`` of a group of surroundings."""
    order = pa.compute.rank(rows["id"].combine_chunks(), sort_keys="ascending", null_placement="at_end", tiebreaker="dense")
    return later_strings(np.asarray(order).astype(np.int64), rows["start"].to_numpy(), rows["at"].to_numpy(), rows["piece"].to_pylist(), window, group)


def _sort(window: int, group: int):
    def sort(rows: pa.Table) -> pa.Table:
        piece, offset, later = _sorted(rows, window, group)
        piece, offset = piece[later], offset[later]
        return pa.table(_runs(rows["key"].to_numpy()[piece], rows["start"].to_numpy()[piece].astype(np.int64) + offset))

    return sort


def sort_tile(window: int, group: int):
    def sort(rows: pa.Table) -> pa.Table:
        """(key, low, high, string, id): runs of strings that stand earlier in the tile, without string and id, and the first place of each string."""
        piece, offset, later = _sorted(rows, window, group)
        key, start = rows["key"].to_numpy()[piece], rows["start"].to_numpy()[piece].astype(np.int64) + offset
        runs = _runs(key[later], start[later])
        pieces = rows["piece"].to_pylist()
        sizes = np.array([len(p) for p in pieces], np.int64)
        at = (np.cumsum(sizes) - sizes)[piece[~later]] + offset[~later]
        strings = RunHashes(BYTE_VALUE[np.frombuffer(b"".join(pieces), np.uint8)]).of(at, at + window).view(np.int64)
        ids = rows["id"].combine_chunks()
        n = len(runs["key"])
        return pa.table({
            "key": np.concatenate([runs["key"], key[~later]]), "low": np.concatenate([runs["low"], start[~later]]),
            "high": np.concatenate([runs["high"], start[~later] + 1]),
            "string": pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(strings)]),
            "id": pa.concat_arrays([pa.nulls(n, ids.type), ids.take(pa.array(piece[~later]))]),
        })

    return sort


def _later_in_tiles(pieces: DataFrame, window: int, group: int, id_type: str) -> DataFrame:
    """(key, low, high) of the strings in ``pieces`` that also stand earlier; ``tiles`` says over how many tiles an anchor is dealt."""
    dealt = pieces.withColumn("_tile", F.pmod(F.xxhash64("key", "start"), "tiles"))
    tiles = dealt.groupBy("anchor", "_tile").applyInArrow(sort_tile(window, group), f"key long, low long, high long, string long, id {id_type}")
    tiles = stored(tiles, "string-tiles")
    firsts = tiles.where("string is not null")
    place = F.struct(F.col("id").isNull().alias("last"), "id", "low")
    # by the complement, so that the join can split a frequent value (see ``repeated``)
    least = firsts.groupBy(F.bitwise_not("string").alias("_flipped")).agg(F.min(place).alias("_first"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    later = firsts.join(least.select(F.bitwise_not("_flipped").alias("string"), "_first"), "string").where(place > F.col("_first"))
    return tiles.where("string is null").select("key", "low", "high").union(later.select("key", "low", "high"))


def _keep(window: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", BLOCK_BYTES):
            data, offsets = text_buffer(block.column("text"))
            row = np.asarray(pa.compute.list_parent_indices(block.column("runs")))
            runs = block.column("runs").flatten()
            low, high = (offsets[row] + np.asarray(runs.field(i)) for i in (0, 1))
            gone = covered(low, high + window - 1, len(data))
            gone |= np.repeat(np.asarray(_later_copy(block)) & (np.diff(offsets) >= window), np.diff(offsets))
            edge = gone.copy()
            edge[1:] &= ~gone[:-1]
            edge[offsets[:-1][np.diff(offsets) > 0]] = gone[offsets[:-1][np.diff(offsets) > 0]]
            count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
            kept = data[~gone].tobytes()
            ends = np.concatenate([[0], np.cumsum(~gone)])[offsets].tolist()
            yield pa.record_batch({
                "id": block.column("id"), "n_bytes": np.diff(offsets), "n_removed": count(gone), "n_spans": count(edge),
                "kept": pa.array([kept[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()),
            })

    return keep


def without_repeated_strings(docs: DataFrame, window: int = 100, key: str = "doc_id", group: int = 24) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept) for each row of ``docs`` (key, text).

    A byte of the UTF-8 text is removed if some ``window`` bytes around it also
    start earlier: in a document with a smaller key, or before in the same one.
    A null key comes last, and rows that share a key count as one document:
    equal ones have the same result.  ``kept`` is binary, since a cut may fall
    inside a character; n_spans counts the runs removed.  A null text is empty.
    """
    id_type = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("id"), text_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    copies = stored(texts.groupBy("key").agg(F.count(F.lit(1)).alias("_n"), F.min("id").alias("head")).where("_n > 1").drop("_n"), "first-copies")
    places = stored(texts.mapInArrow(_anchors(window, group), "anchor long, key long, place int"), "string-anchors")
    shared = repeated(places, "anchor").groupBy("key").agg(F.collect_set("place").alias("places"))
    pieces = texts.join(shared, "key").join(copies, "key", "left")
    pieces = stored(pieces.mapInArrow(_surroundings(window, group), f"anchor long, id {id_type}, key long, start int, at int, piece binary"), "surroundings")
    pieces = pieces.withColumn("same", F.xxhash64("at", "piece"))
    place = F.struct(F.col("id").isNull().alias("last"), "id", "start")
    firsts = stored(pieces.groupBy("anchor", "same").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")), "first-pieces")
    crowded = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWD).select("anchor", F.ceil(F.col("n") / CROWD).alias("tiles"))
    found = pieces.join(firsts.where("n > 1").drop("n"), ["anchor", "same"], "left").join(crowded, "anchor", "left")
    # all strings of a piece that stands earlier too are repeated; its text is needed no more
    text = F.when(F.coalesce(place <= F.col("first"), F.lit(True)), F.col("piece")).alias("piece")
    high = (F.col("start") + F.length("piece") - window + 1).cast("long").alias("high")
    found = stored(found.select("anchor", "id", "key", "start", "at", text, high, "tiles"), "distinct-surroundings")
    groups, size = max(1, firsts.count() // GROUP_ROWS), anchor_size(window, group)
    rows = found.where("piece IS NOT NULL").drop("high")
    few = rows.where("tiles IS NULL").drop("tiles").groupBy(F.pmod("anchor", F.lit(groups)).alias("_group"))
    later = found.where("piece IS NULL").select("key", F.col("start").cast("long").alias("low"), "high")
    later = later.union(few.applyInArrow(_sort(window, size), "key long, low long, high long"))
    later = later.union(_later_in_tiles(rows.where("tiles IS NOT NULL"), window, size, id_type))
    runs = later.groupBy("key").agg(F.collect_set(F.struct("low", "high")).alias("runs"))
    result = texts.join(runs, "key", "left").join(copies, "key", "left")
    return result.mapInArrow(_keep(window), f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", key)
