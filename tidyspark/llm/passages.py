"""Remove passages that repeat anywhere in a corpus.

Every document is seeded with winnowed anchors: of each stretch of neighbouring
word groups the one with the smallest hash, so that two copies of a passage of
``window`` words have an anchor in common.  Only windows around anchors that stand
in two places can repeat; these are hashed and counted, and windows found in two
places are removed.  No two documents are compared with each other: both joins go
by hashes that are counted before, so a passage in a third of all documents makes
no pairs of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.tables import repeated, stored, text_key
from tidyspark.llm.words import SPACED, RunHashes, Words, blocks, covered, ranges


def _sliding(extreme: np.ufunc, values: np.ndarray, reach: int) -> np.ndarray:
    """The extreme of every ``reach`` neighbouring values, by doubling the stretch."""
    span = 1
    while span < reach:
        step = min(span, reach - span)
        values = extreme(values[:-step], values[step:])
        span += step
    return values


def winnow(hashes: np.ndarray, first: np.ndarray, window: int, group: int) -> np.ndarray:
    """Places of the anchors in a block of texts.

    ``hashes`` has the hash of the ``group`` items from each place on; the items
    of text i are first[i] to first[i + 1].  A place is an anchor if it has the
    smallest hash of some run of ``window`` items that lies in one text, so every
    such run holds an anchor, and copies of the run have it at the same place.
    """
    reach = window - group + 1
    if len(hashes) < reach:
        return np.zeros(0, np.int64)
    least = _sliding(np.minimum, hashes, reach)
    inside = np.zeros(len(least), bool)
    inside[ranges(first[:-1], np.maximum(np.diff(first) - window + 1, 0))] = True
    edge = np.zeros(reach - 1, np.uint64)
    most = _sliding(np.maximum, np.concatenate([edge, np.where(inside, least, np.uint64(0)), edge]), reach)
    return np.flatnonzero(most == hashes)


def _run_hashes(words: Words, size: int) -> np.ndarray:
    return RunHashes(words.hashes()).every(size)


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, value) of every element of a list column; a null list is empty."""
    return np.asarray(pa.compute.list_parent_indices(column)), np.asarray(column.flatten())


def anchors(texts: DataFrame, window: int, group: int) -> DataFrame:
    """(anchor, key, place) of the winnowed word groups of ``texts`` (key, text)."""

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = Words.of(block.column("text"), SPACED)
            hashes = _run_hashes(words, group)
            at = winnow(hashes, words.first, window, group)
            text = np.searchsorted(words.first, at, side="right") - 1
            key = block.column("key").to_numpy()[text]
            yield pa.record_batch({"anchor": hashes[at].view(np.int64), "key": key, "place": (at - words.first[text]).astype(np.int32)})

    return texts.select("key", "text").mapInArrow(seed, "anchor long, key long, place int")


def _extend(window: int, group: int):
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hashes of the windows that contain a shared anchor; a text with copies is read once."""
        for block in blocks(batches, "text"):
            block = block.filter(pa.compute.fill_null(pa.compute.equal(block.column("id"), block.column("head")), pa.scalar(True)))
            words = Words.of(block.column("text"), SPACED)
            row, place = _lists(block.column("places"))
            at = words.first[row] + place
            begins = covered(np.maximum(at + group - window, words.first[row]), at + 1, len(words))
            begins[ranges(np.maximum(words.first[1:] - window + 1, words.first[:-1]), np.minimum(np.diff(words.first), window - 1))] = False
            start = np.flatnonzero(begins)
            text = np.searchsorted(words.first, start, side="right") - 1
            hashes = RunHashes(words.hashes()).of(start, start + window)
            copied = block.column("head_is_copied").to_numpy(zero_copy_only=False)[text]
            yield pa.record_batch({
                "window": hashes.view(np.int64), "key": block.column("key").to_numpy()[text],
                "start": (start - words.first[text]).astype(np.int32), "copied": copied,
            })

    return extend


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = Words.of(block.column("text"), SPACED)
            row, place = _lists(block.column("starts"))
            start = words.first[row] + place
            gone = covered(start, start + window, len(words))
            long = np.diff(words.first) >= window
            gone |= np.repeat(long & block.column("head_is_copied").to_numpy(zero_copy_only=False), np.diff(words.first))
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
            kept = []
            for i, text in enumerate(block.column("text")):
                pieces = text.as_py().encode().split()
                if removed[i]:
                    pieces = [pieces[k] for k in np.flatnonzero(~gone[words.first[i] : words.first[i + 1]])]
                kept.append(b" ".join(pieces).decode())
            yield pa.record_batch({"id": block.column("id"), "n_words": np.diff(words.first), "n_removed": removed, "kept": pa.array(kept, pa.string())})

    return cut


def without_repeated_passages(docs: DataFrame, window: int = 35, key: str = "doc_id", group: int = 18) -> DataFrame:
    """(key, n_words, n_removed, kept) for each row of ``docs`` (key, text).

    A word is removed if some ``window`` consecutive words around it also start
    anywhere else in the corpus; all copies go.  ``kept`` has the other words,
    joined by one space.  Words are split at ASCII white space; a null text has
    none; repeated rows are copies of each other.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col(key).alias("id"), text_key().alias("key"), text.alias("text"))
    copies = texts.groupBy("key").agg(F.count(F.lit(1)).alias("_n"), F.min("id").alias("head")).where("_n > 1")
    copies = stored(copies.select("key", "head", F.lit(True).alias("head_is_copied")), "copied-texts")
    seeds = stored(anchors(texts, window, group), "anchors")
    shared = repeated(seeds, "anchor").groupBy("key").agg(F.collect_set("place").alias("places"))

    def marked(found: DataFrame) -> DataFrame:
        return found.join(copies, "key", "left").withColumn("head_is_copied", F.coalesce("head_is_copied", F.lit(False)))

    # Both joins below deal the texts out by the same key, so Spark moves them once.
    windows = marked(texts.join(shared, "key")).mapInArrow(_extend(window, group), "window long, key long, start int, copied boolean")
    found = repeated(windows.where("not copied"), "window", among=windows)
    starts = found.groupBy("key").agg(F.collect_set("start").alias("starts"))
    id_type = docs.schema[key].dataType.simpleString()
    result = marked(texts.join(starts, "key", "left")).mapInArrow(_cut(window), f"id {id_type}, n_words long, n_removed long, kept string")
    return result.withColumnRenamed("id", key)
