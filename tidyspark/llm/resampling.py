"""Draw the documents of a corpus that resemble a target set, by importance resampling.

Both sides are described by their n-grams of words, hashed into buckets.  A
document's weight is the mean log ratio of its buckets' shares in the target and in
the corpus.  With Gumbel noise added, the highest scores are a sample without
replacement in which each document's odds grow with its weight.

Texts are scanned once: separators collapse to single spaces, and a regular
expression whose matches may overlap yields every n-gram as a span of the text,
from which its checksum is taken.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyspark.llm.tables import stored
from tidyspark.llm.words import ALPHANUMERIC, LOWER, blocks

#: Lower-cases A-Z and turns everything that is not part of a word into a space.
_WORDS_ONLY = np.where(ALPHANUMERIC[LOWER], LOWER, 32).astype(np.uint8).tobytes()


def hashed_ngrams(docs: DataFrame, key: str, sizes: tuple[int, int], buckets: int) -> DataFrame:
    """(key, n_words, features): the bucket of every n-gram of ``sizes`` words, from least to most, repeats included.

    Words are runs of letters A-Z in either case, digits and characters beyond
    ASCII; a null text has none.
    """
    whole = [regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (size - 1)) for size in range(sizes[0], sizes[1] + 1)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", 1 << 20):
            n_words, found, ends = [], [], [0]
            for text in block.column("text").cast(pa.binary()).to_pylist():
                words = (text or b"").translate(_WORDS_ONLY).split()
                line = b" ".join(words)
                for pattern in whole:
                    found += [zlib.crc32(span[0]) for span in pattern.finditer(line, overlapped=True)]
                n_words.append(len(words))
                ends.append(len(found))
            features = pa.array((np.array(found, np.int64) % buckets).astype(np.int32))
            yield pa.record_batch({"id": block.column("id"), "n_words": pa.array(n_words, pa.int64()), "features": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), features)})

    id_type = docs.schema[key].dataType.simpleString()
    scanned = docs.selectExpr(f"`{key}` AS id", "text").mapInArrow(scan, f"id {id_type}, n_words long, features array<int>")
    return scanned.withColumnRenamed("id", key)


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """By bucket: 1000 times the log ratio of its shares of the target's and the corpus's features, rounded down.

    Each bucket counts once more than it occurs, so that none is empty.
    """

    def counts(side: DataFrame, name: str) -> DataFrame:
        return side.select(F.explode("features").alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias(name))

    both = counts(corpus, "s").join(counts(target, "t"), "bucket", "full")
    rows = both.select("bucket", F.coalesce("s", F.lit(0)), F.coalesce("t", F.lit(0))).collect()  # at most one row per bucket
    found = np.zeros((buckets, 2))
    for bucket, *sizes in rows:
        found[bucket] = sizes
    in_corpus, in_target = found.T
    ratio = (in_target + 1) * (in_corpus.sum() + buckets) / ((in_corpus + 1) * (in_target.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _with_rank(scored: DataFrame, key: str, eligible: str, percent: int) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3 ... for the highest ``percent`` of the eligible rows by score, ties to the smaller key.

    Scores are whole numbers, so a short table of rows by score says where each
    score's ranks begin, and only rows of equal score are put in order together.
    """
    counts = scored.where(eligible).groupBy(F.col("score").alias("_score")).agg(F.count(F.lit(1)).alias("_rows"))
    above = Window.orderBy(F.desc("_score")).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_score", F.coalesce(F.sum("_rows").over(above), F.lit(0)).alias("_above"), F.sum("_rows").over(Window.partitionBy()).alias("_all"))
    joined = scored.join(starts, F.expr(eligible) & (F.col("score") == F.col("_score")), "left")
    place = F.row_number().over(Window.partitionBy("score", F.expr(eligible)).orderBy(F.col(key).asc_nulls_last()))
    rank = F.col("_above") + place
    return joined.withColumn("rank", F.when(rank <= F.floor(F.col("_all") * percent / 100), rank)).select(*scored.columns, "rank")


def resample(
    docs: DataFrame, target: DataFrame, key: str = "doc_id", target_key: str = "item_id", sizes: tuple[int, int] = (1, 2),
    buckets: int = 10_000, least_words: int = 20, percent: int = 10, seed: int = 1,
) -> DataFrame:
    """(key, n_features, weight, score, rank) for each row of ``docs`` (key, text).

    ``target`` (target_key, text) is what the sample should resemble.  ``percent``
    of the documents with at least ``least_words`` words are drawn and ranked 1,
    2, 3 ... by score, ties to the smaller key; the others' rank is null.  A
    document without n-grams weighs 0.  The noise follows from seed and key, so
    reruns agree, rows that share a key share it, and a null key counts as an
    empty one.
    """
    corpus = stored(hashed_ngrams(docs, key, sizes, buckets), "hashed-ngrams")
    gains = bucket_gains(corpus, hashed_ngrams(target, target_key, sizes, buckets), buckets)

    @F.arrow_udf("long")
    def weigh(features: pa.Array) -> pa.Array:
        sums = np.concatenate([[0], np.cumsum(gains[features.flatten().to_numpy()])])
        offsets = features.offsets.to_numpy() - features.offsets[0].as_py()
        return pa.array(np.diff(sums[offsets]) // np.maximum(np.diff(offsets), 1))

    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296.0
    weighed = corpus.select(key, "n_words", F.size("features").cast("long").alias("n_features"), weigh("features").alias("weight"))
    # written, since the ranks read it twice
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "resampling-scores")
    return _with_rank(scored, key, f"n_words >= {least_words}", percent).drop("n_words")
