"""Group the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  A word that is much rarer than one near it counts as a variant of it.

Near words are found through an index of grams of varying length.  A gram dictionary
is built from the words: a gram is only extended while many words have it, so lists
stay short.  Every word is cut into the longest grams of the dictionary.  For each
word follows how many of its grams one edit can affect at most; all others are
shared with every near word, at the same distance from the start or from the end.
So two near words meet in the lists of their rarest grams, one more than an edit can
affect, and each meeting is verified.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.tables import stored
from tidyspark.llm.words import LOWER, blocks, text_buffer

#: Counts that a task holds before it hands them on.
_MOST_COUNTS = 500_000
#: A gram is extended if more words than this have it ...
LIST_WORDS = 64
#: ... and so few grams are extended that every task can hold them.
EXTENDED_GRAMS = 200_000
LONGEST_GRAM = 8


def _counted(found: Iterator[list[str]]) -> Iterator[pa.RecordBatch]:
    """Count strings, in as few rows of (value, n) as fit into a task's memory."""
    total: Counter = Counter()
    for part in found:
        total.update(part)
        if len(total) > _MOST_COUNTS:
            yield pa.record_batch({"value": pa.array(list(total)), "n": pa.array(list(total.values()), pa.int64())})
            total = Counter()
    yield pa.record_batch({"value": pa.array(list(total), pa.string()), "n": pa.array(list(total.values()), pa.int64())})


def count_words(docs: DataFrame, least_length: int = 6, least: int = 5) -> DataFrame:
    """(word, n): how often each word occurs in ``docs`` (text).

    Words are runs of A-Z, lower-cased, and of the letters from U+00C0 to U+00FF;
    those with fewer characters or occurrences are left out.  A null text has none.
    """

    long_word = re.compile("[a-zÀ-ÿ]{%d,}" % least_length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[list[str]]:
            for block in blocks(batches, "text"):
                data, offsets = text_buffer(block.column("text"))
                raw, ends = LOWER[data].tobytes(), offsets.tolist()
                for start, end in zip(ends[:-1], ends[1:], strict=True):
                    yield long_word.findall(raw[start:end].decode())

        yield from _counted(found())

    counted = docs.select("text").mapInArrow(count, "value string, n long")
    return counted.groupBy(F.col("value").alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _longest_gram(length: int) -> int:
    """How long grams may be so that an edit spares at least one: half of the word with its two end marks."""
    return min((length + 2) // 2, LONGEST_GRAM)


def cut_into_grams(word: str, frequent: dict[str, int], longest: int) -> list[tuple[int, int]]:
    """(start, end) of the grams of a word with end marks.

    From each place on, a gram grows while it is frequent; one that lies inside
    the gram before it is left out.
    """
    grams, reached = [], 0
    for start in range(len(word) - 1):
        end = start + 2
        while end < len(word) and end - start < longest and word[start:end] in frequent:
            end += 1
        if end > reached:
            grams.append((start, end))
            reached = end
    return grams


def most_affected(grams: list[tuple[int, int]], size: int, longest: int) -> int:
    """How many grams one edit can change at most.

    An edit at place i changes the grams around it, and those so near that a gram
    of up to ``longest`` characters could cover both.
    """
    starts, ends = [s for s, _ in grams], [e for _, e in grams]
    return max(bisect_right(ends, i + longest) - bisect_right(starts, i - longest) for i in range(1, size))


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """The grams that are extended, with the number of their occurrences in ``words`` (word): at most ``EXTENDED_GRAMS`` of each length."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[list[str]]:
            for batch in batches:
                for word in batch.column(0).to_pylist():
                    marked = f"<{word}>"
                    yield [marked[i : i + size] for size in range(2, _longest_gram(len(word))) for i in range(len(marked) - size + 1)]

        yield from _counted(found())

    total = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    grams = words.select("word").mapInArrow(count, "value string, n long").groupBy("value").agg(F.sum("n").alias("n"))
    return dict(grams.where(F.col("n") > max(LIST_WORDS, total // EXTENDED_GRAMS)).collect())


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n): all pairs of ``words`` (word, n) that are one edit apart, in both orders.

    Words have 2 characters or more.
    """
    frequent = frequent_grams(words)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                marked = f"<{word}>"
                # two words are cut alike if both go by the length of the shorter one
                for shorter in (len(word), len(word) - 1):
                    longest = _longest_gram(shorter)
                    grams = cut_into_grams(marked, frequent, longest)
                    rarest = sorted((frequent.get(marked[s:e], 0), marked[s:e], s, e) for s, e in grams)
                    for _, _, start, end in rarest[: most_affected(grams, len(marked), longest) + 1]:
                        # an edit behind the gram leaves all before it alike too, and the other way round
                        if start + longest < len(marked):
                            rows.append((f"{shorter} {start}{marked[:end]}", word, n, shorter == len(word)))
                        if end > longest:
                            rows.append((f"{shorter} {end - len(marked)}{marked[start:]}", word, n, shorter == len(word)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], ["place", "word", "n", "short"])

    lists = words.select("word", "n").repartition("word").mapInArrow(index, "place string, word string, n long, short boolean")
    lists = stored(lists.withColumn("place", F.xxhash64("place")), "gram-lists")
    others = lists.select("place", F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("short").alias("other_short"))
    # a pair is formed once: from the shorter word, or from the first of two equally long ones
    met = lists.where("short").join(others, "place").where("(word < other OR NOT other_short) AND levenshtein(word, other, 1) = 1")
    pairs = met.select("word", "n", "other", "other_n").distinct()
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each row of ``words`` (word, n), as ``count_words`` returns them.

    ``form`` is the most frequent near word (of equals the first in code-point
    order) if it occurs at least ``times`` as often; else it is null.  ``root`` is
    where the forms of forms end, the word itself if it has none.  ``n_near``
    counts the near words.
    """
    words = stored(words.select("word", "n"), "words")
    first = F.min(F.struct((-F.col("other_n")).alias("n"), "other"))
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), first.alias("_best"))
    clear = -F.col("_best.n") >= times * F.col("n")
    variants = words.join(best, "word", "left").select(
        "word", F.when(clear, F.col("_best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(clear, -F.col("_best.n")).alias("form_n"),
    )
    variants = stored(variants, "spelling-variants")
    # each step makes a word at least ``times`` as frequent, so chains are short, and every round doubles the steps taken
    most, least = words.agg(F.max("n"), F.min("n")).first()
    roots = variants.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    steps = int(math.log(most / least, times)) + 1 if most else 0
    while steps > 1:
        further = roots.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        roots = stored(roots.join(further, F.col("root") == F.col("_word"), "left").select("word", F.coalesce("_root", "root").alias("root")), "word-roots")
        steps = (steps + 1) // 2
    found = variants.join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
