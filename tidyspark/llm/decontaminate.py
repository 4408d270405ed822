"""Find benchmark passages in a corpus with an FM-index per shard of documents.

A benchmark item is searched by its windows of ``window`` consecutive words; a
shorter item is one window.  Each task indexes the documents it has at hand: a
suffix array gives the Burrows-Wheeler transform, a wavelet matrix ranks its
symbols, all windows are searched backwards at once, and occurrences are located
by walking to sampled suffix positions.

Only text that can hold a window is indexed: runs of words in which every two
neighbours are also neighbours in some benchmark item.  This drops no occurrence
and keeps the index far smaller than the shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyspark.llm.tables import stored
from tidyspark.llm.words import ALPHANUMERIC, Words, blocks, covered, ranges

#: Every so many text positions the index keeps the position itself.
SAMPLE = 8
#: Every task holds the benchmark; above this many bytes of text it is searched in parts.
MOST_BYTES = 256 << 20


class WaveletMatrix:
    """Counts a symbol among the first i of a sequence in one step per bit."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in range(max(int(symbols.max(initial=0)).bit_length(), 1))[::-1]:
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        start = np.zeros_like(i)
        for bit, ones, zeros in self.levels:
            high = (symbol >> bit & 1).astype(bool)
            start, i = (np.where(high, zeros + ones[x], x - ones[x]) for x in (start, i))
        return i - start


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in order, by doubling the length compared."""
    rank, size, step = symbols.astype(np.int64), len(symbols), 1
    while True:
        following = np.zeros(size, np.int64)
        following[: max(size - step, 0)] = rank[step:] + 1
        keys = rank * (max(int(rank.max(initial=0)), size) + 2) + following
        order = np.argsort(keys)
        new = np.concatenate([[0], np.cumsum(np.diff(keys[order]) > 0)])[:size]
        rank = np.empty(size, np.int64)
        rank[order] = new
        if not size or new[-1] == size - 1:
            return order
        step *= 2


class FMIndex:
    """Full-text index of positive symbols; 0 separates texts."""

    def __init__(self, symbols: np.ndarray):
        suffixes = suffix_array(np.append(symbols + 1, 0))  # a last, smallest symbol ends the sequence
        self.last = np.append(symbols + 1, 0)[suffixes - 1]
        self.matrix = WaveletMatrix(self.last)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(self.last))])
        kept = suffixes % SAMPLE == 0
        self.kept, self.sample_number, self.samples = kept, np.cumsum(kept) - 1, suffixes[kept]

    def _step(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        return self.smaller[symbol] + self.matrix.rank(symbol, i)

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each row of ``patterns`` (its first ``lengths`` symbols)."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.last))
        for place in range(patterns.shape[1])[::-1]:
            at = np.flatnonzero((place < lengths) & (low < high))
            symbol = patterns[at, place] + 1
            known = symbol < len(self.smaller) - 1
            high[at[~known]] = low[at[~known]]
            at, symbol = at[known], symbol[known]
            low[at], high[at] = self._step(symbol, low[at]), self._step(symbol, high[at])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text position of each suffix number."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.kept[rows])
        while len(walking):
            rows[walking] = self._step(self.last[rows[walking]], rows[walking])
            steps[walking] += 1
            walking = walking[~self.kept[rows[walking]]]
        return self.samples[self.sample_number[rows]] + steps


@dataclass
class Phrases:
    """The windows of all benchmark items, as numbers of the benchmark's own words."""

    vocabulary: np.ndarray
    neighbours: np.ndarray
    patterns: np.ndarray
    lengths: np.ndarray
    item: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(cls, item_ids: list, texts: list[str | None], window: int = 10) -> Phrases:
        words = Words.of(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
        vocabulary, number = np.unique(words.hashes(), return_inverse=True)
        text_of = words.text_of()
        joined = text_of[1:] == text_of[:-1]
        neighbours = np.unique((number[:-1] * len(vocabulary) + number[1:])[joined])
        counts = np.diff(words.first)
        windows = np.where(counts > 0, np.maximum(counts - window, 0) + 1, 0)
        item = np.repeat(np.arange(len(texts)), windows)
        starts = ranges(words.first[:-1], windows)
        lengths = np.minimum(counts, window)[item]
        places = np.minimum(starts[:, None] + np.arange(window), max(len(number) - 1, 0))
        patterns = number[places] + 1 if len(number) else np.zeros((0, window), np.int64)
        return cls(vocabulary, neighbours, patterns, lengths, item, [None if i is None else str(i) for i in item_ids])

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first word, length, item) of every occurrence of a window in the texts of ``words``."""
        none = np.zeros(0, np.int64)
        if not len(words) or not len(self.patterns):
            return none, none, none
        hashes = words.hashes()
        number = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[number] == hashes
        pair = known[:-1] & known[1:]
        pair[words.first[1:-1][(words.first[1:-1] > 0) & (words.first[1:-1] < len(words))] - 1] = False
        at = np.flatnonzero(pair)
        codes = number[at] * len(self.vocabulary) + number[at + 1]
        if len(at) and len(self.neighbours):
            near = np.minimum(np.searchsorted(self.neighbours, codes), len(self.neighbours) - 1)
            pair[at] = self.neighbours[near] == codes
        breaks = np.flatnonzero(~pair) + 1
        starts, ends = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(words)]])
        held = (ends - starts >= self.lengths.min()) & known[starts]
        starts, sizes = starts[held], (ends - starts)[held]
        if not len(starts):
            return none, none, none
        # each run is followed by a separator, whose place is the word after the run
        place = ranges(starts, sizes + 1)
        symbols = number[np.minimum(place, len(words) - 1)] + 1
        symbols[np.cumsum(sizes + 1) - 1] = 0
        index = FMIndex(symbols)
        low, high = index.search(self.patterns, self.lengths)
        found = np.repeat(np.arange(len(low)), high - low)
        return place[index.locate(ranges(low, high - low))], self.lengths[found], self.item[found]


def benchmark_parts(benchmark: DataFrame, window: int = 10) -> Iterator[Phrases]:
    """The phrases of ``benchmark`` (item_id, text), in parts of at most ``MOST_BYTES`` of text or one item."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    deals = 1 if size <= MOST_BYTES else -(-2 * size // MOST_BYTES)  # about half a part each
    for deal in range(deals):
        dealt = benchmark if deals == 1 else benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(deals)) == deal)
        rows, held = [], 0
        for item, text, n_bytes in dealt.select("item_id", "text", F.coalesce(F.octet_length("text"), F.lit(0))).collect():
            if rows and held + n_bytes > MOST_BYTES:
                yield Phrases.of([r[0] for r in rows], [r[1] for r in rows], window)
                rows, held = [], 0
            rows.append((item, text))
            held += n_bytes
        if rows or deals == 1:
            yield Phrases.of([r[0] for r in rows], [r[1] for r in rows], window)


HITS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("low", T.LongType()), T.StructField("high", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def hits(text: str | Column, phrases: Phrases) -> Column:
    """Column expression: words of a text, spans of words inside benchmark windows, and the items found.

    An item without an id is searched but not named.  A null text has no words.
    """

    @F.arrow_udf(HITS)
    def scan(texts: pa.Array) -> pa.Array:
        out: tuple[list, list, list] = ([], [], [])
        for block in blocks(iter([pa.record_batch([texts], ["text"])]), "text"):
            words = Words.of(block.column(0), ALPHANUMERIC, lower=True)
            start, length, item = phrases.find(words)
            hit = covered(start, start + length, len(words))
            edges = np.zeros(len(words) + 1, bool)
            edges[words.first] = True  # a span over two texts is one in each
            low = np.flatnonzero(hit & (edges[:-1] | ~np.concatenate([[False], hit])[:-1]))
            high = np.flatnonzero(hit & (edges[1:] | ~np.concatenate([hit, [False]])[1:])) + 1
            spans: dict[int, list] = {}
            text_of = np.searchsorted(words.first, low, side="right") - 1
            for i, a, b in zip(text_of.tolist(), (low - words.first[text_of]).tolist(), (high - words.first[text_of]).tolist(), strict=True):
                spans.setdefault(i, []).append({"low": a, "high": b})
            named: dict[int, set] = {}
            pairs = np.unique(np.stack([np.searchsorted(words.first, start, side="right") - 1, item]), axis=1)
            for text_number, i in pairs.T.tolist():
                named.setdefault(text_number, set()).add(phrases.item_ids[i])
            out[0].extend(np.diff(words.first).tolist())
            out[1].extend(spans.get(i, []) for i in range(block.num_rows))
            out[2].extend(sorted(named.get(i, set()) - {None}) for i in range(block.num_rows))
        span = pa.struct([("low", pa.int64()), ("high", pa.int64())])
        return pa.StructArray.from_arrays([pa.array(out[0], pa.int64()), pa.array(out[1], pa.list_(span)), pa.array(out[2], pa.list_(pa.string()))], HITS.names)

    return scan(text)


def with_hits(docs: DataFrame, benchmark: DataFrame, name: str, window: int = 10) -> DataFrame:
    """``docs`` (text) with the ``hits`` of the whole benchmark in a new column ``name``.

    Each part of the benchmark is a pass over the texts as they came, so that a
    task holds one part at a time; spans and items of all parts are put together.
    """
    for number, phrases in enumerate(benchmark_parts(benchmark, window)):
        found = hits("text", phrases)
        if not number:
            docs = docs.withColumn(name, found)
            continue
        docs = stored(docs, "benchmark-hits")
        both = lambda field: F.concat(F.col(name)[field], found[field])
        docs = docs.withColumn(name, F.struct(
            F.col(name)["n_words"].alias("n_words"), F.array_distinct(both("spans")).alias("spans"), F.array_sort(F.array_distinct(both("items"))).alias("items"),
        ))
    return docs


def hit_words(spans: Column) -> Column:
    """How many words lie in at least one of ``spans``."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words"))

    def add(done: Column, span: Column) -> Column:
        end = F.greatest(done["end"], span["high"])
        return F.struct(end.alias("end"), (done["words"] + end - F.greatest(done["end"], span["low"])).alias("words"))

    return F.aggregate(F.array_sort(spans), start, add)["words"]


def without_hits(text: str | Column, spans: Column) -> Column:
    """Column expression: the text with the words of ``spans`` cut out, a line break in place of each passage."""

    @F.arrow_udf(T.StringType())
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out: list[str | None] = texts.to_pylist()
        for i in np.flatnonzero(np.asarray(pa.compute.fill_null(pa.compute.list_value_length(spans), 0))).tolist():
            words = Words.of(texts.slice(i, 1), ALPHANUMERIC, lower=True)
            low, high = (np.array([span[side] for span in spans[i].as_py()], np.int64) for side in ("low", "high"))
            hit = np.concatenate([[False], covered(low, high, len(words)), [False]])
            first, last = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(hit[:-1] & ~hit[1:]) - 1
            data, pieces, at = out[i].encode(), [], 0
            for a, b in zip(words.start[first].tolist(), words.end[last].tolist(), strict=True):
                pieces.append(data[at:a])
                at = b
            out[i] = b"\n".join([*pieces, data[at:]]).decode()
        return pa.array(out, pa.string())

    return cut(text, spans)
