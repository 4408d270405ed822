"""Words of many texts at once, as numpy arrays over one UTF-8 buffer.

Arrow hands a task its texts as one byte buffer with offsets.  ``Words`` finds
the words of all those texts without creating a Python object per word and
gives each word a 64-bit hash, from which the hash of any run of words follows
by two array look-ups.  Hashes are the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C13
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes of text that a task works on at a time; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
#: Lower-cases A-Z and leaves every other byte.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
#: Words are runs of anything but the six ASCII white-space characters.
SPACED = np.array([b not in (9, 10, 11, 12, 13, 32) for b in range(256)])
#: Words are runs of lower-case letters, digits and non-ASCII characters.
ALPHANUMERIC = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])

_powers_cache: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    known = _powers_cache.get(base)
    if known is None or len(known) < n:
        out = np.ones(1 << max(n - 1, 1).bit_length(), dtype=np.uint64)
        size, step = 1, base
        while size < len(out):
            out[size : 2 * size] = out[:size] * np.uint64(step)
            size, step = 2 * size, step * step & _MASK
        _powers_cache[base] = known = out
    return known[:n]


class RunHashes:
    """Hashes of any consecutive run of ``values``: equal runs, equal hashes."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _powers(_BASE, len(values)), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        inverse = _powers(_BASE_INVERSE, len(self.sums))
        return mix((self.sums[end] - self.sums[start]) * inverse[start] + (end - start).astype(np.uint64))

    def every(self, size: int) -> np.ndarray:
        """Hashes of the runs of ``size`` values from each place on."""
        n = max(len(self.sums) - size, 0)
        return mix((self.sums[size:] - self.sums[:n]) * _powers(_BASE_INVERSE, n) + np.uint64(size))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``block_bytes`` of text, so that a task's memory stays bounded."""
    for batch in batches:
        _, offsets = text_buffer(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + block_bytes, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


class Words:
    """The words of a block of texts.

    ``start`` and ``end`` are byte positions in ``data``; the words of text
    ``i`` are numbers ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray):
        self.data, self.offsets = data, offsets
        inside = is_word[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        filled = offsets[:-1] < offsets[1:]
        heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
        begins[heads], ends[tails] = inside[heads], inside[tails]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)

    @classmethod
    def of(cls, texts: pa.Array, is_word: np.ndarray, lower: bool = False) -> Words:
        data, offsets = text_buffer(texts)
        return cls(LOWER[data] if lower else data, offsets, is_word)

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self) -> np.ndarray:
        return RunHashes(BYTE_VALUE[self.data]).of(self.start, self.end)

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers starts[i] .. starts[i] + counts[i] - 1, for all i in turn."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - before, counts)


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in at least one of the half-open spans."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps)[:size] > 0
