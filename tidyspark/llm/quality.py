"""Score document quality with a regularised quadratic discriminant.

Every text is described by a few statistics, transformed so that they are
roughly normal.  Each class gets a mean and a covariance shrunk towards a
diagonal one; the score compares the two Gaussian log-densities, whose
Mahalanobis distances use Cholesky factors computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyspark.llm.words import SPACED, Words, blocks

STATISTICS = ("words", "word_length", "symbols", "capitals", "digits", "distinct_words", "echoes", "symbol_words")

_SYMBOL = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) not in ".,;:'\"()-" for b in range(256)])
_CAPITAL = np.array([65 <= b <= 90 for b in range(256)])
_LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 for b in range(256)])
_DIGIT = np.array([48 <= b <= 57 for b in range(256)])


def _log_share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """A share on a scale that tells 0, 1 % and 10 % apart, for texts of any length."""
    return np.log(part / np.maximum(whole, 1) + 0.01)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; null is an empty text."""
    words = Words.of(texts, SPACED)
    offsets, first = words.offsets, words.first

    def within(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return np.diff(sums[bounds]).astype(float)

    n_bytes, n_words = np.diff(offsets).astype(float), np.diff(first).astype(float)
    hashes, text_of = words.hashes(), words.text_of()
    # 40 bits of the hash tell the words of one text apart well enough for a statistic
    keys = np.sort(text_of.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24))
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[1:] != keys[:-1]
    distinct = np.bincount((keys[fresh] >> np.uint64(40)).astype(np.int64), minlength=len(n_words)).astype(float)
    echo = np.zeros(len(hashes), bool)
    echo[1:] = (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])
    symbol = _SYMBOL[words.data]
    marked = symbol[words.end - 1] if len(words) else np.zeros(0, bool)
    letters = within(_LETTER[words.data], offsets)
    return np.column_stack([
        np.log1p(n_words),
        np.log1p(n_bytes / np.maximum(n_words, 1)),
        _log_share(within(symbol, offsets), n_bytes),
        _log_share(within(_CAPITAL[words.data], offsets), letters),
        _log_share(within(_DIGIT[words.data], offsets), n_bytes),
        (distinct + 20) / (n_words + 20) ** 0.9,
        _log_share(within(echo, first), n_words + 30),
        _log_share(within(marked, first), n_words),
    ])


def _by_block(texts: pa.Array, width: int, f) -> np.ndarray:
    # the statistics need some 50 bytes of memory for each byte of text
    parts = [f(b.column(0)) for b in blocks(iter([pa.record_batch([texts], ["text"])]), "text", 1 << 20)]
    return np.concatenate(parts) if parts else np.zeros((0, width))


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def statistics(texts: pa.Array) -> pa.Array:
    values = _by_block(texts, len(STATISTICS), text_statistics)
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS), values.ravel())


@dataclass
class Gaussian:
    """A class's share of the documents, its mean, and the inverse Cholesky factor of its covariance."""

    share: float
    mean: np.ndarray
    whiten: np.ndarray

    @classmethod
    def fit(cls, share: float, n: float, sums: np.ndarray, products: np.ndarray, shrinkage: float) -> Gaussian:
        mean = sums / n
        covariance = products / n - np.outer(mean, mean)
        spread = np.diag(np.maximum(np.diag(covariance), 1e-4))
        covariance = (1 - shrinkage) * covariance + shrinkage * spread + 1e-3 * np.eye(len(mean))
        return cls(share, mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, x: np.ndarray) -> np.ndarray:
        distance = (((x - self.mean) @ self.whiten.T) ** 2).sum(axis=1)
        return np.log(self.share) + np.log(np.diag(self.whiten)).sum() - distance / 2


@dataclass
class QualityModel:
    """``good`` and ``bad`` are None where no label of that class was given."""

    good: Gaussian | None
    bad: Gaussian | None

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality: 1 or 0 where only one class is known, 0.5 where none is."""
        if self.good is None or self.bad is None:
            return np.full(len(x), 0.5 if self.good is self.bad else float(self.good is not None))
        return 1 / (1 + np.exp(np.clip(self.bad.log_density(x) - self.good.log_density(x), -700, 700)))

    def score_of(self, text: str | Column = "text") -> Column:
        """Column expression: the score of a text."""

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return pa.array(_by_block(texts, 1, lambda t: self.score(text_statistics(t))).ravel(), pa.float64())

        return score(text)


def fit_quality(docs: DataFrame, labels: DataFrame, shrinkage: float = 0.1) -> QualityModel:
    """Fit on all rows of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality 0 or 1) marks.

    A document with contradicting labels, or with none but nulls, is left out.
    Only sums over the labelled documents reach the driver.
    """
    agreed = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("_low"), F.max("quality").alias("_high"))
    agreed = agreed.where("_low = _high").select("doc_id", F.col("_low").alias("_quality"))
    described = docs.select("doc_id", statistics("text").alias("_x")).join(agreed, "doc_id")
    width = range(len(STATISTICS))
    x = [F.col("_x")[i] for i in width]
    sums = [F.sum(x[i]) for i in width] + [F.sum(x[i] * x[j]) for i in width for j in width if j <= i]
    found = {}
    for row in described.groupBy("_quality").agg(F.count(F.lit(1)), *sums).collect():  # two rows
        products = np.zeros((len(STATISTICS),) * 2)
        products[np.tril_indices(len(STATISTICS))] = row[2 + len(STATISTICS) :]
        products += np.tril(products, -1).T
        found[row[0]] = row[1], np.array(row[2 : 2 + len(STATISTICS)]), products
    total = sum(n for n, _, _ in found.values())
    fitted = {k: Gaussian.fit(n / total, n, s, p, shrinkage) for k, (n, s, p) in found.items()}
    return QualityModel(good=fitted.get(1), bad=fitted.get(0))
