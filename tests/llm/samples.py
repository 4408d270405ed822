"""Small made-up documents with the oddities that every operator has to bear."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, _TASK string"


def sentence(rng: random.Random, n: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def odd_texts(rng: random.Random) -> list[str | None]:
    """Null, empty and blank texts, one very long word, a very long text, and non-ASCII letters."""
    return [None, "", " \t\n", "x" * 30_000, sentence(rng, 20_000), "Ünï cödé wörds ßtay", "one", "one"]


def documents(spark, texts: list[str | None], ids: list[int | None] | None = None, sources: list[str | None] | None = None):
    """A documents table; two further columns have names that operators might use themselves."""
    ids = ids if ids is not None else list(range(len(texts)))
    sources = sources if sources is not None else ["s"] * len(texts)
    rows = [(i, t, None, s, len(t) if t is not None else None, "x", "y") for i, t, s in zip(ids, texts, sources, strict=True)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
