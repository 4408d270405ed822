import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import tidyspark.llm.decontaminate as decontaminate
from tests.llm.samples import documents, odd_texts, sentence
from tidyspark.llm.decontaminate import FMIndex, hit_words, with_hits, without_hits

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split(text: str | None) -> list[str]:
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_looking_everywhere(text: str | None, items: list[tuple[int | None, str | None]]) -> tuple[int, int, list[str]]:
    words, hit, found = split(text), set(), set()
    for item, item_text in items:
        item_words = split(item_text)
        windows = [item_words[i : i + 10] for i in range(max(len(item_words) - 9, 1))] if item_words else []
        for window in windows:
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(found)


def test_index_counts_and_locates():
    rng = np.random.default_rng(7)
    for size, symbols in ((1, 2), (50, 2), (400, 3), (3000, 40)):
        text = rng.integers(0, symbols, size)
        patterns = rng.integers(1, symbols + 1, (30, 3))
        lengths = rng.integers(1, 4, 30)
        index = FMIndex(text)
        low, high = index.search(patterns, lengths)
        for p, n, a, b in zip(patterns, lengths, low, high, strict=True):
            places = [i for i in range(size - n + 1) if (text[i : i + n] == p[:n]).all()]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == places


@pytest.mark.parametrize("most_bytes", [decontaminate.MOST_BYTES, 400])  # at once, and in parts
def test_leaks_equal_a_plain_search(spark, monkeypatch, most_bytes):
    monkeypatch.setattr(decontaminate, "MOST_BYTES", most_bytes)
    rng = random.Random(8)
    items = [(i, sentence(rng, n, 60)) for i, n in enumerate((40, 25, 10, 9, 3, 11))]
    items += [(2, items[2][1]), (None, sentence(rng, 12)), (7, None), (8, "--"), (9, "Solo")]
    parts = [t for _, t in items if t]
    texts = [f"{sentence(rng, 30, 60)}. {rng.choice(parts).upper()}, {sentence(rng, 5, 60)}" for _ in range(40)]
    texts += [*odd_texts(rng), *parts, parts[0][5:-7], "solo,solo", " ".join(parts)]
    docs = documents(spark, texts)
    hits = with_hits(docs, spark.createDataFrame(items, "item_id long, text string"), "hits")
    spans = F.col("hits.spans")
    rows = hits.select("doc_id", "hits.n_words", hit_words(spans).alias("n_hit"), "hits.items", without_hits("text", spans).alias("text")).collect()
    found = {r.doc_id: r for r in rows}
    cut = {r.doc_id: r.text for r in rows}
    for i, text in enumerate(texts):
        n_words, n_hit, named = by_looking_everywhere(text, items)
        assert (found[i].n_words, found[i].n_hit, list(found[i]["items"])) == (n_words, n_hit, named)
        assert len(split(cut[i])) == n_words - n_hit
        assert n_hit or cut[i] == text


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert with_hits(documents(spark, ["a b"]), nothing, "hits").select(hit_words(F.col("hits.spans")).alias("n")).first().n == 0
    assert with_hits(documents(spark, []), nothing, "hits").count() == 0
