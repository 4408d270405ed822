import random

import numpy as np
import pyarrow as pa

import tidyspark.llm.substrings as substrings
from tests.llm.samples import documents, odd_texts, sentence
from tidyspark.llm.substrings import sort_tile, without_repeated_strings
from tidyspark.llm.suffixes import suffix_array


def test_suffix_array():
    rng = random.Random(19)
    for _ in range(500):
        text = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(30))]
        assert suffix_array(np.array(text, np.int64)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def by_remembering_all_strings(texts: list[str | None], ids: list, window: int) -> list[tuple]:
    seen: dict[bytes, tuple] = {}
    place = lambda i, start: (ids[i] is None, ids[i] or 0, start)
    data = [(t or "").encode() for t in texts]
    for i, text in enumerate(data):
        for k in range(len(text) - window + 1):
            string = text[k : k + window]
            seen[string] = min(seen.get(string, place(i, k)), place(i, k))
    out = []
    for i, text in enumerate(data):
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - window + 1):
            if seen[text[k : k + window]] < place(i, k):
                gone[k : k + window] = True
        kept = bytes(b for b, g in zip(text, gone[:-1], strict=True) if not g)
        out.append((ids[i], len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept))
    return out


def test_equals_remembering_all_strings(spark, monkeypatch):
    rng = random.Random(20)
    shared = [sentence(rng, n, 60) for n in (20, 26, 33, 60)] + ["é" * 49 + "x", "é" * 50, "ü" * 120]
    texts: list[str | None] = [f"{sentence(rng, rng.randrange(30))}{rng.choice(shared)}{sentence(rng, rng.randrange(30))}" for _ in range(40)]
    texts += [rng.choice(shared)[rng.randrange(9) :] for _ in range(12)]
    texts += [t[:4000] if t else t for t in odd_texts(rng)]
    texts += ["a" * 99, "a" * 100, "b" * 101, "ab" * 120, f"{shared[3]} x {shared[3]}", *texts[:3], texts[0]]
    ids: list[int | None] = rng.sample(range(1000), len(texts))
    ids[0] = None
    key = lambda r: (r[0] is None, r[0] or 0)
    expected = sorted(by_remembering_all_strings(texts, ids, 100), key=key)
    for crowd in (2048, 5):  # all by suffix array, and frequent anchors in tiles
        monkeypatch.setattr(substrings, "CROWD", crowd)
        rows = without_repeated_strings(documents(spark, texts, ids)).collect()
        assert sorted(((*r[:4], bytes(r.kept)) for r in rows), key=key) == expected


def test_a_tile_gives_each_string_once():
    rng = random.Random(22)
    pieces = [f"{'q' * 80}{'anchor' * 4}{'r' * rng.randrange(40)}{rng.randrange(9)}".encode() for _ in range(300)]
    rows = pa.table({"id": range(300), "key": range(300), "start": pa.array([7] * 300, pa.int32()), "at": pa.array([80] * 300, pa.int32()), "piece": pieces})
    found = sort_tile(100, 24)(rows).to_pylist()
    first: dict[bytes, tuple] = {}
    places = [(i, k + 7, p[k : k + 100]) for i, p in enumerate(pieces) for k in range(len(p) - 99)]
    for i, k, string in places:
        first.setdefault(string, (i, k))
    assert sorted((r["id"], r["low"]) for r in found if r["string"] is not None) == sorted(first.values())
    later = {(r["key"], k) for r in found if r["string"] is None for k in range(r["low"], r["high"])}
    assert later == {(i, k) for i, k, _ in places} - set(first.values())


def test_repeated_rows_and_empty_table(spark):
    text = sentence(random.Random(21), 60)
    rows = without_repeated_strings(documents(spark, [text, text, text], [1, 1, 2])).collect()
    assert sorted((r.doc_id, r.n_removed) for r in rows) == [(1, 0), (1, 0), (2, len(text))]
    assert without_repeated_strings(documents(spark, [])).count() == 0
