import random
import re

import numpy as np
import xxhash

from tests.llm.samples import documents, odd_texts, sentence
from tidyspark.llm.simhash import link, near_duplicates, text_fingerprint, without_near_duplicates


def fingerprint_by_bits(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups_by_comparing_all(prints: list[int], keys: list) -> list:
    label = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    label[i] = label[j] = min(label[i], label[j])
    least = {g: min((k for k, x in zip(keys, label, strict=True) if x == g and k is not None), default=None) for g in set(label)}
    return [least[g] for g in label]


def near_texts(rng: random.Random) -> list[str]:
    base = sentence(rng, 300).split()
    return [" ".join(base[:i] + [f"new{i}"] + base[i + 1 :]) for i in range(0, 60, 2)]


def test_fingerprints():
    rng = random.Random(5)
    for text in [*odd_texts(rng), *near_texts(rng)[:3], "A B  c\x1fd e", "a a a a a a", sentence(rng, 700)]:
        assert text_fingerprint(text) == fingerprint_by_bits(text)


def test_groups_equal_those_of_comparing_all_pairs(spark):
    rng = random.Random(6)
    texts = [*near_texts(rng), *odd_texts(rng), *[sentence(rng, 30) for _ in range(20)], "One", None]
    ids: list[int | None] = rng.sample(range(1000), len(texts))
    ids[3], ids[5] = None, ids[4]
    docs = documents(spark, texts, ids)
    rows = near_duplicates(docs).collect()
    expected = groups_by_comparing_all([fingerprint_by_bits(t) for t in texts], ids)
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(((r.doc_id, r.component_id) for r in rows), key=key) == sorted(zip(ids, expected, strict=True), key=key)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected))


def test_many_fingerprints_around_one(spark):
    """A crowd larger than one tile, all within two bits of a centre."""
    centre = 0x0123456789ABCDEF
    crowd = {centre ^ (1 << a) ^ (1 << b) for a in range(64) for b in range(64)}
    values = np.array([*crowd, ~centre & (1 << 64) - 1], np.uint64).view(np.int64).tolist()
    links = link(spark.createDataFrame([(v,) for v in values], "print long")).collect()
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in links:
        assert ((a ^ b) & (1 << 64) - 1).bit_count() <= 4
        root[find(a)] = find(b)
    assert len({find(v) for v in values}) == 2


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
