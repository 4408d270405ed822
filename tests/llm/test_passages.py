import random
from collections import Counter

from tests.llm.samples import documents, odd_texts, sentence
from tidyspark.llm.passages import without_repeated_passages


def by_counting_all_windows(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for words in split:
        gone = {j for i in range(len(words) - window + 1) if seen[tuple(words[i : i + window])] > 1 for j in range(i, i + window)}
        out.append((len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return out


def check(spark, texts, ids=None):
    docs = documents(spark, texts, ids)
    expected = by_counting_all_windows(texts, 35)
    rows = without_repeated_passages(docs).collect()
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(map(tuple, rows), key=key) == sorted(((i, *e) for i, e in zip(ids or range(len(texts)), expected, strict=True)), key=key)


def test_equals_counting_all_windows(spark):
    rng = random.Random(15)
    shared = [sentence(rng, n) for n in (34, 35, 36, 50, 120)]
    texts: list[str | None] = [f"{sentence(rng, rng.randrange(40))} {rng.choice(shared)} {sentence(rng, rng.randrange(60))}" for _ in range(40)]
    texts += [" ".join(rng.choice(shared).split()[rng.randrange(9) :]) for _ in range(12)]
    texts += [*odd_texts(rng), *shared, shared[3].replace(" ", "\n"), "la " * 34, "la " * 35, "la " * 90, "do re " * 40, f"{shared[4]} x {shared[4]}"]
    texts += [texts[0]] * 3
    check(spark, texts)


def test_null_and_repeated_keys(spark):
    rng = random.Random(16)
    a, b = sentence(rng, 60), sentence(rng, 60)
    check(spark, [a, a, b, f"x {a}", b[:-3], None], [None, None, 5, 5, 6, 6])


def test_empty_table(spark):
    assert without_repeated_passages(documents(spark, [])).count() == 0
