import random
import re
from collections import Counter

from tests.llm.samples import documents, odd_texts
from tidyspark.llm import spelling
from tidyspark.llm.spelling import count_words, spelling_variants


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int], times: int = 5) -> dict[str, tuple]:
    near = {a: [b for b in counts if one_edit_apart(a, b)] for a in counts}
    form = {}
    for a, others in near.items():
        best = min(others, key=lambda b: (-counts[b], b), default=None)
        if best and counts[best] >= times * counts[a]:
            form[a] = best
    out = {}
    for a in counts:
        root = a
        while root in form:
            root = form[root]
        out[a] = (form.get(a), root, counts[a], len(near[a]), counts[form[a]] if a in form else None)
    return out


def some_words(rng: random.Random, n: int) -> dict[str, int]:
    """Words from few letters, many of them one edit apart, with counts that make chains of forms."""
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(6, 11))) for _ in range(n)}
    for word in list(words)[: n // 3]:
        at = rng.randrange(len(word))
        words |= {word[:at] + "z" + word[at:], word[:at] + word[at + 1 :], word[:at] + "y" + word[at + 1 :]}
    return {w: 5 ** rng.randrange(1, 6) + rng.randrange(3) for w in words if len(w) >= 6}


def test_finds_all_near_words(spark, monkeypatch):
    counts = some_words(random.Random(5), 400) | {"x" * 5000: 9, "x" * 5001: 99, "ßtraße": 7}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    for list_words in (2, 10_000):  # with long grams and with the shortest only
        monkeypatch.setattr(spelling, "LIST_WORDS", list_words)
        assert {r.word: tuple(r)[1:] for r in spelling_variants(rows).collect()} == expected(counts)


def test_counts_words_of_whole_texts(spark):
    rng = random.Random(6)
    texts = ["Éléphant ÉLÉPHANT éléphant", "word_w1thin-dashes dashes DASHES"] * 3 + odd_texts(rng)
    found = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", "".join(x.lower() if x.isascii() else x for x in t or "")))
    want = {w: n for w, n in found.items() if len(w) >= 6 and n >= 3}
    assert {r.word: r.n for r in count_words(documents(spark, texts), 6, 3).collect()} == want


def test_nothing(spark):
    assert spelling_variants(count_words(documents(spark, []))).count() == 0
    assert [tuple(r) for r in spelling_variants(spark.createDataFrame([("lonely", 5)], "word string, n long")).collect()] == [("lonely", None, "lonely", 5, 0, None)]
