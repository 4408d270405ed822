import hashlib
import math
import random
import re
import zlib
from collections import Counter

from tests.llm.samples import documents, odd_texts, sentence
from tidyspark.llm.resampling import resample

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text: str | None, sizes: tuple[int, int], buckets: int) -> tuple[int, list[int]]:
    lowered = "".join(x.lower() if x.isascii() else x for x in text or "")
    words = WORD.findall(lowered)
    runs = [" ".join(words[i : i + n]) for n in range(sizes[0], sizes[1] + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]


def expected(texts: dict, target: list, sizes: tuple[int, int], buckets: int, least: int, percent: int, seed: int) -> dict:
    """The same by plain loops over all documents."""
    found = {i: features(t, sizes, buckets) for i, t in texts.items()}
    s = Counter(x for _, f in found.values() for x in f)
    t = Counter(x for text in target for x in features(text, sizes, buckets)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    scores = {}
    for i, (_, own) in found.items():
        weight = sum(gain[x] for x in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        scores[i] = len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    order = sorted((i for i in texts if found[i][0] >= least), key=lambda i: (-scores[i][2], i))
    ranks = {i: n + 1 for n, i in enumerate(order[: percent * len(order) // 100])}
    return {i: (*scores[i], ranks.get(i)) for i in texts}


def test_equals_plain_loops(spark):
    rng = random.Random(3)
    texts = [sentence(rng, rng.randrange(60), 40 if i % 5 else 400).replace("w1", "É, W") for i in range(400)] + odd_texts(rng) + ["same words"] * 5
    target = [sentence(rng, 30, 40) for _ in range(20)] + [None, ""]
    goal = spark.createDataFrame(list(enumerate(target)), "item_id long, text string")
    for sizes, percent in (((1, 1), 10), ((1, 3), 50), ((2, 2), 100)):
        rows = resample(documents(spark, texts), goal, sizes=sizes, buckets=97, least_words=20, percent=percent, seed=7).collect()
        assert {r.doc_id: tuple(r)[1:] for r in rows} == expected(dict(enumerate(texts)), target, sizes, 97, 20, percent, 7)


def test_draws_what_resembles_the_target(spark):
    rng = random.Random(4)
    texts = [" ".join(f"{'ab'[i % 2]}{rng.randrange(50)}" for _ in range(40)) for i in range(200)]
    goal = spark.createDataFrame([(i, " ".join(f"a{i}" for i in range(50))) for i in range(50)], "item_id long, text string")
    drawn = resample(documents(spark, texts), goal, sizes=(1, 1), buckets=200, percent=25).where("rank IS NOT NULL").collect()
    assert len(drawn) == 50 and sum(r.doc_id % 2 == 0 for r in drawn) >= 40


def test_repeated_rows_and_nothing(spark):
    goal = spark.createDataFrame([], "item_id long, text string")
    assert resample(documents(spark, []), goal).count() == 0
    rows = resample(documents(spark, ["a b c"] * 3, ids=[1, 1, None]), goal, least_words=1, percent=100).collect()
    assert sorted(r.rank for r in rows) == [1, 2, 3]
