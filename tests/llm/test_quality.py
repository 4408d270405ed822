import random

from pyspark.sql import functions as F

from tests.llm.samples import documents, odd_texts, sentence
from tidyspark.llm.quality import fit_quality


def made_up(rng: random.Random, good: bool) -> str:
    words = sentence(rng, rng.randrange(20, 200)).replace("w", "word").split()
    return " ".join(words) if good else " ".join(w.upper() + "$$$" for w in words)


def test_held_out_accuracy(spark):
    rng = random.Random(3)
    truth = [rng.random() < 0.8 for _ in range(400)]
    docs = documents(spark, [made_up(rng, t) for t in truth])
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(truth)], "doc_id long, quality int")
    model = fit_quality(docs.where("doc_id % 2 = 0"), labels)
    scored = docs.where("doc_id % 2 = 1").select("doc_id", model.score_of("text").alias("s")).collect()
    assert sum((r.s >= 0.7) == truth[r.doc_id] for r in scored) / len(scored) > 0.98


def test_odd_texts_and_labels(spark):
    rng = random.Random(4)
    texts = [*[made_up(rng, i % 2 == 0) for i in range(40)], *odd_texts(rng)]
    docs = documents(spark, texts)
    labels = [(i, int(i % 2 == 0)) for i in range(40)] + [(0, 0), (1, None), (None, 1), (41, None)]  # 0 contradicts itself
    model = fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    scores = [r.s for r in docs.select(model.score_of("text").alias("s")).collect()]
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)


def test_missing_classes(spark):
    docs = documents(spark, ["a b", "c d"])
    for given, expected in (([], 0.5), ([(0, 1)], 1.0), ([(0, 0)], 0.0)):
        model = fit_quality(docs, spark.createDataFrame(given, "doc_id long, quality int"))
        assert docs.agg(F.min(model.score_of("text"))).first()[0] == expected
    assert documents(spark, []).select(model.score_of("text")).count() == 0
