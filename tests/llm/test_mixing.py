import random

from tests.llm.samples import documents, odd_texts, sentence
from tidyspark.llm.mixing import mix, mixing_plan, source_targets, with_copies, word_count


def shares(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Shares by handing out the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, full, left = dict.fromkeys(names, 0.0), set(), float(sum(sizes.values()))
    while left > 1e-6 and len(full) < len(names):
        total = sum(weight[s] for s in names if s not in full)
        for s in names:
            if s not in full:
                target[s] += left * weight[s] / total
        left = 0.0
        for s in names:
            if s not in full and target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                full.add(s)
    return target


def test_targets_and_taken_words(spark):
    rng = random.Random(9)
    sources = [rng.choice(["a", "a", "a", "b", "B", "é", None]) for _ in range(600)] + ["tiny", "none"] + [None] * 8
    texts = [sentence(rng, rng.randrange(1, 60)) for _ in range(601)] + [""] + odd_texts(rng)
    docs = documents(spark, texts, sources=sources)
    sized = docs.select("doc_id", "source", word_count().alias("size")).cache()
    sizes: dict = {}
    for r in sized.collect():
        assert r.size == len((texts[r.doc_id] or "").split())
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    plan = mixing_plan(sized.withColumnRenamed("doc_id", "key"), source_targets(sized))
    rows = with_copies(sized, plan).collect()
    assert len(rows) == len(texts)
    expected = shares(sizes)
    for source, size in sizes.items():
        own = [r for r in rows if r.source == source]
        assert all(r.mix.source_size == size and abs(r.mix.target - expected[source]) < 1e-3 for r in own)
        assert all(0 <= r.mix.copies <= 3 for r in own)
        assert abs(sum(r.size * r.mix.copies for r in own) - expected[source]) <= max(r.size for r in own)
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {r.doc_id: r.mix.copies for r in rows if r.size and r.mix.copies}


def test_long_documents_can_expect_fewer_copies(spark):
    rng = random.Random(12)
    texts = [sentence(rng, 8 if i % 2 else 128) for i in range(600)]
    sources = ["big"] * 400 + ["small"] * 200  # the small source is to be repeated, so of the big one a part stays out
    docs = documents(spark, texts, sources=sources)
    sized = docs.select("doc_id", "source", word_count().alias("size"))
    plan = mixing_plan(sized.withColumnRenamed("doc_id", "key"), source_targets(sized, weights=(1, 2)))
    rates = {r.source: r.rates for r in plan.collect()}
    for source in ("big", "small"):
        short, long = rates[source][3], rates[source][7]
        assert abs(short / long - 2) < 1e-9 or short == 3 > long
    taken = {size: [r.mix.copies for r in with_copies(sized, plan).where(f"source = 'big' AND size = {size}").collect()] for size in (8, 128)}
    for size, length in ((8, 3), (128, 7)):
        assert abs(sum(taken[size]) / 200 - rates["big"][length]) < 0.1


def test_columns_named_like_helpers(spark):
    docs = documents(spark, ["a b c", "d e f g"]).withColumnsRenamed({"shard": "_source", "_TASK": "_plan"})
    assert mix(docs).columns == docs.columns


def test_empty_table_and_no_words(spark):
    assert mix(documents(spark, [])).count() == 0
    assert mix(documents(spark, [None, ""])).count() == 0
