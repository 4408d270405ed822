import random

import corpus_pipeline
from tests.llm.samples import documents, odd_texts, sentence
from tidyspark.llm.queries import held_out


def test_every_stage_takes_effect(spark, workdir):
    rng = random.Random(22)
    passage = sentence(rng, 30)
    good = [sentence(rng, 80) for _ in range(60)]
    texts = [*good, *[sentence(rng, 80).upper().replace(" ", "$$$ ") for _ in range(30)], good[0], f"{sentence(rng, 60)} {passage} {sentence(rng, 60)}", *odd_texts(rng)]
    docs = documents(spark, texts, sources=[None if i % 7 == 0 else f"s{i % 3}" for i in range(len(texts))])
    docs.write.parquet(f"{workdir}/documents.parquet")
    labels = [(i, int(i < 60)) for i in range(90)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, workdir)
        assert kept.columns == docs.columns
    rows = corpus_pipeline.run(spark, workdir).collect()
    ids = {r.doc_id for r in rows}
    assert ids and not ids & set(range(60, 91)), "poor texts and the later copy go"
    assert not any(passage in r.text for r in rows)
    assert all(0 <= r.shard < 24 for r in rows)


def test_held_out_is_a_quarter(spark):
    share = spark.range(4000).withColumnRenamed("id", "doc_id").where(held_out()).count() / 4000
    assert 0.2 < share < 0.3
