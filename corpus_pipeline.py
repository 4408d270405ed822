"""From raw documents to sharded training documents, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.llm import decontaminate, mixing, quality, sharding, simhash
from tidyspark.llm.queries import held_out
from tidyspark.llm.tables import stored, unused_name


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones among them, scores 0.7 or more.

    Where no label of poor quality is known, nothing is dropped.
    """
    model = quality.fit_quality(docs.where(~held_out()), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs if model.bad is None else docs.where(model.score_of("text") >= 0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    return simhash.without_near_duplicates(docs, shingle=4, distance=4)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with benchmark passages cut out of their texts."""
    hits = unused_name(docs, "hits")
    found = decontaminate.with_hits(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), hits)
    # written first: searching and cutting in one stage would take two Python workers a core
    found = stored(found, "benchmark-hits")
    kept = found.withColumn("text", decontaminate.without_hits("text", F.col(hits)["spans"])).drop(hits)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mixing.mix(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with the training shard, 0 to 23, that each belongs to."""
    return sharding.with_shard(docs, 24)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
