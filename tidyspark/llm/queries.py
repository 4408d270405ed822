"""Entry points: one function of (spark, data_dir) per corpus job.

``data_dir`` holds the Parquet tables documents (doc_id, text, lang, source,
n_chars), labels (doc_id, quality, toxic), benchmark (item_id, text) and
embeddings (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.llm import bytepairs, decontaminate, embeddings, licenses, mixing, passages, personal, quality, resampling, sharding, simhash, substrings
from tidyspark.llm.tables import stored


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: str = "doc_id"):
    """Documents whose labels a model never sees: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def shard_documents(spark: SparkSession, data_dir: str, n_shards: int = 24) -> DataFrame:
    """Each document's shard, its place there, and its shard once one more is appended."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of("doc_id", n_shards).alias("shard"),
        sharding.shard_of("doc_id", n_shards + 1).alias("grown_shard"),
    )
    return sharding.with_slots(rows, "shard").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def score_quality(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Every document's quality score; a quarter of the labels is held out to measure it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs.where(~held_out()), _table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.score_of("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=4, distance=4)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = decontaminate.with_hits(_table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark"), "found", window=10)
    return found.withColumn("n_hit", decontaminate.hit_words(F.col("found.spans"))).select(
        "doc_id", "found.n_words", "n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of each document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count().alias("size"))
    sized = stored(docs, "sizes")
    plan = mixing.mixing_plan(sized.withColumnRenamed("doc_id", "key"), mixing.source_targets(sized))
    mixed = mixing.with_copies(sized, plan)
    return mixed.select("doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * F.col("mix.copies")).alias("taken"))


def group_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's count of near-duplicates and group."""
    return embeddings.near_vectors(_table(spark, data_dir, "embeddings"), threshold=0.93)


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of each document."""
    found = licenses.scan_licenses(_table(spark, data_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that repeat anywhere."""
    cut = passages.without_repeated_passages(_table(spark, data_dir, "documents"), window=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def find_document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: how many base spans of each kind, and all spans."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal.find_personal_data(docs, personal.fit_trees(docs))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(personal.KINDS)],
        F.sha2(personal.spans_text("base"), 256).alias("base_sha256"), personal.spans_text("spans").alias("spans"),
    )


def cut_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once strings of 100 bytes stay only where they first occur."""
    cut = substrings.without_repeated_strings(_table(spark, data_dir, "documents"), window=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def encode_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Each document's tokens under a byte-pair vocabulary, and the text they stand for, as checksums."""
    encoded = bytepairs.encode_texts(_table(spark, data_dir, "documents"), bytepairs.Vocabulary.from_file(vocabulary))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def draw_benchmark_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight and rank in a draw of the tenth that resembles the benchmark's wording most."""
    docs, target = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    return resampling.resample(docs, target, sizes=(1, 1), buckets=10_000, least_words=20, percent=10, seed=2024)
