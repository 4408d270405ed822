"""Mix sources to target shares by Pareto order sampling.

Each source gets a number of words to contribute.  Its documents share them
unequally: the longer a document, the fewer copies it can expect, so that a few
very long ones don't fill the source's part of the mix.  The whole part of that
number is taken for certain, the rest is the document's inclusion probability.
Documents are ranked by their random odds divided by their inclusion odds, and each
source takes the lowest ranks until its remaining words are used up.  Random numbers are hashes,
so a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyspark.llm.tables import stored, unused_name

#: Ranks are first added up in this many steps, then row by row within one step.
RANK_STEPS = 1 << 14


def word_count(text: str | Column = "text") -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    spaced = F.regexp_replace(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), r"[^\x20\x09-\x0D]+", "w")
    return F.length(F.translate(spaced, " \t\n\r\x0b\x0c", "")).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """(source, source_size, target): the words each source should contribute.

    Sources in code-point order, null last, have the ``weights`` in turn and
    share the words of all documents.  No target exceeds ``most`` times the
    source's size; what is cut off goes to the other sources by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))  # one row per source
    sources = stored(
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))), "sources"
    )
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share = 0.0
    while True:
        full = F.col("source_size") * most <= F.col("weight") * share
        taken, open_weight = sources.agg(
            F.sum(F.when(full, F.col("source_size") * most).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))
        ).first()
        if not open_weight or (total - taken) / open_weight <= share:
            break
        share = (total - taken) / open_weight
    target = F.least(F.col("source_size") * float(most), F.col("weight") * F.lit(float(share)))
    return sources.select("source", "source_size", target.alias("target"))


def _rank(key: Column, part: Column) -> Column:
    """Random odds over inclusion odds, brought from 0 .. infinity to 0 .. 1 in the same order."""
    chance = (F.xxhash64(F.lit("mix"), key).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    odds = lambda p: p / (1 - p)
    ratio = odds(chance) / odds(part)
    return F.when(part > 0, ratio / (1 + ratio)).otherwise(1.0)


def _length(size: Column) -> Column:
    """Documents from 2 ** n words up to twice as many are of length n."""
    return F.when(size > 0, F.floor(F.log2(size)).cast("int"))


def document_rates(sized: DataFrame, targets: DataFrame, most: int = 3, favour: float = 0.25) -> DataFrame:
    """``targets`` with ``rates``: by length, how many copies a document can expect, and ``rest``: the words beyond whole copies.

    A document twice as long can expect 2 ** -``favour`` times the copies, none
    more than ``most``, and all together come to their source's target.
    """
    lengths = sized.groupBy(F.col("source").alias("_source"), _length(F.col("size")).alias("_length")).agg(F.sum("size").alias("_words")).where("_length IS NOT NULL")
    share = F.pow(F.lit(2.0), F.col("_length") * -favour)
    by_length = Window.partitionBy("source").orderBy("_length")  # at most one row per source and power of two
    full = F.coalesce(F.sum("_words").over(by_length.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_words = F.sum(share * F.col("_words")).over(by_length.rowsBetween(0, Window.unboundedFollowing))
    # the scale that fits if exactly the shorter documents have reached ``most``
    scaled = targets.join(lengths, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_scale", (F.col("target") - most * full) / open_words)
    fits = F.when(F.col("_scale") * share <= most, F.struct("_length", "_scale"))
    rate = F.least(F.coalesce(F.min(fits).over(Window.partitionBy("source"))["_scale"] * share, F.lit(float(most))), F.lit(float(most)))
    rated = scaled.withColumn("_rate", rate).groupBy("_source").agg(
        F.map_from_entries(F.collect_list(F.struct("_length", "_rate"))).alias("rates"),
        F.sum((F.col("_rate") - F.floor("_rate")) * F.col("_words")).alias("rest"),
    )
    return targets.join(rated, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def mixing_plan(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per source: how many copies documents can expect, and up to which rank they get one beyond the whole ones.

    ``sized`` has the columns key, source and size, ``targets`` comes from
    ``source_targets``.  Sizes are added up by steps of the rank; only the rows
    of the one step in which a source reaches its target are put in order.
    """
    plan = stored(document_rates(sized, targets), "document-rates")
    by_source = plan.select(F.col("source").alias("_source"), "rates", F.col("rest").alias("_wanted"))
    rate = F.col("rates")[_length(F.col("size"))]
    rows = sized.where("size > 0").join(by_source, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_part", rate - F.floor(rate)).where("_part > 0")
    rows = rows.select("source", "size", "key", "_wanted", _rank(F.col("key"), F.col("_part")).alias("_rank"))
    rows = rows.withColumn("_step", F.floor(F.col("_rank") * RANK_STEPS))
    upto = Window.partitionBy("source").orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    steps = (
        rows.groupBy("source", "_wanted", "_step")
        .agg(F.sum("size").alias("_sum"))
        .withColumn("_before", F.coalesce(F.sum("_sum").over(upto), F.lit(0)))
        .where("_before < _wanted and _before + _sum >= _wanted")
        .select(F.col("source").alias("_source"), F.col("_step").alias("last_step"), "_before")
    )
    last = rows.join(steps, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_step") == F.col("last_step")))
    within = Window.partitionBy("source").orderBy("_rank", "size").rowsBetween(Window.unboundedPreceding, -1)
    last = last.withColumn("_before", F.col("_before") + F.coalesce(F.sum("size").over(within), F.lit(0)))
    fits = F.col("_before") + F.col("size") / 2 <= F.col("_wanted")
    cuts = last.groupBy("source").agg(F.max("last_step").alias("last_step"), F.max(F.when(fits, F.col("_rank"))).alias("last_rank"))
    cuts = cuts.withColumnRenamed("source", "_source")
    joined = plan.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    return stored(joined, "mixing-plan")


def with_copies(
    docs: DataFrame, plan: DataFrame, key: str = "doc_id", source: str = "source", size: str | Column = "size", column: str = "mix"
) -> DataFrame:
    """``docs`` with a struct ``column``: source_size, target and copies, how often the mix takes the row.

    A source's words miss its target by less than one document.  Rows with the
    same key and size are taken alike; null is a source and a key like any other,
    and a row without words is not taken.
    """
    own, name = unused_name(docs, "_plan"), unused_name(docs, "_source")
    planned = lambda field: F.col(own)[field]
    rate = F.coalesce(planned("rates")[_length(F.col(size) if isinstance(size, str) else size)], F.lit(0.0))
    part = rate - F.floor(rate)
    rank = _rank(F.col(key), part)
    more = (part > 0) & (
        planned("last_step").isNull() | (rank * RANK_STEPS < planned("last_step")) | F.coalesce(rank <= planned("last_rank"), F.lit(False))
    )
    copies = (F.floor(rate) + more.cast("int")).cast("int").alias("copies")
    by_source = plan.select(F.col("source").alias(name), F.struct(*plan.columns).alias(own))
    joined = docs.join(by_source, F.col(source).eqNullSafe(F.col(name)))
    mixed = F.struct(planned("source_size").alias("source_size"), planned("target").alias("target"), copies)
    return joined.select(*[docs[c] for c in docs.columns if c.lower() != column.lower()], mixed.alias(column))


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """The mixed corpus: the columns of ``docs`` (doc_id, text, source, ...), each row as often as it is taken.

    A document without words belongs to no mix.
    """
    copy, column = unused_name(docs, "_copy"), unused_name(docs, "_mix")
    sized = stored(docs.select(F.col("doc_id").alias("key"), "source", word_count().alias("size")), "sizes")
    mixed = with_copies(docs, mixing_plan(sized, source_targets(sized, weights, most)), size=word_count(), column=column)
    return mixed.withColumn(copy, F.explode(F.array_repeat(F.lit(0), F.col(column)["copies"]))).select(*docs.columns)
