"""Find personal data: email and IP addresses, payment cards and phone numbers.

Exact patterns give the base spans.  They miss data that runs into other digits
or is written less strictly, so generous generators propose further spans, which
may overlap.  Gradient-boosted trees judge each proposal by its format and
context; they learn from the proposals that pass the exact test of their kind by
themselves, whatever stands beside them.  A threshold set on held-out proposals
selects what is added to the base spans.

All of it is built-in functions on columns; the trees are turned into one
expression, so nothing is shuffled and no text leaves the executors' JVMs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")

_NAME = "[A-Za-z0-9._%+-]"
# A match can only begin where a run of its characters does or where the match before it ended.
# Saying so keeps long runs from being tried at every character; possessive repeats keep the stack flat.
BASE = (
    rf"(?:(?<!{_NAME})|\G){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    r"[0-9](?:[\x20-]?[0-9])++",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)

#: (kind, pattern) of the proposals; the same text may be proposed as several kinds.
GENERATORS = (
    (0, rf"(?<!{_NAME}){_NAME}{{1,64}}+ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{{1,63}}+(?:(?:\.| ?(?:\(dot\)|\[dot\]) ?)[A-Za-z0-9-]{{1,63}}+){{1,8}}+"),
    (1, r"(?<![0-9.])[0-9]{1,4}(?:\.[0-9]{1,4}){3}(?![0-9]|\.[0-9])"),
    (2, r"(?<![0-9])[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{2,7}(?![0-9])"),
    (3, r"(?<![0-9])(?:\+?[0-9]{1,3}[ .-]?)?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])"),
)

#: Share of selected held-out proposals that must pass the exact test of their kind.
PRECISION = 0.95
CONTEXT = 24

_SPAN = "array<struct<start int, kind int, end int, value string>>"
_SMALL_IP = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|\z)){4}\z"
#: No top-level domain begins with a digit, but prices do: "12 units @ 3.50".
_ADDRESS = rf"^{_NAME}+@(?:[A-Za-z0-9-]+\.)+[A-Za-z][A-Za-z0-9-]*\z"


def with_hints(docs: DataFrame, key: str) -> DataFrame:
    """(key, text, numeric, address): the text, and whether it can hold a number or an email address at all.

    Most texts can't; the two quick scans spare them all patterns.
    """
    text = F.coalesce("text", F.lit(""))
    at = text.contains("@") | text.contains("(at)") | text.contains("[at]")
    return docs.select(F.col(key), text.alias("text"), text.rlike(r"[0-9][0-9().\x20-]{5,}[0-9]").alias("numeric"), at.alias("address"))


def _matches(text: Column, pattern: str, kind: int) -> Column:
    """All leftmost non-overlapping matches with their places in characters; needs the columns of ``with_hints``."""
    possible = F.col("numeric") if kind else F.col("address")
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)  # what stands before, between and after the matches
    pairs = F.zip_with(values, F.slice(gaps, 1, F.size(values)), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))

    def append(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    nothing = F.array().cast(_SPAN)
    located = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), append)["spans"]
    return F.when(possible & text.rlike(pattern), located).otherwise(nothing)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(span: Column) -> Column:
    digits, value = _digits(span["value"]), span["value"]
    return (
        F.when(span["kind"] == 1, value.rlike(_SMALL_IP))
        .when(span["kind"] == 2, F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
        .when(span["kind"] == 3, F.length(digits).between(10, 15))
        .otherwise(True)
    )


def base_spans(text: Column) -> Column:
    """The spans of the exact patterns, by start, then kind."""
    every = F.concat(*[_matches(text, pattern, kind) for kind, pattern in enumerate(BASE)])
    return F.array_sort(F.filter(every, _valid))


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def proposals(text: Column) -> Column:
    """Proposed spans with the text around them."""
    every = F.concat(*[_matches(text, pattern, kind) for kind, pattern in GENERATORS])

    def describe(span: Column) -> Column:
        before = F.substring(text, F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT)))
        return F.struct(
            span["start"].alias("start"), span["kind"].alias("kind"), span["end"].alias("end"), span["value"].alias("value"),
            F.lower(before).alias("before"), F.substring(text, span["end"] + 1, F.lit(1)).alias("after"),
        )

    return F.transform(every, describe)


def _is_address(value: Column) -> Column:
    """Whether a proposal is an email address once "(at)" and "(dot)" are read as the signs they stand for."""
    signs = F.regexp_replace(value, r" ?(?:@|\(at\)|\[at\]) ?", "@")
    return F.regexp_replace(signs, r" ?(?:\(dot\)|\[dot\]) ?", ".").rlike(_ADDRESS)


def confirmed(span: Column) -> Column:
    """Whether a proposal passes the exact test of its kind by itself."""
    return F.when(span["kind"] == 0, _is_address(span["value"])).otherwise(_valid(span) & ((span["kind"] != 3) | span["value"].startswith("+")))


def features(span: Column) -> list[Column]:
    """Format and context of a proposal, as numbers."""
    value, before, digits = span["value"], span["before"], _digits(span["value"])
    flags = [
        *(span["kind"] == kind for kind in range(len(KINDS))),
        F.call_function("luhn_check", digits), value.rlike(_SMALL_IP), value.contains("("), value.contains("@"),
        value.startswith("+"), _is_address(value),
        before.rlike(r"[0-9a-z_=\"'/]$"), span["after"].rlike(r"[0-9A-Za-z_\"'/]"),
        before.rlike("mail|contact|write"), before.rlike("phone|tel|call|mobile|fax"), before.rlike("card|visa|pay|credit"), before.rlike("ip|host|server|address"),
    ]
    counts = [F.length(digits), F.length(value), F.length(F.regexp_replace(value, r"[^ .-]", ""))]
    return [F.coalesce(x.cast("double"), F.lit(0.0)) for x in [*flags, *counts]]


@dataclass
class Trees:
    """Boosted trees as nested tuples (feature, threshold, left, right) or leaf values, each with a weight."""

    trees: list[tuple[float, tuple | float]]
    threshold: float

    def margin(self, values: list[Column]) -> Column:
        def walk(node: tuple | float) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, limit, left, right = node
            return F.when(values[feature] <= limit, walk(left)).otherwise(walk(right))

        return sum((walk(tree) * weight for weight, tree in self.trees), F.lit(0.0))


def _plain(node) -> tuple | float:
    """A fitted tree's node as plain values."""
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _plain(node.leftChild()), _plain(node.rightChild())


def fit_trees(docs: DataFrame, precision: float = PRECISION) -> Trees | None:
    """Fit on every proposal in ``docs`` (text); None where no proposal is confirmed.

    Proposals with the same features are one weighted row, so the trees see far
    fewer rows than there are proposals.  A quarter of the proposals is held out: the
    threshold is the lowest margin above which they are confirmed at the wanted precision.
    """
    found = with_hints(docs.select("text", F.lit(0).alias("key")), "key").select(F.explode(proposals(F.col("text"))).alias("span"))
    # by a hash, so that a rerun holds out the same ones
    held_out = (F.pmod(F.xxhash64("span.value", "span.before", "span.start"), F.lit(4)) == 0).alias("held_out")
    names = [f"f{i}" for i in range(len(features(F.col("span"))))]
    described = found.select(held_out, confirmed(F.col("span")).cast("double").alias("label"), *[x.alias(n) for x, n in zip(features(F.col("span")), names, strict=True)])
    counted = stored(described.groupBy("held_out", "label", *names).agg(F.count(F.lit(1)).cast("double").alias("weight")), "proposals")
    fitting, held = counted.where("NOT held_out"), counted.where("held_out")
    if fitting.where("label = 1").isEmpty():
        return None
    model = GBTClassifier(maxIter=8, maxDepth=4, maxBins=32, seed=1, weightCol="weight").fit(VectorAssembler(inputCols=names, outputCol="features").transform(fitting))
    trees = Trees([(float(w), _plain(t._java_obj.rootNode())) for w, t in zip(model.treeWeights, model.trees, strict=True)], float("inf"))
    margins = held.groupBy(trees.margin([F.col(n) for n in names]).alias("margin")).agg(F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("label")).alias("good"))
    good = n = 0.0
    for row in margins.where("margin > 0").orderBy(F.desc("margin")).collect():  # a row per combination of leaves, however many proposals
        good, n = good + row.good, n + row.n
        if good >= precision * n:
            trees.threshold = row.margin
    return trees


def find_personal_data(docs: DataFrame, trees: Trees | None, key: str = "doc_id") -> DataFrame:
    """(key, base, spans) for each row of ``docs`` (key, text).

    Both are arrays of (start, kind, end, value), by start, then kind; kinds are
    numbers into ``KINDS``, places count characters, and ends are exclusive.
    ``spans`` has the base spans and the selected proposals; of overlapping ones
    the first in order of margin, start and kind stays.  A null text is empty.
    """
    found = with_hints(docs.select(F.col(key).alias("key"), "text"), "key").withColumn("base", base_spans(F.col("text")))
    if trees is None:
        return found.select(F.col("key").alias(key), "base", F.col("base").alias("spans"))
    judged = F.transform(
        F.filter(proposals(F.col("text")), lambda s: ~F.exists("base", lambda b: _overlap(b, s))),
        lambda s: F.struct((-trees.margin(features(s))).alias("rank"), s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["value"].alias("value")),
    )
    ranked = F.array_sort(F.filter(judged, lambda s: s["rank"] <= -trees.threshold))
    plain = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["value"].alias("value"))
    added = F.aggregate(
        ranked, F.array().cast(_SPAN), lambda done, s: F.when(F.exists(done, lambda d: _overlap(d, s)), done).otherwise(F.concat(done, F.array(plain(s))))
    )
    found = found.withColumn("added", added)
    return found.select(F.col("key").alias(key), "base", F.array_sort(F.concat("base", "added")).alias("spans"))


def spans_text(spans: str) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
