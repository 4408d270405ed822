"""Operator tests on small rows built here, including odd rows."""

from __future__ import annotations

import datetime
import itertools
import random
from decimal import Decimal

from pyspark.sql import functions as F
from tidyspark.functions.parse import parse_decimal, parse_mdy_date
from tidyspark.functions.text import ACCENTED, folded
from tidyspark.operators import dedup
from tidyspark.operators.dedup import duplicate_groups, keep_first, number_duplicates, surplus_copies
from tidyspark.operators.fill import fill_candidates, fill_from_peers
from tidyspark.operators.grouping import group_collated
from tidyspark.operators.labels import add_binary_keys
from tidyspark.operators.matching import connected_components, gram_sets, similar_candidates, similar_names

ROWS = [
    ("Café", "x", 1),
    ("cafe", "x", 1),
    ("CAFE", "x", 1),
    ("Cafe ", "x", 1),
    (None, "x", 1),
    (None, "x", 1),
    ("straße", "y", 2),
    ("strasse", "y", 2),
    ("Acme", None, None),
]


def test_group_collated_labels_and_null_group(spark):
    df = spark.createDataFrame(ROWS, "name string, tag string, v int")
    out = {r.name: (r.n, r.s) for r in group_collated(df, ["name"], {"n": ("count", "*"), "s": ("sum", "v")}).collect()}
    assert out == {"CAFE": (3, 3), "Cafe ": (1, 1), None: (2, 2), "strasse": (2, 4), "Acme": (1, None)}


def test_keep_first_is_smallest_binary_row_nulls_first(spark):
    df = spark.createDataFrame([("b", None), ("B", "z"), ("b", "a")], "k string, v string")
    kept = keep_first(df, ["k"]).collect()
    assert [tuple(r) for r in kept] == [("B", "z")]
    kept_v = keep_first(df.where("k = 'b'"), ["k"]).collect()
    assert [tuple(r) for r in kept_v] == [("b", None)]


def test_binary_keys_are_equal_exactly_where_the_collation_is(spark):
    texts = ["Café", "cafe", "CAFE ", "cafe\u0301", "Straße", "strasse", "ÉTÉ", "été", "\x01acme", "Acme", "Acme\n", "Acme\t", "a-b", "a_b", "ﬁn", "FIN", "Привет", "ПРИВЕТ", "", " ", None]
    keys = add_binary_keys(spark.createDataFrame([(t, t) for t in texts], "a string, b string"), ["a", "b"])
    assert keys.count() == len(texts)
    assert dict(keys.dtypes)["_same_a"] == "string"
    left, right = keys.select("a", "_same_a"), keys.select("b", "_same_b")
    wrong = left.crossJoin(right).where(~F.col("_same_a").eqNullSafe(F.col("_same_b")).eqNullSafe(F.collate("a", "UNICODE_CI_AI").eqNullSafe(F.collate("b", "UNICODE_CI_AI"))))
    assert wrong.collect() == []


def test_accented_letters_fold_like_the_collation_does(spark):
    texts = spark.createDataFrame([(c, ACCENTED.get(c, "ss")) for c in [*ACCENTED, "ß", "ẞ"]], "accented string, plain string")
    wrong = texts.where((F.collate("accented", "UNICODE_CI_AI") != F.collate("plain", "UNICODE_CI_AI")) | (folded("accented") != F.col("plain")))
    assert texts.count() > 150 and wrong.collect() == []


def test_duplicates_are_sorted_only_after_they_are_dealt_out(spark, capsys):
    """A task that sorts all it reads needs memory for a whole part of an input file."""
    keep_first(spark.createDataFrame(ROWS, "name string, tag string, v int")).explain()
    below_first_shuffle = capsys.readouterr().out.rsplit("Exchange", 1)[1]
    assert "Sort" not in below_first_shuffle


def test_keep_first_combines_very_large_groups(spark, monkeypatch):
    monkeypatch.setattr(dedup, "CROWD", 10)
    df = spark.createDataFrame([("b", i % 7) for i in range(500)] + [("B", 3)] + [(f"k{i}", i) for i in range(20)], "k string, v int")
    assert sorted(tuple(r) for r in keep_first(df, ["k"]).collect()) == sorted([("B", 3)] + [(f"k{i}", i) for i in range(20)])


def test_numbering_matches_brute_force_with_small_chunks(spark):
    data = [("a", 1)] * 7 + [("A", 1)] * 3 + [("b", 2)] * 2 + [("c", None)]
    df = spark.createDataFrame(data, "k string, v int")
    for chunk in (1, 2, 1000):
        numbered = sorted(tuple(r) for r in number_duplicates(df, chunk_rows=chunk).collect())
        expected = sorted([("A", 1, i) for i in range(1, 4)] + [("a", 1, i) for i in range(4, 11)]
                          + [("b", 2, 1), ("b", 2, 2), ("c", None, 1)])
        assert numbered == expected
        surplus = surplus_copies(df, chunk_rows=chunk).count()
        groups = keep_first(df).count()
        assert surplus + groups == len(data)


def test_duplicate_groups_counts_spellings(spark):
    df = spark.createDataFrame([("a",), ("A",), ("a",), ("b",)], "k string")
    rows = [tuple(r) for r in duplicate_groups(df).collect()]
    assert rows == [("A", 3, 2)]


def test_fill_from_peers_keeps_rows_and_values(spark):
    df = spark.createDataFrame(
        [("Acme", None), ("acme", "Retail"), ("ACME", "Food"), (None, None), (None, "Tech"), ("Solo", None)],
        "company string, industry string",
    )
    out = sorted((tuple(r) for r in fill_from_peers(df, "industry", ["company"]).collect()), key=repr)
    assert out == sorted([("Acme", "Food"), ("acme", "Retail"), ("ACME", "Food"), (None, None), (None, "Tech"),
                          ("Solo", None)], key=repr)


def test_fill_candidates_counts_every_pair(spark):
    df = spark.createDataFrame(
        [("A", "L", None), ("a", "L", ""), ("A", "L", "X"), ("A", "L", "X"), ("A", "M", "Y"), (None, "L", "Z")],
        "company string, location string, industry string",
    )
    out = sorted((tuple(r) for r in fill_candidates(df, "industry", ["company", "location"]).collect()), key=repr)
    # two missing rows, each paired with both X donors ('' is a donor too, being non-NULL)
    assert len(out) == 6
    assert out.count(("A", "L", None, "X")) == 2


def test_parsers_reject_dirty_text(spark):
    df = spark.createDataFrame(
        [("3/6/2023", "0.99995"), ("03/06/2023", " 0.25"), ("2/30/2022", "15%"), ("10/5/21", "1.0"),
         ("2023-06-15", "NULL"), (" 9/22/2022", ""), (None, "0.12345"), ("6/15/2023 (approx)", "15")],
        "d string, p string",
    )
    rows = df.select(parse_mdy_date("d").alias("d"), parse_decimal("p").alias("p")).collect()
    assert [r.d for r in rows] == [datetime.date(2023, 3, 6), datetime.date(2023, 3, 6)] + [None] * 6
    assert [r.p for r in rows] == [Decimal("1.0000"), Decimal("0.2500"), None, Decimal("1.0000"), None, None,
                                   Decimal("0.1235"), None]


def _jaccard(a: str, b: str) -> float:
    ga = {a[i:i + 3] for i in range(len(a) - 2)}
    gb = {b[i:i + 3] for i in range(len(b) - 2)}
    return len(ga & gb) / len(ga | gb)


def test_duplicate_groups_tell_nulls_apart(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("A", None), (None, None), ("", None)], "k string, v string")
    assert {tuple(r) for r in keep_first(df).collect()} == {("A", None), (None, "a"), (None, None), ("", None)}


def test_similar_names_equals_brute_force(spark):
    names = ["acme labs", "acme lab", "acme labz", "zeta", "zetas", "beta one", "beta two", "ab", "acme  labs",
             "ñandú foods", "nandu foods", "ñandú food"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {(r.name_a, r.name_b) for r in similar_names(df, "name").collect()}
    want = {(a, b) for a, b in itertools.combinations(sorted(set(names)), 2)
            if len(a) >= 3 and len(b) >= 3 and _jaccard(a, b) >= 0.8}
    assert got == want


def test_similar_names_of_every_length(spark):
    rng = random.Random(3)
    names = set()
    for length in (3, 4, 6, 8, 20, 26, 30, 42, 50, 402, 420):
        for _ in range(4):
            name = "".join(rng.choice("abcdefgh") for _ in range(length))
            names |= {name, name + "x", "y" + name, name[:-2] + "zz", name[: length // 2] + "q" + name[length // 2 :]}
    got = {(r.name_a, r.name_b) for r in similar_names(spark.createDataFrame([(n,) for n in names], "name string"), "name").collect()}
    want = {(a, b) for a, b in itertools.combinations(sorted(names), 2) if _jaccard(a, b) >= 0.8}
    assert got == want and len(want) > 100


def test_few_unlike_names_are_compared(spark):
    rng = random.Random(4)
    syllables = [a + b for a in "bdfgklmnprstv" for b in "aeiou"]
    names = {"".join(rng.choices(syllables, k=4)) + rng.choice([" labs", " works, inc.", ""]) for _ in range(3000)}
    sets = gram_sets(spark.createDataFrame([(n,) for n in names], "name string"), "name")
    assert similar_candidates(sets, 4, 5).count() < len(names)  # one rare gram alone is shared by far more pairs


def test_connected_components_equals_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("g", "c")]
    nodes = sorted({x for e in edges for x in e} | {"h"})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    want = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"),
    ).collect()}
    assert got == want


def test_collated_key_reaches_no_python(spark, capsys):
    df = spark.createDataFrame(ROWS, "name string, tag string, v int")
    group_collated(df, ["name"], {"s": ("sum", "v")}).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "CartesianProduct" not in plan
    assert "HashAggregate" in plan


def test_group_label_is_shared_across_other_keys(spark):
    df = spark.createDataFrame([("acme", 2022, 1), ("ACME", 2023, 2), ("Acme", 2023, 3)], "c string, y int, v int")
    out = {(r.c, r.y): r.s for r in group_collated(df, ["c", "y"], {"s": ("sum", "v")}).collect()}
    assert out == {("ACME", 2022): 1, ("ACME", 2023): 5}
    per_key = {(r.c, r.y) for r in group_collated(df, ["c", "y"], {"s": ("sum", "v")}, label_scope="key").collect()}
    assert per_key == {("acme", 2022), ("ACME", 2023)}
