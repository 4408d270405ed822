"""Every address, number and card in these texts is made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from tests.llm.samples import documents, odd_texts, sentence
from tidyspark.llm.personal import KINDS, find_personal_data, fit_trees, spans_text

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_search(text: str | None) -> str:
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x[2] for x in sorted(found))


def made_up(rng: random.Random) -> list[str]:
    card = "".join(rng.choice("0123456789") for _ in range(15))
    card = next(card + d for d in "0123456789" if luhn(card + d))
    return [
        f"a.{rng.randrange(99)}@mail{rng.randrange(9)}.example.com",
        ".".join(str(rng.randrange(290)) for _ in range(4)),
        card, " ".join(card[i : i + 4] for i in range(0, 16, 4)), str(rng.randrange(10**15, 10**16)),
        f"+1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}",
    ]


TRICKY = [
    "a@b.c.d@e.f", "a@b.c_d@e.f", "a@b", "@x.y", "x@-.-", "x@y..z", "é@x.yé", "1.2.3.4.5.6.7.8", "001.2.3.0255", "256.1.1.1", "1.2.3",
    "4539 1488 0343 6467 4539148803436467", "+1 (269) 555-3296 4539148803436467", "38.253.197.126 4539148803436467", "+12", "+1234567890-", "++1234567890",
    "9" * 9000, "1 " * 9000, "a" * 9000 + "@", "a.b@" * 500, "+1" + " (" * 3000, "😀 a@b.co 😀 +1 234 567 8901", "1.2.3.4\n5.6.7.8\n",
]


def test_base_spans_equal_a_plain_search(spark):
    rng = random.Random(17)
    texts = [*TRICKY, *odd_texts(rng)]
    texts += [" ".join(rng.choice([sentence(rng, 2), *made_up(rng)]) for _ in range(12)) for _ in range(60)]
    docs = documents(spark, texts)
    rows = find_personal_data(docs, None).select("doc_id", spans_text("base").alias("base")).collect()
    assert {r.doc_id: r.base for r in rows} == {i: plain_search(t) for i, t in enumerate(texts)}


def test_trees_add_what_runs_into_other_digits(spark):
    rng = random.Random(18)
    letters = str.maketrans("0123456789", "abcdefghij")
    words = lambda: sentence(rng, 5).translate(letters)
    texts = [f"{words()} {rng.choice(made_up(rng))} {words()}" for _ in range(600)]
    hidden = ["see 38.253.197.126 4539148803436467 there", "call +1 (269) 555-3296 4539148803436467 now"]
    clean = ["in 2019 we sold 12 units at 3.50 each", "version 1.2.3 of part 77-12"]
    docs = documents(spark, [*texts, *hidden, *clean])
    trees = fit_trees(docs)
    rows = {r.doc_id: r for r in find_personal_data(docs, trees).select("doc_id", "base", "spans").collect()}
    for r in rows.values():
        assert all(span in r.spans for span in r.base)
    for i in range(len(hidden)):
        assert any(KINDS[s.kind] == "card" and s.value == "4539148803436467" for s in rows[600 + i].spans)
    for i in range(len(clean)):
        assert rows[602 + i].spans == []


def test_frequent_missed_forms_are_added(spark):
    """A third of the texts write data in forms that the exact patterns miss."""
    rng = random.Random(19)
    letters = str.maketrans("0123456789", "abcdefghij")
    words = lambda: sentence(rng, 5).translate(letters)
    card = "4539148803436467"
    missed = []
    for i in range(150):
        missed.append(("card", card, f"{words()} 38.253.{i}.126 {card} {words()}"))
        address = f"{rng.choice('abc')}.name{rng.choice([' (at) ', '(at)', '[at]', ' @ '])}host{rng.choice(['.', ' (dot) '])}com"
        missed.append(("email", address, f"{words()}, {address}, {words()}"))
    prices = [f"{words()} units @ {rng.randrange(9)}.50 each" for _ in range(100)]
    wrong = [f"{words()} 38.253.1.126 4539148803436{i} {words()}" for i in range(400, 500) if not luhn(f"4539148803436{i}") and not luhn(f"1264539148803436{i}")]
    usual = [f"{words()} {rng.choice(made_up(rng))} {words()}" for _ in range(500)]
    texts = [t for _, _, t in missed] + prices + wrong + usual
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in find_personal_data(docs, fit_trees(docs)).select("doc_id", "base", "spans").collect()}
    for i, (kind, value, _) in enumerate(missed):
        assert (kind, value) in [(KINDS[s.kind], s.value) for s in rows[i].spans]
    for i in range(len(missed), len(missed) + len(prices) + len(wrong)):
        assert rows[i].spans == rows[i].base


def test_only_confirmed_proposals_to_learn_from(spark):
    docs = documents(spark, [f"write to name{i} (at) host.com" for i in range(60)])
    assert all(len(r.spans) == 1 for r in find_personal_data(docs, fit_trees(docs)).collect())


def test_trees_learn_from_every_proposal(spark):
    """Rare confirmed data among very many prices is not missed, wherever it stands."""
    prices = spark.range(300_000).select(F.format_string("%d units @ %d.50 each", "id", F.col("id") % 9).alias("text"))
    rare = documents(spark, [f"write to name{i} (at) host.com" for i in range(12)])
    trees = fit_trees(prices.union(rare.select("text")))
    assert all(len(r.spans) == 1 for r in find_personal_data(rare, trees).collect())


def test_nothing_to_learn_from(spark):
    assert fit_trees(documents(spark, [])) is None
    assert fit_trees(documents(spark, [None, "no data"])) is None
    assert find_personal_data(documents(spark, []), None).agg(F.count("*")).first()[0] == 0
