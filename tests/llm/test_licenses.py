import random
import re

from tests.llm.samples import documents, odd_texts, sentence
from tidyspark.llm.licenses import PHRASES, TEMPLATES, scan_licenses

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split(text: str | None) -> list[str]:
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_phrases_and_templates_equal_a_plain_search(spark):
    rng = random.Random(13)
    notices = [*PHRASES, *TEMPLATES.values(), "MIT-License", "(CC BY) cc by", "the mit", "license"]
    notices += [" ".join(w for i, w in enumerate(t.split()) if i % 6) for t in TEMPLATES.values()]  # every sixth word is missing
    texts = [f"{sentence(rng, rng.randrange(90))} {t.upper() if i % 2 else t} {sentence(rng, 40)}" for i, t in enumerate(notices)]
    texts += [*odd_texts(rng), "gnu general public gnu general public license", *notices]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in scan_licenses(docs).collect()}
    step = max(len(split(t)) for t in TEMPLATES.values())
    for i, text in enumerate(texts):
        words = split(text)
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        base = {label for _, label in places}
        more = {}
        for label, template in TEMPLATES.items():
            wanted = set(split(template))
            shares = [len(wanted & set(words[k : k + 2 * step])) / len(wanted) for k in range(0, max(len(words), 1), step)]
            if max(shares) >= 0.8:
                more[label] = max(shares)
        r = rows[i]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == (min(places)[0] if places else None, max(places)[0] if places else None)
        assert (r.base_labels, r.labels) == (sorted(base), sorted(base | set(more)))
        assert abs(r.score - max([float(bool(base)), *more.values()])) < 1e-9


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
