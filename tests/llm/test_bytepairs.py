import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import documents, odd_texts
from tidyspark.llm.bytepairs import Vocabulary, decode_ids, encode_texts

LETTERS = [chr(c) for c in [*range(0x250), 0x300, 0x301, 0x327, 0x3A3, 0x3C3, 0x1C89, 0x2028, 0x3000, 0x4E00, 0xAC00, 0x1100, 0x1161, 0xFB01, 0x10D50, 0x1F600]]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def made_up_texts() -> list[str | None]:
    """Texts made up to be awkward: mixed scripts, marks without letters, tokens spelt out, endless words."""
    rng = random.Random(11)
    texts = ["a<|endoftext|>B <|startoftext|><|endoftext|>", "<|endoftext", "ab" * 5000 + "c", "aaaa aaaaa", "don't I'LL we've 'S 'd", "ΑΣ ΑΣΑ", "a ́b", "İs\x85y\x1cz"]
    texts += ["".join(rng.choice(LETTERS) for _ in range(rng.randrange(60))) for _ in range(1500)]
    return texts + ["".join(rng.choice("abdeinorst ") for _ in range(3000))] + odd_texts(rng)


def test_agrees_with_the_library(vocabulary, library):
    texts = made_up_texts()
    first, tokens = vocabulary.encode(pa.array(texts))
    decoded = vocabulary.decode(first, tokens).to_pylist()
    for i, text in enumerate(texts):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert tokens[first[i] : first[i + 1]].tolist() == expected, text
        assert decoded[i] == library.decode(expected, skip_special_tokens=False), text


def test_merges_pairs_in_the_order_learned(vocabulary):
    """``thin`` could also become t-hi-n; the pairs t-h and i-n were learned first."""
    number = {token: i for i, token in enumerate(vocabulary.tokens.to_pylist())}
    symbols = np.array([number[x] for x in "thin"], np.int32)
    tokens, word = vocabulary.merge(symbols, np.zeros(4, np.int64))
    assert [vocabulary.tokens[int(t)].as_py() for t in tokens][0].startswith("th") and set(word) == {0}


def test_documents_and_back(spark, vocabulary, library):
    texts = made_up_texts()[-30:] + [None, ""]
    encoded = encode_texts(documents(spark, texts), vocabulary)
    rows = {r.doc_id: r for r in decode_ids(encoded, vocabulary).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].n_tokens == len(ids) and bytes(rows[i].ids) == np.array(ids, "<u4").tobytes()
        assert rows[i].text == rows[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_empty_table(spark, vocabulary):
    assert encode_texts(documents(spark, []), vocabulary).count() == 0


def test_query_checksums(spark, small_dir, library):
    from tidyspark.llm.queries import encode_documents

    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = encode_documents(spark, small_dir).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
