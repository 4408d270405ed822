"""Encode texts with a byte-pair vocabulary, and decode them again.

A task splits its texts at white space and encodes each distinct chunk once.  The
symbols of all its words stand in one flat array.  Every round looks up all
neighbouring symbols by binary search over the sorted pairs of the vocabulary and
merges, in each word, the pair that was learned first; a word leaves the array
when none of its pairs is known.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.words import blocks, ranges, text_buffer

_NO_MERGE = np.iinfo(np.int32).max


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a vocabulary: itself if it is visible in Latin-1, else one from U+0100 on."""
    visible = [33 <= b <= 126 or 161 <= b <= 255 and b != 173 for b in range(256)]
    hidden = iter(range(256, 512))
    return [chr(b) if shown else chr(next(hidden)) for b, shown in enumerate(visible)]


def _gather(first: np.ndarray, values: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists first[i] to first[i + 1] of ``values``, for each chosen i in turn, as (first, values)."""
    counts = np.diff(first)[chosen]
    return np.concatenate([[0], np.cumsum(counts)]), values[ranges(first[:-1][chosen], counts)]


@dataclass
class Vocabulary:
    """A byte-pair vocabulary whose words end in a mark of their own."""

    tokens: pa.Array  # by number
    inner: np.ndarray  # token of each byte inside a word
    final: np.ndarray  # token of each byte that ends a word
    pairs: np.ndarray  # sorted: left token * number of tokens + right token
    ranks: np.ndarray  # of each pair: its place in the order in which pairs were learned
    merged: np.ndarray  # by rank: the token that the pair becomes
    pattern: str  # of a word
    added: dict[str, int]  # tokens that are looked for in a text before anything else
    normalizer: tokenizers.normalizers.Normalizer
    splitter: tokenizers.pre_tokenizers.PreTokenizer

    @classmethod
    def from_file(cls, path: str | None = None) -> Vocabulary:
        """Read a JSON vocabulary, by default word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        number, mark = content["model"]["vocab"], content["model"]["end_of_word_suffix"]
        if not mark or content["decoder"] is not None:
            raise ValueError(f"{path}: not a vocabulary with word ends")
        added = {token["content"]: token["id"] for token in content["added_tokens"]}
        size = max([*number.values(), *added.values()]) + 1
        tokens = [""] * size
        for token, i in [*number.items(), *added.items()]:
            tokens[i] = token
        merges = content["model"]["merges"]
        pairs = np.array([number[left] * size + number[right] for left, right in merges], np.int64)
        order = np.argsort(pairs)
        pattern = content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        letters = _byte_letters()
        return cls(
            tokens=pa.array(tokens), inner=np.array([number[x] for x in letters], np.int32), final=np.array([number[x + mark] for x in letters], np.int32),
            pairs=pairs[order], ranks=order.astype(np.int32), merged=np.array([number[left + right] for left, right in merges], np.int32),
            pattern=pattern, added=added, normalizer=tokenizers.Tokenizer.from_file(path).normalizer,
            splitter=tokenizers.pre_tokenizers.Split(tokenizers.Regex(pattern), "removed", invert=True),
        )

    def _words(self, chunks: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """The words of texts without white space, as (first word of each chunk, words)."""
        rare = np.asarray(pc.match_substring_regex(chunks, "|".join([r"[^\x00-\x{4FF}]", *map(regex.escape, self.added)])))
        common = "".join(chunk + "\n" for chunk in chunks.filter(pa.array(~rare)).to_pylist())
        common = unicodedata.normalize("NFC", common).replace("\u03a3", "\u03c3").lower()  # a sigma has one small form, wherever it stands
        words = pa.array(regex.findall("\n|" + self.pattern, common), pa.large_string())
        ends = np.asarray(pc.equal(words, "\n"))
        sizes, words = np.diff(np.flatnonzero(ends), prepend=-1) - 1, [words.filter(pa.array(~ends))]
        # in other scripts, what counts as a letter is settled by the Unicode tables of the library that the file is for
        added = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        further = []
        for chunk in chunks.filter(pa.array(rare)).to_pylist():
            found = []
            for part in added.split(chunk) if added else [chunk]:
                found += [part] if part in self.added else [w for w, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(part))]
            further.append(len(found))
            words.append(pa.array(found, pa.large_string()))
        place = np.argsort(np.concatenate([np.flatnonzero(~rare), np.flatnonzero(rare)]))
        first = np.concatenate([[0], np.cumsum(sizes), len(words[0]) + np.cumsum(further, dtype=np.int64)])
        first, order = _gather(first, np.arange(first[-1]), place)
        return first, pa.concat_arrays(words).take(pa.array(order))

    def _rank(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the pair that begins at each place, if the vocabulary has it and one word holds it."""
        after = np.minimum(at + 1, len(symbols) - 1)
        pair = symbols[at].astype(np.int64) * len(self.tokens) + symbols[after]
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        known = (self.pairs[found] == pair) & (word[after] == word[at]) & (after > at)
        return np.where(known, self.ranks[found], _NO_MERGE)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(tokens, word of each) after all merges; ``word`` numbers the word of each symbol, ascending."""
        done = []
        rank = self._rank(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            heads = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            least = np.repeat(np.minimum.reduceat(rank, heads), np.diff(np.append(heads, len(word))))
            final = least == _NO_MERGE
            done.append((symbols[final], word[final]))
            chosen = (rank == least) & ~final
            # in a run like a-a-a the pairs overlap: every second one counts, from the left
            place = np.arange(len(chosen))
            begins = chosen & ~np.concatenate([[False], chosen[:-1]])
            chosen &= (place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0
            left = np.flatnonzero(chosen)
            symbols[left] = self.merged[rank[left]]
            chosen[left[left > 0] - 1] = True  # the pair before a merged one is new too
            kept = ~final
            kept[left + 1] = False
            symbols, word, rank, new = symbols[kept], word[kept], rank[kept], np.flatnonzero(chosen[kept])
            if len(new):
                rank[new] = self._rank(symbols, word, new)
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(parts) for parts in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of each word, as (first, tokens)."""
        data, offsets = text_buffer(words)
        symbols = self.inner[data]
        symbols[offsets[1:] - 1] = self.final[data[offsets[1:] - 1]]
        word = np.repeat(np.arange(len(words)), np.diff(offsets))
        for i in np.flatnonzero(np.asarray(pc.is_in(words, pa.array(list(self.added), words.type)))):
            symbols[offsets[i]] = self.added[words[i].as_py()]
            word[offsets[i] + 1 : offsets[i + 1]] = -1
        symbols, word = self.merge(symbols[word >= 0], word[word >= 0])
        return np.searchsorted(word, np.arange(len(words) + 1)), symbols

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of each text, as (first, tokens); a null text has none."""
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        chunks = split.flatten().dictionary_encode()
        first_word, words = self._words(chunks.dictionary)
        words = words.dictionary_encode()
        first, tokens = self._encode_words(words.dictionary)
        first, tokens = _gather(first, tokens, words.indices.to_numpy())
        first, tokens = _gather(first[first_word], tokens, chunks.indices.to_numpy())
        offsets = split.offsets.to_numpy()
        return first[offsets - offsets[0]], tokens

    def decode(self, first: np.ndarray, tokens: np.ndarray) -> pa.Array:
        """The text that each list of tokens stands for: the tokens themselves, joined by spaces."""
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(first, pa.int32()), self.tokens.take(pa.array(tokens))), " ")


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id") -> DataFrame:
    """(key, n_tokens, ids, decoded) for each row of ``docs`` (key, text).

    ``ids`` has the tokens' numbers as little-endian unsigned 32-bit integers, and
    ``decoded`` is what a reader gets back from them: the vocabulary lower-cases
    and drops white space.  A null text is empty; repeated rows stay.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", 1 << 20):
            first, tokens = vocabulary.encode(block.column("text"))
            ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(first * 4), pa.py_buffer(tokens.astype("<u4"))])
            yield pa.record_batch({
                "id": block.column("id"), "n_tokens": np.diff(first), "ids": ids.cast(pa.binary()), "decoded": vocabulary.decode(first, tokens),
            })

    id_type = docs.schema[key].dataType.simpleString()
    encoded = docs.selectExpr(f"`{key}` AS id", "text").mapInArrow(encode, f"id {id_type}, n_tokens long, ids binary, decoded string")
    return encoded.withColumnRenamed("id", key)


def decode_ids(rows: DataFrame, vocabulary: Vocabulary, ids: str = "ids", column: str = "text") -> DataFrame:
    """``rows`` with the text that ``ids``, as ``encode_texts`` writes them, stand for; null for null.  A column of that name is replaced."""

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        sizes = np.asarray(pc.fill_null(pc.binary_length(packed), 0)).astype(np.int64) // 4
        tokens = np.frombuffer(b"".join(x for x in packed.to_pylist() if x), "<u4").astype(np.int64)
        texts = vocabulary.decode(np.concatenate([[0], np.cumsum(sizes)]), tokens)
        return pc.if_else(pc.is_valid(packed), texts, pa.scalar(None, pa.string()))

    return rows.withColumn(column, decode(ids))
