"""Find license notices by phrases and by an exact set-similarity join with templates.

The join looks for text blocks that contain at least a given share of a
template's words.  Template words are ordered from rare to frequent in the whole
corpus.  A block that misses too many of the rarest words cannot reach the share
(prefix filter), nor can one with too few words (length filter), nor one whose
matches so far and remaining words together fall short (positional filter); the
few blocks left are counted in full, so no qualifying block is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.words import ALPHANUMERIC, Words, blocks

#: Phrases that name a license wherever they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: The opening notice of common licenses.
TEMPLATES = {
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}


def _hashes(text: str) -> np.ndarray:
    return Words.of(pa.array([text]), ALPHANUMERIC, lower=True).hashes()


class Templates:
    """Templates as sets of word numbers; a lower number is a rarer word."""

    def __init__(self, texts: dict[str, str], frequency: dict[int, int], share: float):
        sets = {name: np.unique(_hashes(text)) for name, text in texts.items()}
        every = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets.values()]))
        rarity = np.lexsort((every, [frequency.get(int(h.view(np.int64)), 0) for h in every]))
        self.words, self.number = every, np.argsort(rarity)
        self.sets = {name: np.sort(self.number[np.searchsorted(every, s)]) for name, s in sets.items()}
        self.needed = {name: math.ceil(share * len(s) - 1e-9) for name, s in self.sets.items()}
        # a notice of up to ``step`` words lies wholly inside some block of twice that length
        self.step = max([1, *(len(_hashes(text)) for text in texts.values())])

    def find(self, words: Words) -> Iterator[tuple[int, str, float]]:
        """(text, template, share of its words) of every block that reaches the template's share."""
        if not len(self.words):
            return
        hashes = words.hashes()
        near = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        at = np.flatnonzero(self.words[near] == hashes)
        number, text_of = self.number[near[at]], np.searchsorted(words.first, at, side="right") - 1
        block = (at - words.first[text_of]) // self.step
        for name, members in self.sets.items():
            needed = self.needed[name]
            prefix = members[: len(members) - needed + 1]
            seeds = np.isin(number, prefix)
            starts = np.unique(np.stack([np.repeat(text_of[seeds], 2), np.stack([block[seeds] - 1, block[seeds]], 1).ravel()]), axis=1)
            for text, b in starts.T.tolist():
                low = words.first[text] + max(b, 0) * self.step
                high = min(words.first[text] + (b + 2) * self.step, words.first[text + 1])
                if high - low < needed:  # length
                    continue
                found = np.unique(number[slice(*np.searchsorted(at, [low, high]))])
                first = np.searchsorted(members, found[np.isin(found, members)][:1])
                if not len(first) or len(members) - first[0] < needed:  # position of the first match
                    continue
                overlap = len(np.intersect1d(found, members, assume_unique=True))
                if overlap >= needed:
                    yield text, name, overlap / len(members)


def template_frequencies(docs: DataFrame, templates: dict[str, str]) -> dict[int, int]:
    """How often each template word stands in all texts; other words are not counted."""
    wanted = np.unique(np.concatenate([np.zeros(0, np.uint64), *(_hashes(t) for t in templates.values())]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(wanted) + 1, np.int64)
        for block in blocks(batches, "text"):
            hashes = Words.of(block.column(0), ALPHANUMERIC, lower=True).hashes()
            near = np.searchsorted(wanted, hashes)
            near[(near < len(wanted)) & (np.append(wanted, 0)[near] != hashes)] = len(wanted)
            totals += np.bincount(near, minlength=len(totals))
        yield pa.record_batch({"word": wanted.view(np.int64), "n": totals[:-1]})

    counted = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n"))
    return dict(counted.collect())  # one row per template word


RESULT = "n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>, score double"


def scan_licenses(docs: DataFrame, key: str = "doc_id", share: float = 0.8, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """License evidence of each row of ``docs``: phrases found, where, and all labels.

    n_base counts the places of phrases, first_word and last_word are the first
    and last such place (null without any), labels adds those of templates.
    score is 1 with a phrase, else the largest share of a template's words in a
    block, if any block reaches ``share``, else 0.  A null text is empty.
    """
    known = Templates(templates, template_frequencies(docs, templates), share)
    sought = [(_hashes(phrase), label) for phrase, label in phrases.items()]
    id_type = docs.schema[key].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = Words.of(block.column("text"), ALPHANUMERIC, lower=True)
            hashes, first = words.hashes(), words.first
            n = block.num_rows
            count, low, high = np.zeros(n, np.int64), np.full(n, len(words)), np.full(n, -1)
            base: list[set] = [set() for _ in range(n)]
            for phrase, label in sought:
                at = np.flatnonzero(hashes[: max(len(hashes) - len(phrase) + 1, 0)] == phrase[0])
                for i in range(1, len(phrase)):
                    at = at[hashes[at + i] == phrase[i]]
                text = np.searchsorted(first, at, side="right") - 1
                inside = at + len(phrase) <= first[text + 1]
                at, text = at[inside], text[inside]
                count += np.bincount(text, minlength=n)
                np.minimum.at(low, text, at - first[text])
                np.maximum.at(high, text, at - first[text])
                for i in np.unique(text).tolist():
                    base[i].add(label)
            every, score = [set(labels) for labels in base], (count > 0).astype(float)
            for i, label, part in known.find(words):
                every[i].add(label)
                score[i] = max(score[i], part)
            yield pa.record_batch({
                key: block.column(key), "n_words": np.diff(first), "n_base": count,
                "first_word": pa.array(low, mask=count == 0), "last_word": pa.array(high, mask=count == 0),
                "base_labels": pa.array([sorted(x) for x in base], pa.list_(pa.string())),
                "labels": pa.array([sorted(x) for x in every], pa.list_(pa.string())), "score": score,
            })

    return docs.select(key, "text").mapInArrow(scan, f"`{key}` {id_type}, {RESULT}")
