"""License scanning as an exact set-similarity join of text blocks with templates.

A block is a run of as many words as a template has. It matches when it holds at
least ``CONTAINMENT`` of the template's distinct words. All matches are found
without comparing all blocks: the words of each template are ordered by how
often the whole corpus has them, rarest first, and a matching block must hold
one of the first few (the prefix); a text with fewer words than a match needs is
skipped (length), and only words close enough to such a rare word to lie in one
block with it are counted (position).

Fixed phrases are reported as well, wherever their words stand side by side.
NULL and empty texts have no words and no labels.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.llm.words import NOT_ALPHANUMERIC, Words, chain, hash_words, read_texts, word_blocks

CONTAINMENT = 0.8

#: Fixed phrases and their labels.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

#: Notices by which texts declare their license.
TEMPLATES = (
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
                   "with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
)


def _hashes(text: str) -> np.ndarray:
    return hash_words(text, NOT_ALPHANUMERIC, fold_case=True)


@dataclass
class Template:
    """``words``: distinct word hashes, rarest in the corpus first; ``length``: words of a block."""

    label: str
    words: np.ndarray
    length: int
    containment: float = CONTAINMENT

    @property
    def needed(self) -> int:
        return math.ceil(self.containment * len(self.words) - 1e-9)

    @property
    def prefix(self) -> np.ndarray:
        return self.words[:len(self.words) - self.needed + 1]

    def matching_blocks(self, words: Words) -> Iterator[tuple[int, float, int, int, int]]:
        """All matching blocks, one row for each stretch of neighbouring ones.

        A row has the text, the best block's containment and start, and the starts of
        the first and the last block of the stretch; each start between them matches too.
        Of equally good blocks the first is the best.
        """
        rare = np.flatnonzero(np.isin(words.hash, self.prefix))
        rare = rare[words.counts[words.text_of[rare]] >= self.needed]
        if not len(rare):
            return
        at = np.flatnonzero(np.isin(words.hash, self.words))
        after = np.searchsorted(rare, at)
        near = np.minimum(np.abs(at - rare[np.maximum(after - 1, 0)]), np.abs(rare[np.minimum(after, len(rare) - 1)] - at))
        at = at[near < self.length]
        # A word counts once for each block start that has no earlier copy of it in the block.
        order = np.lexsort((at, words.hash[at]))
        place = at[order]
        same = np.concatenate([[False], words.hash[place[1:]] == words.hash[place[:-1]]])
        previous = np.where(same, np.concatenate([[-1], place[:-1]]), -1)
        low = np.maximum.reduce([place - self.length + 1, previous + 1, words.first[words.text_of[place]]])
        change = np.bincount(low, minlength=len(words) + 1) - np.bincount(place + 1, minlength=len(words) + 1)
        held = np.cumsum(change)[:-1]
        start = np.flatnonzero(held >= self.needed)
        text = words.text_of[start]
        cut = np.flatnonzero((np.diff(start, prepend=-2) > 1) | (np.diff(text, prepend=-1) != 0))
        for low, high in zip(cut.tolist(), [*cut[1:].tolist(), len(start)]):
            best = start[low + np.argmax(held[start[low:high]])]
            offset = words.first[text[low]]
            yield (int(text[low]), float(held[best] / len(self.words)),
                   *(int(at - offset) for at in (best, start[low], start[high - 1])))


def order_templates(docs: DataFrame, text: str = "text", templates: Sequence[tuple[str, str]] = TEMPLATES,
                    containment: float = CONTAINMENT) -> list[Template]:
    """Templates with their words ordered by frequency over all texts (one count per template word is collected)."""
    known = np.unique(np.concatenate([_hashes(t) for _, t in templates]))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            for words in word_blocks(batch.column(0), NOT_ALPHANUMERIC, fold_case=True):
                slot = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
                total += np.bincount(np.where(known[slot] == words.hash, slot, len(known)), minlength=len(known) + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(known))), pa.array(total[:-1])], names=["slot", "n"])

    counted = docs.select(text).mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n"))
    frequency = dict(map(tuple, counted.collect()))
    out = []
    for label, notice in templates:
        hashes = _hashes(notice)
        words = sorted(set(hashes.tolist()), key=lambda h: (frequency.get(int(np.searchsorted(known, np.uint64(h))), 0), h))
        out.append(Template(label, np.array(words, np.uint64), len(hashes), containment))
    return out


_PLACE = pa.struct([("label", pa.string()), ("start", pa.int64())])
_MATCH = pa.struct([("label", pa.string()), ("score", pa.float64()), ("start", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])
_RESULT = ("struct<n_words: bigint, places: array<struct<label: string, start: bigint>>, "
           "matches: array<struct<label: string, score: double, start: bigint, first: bigint, last: bigint>>>")


def license_marks(templates: Sequence[Template], text: str = "text",
                  phrases: Sequence[tuple[str, str]] = PHRASES) -> Column:
    """A struct of the word count, all places of the phrases and all blocks that match a template.

    Neighbouring blocks share one entry: the best one's score and ``start``, and the
    starts of the ``first`` and the ``last``. Places count words from 0.
    """
    sought = [(label, len(h), chain(h, len(h))[0]) for phrase, label in phrases for h in [_hashes(phrase)]]

    def scan(texts: pa.Array) -> pa.Array:
        counts, places, matches = [], [], []
        for words in word_blocks(texts, NOT_ALPHANUMERIC, fold_case=True):
            placed: list[list[dict]] = [[] for _ in range(words.texts)]
            matched: list[list[dict]] = [[] for _ in range(words.texts)]
            for label, length, value in sought:
                at, hashes = words.windows(length)
                for i in at[hashes == value].tolist():
                    t = int(words.text_of[i])
                    placed[t].append({"label": label, "start": i - int(words.first[t])})
            for template in templates:
                for t, score, start, first, last in template.matching_blocks(words):
                    matched[t].append({"label": template.label, "score": score, "start": start, "first": first, "last": last})
            counts.append(words.counts)
            places += placed
            matches += matched
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(counts) if counts else [], pa.int64()), pa.array(places, pa.list_(_PLACE)),
             pa.array(matches, pa.list_(_MATCH))], names=["n_words", "places", "matches"])
    return F.arrow_udf(scan, _RESULT)(F.col(text))


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document; the score is 1 with a phrase, else the best notice's containment."""
    docs = read_texts(spark, folder)
    marks = docs.select("doc_id", license_marks(order_templates(docs)).alias("_l")).select("doc_id", "_l.*")
    starts, labels = F.col("places.start"), F.col("places.label")

    def listed(names: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(names)), ",")

    return marks.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        listed(labels).alias("base_labels"), listed(F.concat(labels, F.col("matches.label"))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("matches.score"), F.lit(0.0))).alias("score"))
