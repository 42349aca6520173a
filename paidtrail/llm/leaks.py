"""Benchmark decontamination: passages of a corpus that copy benchmark items.

A passage is any run of words of a text. It copies an item when the weighted
Jaccard similarity of their five-word shingles reaches ``SIMILARITY``; shingles
that many items share weigh less. All copies are found without comparing every
passage: one that reaches the threshold misses so little of the item that it
holds one of the item's few heaviest shingles (the prefix), so only texts with
such a shingle are compared, and there the most similar passage is taken.

Items of fewer than five words are found where all their words stand side by
side. Such a phrase can stand in any text by chance, so it is reported but is no
reason to drop a document. NULL and empty texts hold no leak; the words compared
are runs of letters and digits in lower case, and single characters in scripts
without spaces.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.llm.words import NOT_ALPHANUMERIC, Words, chain, hash_words, read_texts, word_blocks
from paidtrail.session import checkpoint_dir
from paidtrail.sources.tables import table_path

SHINGLE = 5
SIMILARITY = 0.8
#: Characters of benchmark text that one pass over the corpus looks for.
PASS_CHARS = 4_000_000

_STARTS = 64  # passages are compared for so many first words at once
_FILTER_BITS = 20


def _neighbours(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stood last before (-1 if nowhere) and stands next (the length if nowhere)."""
    order = np.argsort(values, kind="stable")
    same = values[order[1:]] == values[order[:-1]]
    before, after = np.full(len(values), -1), np.full(len(values), len(values))
    before[order[1:][same]] = order[:-1][same]
    after[order[:-1][same]] = order[1:][same]
    return before, after


@dataclass
class Item:
    """``shingles``: distinct and sorted, with their ``weights`` and first places in the item; ``unknown``: weight of any other."""

    key: int
    shingles: np.ndarray
    weights: np.ndarray
    places: np.ndarray
    unknown: float
    similarity: float = SIMILARITY

    @property
    def needed(self) -> float:
        """The least weight that a copy shares with the item."""
        return (self.similarity - 1e-9) * self.weights.sum()

    @property
    def prefix(self) -> np.ndarray:
        """The heaviest shingles, so many that the others together weigh less than a copy needs."""
        order = np.argsort(-self.weights, kind="stable")
        left = self.weights.sum() - np.cumsum(self.weights[order])
        return self.shingles[order[:np.argmax(left < self.needed) + 1]]

    def best_passage(self, text: np.ndarray) -> tuple[float, int] | None:
        """The similarity of the most similar passage of a text, given by its shingles, and where its copy of the item starts."""
        slot = np.minimum(np.searchsorted(self.shingles, text), len(self.shingles) - 1)
        own = self.shingles[slot] == text
        hits = np.flatnonzero(own)
        if self.weights[np.unique(slot[hits])].sum() < self.needed:
            return None
        # A copy has no room for more unknown shingles than this, so wider gaps part passages.
        room = self.weights.sum() * (1 / self.similarity - 1) / self.unknown + 1e-6
        wide = [i + 1 for i in np.flatnonzero(np.diff(hits) - 1 > room).tolist()
                if len(np.unique(text[hits[i] + 1:hits[i + 1]])) > room]
        best = (0.0, 0)
        for low, high in zip([0, *wide], [*wide, len(hits)]):
            first, end = int(hits[low]), int(hits[high - 1]) + 1
            score, start = self._best_between(text[first:end], own[first:end], slot[first:end])
            if score > best[0]:
                best = score, max(0, first + start - int(self.places[slot[first + start]]))
        return best if best[0] >= self.similarity else None

    def _best_between(self, text: np.ndarray, own: np.ndarray, slot: np.ndarray) -> tuple[float, int]:
        before, after = _neighbours(text)
        known, unknown = np.where(own, self.weights[slot], 0.0), np.where(own, 0.0, self.unknown)
        # What the text still shares from each place on.
        rest = np.cumsum(np.where(after == len(text), known, 0.0)[::-1])[::-1]
        starts, best = np.flatnonzero(own & (rest >= self.needed)), (0.0, 0)
        for low in range(0, len(starts), _STARTS):
            start = starts[low:low + _STARTS]
            # A passage that holds its first shingle again is no better than one that starts later.
            span = slice(start[0], after[start].max())
            new = (before[span] < start[:, None]) & (np.arange(span.start, span.stop) >= start[:, None])
            common = np.cumsum(new * known[span], axis=1)
            scores = np.round(common / (self.weights.sum() + np.cumsum(new * unknown[span], axis=1)), 12)
            if scores.max() > best[0]:
                best = float(scores.max()), int(start[np.argmax(scores.max(axis=1))])
        return best


@dataclass
class Benchmark:
    """Items, and the numbers of those that have each prefix shingle (``shingles`` is sorted and may repeat).

    ``phrases`` are the items shorter than a shingle: key, number of words and their hash.
    """

    items: list[Item]
    shingles: np.ndarray
    numbers: np.ndarray
    present: np.ndarray
    phrases: list[tuple[int, int, int]]

    @classmethod
    def build(cls, rows: Sequence[tuple[int, str]], similarity: float = SIMILARITY,
              shared: Mapping[int, int] | None = None, total: int = 0) -> Benchmark:
        """``shared``: how many of the benchmark's ``total`` items have a shingle (1 if missing); by default the rows are all there is."""
        hashed = [(item, hash_words(text or "", NOT_ALPHANUMERIC, True, True)) for item, text in rows]
        kept = [(item, h) for item, h in hashed if len(h) >= SHINGLE]
        phrases = [(item, len(h), int(chain(h, len(h))[0])) for item, h in hashed if 0 < len(h) < SHINGLE]
        sets = [np.unique(chain(h, SHINGLE), return_index=True) for _, h in kept]
        if shared is None:
            shared, total = Counter(s for each, _ in sets for s in each.tolist()), len(sets)
        items = [Item(key, each, np.array([math.log(1 + total / shared.get(s, 1)) for s in each.tolist()]), places,
                      math.log(1 + total), similarity) for (key, _), (each, places) in zip(kept, sets)]
        prefixes = [item.prefix for item in items]
        shingles = np.concatenate([np.zeros(0, np.uint64), *prefixes])
        order = np.argsort(shingles, kind="stable")
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[shingles >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(items, shingles[order], np.repeat(np.arange(len(items)), [len(p) for p in prefixes])[order], present, phrases)

    def leaks(self, words: Words) -> list[dict[int, tuple[float, int]]]:
        """For each text, its best similarity and first word per item."""
        found: list[dict[int, tuple[float, int]]] = [{} for _ in range(words.texts)]
        at, shingles = words.windows(SHINGLE)
        likely = np.flatnonzero(self.present[shingles >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(self.shingles, shingles[likely])
        count = np.searchsorted(self.shingles, shingles[likely], side="right") - low
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        pairs = np.unique(np.repeat(words.text_of[at[likely]], count) * len(self.items) + self.numbers[entry])
        bounds = np.searchsorted(at, words.first)
        for text, number in zip(*(part.tolist() for part in np.divmod(pairs, max(1, len(self.items))))):
            item = self.items[number]
            best = item.best_passage(shingles[bounds[text]:bounds[text + 1]])
            if best and best[0] > found[text].get(item.key, (0.0, 0))[0]:
                found[text][item.key] = best
        for size in {size for _, size, _ in self.phrases}:
            at, hashes = words.windows(size)
            keys: dict[int, list[int]] = {}
            for key, own, value in self.phrases:
                if own == size:
                    keys.setdefault(value, []).append(key)
            for i in np.flatnonzero(np.isin(hashes, np.array(list(keys), np.uint64))).tolist():
                text = int(words.text_of[at[i]])
                for key in keys[int(hashes[i])]:
                    if found[text].get(key, (0.0, 0))[0] < 1:
                        found[text][key] = 1.0, int(at[i] - words.first[text])
        return found


def _shingles(text: str) -> Column:
    """The distinct shingles of a text column."""
    def cut(texts: pa.Array) -> pa.Array:
        hashed = (hash_words(t or "", NOT_ALPHANUMERIC, True, True) for t in texts.to_pylist())
        return pa.array([np.unique(chain(h, SHINGLE)).view(np.int64) if len(h) >= SHINGLE else [] for h in hashed],
                        pa.list_(pa.int64()))
    return F.arrow_udf(cut, "array<bigint>")(F.col(text))


def benchmark_parts(items: DataFrame, key: str = "item_id", text: str = "text") -> Iterator[Benchmark]:
    """The benchmark in parts of about ``PASS_CHARS`` characters, read one after the other.

    Shingles are counted over all items, so the parts find what one would.
    """
    checkpoint_dir(items.sparkSession)
    items = items.filter(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text")).distinct()
    items = items.withColumn("shingles", _shingles("text")).checkpoint()
    chars, total = items.agg(F.sum(F.length("text")), F.count_if(F.size("shingles") > 0)).first()
    parts = -(-(chars or 0) // PASS_CHARS)
    each = items.select(F.pmod(F.xxhash64("key"), F.lit(max(1, parts))).alias("part"), "*")
    shared = items.select(F.explode("shingles").alias("s")).groupBy("s").agg(F.count("*").alias("n")).filter("n > 1")
    for part in range(parts):
        own = each.filter(F.col("part") == part)
        rows = own.select("key", "text").orderBy("key", "text").collect()
        counts = own.select(F.explode("shingles").alias("s")).distinct().join(shared, "s").collect()
        if rows:
            yield Benchmark.build([tuple(row) for row in rows], shared={s % (1 << 64): n for s, n in counts}, total=total)


def leaked_items(benchmark: Benchmark, text: str = "text") -> Column:
    """The items that a text column copies, each with its similarity and first word."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64())]))

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[{"item_id": i, "similarity": s, "first_word": w} for i, (s, w) in sorted(found.items())]
                         for words in word_blocks(texts, NOT_ALPHANUMERIC, fold_case=True, characters=True)
                         for found in benchmark.leaks(words)], kind)
    return F.arrow_udf(scan, "array<struct<item_id: bigint, similarity: double, first_word: bigint>>")(F.col(text))


def without_leaks(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The documents that copy no benchmark item of at least five words."""
    for part in benchmark_parts(items):
        docs = docs.filter(F.size(leaked_items(replace(part, phrases=[]), text)) == 0)
    return docs


def run_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it copies."""
    docs = read_texts(spark, folder)
    out = spark.createDataFrame([], "doc_id bigint, item_id bigint, similarity double, first_word bigint")
    for part in benchmark_parts(spark.read.parquet(table_path(folder, "benchmark"))):
        out = out.union(docs.select("doc_id", F.inline(leaked_items(part))))
    return out
