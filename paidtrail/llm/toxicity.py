"""Toxic spans from a linear-chain conditional random field.

Words are tagged clean or toxic. A word's own score is the sum of the learned
weights of its hashed features (the word and its first four and five letters);
two transition weights join neighbours. Forward and backward messages give each
word's marginal probability: a document's score is the largest of them, and the
words above one half are the offending spans.

Only documents are labelled, so training first labels words: features that occur
significantly more often in toxic documents than chance allows mark a word as
toxic. The field is then fitted to those tags. Both steps use a bounded sample:
about ``SAMPLE_TOXIC`` and ``SAMPLE_CLEAN`` documents of at most ``SAMPLE_CHARS``
characters, near copies left out, chosen by their keys alone. NULL and empty texts have no spans and score 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.llm.words import NOT_ALPHANUMERIC, Words, blocks, read_texts, text_bytes
from paidtrail.sources.tables import table_path

SAMPLE_TOXIC = 500
SAMPLE_CLEAN = 3000
SAMPLE_CHARS = 20_000
FEATURE_BITS = 18
THRESHOLD = 0.7


def features(words: Words) -> np.ndarray:
    """Hashed features, one row per word."""
    each = [words.hash] + [words.hash_of(words.start, np.minimum(words.end, words.start + n)) + np.uint64(n)
                           for n in (4, 5)]
    return (np.stack(each, axis=1) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _messages(steps: np.ndarray, start: tuple[float, float]) -> np.ndarray:
    """``start`` times the product of the 2 x 2 matrices up to each one, scaled to sum 1.

    ``steps`` has shape (4, n): entries 00, 01, 10, 11. The chain is cut into
    about as many parts as each has steps; all parts are multiplied at once and
    then joined at their ends.
    """
    n = steps.shape[1]
    length = max(1, int(n ** 0.5))
    parts = -(-n // length)
    padded = np.zeros((4, parts * length))
    padded[:, :n] = steps
    padded[::3, n:] = 1
    padded = np.ascontiguousarray(padded.reshape(4, parts, length).transpose(2, 0, 1))
    products = np.empty_like(padded)
    a, b, c, d = np.ones(parts), np.zeros(parts), np.zeros(parts), np.ones(parts)
    for at, (e, f, g, h) in enumerate(padded):
        a, b, c, d = a * e + b * g, a * f + b * h, c * e + d * g, c * f + d * h
        scale = 1 / (a + b + c + d)
        products[at] = a, b, c, d = a * scale, b * scale, c * scale, d * scale
    x, y = start
    starts = []
    for a, b, c, d in products[-1].T.tolist():
        starts.append((x, y))
        x, y = x * a + y * c, x * b + y * d
        x, y = x / (x + y), y / (x + y)
    first, second = np.array(starts).T
    out = np.stack([first * products[:, 0] + second * products[:, 2], first * products[:, 1] + second * products[:, 3]])
    out = out.transpose(0, 2, 1).reshape(2, -1)[:, :n]
    return out / out.sum(axis=0)


@dataclass
class ToxicField:
    """Feature weights (the last is the bias) and log weights of moving from one tag to the next."""

    weights: np.ndarray
    moves: np.ndarray

    def _steps(self, found: np.ndarray, first: np.ndarray) -> np.ndarray:
        toxic = np.exp(np.clip(self.weights[found].sum(axis=1) + self.weights[-1], -30, 30))
        (a, b), (c, d) = np.exp(self.moves)
        one = np.ones(len(found))
        steps = np.stack([a * one, b * toxic, c * one, d * toxic])
        steps[2:, first] = steps[:2, first]  # a text starts as if after a clean word
        return steps

    def marginals(self, found: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability to be toxic, and the probabilities of its four moves from the word before."""
        if not len(found):
            return np.zeros(0), np.zeros((4, 0))
        steps = self._steps(found, first)
        forward = _messages(steps, (1.0, 0.0))
        turned = np.concatenate([[[1.0], [0.0], [0.0], [1.0]], steps[:, :0:-1]], axis=1)
        backward = _messages(turned[[0, 2, 1, 3]], (0.5, 0.5))[:, ::-1]
        both = forward * backward
        before = np.concatenate([[[1.0], [0.0]], forward[:, :-1]], axis=1)
        before[:, first] = [[1.0], [0.0]]
        moves = before[[0, 0, 1, 1]] * steps * backward[[0, 1, 0, 1]]
        return both[1] / both.sum(axis=0), moves / moves.sum(axis=0)


def label_words(found: np.ndarray, text_of: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Tag the words of toxic texts that have a feature which toxic texts hold beyond chance."""
    size, base = 1 << FEATURE_BITS, max(toxic.mean(), 1e-3)
    pairs = np.unique((text_of[:, None] * size + found).ravel())
    which, owner = pairs % size, pairs // size
    inside = np.bincount(which[toxic[owner]], minlength=size)
    outside = np.bincount(which[~toxic[owner]], minlength=size)
    # The chance that so many texts are all toxic, times the features tried, is under one in ten.
    telling = (inside * -np.log(base) > np.log(10 * max(1, np.count_nonzero(inside)))) & (outside * 20 <= inside)
    return telling[found].any(axis=1) & toxic[text_of]


def train(texts: list[bytes], toxic: list[bool], rounds: int = 30, rate: float = 0.5) -> ToxicField:
    """Fit the field by gradient ascent on the likelihood of the derived word tags; without texts, no word is toxic."""
    field = ToxicField(np.zeros((1 << FEATURE_BITS) + 1), np.zeros((2, 2)))
    field.weights[-1] = -10
    if not texts:
        return field
    words = Words(texts, NOT_ALPHANUMERIC, fold_case=True)
    seen: set[int] = set()
    unlike = np.zeros(len(texts), bool)
    at, shingles = words.windows(3)
    for text, low, high in zip(range(len(texts)), *np.searchsorted(at, [words.first[:-1], words.first[1:]])):
        least = int(shingles[low:high].min()) if high > low else text
        unlike[text] = least not in seen  # near copies share their least shingle
        seen.add(least)
    use = unlike[words.text_of]
    found, text_of = features(words)[use], words.text_of[use]
    tags = label_words(found, text_of, np.array(toxic, bool))
    labelled = np.zeros(len(texts), bool)
    labelled[text_of[tags]] = True
    labelled |= np.cumsum(~np.array(toxic, bool)) <= max(50, labelled.sum())  # as many clean texts
    use = labelled[text_of]
    found, text_of, tags = found[use], text_of[use], tags[use]
    if not len(found):
        return field
    field.weights[-1] = 0
    first = np.flatnonzero(np.diff(text_of, prepend=-1))
    before = np.concatenate([[False], tags[:-1]])
    before[first] = False
    moved = np.bincount(before * 2 + tags, minlength=4)
    squares, move_squares = np.full(len(field.weights), 1e-8), np.full(4, 1e-8)
    for _ in range(rounds):
        chance, moves = field.marginals(found, first)
        missing = tags - chance
        gradient = sum(np.bincount(column, missing, minlength=len(field.weights)) for column in found.T)
        gradient[-1] = missing.sum()
        gradient -= 0.01 * field.weights
        squares += gradient ** 2
        field.weights += rate * gradient / np.sqrt(squares)
        change = moved - moves.sum(axis=1)
        move_squares += change ** 2
        field.moves += 0.2 * rate * (change / np.sqrt(move_squares)).reshape(2, 2)
    return field


def _chosen(labels: DataFrame, key: str, label: str) -> DataFrame:
    """Keys with their label, about ``SAMPLE_TOXIC`` and ``SAMPLE_CLEAN`` of them, by a hash of the key.

    The hash also thins out the keys before they are sorted, so that tasks return
    about as many as are needed, however many tasks there are.
    """
    labels = labels.filter(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).alias("toxic"))
    labels = labels.withColumn("draw", F.xxhash64(F.col(key).cast("string")))
    have, parts = dict(labels.groupBy("toxic").count().collect()), []
    for toxic, most in ((1, SAMPLE_TOXIC), (0, SAMPLE_CLEAN)):
        share = min(1.0, (1.2 * most + 100) / max(1, have.get(toxic, 0)))
        below = F.col("draw") <= min(int((2 * share - 1) * 2 ** 63), 2 ** 63 - 1)
        parts.append(labels.filter((F.col("toxic") == toxic) & below).orderBy("draw", key).limit(most))
    return parts[0].union(parts[1])


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicField:
    """Train on a sample of the texts that ``labels`` marks with 0 or 1; only their rows are read in full."""
    chosen = F.broadcast(_chosen(labels, key, label))  # SAMPLE_TOXIC + SAMPLE_CLEAN rows at most
    rows = (docs.select(key, text).join(chosen, key).filter(F.length(text) <= SAMPLE_CHARS)
            .groupBy(key, "toxic", "draw").agg(F.min(text).alias("text")))  # rows of one key may repeat
    sample = sorted(rows.select(F.col("toxic") == 0, "draw", "text").collect())
    return train([row[2].encode() for row in sample], [not row[0] for row in sample])


def toxicity(field: ToxicField, text: str = "text") -> Column:
    """A struct of the score and the toxic spans (byte offsets in UTF-8, end exclusive) of a text column."""
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def score(texts: pa.Array) -> pa.Array:
        raw, scores, spans = text_bytes(texts), [], []
        for low, high in blocks(raw):
            words = Words(raw[low:high], NOT_ALPHANUMERIC, fold_case=True)
            chance, _ = field.marginals(features(words), words.first[:-1][words.counts > 0])
            best = np.zeros(words.texts)
            np.maximum.at(best, words.text_of, chance)
            scores.append(best)
            marked: list[list[dict[str, int]]] = [[] for _ in range(words.texts)]
            for i in np.flatnonzero(chance > 0.5).tolist():
                t = int(words.text_of[i])
                offset = int(words.text_start[t])
                marked[t].append({"start": int(words.start[i]) - offset, "end": int(words.end[i]) - offset})
            spans += marked
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores) if scores else [], pa.float64()),
                                           pa.array(spans, pa.list_(span))], names=["score", "spans"])
    return F.arrow_udf(score, "struct<score: double, spans: array<struct<start: int, end: int>>>")(F.col(text))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document and the places of its toxic words.

    ``held_out`` marks the third of the documents whose labels training never reads.
    """
    docs = read_texts(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(table_path(folder, "labels"))
    field = fit(docs, labels.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(field).alias("_t")).select(
        "doc_id", "held_out", F.col("_t.score").alias("score"),
        F.when(F.col("_t.score") >= THRESHOLD, 1).otherwise(0).alias("predicted"), F.col("_t.spans").alias("toxic_spans"))
