"""Language identification with a byte convolutional network.

Texts are cut into fixed-length windows of bytes. Filters of several widths run
over a window, the strongest response of each filter is pooled, and a softmax
over the pooled responses gives the window's languages. A text's prediction is
the mean over all of its windows, weighted by their letters.

The network is trained with numpy on a bounded sample of labelled texts:
``SAMPLE_PER_LANGUAGE`` windows of each language, chosen by a hash of the key.
A text that is NULL or has no letter is ``und`` with score 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.llm.words import read_texts, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
SAMPLE_PER_LANGUAGE = 1500
UNDETERMINED = "und"

_WINDOWS_AT_ONCE = 512


def _symbols() -> np.ndarray:
    """64 symbols for the 256 bytes: 0 for what is no letter, the rest for letters in either case and UTF-8 bytes."""
    table = np.zeros(256, np.int64)
    table[65:91] = table[97:123] = np.arange(1, 27)
    table[128:] = 27 + np.arange(128) % 37
    return table


SYMBOLS = _symbols()


def cut_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of symbols that cover the texts whole, and the text of each."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts], np.int64)
    padded = b"".join([t.ljust(n * WINDOW, b" ") for t, n in zip(texts, counts.tolist())])
    return SYMBOLS[np.frombuffer(padded, np.uint8)].reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), counts)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class ByteNetwork:
    """``filters[w][j]`` holds, by symbol, what the j-th byte under a filter of width w adds."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray, where: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        best, places = [], []
        pairs = windows[:, :-1] * 64 + windows[:, 1:]
        for width, weights in self.filters.items():
            span = WINDOW - width + 1
            response = None
            for j in range(0, width, 2):  # two bytes at a time, by a table of their sums
                if j + 1 < width:
                    table = (weights[j][:, None] + weights[j + 1][None]).reshape(64 * 64, -1)
                    part = table[pairs[:, j:j + span]]
                else:
                    part = weights[j][windows[:, j:j + span]]
                response = part if response is None else np.add(response, part, out=response)
            if where:
                places.append(response.argmax(axis=1))
            best.append(response.max(axis=1))
        return np.maximum(np.concatenate(best, axis=1), 0), places

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return _softmax(self.pooled(windows)[0] @ self.output + self.bias)

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """Language and its probability for each text."""
        total = np.zeros((len(texts), len(self.languages)))
        done = 0
        while done < len(texts):
            size, end = 0, done
            while end < len(texts) and (end == done or size < _WINDOWS_AT_ONCE * WINDOW):
                size += len(texts[end]) + 1
                end += 1
            windows, owner = cut_windows(texts[done:end])
            for low in range(0, len(windows), _WINDOWS_AT_ONCE):
                part = windows[low:low + _WINDOWS_AT_ONCE]
                weight = (part > 0).sum(axis=1) + 1e-3
                np.add.at(total, owner[low:low + len(part)] + done, self.probabilities(part) * weight[:, None])
            done = end
        total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-12)
        best = total.argmax(axis=1)
        return [self.languages[i] for i in best], total[np.arange(len(texts)), best]


def train(texts: list[bytes], labels: list[str], epochs: int = 4, batch: int = 64, rate: float = 0.01) -> ByteNetwork:
    """Fit a network on one window per text with Adam; the same input gives the same network."""
    languages = sorted(set(labels))
    random = np.random.default_rng(7)
    windows = SYMBOLS[np.frombuffer(b"".join([t[:WINDOW].ljust(WINDOW, b" ") for t in texts]), np.uint8)]
    windows = windows.reshape(-1, WINDOW)
    target = np.searchsorted(languages, labels)
    net = ByteNetwork(
        languages, {w: random.normal(0, 0.3, (w, 64, FILTERS)).astype(np.float32) for w in WIDTHS},
        random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32))
    parameters = [*net.filters.values(), net.output, net.bias]
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for low in range(0, len(order), batch):
            x, y = windows[order[low:low + batch]], target[order[low:low + batch]]
            pooled, places = net.pooled(x, where=True)
            error = _softmax(pooled @ net.output + net.bias)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ net.output.T) * (pooled > 0)
            gradients = []
            for i, (width, weights) in enumerate(net.filters.items()):
                gradient = np.zeros_like(weights)
                own = back[:, i * FILTERS:(i + 1) * FILTERS]
                for j in range(width):  # only the pooled place of each filter learns
                    np.add.at(gradient[j], (np.take_along_axis(x, places[i] + j, axis=1), np.arange(FILTERS)), own)
                gradients.append(gradient)
            gradients += [pooled.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, m, v in zip(parameters, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def sample_windows(labelled: DataFrame, key: str, text: str, label: str, per_label: int) -> list[tuple[str, str]]:
    """About ``per_label`` (excerpt, label) rows of each label, the same rows in every run."""
    sizes = labelled.filter(F.col(text).isNotNull() & F.col(label).isNotNull()).groupBy(label).count()
    shares = F.create_map(*[F.lit(x) for row in sizes.collect()
                            for x in (row[0], min(1.0, per_label / row[1]))] or [F.lit(""), F.lit(0.0)])
    draw = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1 << 20)) / (1 << 20)
    place = F.pmod(F.xxhash64(F.lit(1), F.col(key).cast("string")),
                   F.greatest(F.length(text) - WINDOW, F.lit(1))).cast("int") + 1
    rows = (labelled.filter(draw < shares[F.col(label)])
            .select(F.substring(F.col(text), place, F.lit(WINDOW)).alias("excerpt"), F.col(label).alias("label")))
    return sorted((r["excerpt"], r["label"]) for r in rows.collect())


def language(network: ByteNetwork, text: str = "text") -> Column:
    """A struct of the predicted language and its score."""
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = network.predict(text_bytes(texts))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          names=["lang", "score"])
    known = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(known, F.arrow_udf(predict, "struct<lang: string, score: double>")(F.col(text))).otherwise(unknown)


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
        per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork | None:
    """Train on labelled texts; None where there are none."""
    rows = sample_windows(labelled, key, text, label, per_language)
    return train([e.encode() for e, _ in rows], [name for _, name in rows]) if rows else None


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth of the documents that training never reads.
    """
    docs = read_texts(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    network = fit(docs.filter(~held_out))
    if network is None:
        predicted = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    else:
        predicted = language(network)
    return docs.select("doc_id", held_out.alias("held_out"), predicted.alias("_p")).select(
        "doc_id", "held_out", F.col("_p.lang").alias("lang_pred"), F.col("_p.score").alias("score"))
