"""Texts of an Arrow batch as numpy arrays of words and word hashes.

The text operators look at every word of every text. Python objects per word
would cost more than the operators themselves, so a batch is cut into blocks of
about ``BLOCK_BYTES`` of UTF-8 and each block is split and hashed with array
operations. Memory is about 60 bytes per byte of a block; a text longer than a
block forms a block of its own.

Hashes are the same on every machine, so they can be shuffled and joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paidtrail.sources.tables import table_path

BLOCK_BYTES = 1 << 18

BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 2_000
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)


def read_texts(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """Read a table of texts in a session whose batches suit them."""
    bound_batches(spark)
    return spark.read.parquet(table_path(folder, table))


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python by ``BATCH_ROWS`` and about ``BATCH_BYTES`` at most, since a batch is held in memory on both sides.

    Spark's own defaults suit rows of numbers. The settings are read when a query
    runs, so they stay for the session.
    """
    if int(spark.conf.get(BATCH_ROWS_CONF)) > BATCH_ROWS:
        spark.conf.set(BATCH_ROWS_CONF, str(BATCH_ROWS))
    spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))


def byte_set(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = byte_set(b" \t\n\v\f\r")
#: Every ASCII character but digits and letters.
NOT_ALPHANUMERIC = byte_set(bytes(c for c in range(128) if not chr(c).isalnum()))


def _unspaced_leads() -> np.ndarray:
    """By their first two UTF-8 bytes, the characters of scripts that put no spaces between words."""
    table = np.zeros((256, 256), bool)
    table[0xE0, 0xB8:] = True  # Thai, Lao, Tibetan
    table[0xE1, 0x80:0x83] = table[0xE1, 0x9E:0xA0] = True  # Burmese, Khmer
    table[0xE2, 0xBA:] = table[0xE3:0xEA] = table[0xEF, 0xA4:0xAC] = table[0xF0, 0xA0:] = True  # Chinese, Japanese
    return table


_UNSPACED = _unspaced_leads()


def _character_edges(data: np.ndarray) -> np.ndarray:
    """Where characters of scripts without spaces start or end."""
    lead = np.flatnonzero(data >= 0xE0)
    lead = lead[_UNSPACED[data[lead], data[lead + 1]]]
    return np.union1d(lead, lead + np.where(data[lead] >= 0xF0, 4, 3))


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = scramble(np.arange(1, 257, dtype=np.uint64) * _GOLDEN) | np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=1)
def _block_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(2 * BLOCK_BYTES)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def geometric(base: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)
    return geometric(_BASE), geometric(_INVERSE)


class Words:
    """The words of a block of texts, in order.

    ``start`` and ``end`` are byte positions in ``data``; ``first[t]`` is the
    number of the first word of text ``t`` (``first[-1]`` is the word count).
    With ``characters``, each character of a script without spaces is a word.
    """

    def __init__(self, texts: list[bytes], separators: np.ndarray = WHITESPACE, fold_case: bool = False,
                 characters: bool = False):
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        self.text_start = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)])
        self._fold_case = fold_case
        inside = ~separators[self.data]
        if len(texts) > 1:
            inside[self.text_start[1:] - 1] = False
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
        self.start, self.end = edges[::2], edges[1::2]
        if characters:
            cut = _character_edges(self.data)
            cut = cut[inside[cut] & inside[cut - 1] & (cut > 0)]
            self.start, self.end = np.sort(np.append(self.start, cut)), np.sort(np.append(self.end, cut))
        self.first = np.searchsorted(self.start, self.text_start)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def texts(self) -> int:
        return len(self.text_start) - 1

    @cached_property
    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(self.texts), self.counts)

    @cached_property
    def _prefix(self) -> tuple[np.ndarray, np.ndarray]:
        n = len(self.data)
        power, inverse = _block_powers() if n < 2 * BLOCK_BYTES else _powers(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_byte_values(self._fold_case)[self.data] * power[:n], out=sums[1:])
        return sums, inverse

    def hash_of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges from ``start`` to ``end``."""
        sums, inverse = self._prefix
        return scramble((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))

    @cached_property
    def hash(self) -> np.ndarray:
        return self.hash_of(self.start, self.end)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``size`` words inside a text."""
        at = np.arange(len(self))
        at = at[np.repeat(self.first[1:], self.counts) - at >= size]
        return at, chain(self.hash, size)[at] if len(at) else np.zeros(0, np.uint64)

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """How many set bytes of ``mask`` (as long as ``data``) each text has."""
        at = np.searchsorted(np.flatnonzero(mask), self.text_start)
        return np.diff(at)


def chain(hashes: np.ndarray, size: int) -> np.ndarray:
    """Order-sensitive hashes of every ``size`` consecutive values."""
    out, width, run, run_width = None, 0, hashes, 1
    while True:
        if size & run_width:
            out = run if out is None else _pair(out, run, width)
            width += run_width
        if width == size:
            return out
        run = _pair(run, run, run_width)
        run_width *= 2


def _pair(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
    n = max(0, min(len(left), len(right) - shift))
    return scramble(left[:n] * np.uint64(0xA24BAED4963EE407) + right[shift:shift + n] * _GOLDEN + np.uint64(shift))


def hash_words(text: str, separators: np.ndarray = WHITESPACE, fold_case: bool = False, characters: bool = False) -> np.ndarray:
    """Word hashes of one short text, such as a phrase to look for."""
    return Words([text.encode()], separators, fold_case, characters).hash


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; NULL becomes an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return [t or b"" for t in column.cast(pa.large_string()).cast(pa.large_binary()).to_pylist()]


def blocks(texts: list[bytes], block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together hold about ``block_bytes``."""
    low = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > block_bytes:
            yield low, i
            low, size = i, 0
        size += len(text) + 1
    if low < len(texts):
        yield low, len(texts)


def slices(batches: Iterable[pa.RecordBatch], most_bytes: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most_bytes``, or one row."""
    for batch in batches:
        rows = max(1, batch.num_rows * most_bytes // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def word_blocks(column: pa.Array, separators: np.ndarray = WHITESPACE, fold_case: bool = False,
                characters: bool = False) -> Iterator[Words]:
    """The words of a text column, block by block, in row order."""
    texts = text_bytes(column)
    for low, high in blocks(texts):
        yield Words(texts[low:high], separators, fold_case, characters)
