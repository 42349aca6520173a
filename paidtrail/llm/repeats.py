"""Exact removal of repeated passages with fixed-block anchors.

A passage of ``WINDOW`` words that starts earlier anywhere in the corpus (in a
smaller document, or earlier in the same one) is a repeat, and its words go.

Every document is cut into reference blocks of ``ANCHOR`` words that do not
overlap. Any window of ``WINDOW`` words holds at least one whole block, so each
repeat shows as a block whose words also occur in some other rolling window of
that length. Those hits are extended: only around them are the hashes of full
windows compared, the earliest place of each is found, and every later place is
marked, which together covers the maximal repeats.

Documents are dealt into parts by a hash of their key. What is shuffled for the
rolling windows is one row of packed 32-bit hashes per bucket and batch, each
distinct hash of a part once, so a passage that every document shares costs no
more than any other. Texts cross the network once. A part is held in memory by
one task; the number of parts follows ``spark.sql.shuffle.partitions``.

NULL and empty texts keep nothing and lose nothing. Repeated rows of one key are
taken in the order of their texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.llm.words import Words, blocks, read_texts, slices, text_bytes

WINDOW = 20
ANCHOR = 10

def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and the end."""
    return np.concatenate([np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[:len(values)]), [len(values)]])


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The group of each hash, from the bits above its lower 32; anchors have 15 of them."""
    return ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.uint16)


def _packed(group: str, by: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each value of ``by``, with its entries of the other columns packed in their order."""
    order = np.argsort(by, kind="stable")
    by = by[order]
    cut = _runs(by)
    names, arrays = [group], [pa.array(by[cut[:-1]].astype(np.int32), pa.int32())]
    for name, values in columns.items():
        values = values[order]
        names.append(name)
        arrays.append(pa.array([values[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:])], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, names=names)


def _unpacked(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate(parts).astype(kind, copy=False) if parts else np.zeros(0, kind)


def _probe(buckets: int):
    """Per batch and bucket, the hashes of all rolling windows, each once a part; bit 0: a block, bit 1: repeated."""
    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, part, entries = text_bytes(batch.column(1)), batch.column(0).to_numpy().astype(np.uint64), []
            for low, high in blocks(texts):
                words = Words(texts[low:high])
                at, hashes = words.windows(ANCHOR)
                text = words.text_of[at]
                rolling = ((at - words.first[text]) % ANCHOR != 0).astype(np.uint64)
                # 16 bits of part, 47 of hash and one that puts blocks first.
                entries.append(part[low + text] << np.uint64(48) | hashes >> np.uint64(17) << np.uint64(1) | rolling)
            entry = np.sort(_joined(entries, np.uint64))
            cut = _runs(entry >> np.uint64(1))
            first = entry[cut[:-1]]
            flags = (1 - (first & np.uint64(1)).astype(np.uint8)) + 2 * (np.diff(cut) > 1).astype(np.uint8)
            hashes = first << np.uint64(16) >> np.uint64(17)
            yield _packed("bucket", _bucket(hashes, buckets), hashes=hashes.astype(np.uint32),
                          parts=(first >> np.uint64(48)).astype(np.uint16), flags=flags)
    return probe


def _by_bucket(batches: Iterable[pa.RecordBatch], kinds: dict[str, type]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Unpack the rows of a task, bucket by bucket."""
    rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    for bucket in pc.unique(rows.column("bucket")).to_pylist() if rows else []:
        own = rows.filter(pc.equal(rows.column("bucket"), bucket))
        yield bucket, [_unpacked(own.column(name), kind) for name, kind in kinds.items()]


def _hits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per part, the anchor hashes that stand in a block and in some other window."""
    for bucket, (hashes, parts, flags) in _by_bucket(batches, {"hashes": np.uint32, "parts": np.uint16, "flags": np.uint8}):
        order = np.argsort(hashes, kind="stable")
        cut = _runs(hashes[order])
        marks, times = np.bitwise_or.reduceat(flags[order], cut[:-1]) if len(order) else flags, np.diff(cut)
        hit = order[np.repeat((marks & 1 > 0) & ((times > 1) | (marks & 2 > 0)), times)]
        keys = hashes[hit].astype(np.uint64) | np.uint64(bucket << 32)
        yield _packed("part", parts[hit], hashes=keys)


def _in_order(docs: pa.Table) -> tuple[pa.Table, np.ndarray]:
    docs = docs.sort_by([("doc", "ascending"), ("text", "ascending")])
    return docs, pc.fill_null(docs.column("doc"), np.iinfo(np.int64).max).to_numpy()


def _extend(buckets: int):
    """Per part and bucket, the full windows around anchor hits with the first document that has each."""
    def extend(docs: pa.Table, hits: pa.Table) -> pa.Table:
        docs, ids = _in_order(docs)
        anchors = np.sort(_unpacked(hits.column("hashes"), np.uint64))
        texts, found, owners = text_bytes(docs.column("text")), [], []
        for low, high in blocks(texts) if len(anchors) else []:
            words = Words(texts[low:high])
            at, hashes = words.windows(ANCHOR)
            hashes = hashes >> np.uint64(17)
            keys = _bucket(hashes, buckets).astype(np.uint64) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)
            hit = anchors[np.minimum(np.searchsorted(anchors, keys), len(anchors) - 1)] == keys
            before = np.concatenate([[0], np.cumsum(np.bincount(at[hit], minlength=len(words)))])
            start, windows = words.windows(WINDOW)
            near = before[start + WINDOW - ANCHOR + 1] > before[start]
            found.append(windows[near])
            owners.append(ids[low + words.text_of[start[near]]])
        windows, first = np.unique(_joined(found, np.uint64), return_index=True)
        order = np.argsort(first)
        windows, owner = windows[order], _joined(owners, np.int64)[first[order]]
        part = np.full(len(windows), docs.column("part")[0].as_py() if len(docs) else 0, np.uint16)
        return pa.Table.from_batches([_packed("bucket", _bucket(windows, buckets), hashes=windows, docs=owner, parts=part)])
    return extend


def _later(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per part, the windows that a smaller document of another part has."""
    for _, (hashes, docs, parts) in _by_bucket(batches, {"hashes": np.uint64, "docs": np.int64, "parts": np.uint16}):
        order = np.lexsort((docs, hashes))
        same = np.concatenate([[False], hashes[order[1:]] == hashes[order[:-1]]])[:len(order)]
        yield _packed("part", parts[order[same]], hashes=hashes[order[same]])


def _remove(docs: pa.Table, later: pa.Table) -> pa.Table:
    docs, _ = _in_order(docs)
    texts, found, places, spans = text_bytes(docs.column("text")), [], [], []
    total = 0
    for low, high in blocks(texts):
        words = Words(texts[low:high])
        start, windows = words.windows(WINDOW)
        found.append(windows)
        places.append(start + total)
        spans.append(words.counts)
        total += len(words)
    windows, place, counts = _joined(found, np.uint64), _joined(places, np.int64), _joined(spans, np.int64)
    distinct, first = np.unique(windows, return_index=True)
    kept = np.zeros(len(windows), bool)
    kept[first[~np.isin(distinct, _unpacked(later.column("hashes"), np.uint64))]] = True
    change = np.bincount(place[~kept], minlength=total + WINDOW + 1)
    change[WINDOW:] -= np.bincount(place[~kept], minlength=total + WINDOW + 1)[:-WINDOW]
    stay = np.cumsum(change)[:total] == 0
    end = np.cumsum(counts)
    texts = [b" ".join(compress(text.split(), stay[a:b].tolist())) for text, a, b in zip(texts, end - counts, end)]
    left = np.concatenate([[0], np.cumsum(stay)])
    return pa.table({"doc": docs.column("doc"), "n_words": pa.array(counts, pa.int64()),
                     "n_removed": pa.array(counts - (left[end] - left[end - counts]), pa.int64()),
                     "kept": pa.array(texts, pa.binary()).cast(pa.string())})


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key (bigint), ``n_words``, ``n_removed`` and ``kept``, the words left, joined by spaces."""
    buckets = min(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 << 15)
    part = F.pmod(F.xxhash64(key), F.lit(2 * buckets)).cast("int")
    texts = docs.select(part.alias("part"), F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text"))
    hits = (texts.select("part", "text")
            .mapInArrow(_probe(buckets), "bucket int, hashes binary, parts binary, flags binary")
            .repartitionById(buckets, "bucket").mapInArrow(_hits, "part int, hashes binary"))
    later = (texts.groupBy("part").cogroup(hits.groupBy("part"))
             .applyInArrow(_extend(buckets), "bucket int, hashes binary, docs binary, parts binary")
             .repartitionById(buckets, "bucket").mapInArrow(_later, "part int, hashes binary"))
    return (texts.groupBy("part").cogroup(later.groupBy("part"))
            .applyInArrow(_remove, "doc bigint, n_words bigint, n_removed bigint, kept string")
            .withColumnRenamed("doc", key))


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document are repeats of earlier passages, and a digest of what is kept."""
    cleaned = without_repeats(read_texts(spark, folder))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
