"""The Merkle manifest against trees built in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paidtrail.llm.manifest import check_copy, leaf_of
from tests.llm.samples import SCHEMA, odd_texts


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    doc, _, lang, source, chars = row[:5]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, source, lang, chars, text)))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[list[str], int]]]]:
    """The top, and for each leaf the runs of siblings on its way up with its place in them."""
    at, ways, level = list(range(len(leaves))), [[] for _ in leaves], leaves
    while len(level) > 1:
        for n, way in enumerate(ways):
            low = at[n] // 16 * 16
            way.append((level[low:low + 16], at[n] - low))
            at[n] //= 16
        level = [digest(*level[i:i + 16]) for i in range(0, len(level), 16)]
    return level[0], ways


def expected(rows: list[tuple], received: dict[str | None, str | None]) -> list[tuple]:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[3]].append(row)
    trees = []
    for source in sorted(by_source, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted(by_source[source], key=lambda r: (r[0] is not None, r[0], leaf(r, r[1])))
        trees.append((own, *tree([leaf(r, r[1]) for r in own])))
    root, above = tree([top for _, top, _ in trees])
    out = []
    for (own, top, ways), rest in zip(trees, above):
        for row, way in zip(own, ways):
            folded = leaf(row, received.get(row[1], row[1]))
            others = []
            for siblings, place in way + rest:
                others += siblings[:place] + siblings[place + 1:]
                folded = digest(*siblings[:place], folded, *siblings[place + 1:])
            out.append((row[0], leaf(row, row[1]), top, root, digest(*others), folded, folded == root))
    return sorted(out, key=str)


def document(key: int | None, text: str | None, source: str | None) -> tuple:
    return (key, text, "en" if key and key % 3 else None, source, len(text or ""), "other", 7, "x")


#: Numbers of documents by source: single ones, full and partly filled runs, more sources than a run holds.
TABLES = [{"a": 1}, {"a": 2}, {"a": 16}, {"a": 17, None: 1, "": 1}, {f"s{i}": 1 + i % 3 for i in range(18)}, {"hot": 300, "é": 16, "z": 1}]


@pytest.mark.parametrize("sizes", TABLES)
def test_proofs_equal_plain_trees(spark, sizes):
    texts, rows = odd_texts() + ["Upper CASE"], []
    for source, count in sizes.items():
        rows += [document(len(rows) + i, texts[i % len(texts)], source) for i in range(count)]
    rows += rows[-1:] if len(rows) > 20 else []  # a repeated row
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("copy", F.when(F.col("text") == "Upper CASE", "upper case").otherwise(F.col("text")))
    got = check_copy(docs, leaf_of("text"), leaf_of("copy")).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows, {"Upper CASE": "upper case"})


def test_missing_keys_and_no_rows(spark):
    rows = [document(None, "one", "a"), document(None, "two", "a"), document(1, None, "a")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, check_copy(docs, leaf_of(), leaf_of()).collect()), key=str) == expected(rows, {})
    assert check_copy(docs.limit(0), leaf_of(), leaf_of()).collect() == []
