"""Periodic runs against a search through all periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from paidtrail.llm import runs
from tests.llm.samples import copies, frame, words


def every_run(values: list, least: int, repeats: int) -> list[tuple[int, int, int]]:
    """Runs as (start, length, period), found by comparing all words that are a period apart."""
    found, n = [], len(values)
    for period in range(1, n // repeats + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and values[end] == values[end + period]:
                end += 1
            length = end + period - start
            run = values[start:start + length]
            if end > start and length >= max(least, repeats * period):
                if not any(run[q:] == run[:-q] for q in range(1, period)):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found)


def collapsed(values: list[str], found: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(values) if i not in dropped)


@pytest.mark.parametrize("least, repeats", [(2, 2), (6, 3), (24, 3)])
def test_all_runs_of_random_sequences(least, repeats):
    rng = random.Random(least)
    for _ in range(300):
        values = rng.choices(range(rng.choice([1, 2, 3, 5])), k=rng.randrange(1, 60))
        unit = rng.choices(range(4), k=rng.randrange(1, 9))
        values[5:5] = (unit * 20)[:rng.randrange(70)]
        assert [tuple(r) for r in runs.find_runs(np.array(values), least, repeats).tolist()] == every_run(values, least, repeats)


def looping_texts() -> list[str]:
    phrase, rng = words(7, 9), random.Random(4)
    texts = [" ".join(words(n, n) + (phrase * 20)[:length] + words(5, 1)) for n, length in ((0, 21), (3, 23), (3, 24), (10, 95))]
    texts.append(" ".join(["again"] * 24))
    texts.append(" ".join(["again"] * 23))
    texts.append(" ".join(words(40, 5) * 3 + words(8, 6) * 4))  # two runs side by side
    inner = ["a"] * 24 + ["b"]
    texts.append(" ".join(inner * 4))  # runs inside a run
    return texts + [" \t".join(rng.choices("ab", k=400))]


def test_runs_and_collapsed_texts(spark):
    texts = copies() + looping_texts()
    rows = frame(spark, texts).select("doc_id", runs.periodic_runs().alias("f")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = (texts[row.doc_id] or "").encode().split()
        own = [w.decode() for w in own]
        expected = sorted(every_run(own, 24, 3), key=lambda r: (r[0], r[2]))
        assert [tuple(r) for r in row.f.runs] == expected
        assert row.f.collapsed == collapsed(own, expected)


def test_a_long_text_is_one_run(spark):
    text = "round and round we go " * 60_000
    row = frame(spark, [text]).select(runs.periodic_runs().alias("f")).first()
    assert [tuple(r) for r in row.f.runs] == [(0, 300_000, 5)] and row.f.collapsed == "round and round we go"


def test_digests_name_the_most_repetitive_run(spark):
    texts = looping_texts() + [None, ""]
    got = {r.doc_id: r for r in runs.run_digests(frame(spark, texts)).collect()}
    assert list(got[0].asDict()) == ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"]
    for i, text in enumerate(texts):
        found = every_run((text or "").split(), 24, 3)
        best = max(found, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in sorted(found, key=lambda r: (r[0], r[2])))
        assert (got[i].n_runs, got[i].start, got[i].length, got[i].period) == (len(found), *best)
        assert got[i].exponent_milli == (1000 * best[1] // best[2] if found else None)
        assert got[i].runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert runs.run_digests(frame(spark, [])).collect() == []
