"""Sharding by virtual slots: even shards, gapless places, and few moves as the corpus grows."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np

from paidtrail.llm import shards
from paidtrail.sources.store import latest_version
from tests.llm.samples import SCHEMA, copies, frame, rows, words


def test_balance_moves_only_what_is_needed():
    rng = np.random.default_rng(1)
    load = rng.integers(0, 1000, shards.SLOTS).astype(float)
    owner = shards.balance(load, np.full(shards.SLOTS, -1), 40)
    held = np.bincount(owner, load, minlength=40)
    assert held.max() - held.min() < 0.01 * held.mean()
    assert (shards.balance(load, owner, 40) == owner).all()
    load[owner == 3] *= 2
    moved = shards.balance(load, owner, 40)
    held = np.bincount(moved, load, minlength=40)
    assert held.max() < 1.02 * held.mean() and 0 < (moved != owner).mean() < 0.03
    assert set(owner[moved != owner]) == {3}
    grown = shards.balance(load, moved, 41)
    assert set(grown[grown != moved]) == {40}
    fewer = shards.balance(load, moved, 39)
    assert set(fewer) == set(range(39)) and (fewer == moved)[moved < 39].mean() > 0.95


def test_balance_without_bytes_is_even():
    owner = shards.balance(np.zeros(shards.SLOTS), np.full(shards.SLOTS, -1), 40)
    assert np.bincount(owner, minlength=40).min() == shards.SLOTS // 40


def test_every_row_has_a_place(spark, scratch_dir):
    repeated = rows(["equal rows"])[0]
    table = spark.createDataFrame(rows(copies()) + [repeated] * 70_000 + [(None, "no key", *repeated[2:]), (None, None, *repeated[2:])], SCHEMA)
    got = shards.sharded(table, f"{scratch_dir}/map", shards=5).collect()
    assert len(got) == table.count()
    places = defaultdict(list)
    for r in got:
        places[r.shard].append(r.place)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    texts = dict(enumerate(copies()))
    for r in got[:60]:
        raw = (texts.get(r.doc_id) or "").encode()
        assert r.doc_id in (0, None) or (r.size, r.text_crc32) == (len(raw) + 16, zlib.crc32(raw))


def test_map_has_a_new_version_only_when_it_is_uneven(spark, scratch_dir):
    location = f"{scratch_dir}/map"
    texts = [" ".join(words(50, i)) for i in range(3000)]
    first = {r.doc_id: r.shard for r in shards.sharded(frame(spark, texts), location, 4).collect()}
    again = {r.doc_id: r.shard for r in shards.sharded(frame(spark, texts), location, 4).collect()}
    assert again == first and latest_version(spark, location) == 1
    heavy = [t * 3 if first[i] == 2 else t for i, t in enumerate(texts)]
    later = shards.sharded(frame(spark, heavy), location, 4).collect()
    size = defaultdict(int)
    for r in later:
        size[r.shard] += r.size
    assert latest_version(spark, location) == 2 and max(size.values()) < 1.02 * min(size.values())
    assert {first[r.doc_id] for r in later if r.shard != first[r.doc_id]} == {2}


def test_no_rows(spark, scratch_dir):
    assert shards.sharded(frame(spark, []), f"{scratch_dir}/map").collect() == []
