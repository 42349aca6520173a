"""Periodic runs of words: passages that repeat themselves, such as a phrase stuck in a loop.

A run is a stretch of consecutive words in which words ``period`` apart are equal
and which no neighbouring word extends; its period is the smallest one. Runs of at
least ``LEAST_WORDS`` words and ``LEAST_REPEATS`` periods are found, all of them:

1. In such a run every window of a few words stands elsewhere in the run too. Only
   stretches of a text whose windows repeat are searched, so most texts end here.
2. A suffix tree of the stretch and one of its reversal tell how far two places
   agree to the right and to the left: up to the lowest common ancestor of two
   leaves, found in constant time on an Euler tour.
3. A run contains a Lyndon word as long as its period, the longest one that starts
   there under one of two opposite orders of the words. All those words are taken
   as candidates and extended in both directions.

Words are runs of characters other than ASCII white space. NULL and empty texts
have no runs and collapse to an empty text; each of several equal rows gets the same
result. Memory grows with the longest repeating stretch of one text, by about a
kilobyte a word.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paidtrail.llm.words import Words, blocks, text_bytes

LEAST_WORDS = 24
LEAST_REPEATS = 3


class SuffixTree:
    """How many values any two suffixes of a sequence of positive integers share from their start on."""

    def __init__(self, values: list[int]):
        text, symbols = [*values, 0], max(values, default=0) + 1
        children, depth, leaves = _grow(text, symbols)
        edges = np.fromiter(children.keys(), np.int64, len(children))
        below = np.fromiter(children.values(), np.int64, len(children))
        order = np.argsort(-edges)
        tour = _euler_tour(edges[order] // symbols, below[order], len(depth))
        self._depth = np.array(depth)[tour]
        place = np.zeros(len(depth), np.int64)
        place[tour] = np.arange(len(tour))
        #: Where each suffix stands on the tour, which visits them in their order.
        self.rank = place[leaves]

    def common(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """The shared length of each pair of different suffixes, the shallowest depth between them on the tour."""
        low, high = np.minimum(self.rank[one], self.rank[two]), np.maximum(self.rank[one], self.rank[two])
        level = np.frexp(high - low + 1)[1] - 1
        shared, least = np.zeros(len(low), np.int64), self._depth
        for k in range(level.max(initial=-1) + 1):  # least[i] is the smallest of 2**k depths from i on
            now = level == k
            shared[now] = np.minimum(least[low[now]], least[high[now] - (1 << k) + 1])
            least = np.minimum(least[:-(1 << k)], least[1 << k:])
        return shared


def _grow(text: list[int], symbols: int) -> tuple[dict[int, int], list[int], list[int]]:
    """Ukkonen's construction, one value at a time.

    Returns the nodes by parent and first value (``parent * symbols + value``),
    the depth of every node and the leaf of every suffix. Node 0 is the root.
    """
    size, children, leaves = len(text), {}, []
    begin, end, link, depth = [0], [0], [0], [0]
    node = edge = along = waiting = 0  # the place reached, and how many suffixes still end there
    for i, value in enumerate(text):
        waiting += 1
        unlinked = 0
        while waiting:
            if not along:
                edge = i
            key = node * symbols + text[edge]
            child = children.get(key)
            if child is None:
                parent, key = node, key
            else:
                span = end[child] - begin[child]
                if along >= span:
                    node, edge, along = child, edge + span, along - span
                    continue
                if text[begin[child] + along] == value:
                    along += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                parent = len(begin)
                children[key] = parent
                begin.append(begin[child])
                begin[child] += along
                end.append(begin[child])
                link.append(0)
                depth.append(waiting - 1)
                children[parent * symbols + text[begin[child]]] = child
                key = parent * symbols + value
            if unlinked:
                link[unlinked] = parent
            unlinked = parent if child is not None else 0
            children[key] = len(begin)
            leaves.append(len(begin))
            begin.append(i)
            end.append(size)
            link.append(0)
            depth.append(size - i + waiting - 1)
            waiting -= 1
            if node:
                node = link[node]
            elif along:
                along -= 1
                edge = i - waiting + 1
    return children, depth, leaves


def _euler_tour(parents: np.ndarray, below: np.ndarray, nodes: int) -> np.ndarray:
    """Nodes in the order of a walk around the tree; edges come by falling parent and first value."""
    steps = np.stack([below, ~parents], axis=1).ravel().tolist()  # a parent is met again before each child
    low = 2 * np.searchsorted(-parents, -np.arange(nodes))
    high = 2 * np.searchsorted(-parents, -np.arange(nodes), side="right")
    low, high, tour, ahead = low.tolist(), high.tolist(), [], [0]
    while ahead:
        node = ahead.pop()
        if node < 0:
            tour.append(~node)
        elif low[node] == high[node]:
            tour.append(node)
        else:
            ahead += steps[low[node]:high[node]]
    return np.array(tour)


def _next_smaller(rank: list[int]) -> np.ndarray:
    """For each place the next one with a smaller value, or -1."""
    found, open_places = [-1] * len(rank), []
    for i, value in enumerate(rank):
        while open_places and rank[open_places[-1]] > value:
            found[open_places.pop()] = i
        open_places.append(i)
    return np.array(found)


def find_runs(values: np.ndarray, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> np.ndarray:
    """All runs of a sequence as rows of start, length and period, in that order; ``repeats`` is at least 2."""
    values = np.unique(values, return_inverse=True)[1] + 1
    n, tree = len(values), SuffixTree(values.tolist())
    ends = np.stack([_next_smaller(tree.rank.tolist()), _next_smaller((-tree.rank).tolist())])[:, :n]
    at = np.tile(np.arange(n), 2)
    period = ends.ravel() - at
    use = period > 0
    at, period = at[use], period[use]
    right = tree.common(at, at + period)
    use = right >= (repeats - 2) * period  # true at the first such word of a run
    at, period, right = at[use], period[use], right[use]
    if not len(at):
        return np.zeros((0, 3), np.int64)
    left = SuffixTree(values[::-1].tolist()).common(n - at, n - at - period)
    length = left + period + right
    use = length >= np.maximum(least, repeats * period)
    return np.unique(np.stack([at - left, length, period], axis=1)[use], axis=0)


def _repeating_stretches(words: Words, least: int, repeats: int) -> list[tuple[int, int]]:
    """Ranges of words, within one text each, that hold every run."""
    size = min(max(least, repeats * q) - 2 * q + 1 for q in range(1, least + 1))
    at, hashes = words.windows(size)
    if not len(at):
        return []
    order = np.lexsort((hashes, words.text_of[at]))
    same = (hashes[order[1:]] == hashes[order[:-1]]) & (words.text_of[at[order[1:]]] == words.text_of[at[order[:-1]]])
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    at = at[again]
    cut = np.flatnonzero((np.diff(at) > 1) | (np.diff(words.text_of[at]) > 0)) + 1
    return [(int(part[0]), int(part[-1]) + size) for part in np.split(at, cut)
            if len(part) and part[-1] + size - part[0] >= least]


def runs_of(words: Words, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> list[np.ndarray]:
    """The runs of each text of a block; starts count from the text's first word."""
    found: list[list[np.ndarray]] = [[] for _ in range(words.texts)]
    for low, high in _repeating_stretches(words, least, repeats):
        text = int(words.text_of[low])
        runs = find_runs(words.hash[low:high], least, repeats)
        found[text].append(runs + [low - words.first[text], 0, 0])
    return [np.concatenate(runs) if runs else np.zeros((0, 3), np.int64) for runs in found]


def _collapse(text: bytes, runs: np.ndarray) -> str:
    parts = text.split()
    if len(runs):
        edges = np.zeros(len(parts) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        parts = compress(parts, np.cumsum(edges)[:-1] == 0)
    return b" ".join(parts).decode()


def periodic_runs(text: str = "text", least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> Column:
    """A struct of the runs of a text column and the text without their repetitions.

    ``runs`` are ordered by start, then period. ``collapsed`` keeps the first period
    of every run and the words outside runs, joined by single spaces.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(texts: pa.Array) -> pa.Array:
        raw, offsets, rows, collapsed = text_bytes(texts), [0], [np.zeros((0, 3), np.int64)], []
        for low, high in blocks(raw):
            for one, runs in zip(raw[low:high], runs_of(Words(raw[low:high]), least, repeats)):
                runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
                rows.append(runs)
                offsets.append(offsets[-1] + len(runs))
                collapsed.append(_collapse(one, runs))
        columns = np.concatenate(rows).T
        runs = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], fields=list(run))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs),
                                           pa.array(collapsed, pa.string())], names=["runs", "collapsed"])
    kind = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
    return F.arrow_udf(search, kind)(F.col(text))


def run_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: how many runs it has, its most repetitive run and digests of all of them.

    The most repetitive run has the greatest exact ratio of length to period, then
    the smallest start, then the smallest period; its columns are NULL without runs.
    """
    found = docs.select(key, periodic_runs(text).alias("_f"))
    most = F.expr("""get(array_sort(_f.runs, (a, b) -> CASE
        WHEN a.length * b.period > b.length * a.period THEN -1
        WHEN a.length * b.period < b.length * a.period THEN 1
        WHEN a.start < b.start OR a.start = b.start AND a.period < b.period THEN -1
        ELSE 1 END), 0)""")
    lines = F.transform("_f.runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        key, F.size("_f.runs").cast("bigint").alias("n_runs"), most.alias("_m"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("_f.collapsed", 256).alias("collapsed_sha256"),
    ).select(key, "n_runs", "_m.start", "_m.length", "_m.period",
             F.expr("1000 * _m.length div _m.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
