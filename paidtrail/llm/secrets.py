"""Secret scanning with a trigram inverted index.

A rule is a regular expression. From its syntax tree a Boolean query over
trigrams is derived that every match must satisfy. Each batch of texts is
indexed once: for every trigram that some query names, the texts that hold it.
Postings are intersected and united as the queries say, and only the texts left
are searched with the expression itself. A rule without mandatory trigrams (such
as a run of hexadecimal digits) searches every text.

Offsets are in characters, end exclusive. NULL and empty texts have no spans;
repeated rows each get their own.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import product
from re import _constants as syntax
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.llm.words import blocks, read_texts, text_bytes


@dataclass(frozen=True)
class Rule:
    """``kind`` of secret, its pattern, and the least length of ``group`` (0: the whole match)."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def compiled(self) -> re.Pattern[str]:
        return re.compile(self.pattern, re.ASCII)


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github_token", r"gh[opsur]_[A-Za-z0-9]{36}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    # Starting inside a token would make long runs of its characters quadratic.
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

# A query is True (any text), a trigram (bytes), or ("and" | "or", parts).
_MOST_STRINGS = 64


def _all(parts: list) -> object:
    parts = [p for p in dict.fromkeys(parts) if p is not True]
    return True if not parts else parts[0] if len(parts) == 1 else ("and", tuple(parts))


def _any(parts: list) -> object:
    parts = list(dict.fromkeys(parts))
    return True if True in parts else parts[0] if len(parts) == 1 else ("or", tuple(parts))


def _holds(text: str) -> object:
    """Query for texts with a literal string, in either case."""
    raw = text.encode().lower()
    return _all([raw[i:i + 3] for i in range(len(raw) - 2)])


def _strings(node: tuple) -> set[str] | None:
    """All strings that a syntax node matches, lower-cased, if they are few."""
    kind, value = node
    if kind is syntax.LITERAL:
        return {chr(value).lower()}
    if kind is syntax.IN and all(k is syntax.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is syntax.SUBPATTERN:
        return _sequence_strings(value[3])
    if kind is syntax.BRANCH:
        each = [_sequence_strings(branch) for branch in value[1]]
        return None if None in each else set().union(*each)
    if kind is syntax.MAX_REPEAT and value[1] == 1:
        inner = _sequence_strings(value[2])
        return inner if inner is None or value[0] else inner | {""}
    return None


def _sequence_strings(nodes: Sequence[tuple]) -> set[str] | None:
    out = {""}
    for node in nodes:
        inner = _strings(node)
        if inner is None or len(inner) * len(out) > _MOST_STRINGS:
            return None
        out = {a + b for a, b in product(out, inner)}
    return out


def _query(nodes: Sequence[tuple]) -> object:
    """What every match of a sequence of syntax nodes requires."""
    required, run = [], {""}

    def close() -> None:
        required.append(_any([_holds(s) for s in sorted(run)]))

    for node in nodes:
        kind, value = node
        strings = _strings(node)
        if strings is not None and len(strings) * len(run) <= _MOST_STRINGS:
            run = {a + b for a, b in product(run, strings)}
            continue
        close()
        run = {""}
        if kind is syntax.SUBPATTERN:
            required.append(_query(value[3]))
        elif kind is syntax.BRANCH:
            required.append(_any([_query(branch) for branch in value[1]]))
        elif kind in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and value[0]:
            required.append(_query(value[2]))
        elif strings is not None:
            run = strings
    close()
    return _all(required)


def trigram_query(pattern: str) -> object:
    """The Boolean trigram query that every match of a pattern satisfies."""
    return _query(parser.parse(pattern))


def _trigrams(query: object) -> set[bytes]:
    if query is True:
        return set()
    return {query} if isinstance(query, bytes) else set().union(*map(_trigrams, query[1]))


class TrigramIndex:
    """For each of some trigrams, the texts of a block that hold it, as a bitmap."""

    def __init__(self, texts: list[bytes], slots: dict[bytes, int], wanted: np.ndarray):
        data = np.frombuffer(b"\n".join([*texts, b"\n\n"]).lower(), np.uint8).astype(np.uint32)
        code = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
        at = np.flatnonzero(wanted[code])
        start = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.slots, self.texts = slots, len(texts)
        self.postings = np.zeros((len(slots) + 1, len(texts) + 1), bool)
        self.postings[wanted[code[at]], np.searchsorted(start, at, side="right") - 1] = True

    def select(self, query: object) -> np.ndarray:
        if query is True:
            return np.ones(self.texts, bool)
        if isinstance(query, bytes):
            return self.postings[self.slots[query], :self.texts]
        join = np.logical_and if query[0] == "and" else np.logical_or
        return join.reduce([self.select(part) for part in query[1]])


@lru_cache(maxsize=4)
def _plan(rules: tuple[Rule, ...]) -> tuple[list[object], dict[bytes, int], np.ndarray]:
    queries = [trigram_query(rule.pattern) for rule in rules]
    slots = {t: i + 1 for i, t in enumerate(sorted(set().union(*map(_trigrams, queries))))}
    wanted = np.zeros(1 << 24, np.uint16)
    for trigram, slot in slots.items():
        wanted[int.from_bytes(trigram, "big")] = slot
    return queries, slots, wanted


def find(texts: list[bytes], rules: tuple[Rule, ...] = RULES) -> list[list[tuple[int, int, int]]]:
    """(start, rule number, end) of every secret of each text, in order."""
    queries, slots, wanted = _plan(rules)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for low, high in blocks(texts):
        index = TrigramIndex(texts[low:high], slots, wanted)
        decoded: dict[int, str] = {}
        for number, (rule, query) in enumerate(zip(rules, queries)):
            search = rule.compiled.finditer
            for i in np.flatnonzero(index.select(query)).tolist():
                if i not in decoded:
                    decoded[i] = texts[low + i].decode("utf-8", "replace")
                for m in search(decoded[i]):
                    start, end = m.span(rule.group)
                    if end - start >= rule.least:
                        found[low + i].append((m.start(), number, m.end()))
    for spans in found:
        spans.sort()
    return found


_SPANS = "array<struct<kind: string, start: int, end: int>>"
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def secret_spans(text: str = "text", rules: tuple[Rule, ...] = RULES) -> Column:
    """All secrets of a text column, by start, then in the order of the rules."""
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": rules[n].kind, "start": s, "end": e} for s, n, e in spans]
                         for spans in find(text_bytes(texts), rules)], _SPANS_ARROW)
    return F.arrow_udf(scan, _SPANS)(F.col(text))


def redacted(text: str = "text", rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> Column:
    """The text column with each secret (overlapping ones as one) replaced by ``mark``."""
    def clean(texts: pa.Array) -> pa.Array:
        out = []
        for value, spans in zip(texts.to_pylist(), find(text_bytes(texts), rules)):
            if spans:
                parts, done, last = [], 0, -1
                for start, _, end in spans:
                    if start >= last:
                        parts += [value[done:start], mark]
                    last = done = max(last, end)
                value = "".join(parts) + value[done:]
            out.append(value)
        return pa.array(out, pa.string())
    return F.arrow_udf(clean, "string")(F.col(text))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per base kind and all spans as ``kind:start:end``."""
    docs = read_texts(spark, folder)
    spans = F.col("spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")

    base = F.filter(spans, lambda s: s["kind"].isin([rule.kind for rule in BASE_RULES]))
    return docs.select("doc_id", secret_spans().alias("spans")).select(
        "doc_id", *[count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"))
