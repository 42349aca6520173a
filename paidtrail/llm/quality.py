"""Quality rules with a ledger of failures.

Every rule is evaluated once. The ledger keeps, per text, the measurements and
one bit per failed rule. A policy is a named, versioned set of rules: applying
one, or asking what a rule changes, reads the ledger and never the texts.

NULL and empty texts have no words: all measurements are 0 and they fail the
rule on length. Repeated rows each get their own ledger entry.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.llm.words import Words, byte_set, read_texts, word_blocks

MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
                "n_letters", "n_capitals", "n_marks")

_SYMBOLS = byte_set(b"#*$%&|<>")
_CAPITALS = byte_set(bytes(range(65, 91)))
_LETTERS = _CAPITALS | byte_set(bytes(range(97, 123)))
_MARKS = byte_set(b"!?")


@dataclass(frozen=True)
class Rule:
    """A text fails the rule where ``fails``, given its struct of measurements, is true."""

    name: str
    fails: Callable[[Column], Column]


#: The position of a rule is its bit in the ledger: append rules, never reorder them.
RULES = (
    Rule("too_short", lambda m: m["n_words"] < 50),
    Rule("repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule("symbols", lambda m: 100 * m["n_symbols"] > 20 * m["n_words"]),
    Rule("capitals", lambda m: 100 * m["n_capitals"] > 50 * m["n_letters"]),
    Rule("marks", lambda m: 100 * m["n_marks"] > 30 * m["n_words"]),
    Rule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    Rule("word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 25 * m["n_words"])),
)


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a text that fails any of them is rejected."""

    name: str
    version: int
    rules: tuple[str, ...]

    def mask(self, rules: Sequence[Rule] = RULES) -> int:
        bits = {rule.name: 1 << i for i, rule in enumerate(rules)}
        return sum(bits[name] for name in self.rules)


BASE = Policy("base", 1, ("too_short", "repeated_phrases"))
STANDARD = Policy("standard", 1, tuple(rule.name for rule in RULES))


def _repeat_words(words: Words) -> np.ndarray:
    """Words of each text inside a three-word window that the text has twice or more."""
    at, hashes = words.windows(3)
    _, which, times = np.unique(hashes + words.text_of[at].astype(np.uint64), return_inverse=True, return_counts=True)
    again = at[times[which] > 1]
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[again + shift] = True
    return np.bincount(words.text_of[covered], minlength=words.texts)


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those equal to an earlier line, of each text."""
    end = np.flatnonzero(words.data == 10)
    start = np.concatenate([[0], end[:-1] + 1])
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    text = np.searchsorted(words.text_start, start, side="right") - 1
    distinct = np.unique(words.hash_of(start, end) + text.astype(np.uint64), return_index=True)[1]
    lines = np.bincount(text, minlength=words.texts)
    return lines, lines - np.bincount(text[distinct], minlength=words.texts)


def measure_block(words: Words) -> dict[str, np.ndarray]:
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.start] += 1
    inside[words.end] -= 1
    in_word = np.cumsum(inside[:-1], dtype=np.int8).view(bool)
    lines, repeated = _lines(words)
    return {
        "n_words": words.counts,
        # UTF-8 continuation bytes start no character.
        "word_chars": words.per_text(in_word & ((words.data & 0xC0) != 0x80)),
        "n_symbols": words.per_text(_SYMBOLS[words.data]),
        "n_lines": lines,
        "n_dup_lines": repeated,
        "n_repeat_words": _repeat_words(words),
        "n_letters": words.per_text(_LETTERS[words.data]),
        "n_capitals": words.per_text(_CAPITALS[words.data]),
        "n_marks": words.per_text(_MARKS[words.data]),
    }


def _measure(texts: pa.Array) -> pa.Array:
    parts = [measure_block(words) for words in word_blocks(texts)]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([p[m] for p in parts]) if parts else [], pa.int64()) for m in MEASUREMENTS],
        names=list(MEASUREMENTS))


def measurements(text: str = "text") -> Column:
    """A struct of all measurements of a text column."""
    kind = ", ".join(f"{m}: bigint" for m in MEASUREMENTS)
    return F.arrow_udf(_measure, f"struct<{kind}>")(F.col(text))


def failure_bits(measured: Column, rules: Sequence[Rule] = RULES) -> Column:
    """One bit for each rule that a struct of measurements fails."""
    bits = F.lit(0).cast("bigint")
    for i, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(rule.fails(measured), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint"))
    return bits


def fails(policy: Policy, bits: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Whether ledger bits hold a failure that the policy counts."""
    return bits.bitwiseAND(F.lit(policy.mask(rules)).cast("bigint")) != 0


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document: its key, all measurements and ``failures``, the bits of the rules it fails."""
    measured = docs.select(F.col(key), measurements(text).alias("_m"))
    return measured.select(key, "_m.*", failure_bits(F.col("_m"), rules).alias("failures"))


def keep(docs: DataFrame, policy: Policy = STANDARD, text: str = "text") -> DataFrame:
    """The documents that the policy accepts, with their own columns."""
    return docs.filter(~fails(policy, failure_bits(measurements(text))))


def ablation(entries: DataFrame, policy: Policy = STANDARD, rules: Sequence[Rule] = RULES) -> DataFrame:
    """What each rule of a policy does, from the ledger alone.

    Per rule: how many documents fail it, and how many fail nothing else, which
    the policy would keep without it. At most one row per combination of
    failures (2 to the number of rules) leaves the first aggregation.
    """
    combinations = (entries.select(F.col("failures").bitwiseAND(F.lit(policy.mask(rules)).cast("bigint")).alias("bits"))
                    .groupBy("bits").agg(F.count("*").alias("documents")))
    bits = F.array(*[F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << i).cast("bigint").alias("bit"))
                     for i, rule in enumerate(rules) if rule.name in policy.rules])
    each = combinations.select("bits", "documents", F.inline(bits))
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("documents")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("documents")).otherwise(0)).alias("failed_only_this"))


def run_quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The quality ledger of every document, with the verdicts of the base and standard policies."""
    entries = ledger(read_texts(spark, folder))
    rejected = fails(BASE, F.col("failures"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        rejected.alias("base_failed"), (~(rejected | fails(STANDARD, F.col("failures")))).alias("kept"), "failures")
