"""Small corpora for the tests, made up with fixed random seeds, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, words string, part int, _m string"

VOCABULARY = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so", "ti") for b in ("ba", "de", "fi", "go", "hu", "zé")]


def words(count: int, seed: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=count)


def odd_texts() -> list[str | None]:
    """NULL, empty and blank texts, no letters, control characters, one very long word, repeated rows."""
    return [None, "", "", " \t\n ", "one", "two words", "\x1c a\x1fb \x85c\u00a0d\u2028e", "12 34 !!", "x" * 5000,
            "É Ñ ß 日本語 😀", "a\r\nb\x0bc\x0cd", "one"]


def rows(texts: list[str | None]) -> list[tuple]:
    """Documents with columns that clash with names the operators use inside."""
    return [(i, t, "en", "src", len(t or ""), "other", 7, "x") for i, t in enumerate(texts)]


def frame(spark, texts: list[str | None]):
    return spark.createDataFrame(rows(texts), SCHEMA)


def copies(seed: int = 3) -> list[str | None]:
    """Exact copies, near-copies with a few edits, a shared passage in unlike texts, and odd texts."""
    rng = random.Random(seed)
    base, passage, out = words(120, 1), words(60, 2), []
    for i in range(40):
        near = list(base)
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 6])):
            near[rng.randrange(len(near))] = f"edit{rng.randrange(9999)}"
        out.append(" ".join(near))
    for i in range(20):
        own = words(80, 100 + i)
        out.append(" ".join(own[:i] + passage + own[i:]) if i % 2 else "\n".join(own))
    return out + [" ".join(words(n, 50)) for n in (1, 2, 3, 4, 19, 20, 21, 3000)] + odd_texts()
