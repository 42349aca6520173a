"""Byte-pair encoding with forced boundaries.

A merge can only join two bytes that stand next to each other inside some token
of the vocabulary. Every other pair of neighbouring bytes is a certain cut:
the parts on both sides are encoded on their own and joined, with the same
result as encoding the whole. White space is such a cut too, so the jobs encode
each distinct run of characters between white space once per cache and look the
rest up.

The tokenizer is a file of the ``tokenizers`` library whose model is a
byte-level BPE that drops white space (no decoder: decoded tokens are joined by
spaces). The file is read where the job starts and sent to the tasks.

NULL and empty texts encode to no tokens and decode to an empty text.
"""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from paidtrail.llm.words import read_texts, text_bytes

TOKENIZER_FILE = "word_bpe_49k.json"
#: Distinct strings whose tokens a task remembers.
CACHE_ENTRIES = 100_000


# Words of ASCII and accented Latin letters need no normalisation but lower case,
# and a plain expression splits them as the tokenizer does. Special tokens
# (which hold "<") and all other scripts go through the tokenizer's own steps.
_PLAIN_WORD = re.compile(r"[!-;=-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+")
_PLAIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u024f]+|[0-9]|[^a-z0-9\u00df-\u024f]+")


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(256 + i) for i, b in enumerate(others)}


_BYTE_CHARACTERS = _byte_characters()


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"={len(ids)}i", *ids)


class ForcedBoundaryEncoder(dict):
    """Token ids (packed 32-bit integers) of strings without ASCII white space, filled on demand."""

    def __init__(self, definition: str):
        super().__init__()
        config = json.loads(definition)
        if config["decoder"] is not None or config["model"]["type"] != "BPE":
            raise ValueError("the tokenizer must be a BPE model without a decoder")
        self.tokenizer = Tokenizer.from_str(definition)
        model = config["model"]
        suffix = model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._ends_word = self.tokenizer.model
        self._inside_word = BPE(model["vocab"], merges)
        self._joined = {pair for token in model["vocab"] for pair in pairwise(token.removesuffix(suffix))}
        self._uncut: set[str] = set()  # characters that no boundary parts from each other
        for c in map(chr, [*range(97, 123), *range(33, 97)]):
            if self._joined.issuperset((a, b) for x in {*self._uncut, c} for a, b in ((x, c), (c, x))):
                self._uncut.add(c)
        self._special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        names = {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self._pieces: dict[str, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        text = word.decode("utf-8", "replace")
        pieces = self._plain(text) if _PLAIN_WORD.fullmatch(text) else self._split(text)
        packed = self[word] = b"".join([self._pieces.get(p) or self._encode_piece(p) for p in pieces])
        return packed

    def _plain(self, word: str) -> list[str]:
        pieces = _PLAIN_PIECES.findall(word.lower())
        return pieces if word.isascii() else [p.encode().decode("latin-1").translate(_BYTE_CHARACTERS) for p in pieces]

    def _split(self, word: str) -> list[str]:
        pieces: list[str] = []
        for part in self._special_pattern.split(word):
            if part in self._special:
                pieces.append(part)
            elif part:
                normal = self.tokenizer.normalizer.normalize_str(part)
                pieces += [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
        return pieces

    def _encode_piece(self, piece: str) -> bytes:
        if len(self._pieces) >= CACHE_ENTRIES:
            self._pieces.clear()
        if piece in self._special:
            ids = [self._special[piece]]
        else:
            *inner, last = self.fragments(piece)
            tokens = [t for fragment in inner for t in self._inside_word.tokenize(fragment)]
            ids = [t.id for t in tokens + self._ends_word.tokenize(last)]
        packed = self._pieces[piece] = _pack(ids)
        return packed

    def fragments(self, piece: str) -> list[str]:
        """Cut a piece (one character per byte) between bytes that no token holds side by side."""
        if self._uncut.issuperset(piece):
            return [piece]
        cuts = [i for i, pair in enumerate(pairwise(piece), 1) if pair not in self._joined]
        return [piece[a:b] for a, b in zip([0, *cuts], [*cuts, len(piece)])]

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def decode(self, packed: bytes) -> str:
        return " ".join(map(self.names.__getitem__, np.frombuffer(packed, np.int32).tolist()))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> ForcedBoundaryEncoder:
    return ForcedBoundaryEncoder(definition)


def load_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer file (a few megabytes, whatever the corpus) to the tasks."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def round_trip(tokenizer: Broadcast, text: str = "text") -> Column:
    """A struct of ``token_ids``, without special tokens added, and ``decoded``, the text that they decode to.

    One function makes both, so a task holds one encoder and the ids need not go
    back to Python.
    """
    kind = pa.struct([("token_ids", pa.list_(pa.int32())), ("decoded", pa.string())])

    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(tokenizer.value)
        packed = [encoder.encode(t) for t in text_bytes(texts)]
        offsets = np.cumsum([0] + [len(p) // 4 for p in packed])
        ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))
        return pa.StructArray.from_arrays([ids, pa.array(map(encoder.decode, packed), pa.string())], fields=list(kind))
    return F.arrow_udf(encode, "struct<token_ids: array<int>, decoded: string>")(F.col(text))


def run_token_round_trip(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode every document; token counts and digests of both results.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    tokenizer = load_tokenizer(spark, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    docs = read_texts(spark, folder)
    ids = F.col("tokens.token_ids")
    return docs.select("doc_id", round_trip(tokenizer).alias("tokens")).select(
        "doc_id", F.size(ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"))
