"""Skew-safe equi-joins.

A single visitor (a crawler, a shared office proxy) can own a large share of
all rows. A plain shuffle join sends every row of that key to one task. The
salted join here finds such hot keys first and spreads their rows over
``salts`` sub-keys, replicating the matching rows of the other side once per
sub-key. Cold keys keep salt 0 and are joined exactly as before.

A key is hot if it holds at least one part in ``hotKeyParts`` of all rows. No more
than that many keys can, so broadcasting their list is safe at any input size,
and every hot key is on it.

``spread_join`` looks up no hot keys: it spreads the rows of every key and repeats the
whole other side, which is cheaper where that side is small next to the rows to be spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_PARTS_CONF = "spark.paidtrail.skew.hotKeyParts"
SALTS_CONF = "spark.paidtrail.skew.salts"

DEFAULT_HOT_KEY_PARTS = 1_000
DEFAULT_SALTS = 32
SPREAD_PARTS = 8

_SALT = "_paidtrail_salt"
_HOT = "_paidtrail_hot"


def _conf_int(df: DataFrame, key: str, default: int) -> int:
    value = df.sparkSession.conf.get(key, None)
    return int(value) if value else default


def hot_keys(df: DataFrame, keys: Sequence[str], parts: int | None = None) -> DataFrame:
    """Keys (without NULLs) that hold at least one part in ``parts`` of the rows.

    The count is a partial (map-side) aggregation, so computing it is itself
    skew-proof.
    """
    parts = parts if parts is not None else _conf_int(df, HOT_KEY_PARTS_CONF, DEFAULT_HOT_KEY_PARTS)
    counts = df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias(_HOT))
    total = counts.agg(F.sum(_HOT)).scalar()  # a one-value subquery
    return counts.filter(F.col(_HOT) * F.lit(parts) >= total).select(*keys)


def salted_join(many: DataFrame, few: DataFrame, keys: Sequence[str],
                salt_by: Sequence[str | Column], salts: int | None = None,
                parts: int | None = None, how: str = "inner") -> DataFrame:
    """Equi-join (``inner`` or ``left``) of ``many`` and ``few`` on ``keys`` with hot keys salted.

    ``many`` is the side whose keys may be hot; its hot rows get a salt from a
    hash of ``salt_by`` (columns that vary within a key). ``few`` is the side
    with few rows per key; its hot rows are replicated once per salt. Column
    names other than the keys must not clash.
    """
    salts = salts if salts is not None else _conf_int(many, SALTS_CONF, DEFAULT_SALTS)
    hot = F.broadcast(hot_keys(many, keys, parts).withColumn(_HOT, F.lit(True)))
    salt_cols = [F.col(c) if isinstance(c, str) else c for c in salt_by]
    many_salted = (many.join(hot, list(keys), "left")
                   .withColumn(_SALT, F.when(F.col(_HOT), F.pmod(F.xxhash64(*salt_cols), F.lit(salts)))
                               .otherwise(F.lit(0)).cast("int"))
                   .drop(_HOT))
    few_salted = (few.join(hot, list(keys), "left")
                  .withColumn(_SALT, F.explode(F.when(F.col(_HOT), F.sequence(F.lit(0), F.lit(salts - 1)))
                                               .otherwise(F.array(F.lit(0)))))
                  .drop(_HOT))
    return many_salted.join(few_salted, [*keys, _SALT], how).drop(_SALT)


def spread_join(many: DataFrame, few: DataFrame, key: str, spread_by: str, how: str = "inner",
                parts: int = SPREAD_PARTS) -> DataFrame:
    """Equi-join (``inner``, ``left`` or ``left_semi``) that spreads the rows of every key over ``parts`` sub-keys.

    ``spread_by`` is a column of ``many`` that varies within a key. ``few`` has few rows
    per key, and each of them is repeated ``parts`` times. The result is not laid out by
    the key alone, so that a later window over parts of a key spreads them too.

    Both sides are shuffled. A broadcast would put all repeated rows into the memory of
    every task, and their number is not part of the size by which Spark picks a broadcast.
    """
    spread = many.withColumn(_SALT, F.pmod(F.hash(spread_by), F.lit(parts)))
    repeated = few.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return spread.join(repeated.hint("merge"), [key, _SALT], how).drop(_SALT)
