"""URL filtering: listed rules first, then a classifier of host and path.

A rule names a host and the start of a path; it fits the host, all of its
subdomains and every path that begins so, and the longest fitting rule decides.
URLs without a rule are judged by a logistic regression on hashed character
n-grams of host and path, trained from a small table of labelled URLs.

A NULL URL, or one without ``://``, has an empty host and path.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.sources.tables import table_path

ALLOW, BLOCK = "allow", "block"

#: (verdict, host and path)
RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)

#: Labelled URLs to learn from: invented addresses of wanted and unwanted sites.
WANTED_URLS = (
    "city-library.example/en/catalogue/17", "news.example/world/2024/05/report", "blog.example/en/853/",
    "m.example/de/474.html", "www.university.example/courses/algebra", "docs.example/guide/install",
    "museum.example/fr/expositions/12", "forum.example/t/garden-soil/88", "recipes.example/soup/lentil",
    "weather.example/es/madrid", "encyclopedia.example/wiki/Granite", "en.example/article/river-delta",
    "travel.example/de/berlin/museen", "science.example/papers/4512", "books.example/authors/a-z",
    "health.example/en/first-aid", "school.example/timetable", "maps.example/en/960", "history.example/fr/369",
    "code.example/project/readme", "radio.example/en/schedule/25", "sports.example/en/results/728",
)
UNWANTED_URLS = (
    "free-casino.example/en/bonus", "casino-slots.example/spin/9", "free-bets.example/en/728", "best-bets.example/odds",
    "spam-farm.example/en/12", "link-farm.example/fr/7", "adult-x.example/en/33", "adult-video.example/x/5",
    "xxx-cams.example/live", "porn-tube.example/watch/1", "cheap-pills.example/buy/viagra", "pills-online.example/order",
    "replica-watches.example/sale", "free-money.example/win/now", "win-prize.example/claim?id=4",
    "payday-loans.example/apply", "crack-download.example/keygen", "torrent-warez.example/free/full",
    "sex-dating.example/join", "poker-bonus.example/free/chips", "spam-offers.example/en/671", "bets-adult.example/de/2",
)

FEATURES = 1 << 14
SIZES = (3, 4, 5)


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL column."""
    part = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, part, i), F.lit("")) for i in (1, 2))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """A struct of the longest fitting rule and its verdict, NULL where none fits."""
    chosen = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def hashed_ngrams(address: str) -> list[int]:
    """Distinct hashed n-grams of a host and path; digits count as one character class."""
    plain = "^" + "".join("0" if c.isdigit() else c for c in address.lower()) + "$"
    return sorted({zlib.crc32(plain[i:i + n].encode()) % FEATURES for n in SIZES for i in range(len(plain) - n + 1)})


def train(wanted: Sequence[str] = WANTED_URLS, unwanted: Sequence[str] = UNWANTED_URLS,
          rounds: int = 200, rate: float = 0.5, decay: float = 1e-3) -> np.ndarray:
    """Weights of the n-grams and, last, the bias; a positive sum means unwanted."""
    rows = [(hashed_ngrams(a), y) for addresses, y in ((wanted, 0.0), (unwanted, 1.0)) for a in addresses]
    inputs = np.zeros((len(rows), FEATURES + 1))
    for i, (found, _) in enumerate(rows):
        inputs[i, found] = 1 / math.sqrt(max(1, len(found)))
    inputs[:, -1] = 1
    target, weights = np.array([y for _, y in rows]), np.zeros(FEATURES + 1)
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-inputs @ weights))
        weights += rate * (inputs.T @ (target - chance) - decay * weights)
    return weights


def unwanted_score(weights: np.ndarray, host: Column, path: Column) -> Column:
    """Probability that an address is unwanted; 0 for an empty one."""
    def score(addresses: pa.Array) -> pa.Array:
        out = []
        for address in addresses.to_pylist():
            found = hashed_ngrams(address) if address else []
            value = weights[found].sum() / math.sqrt(len(found)) + weights[-1] if found else -math.inf
            out.append(1 / (1 + math.exp(-max(-700.0, value))) if found else 0.0)
        return pa.array(out, pa.float64())
    return F.arrow_udf(score, "double")(F.concat(host, path))


def judge(pages: DataFrame, key: str = "page_id", url: str = "url", rules: Sequence[tuple[str, str]] = RULES,
          weights: np.ndarray | None = None) -> DataFrame:
    """One row per page: key, host, path, the rule that decided (or NULL), the verdict and the classifier's score."""
    host, path = split_url(F.col(url))
    parts = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    score = unwanted_score(train() if weights is None else weights, F.col("host"), F.col("path"))
    judged = parts.select(key, "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("_r"),
                          score.alias("score"))
    learned = F.when(F.col("score") >= 0.5, BLOCK).otherwise(ALLOW)
    return judged.select(key, "host", "path", F.col("_r.rule").alias("rule"),
                         F.coalesce(F.col("_r.verdict"), learned).alias("verdict"), "score")


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge(spark.read.parquet(table_path(folder, "pages")))
