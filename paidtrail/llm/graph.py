"""Connected components of a graph given by its edges."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.session import checkpoint_dir


_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query run inside as it ends; what it made must be checkpointed."""
    before = spark.conf.get(_CLEANUP_CONF, "false")
    spark.conf.set(_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_CONF, before)


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with an edge; the root is the smallest node it is connected to.

    ``edges`` has two bigint columns. Each round links the larger neighbours of
    every node, then its smaller ones, to the smallest of them, which at least
    halves paths; a graph of stars takes two rounds. Rounds are checkpointed in
    the session's shared checkpoint folder.
    """
    checkpoint_dir(edges.sparkSession)
    with freed_shuffles(edges.sparkSession):
        return _components(edges)


def _components(edges: DataFrame) -> DataFrame:
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a <> b").distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b <> m").select("b", "m").union(least)
        links = small.toDF("a", "b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.toDF("node", "root")
        state = now
