"""A Merkle manifest of a corpus: one hash vouches for every document.

Each source has a tree. Its leaves are the hashes of its documents in the order of
their keys; every ``FAN_OUT`` consecutive nodes (the last ones may be fewer) are
hashed into their parent until one is left. The tops of all sources, in the order of
the sources, are the leaves of one more tree, whose top is the root.

The levels are stored as rows that name their parent. To check a copy of the corpus,
a recursive query climbs from the leaves: at each level it folds the hash of the copy
into those of its siblings and appends the siblings to the proof. The leaves of one
parent climb together, since they share all siblings from there on.

NULL values, NULL sources and NULL keys are hashed and ordered like others (NULL
first); equal rows are leaves of their own, ordered by their hash. A table without
rows has an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paidtrail.session import checkpoint_dir

FAN_OUT = 16
#: The tree of the sources' tops.
_TOP = -1
#: Hex digits of a hash.
_HEX = 64

_ID = "struct<tree: bigint, height: int, number: bigint>"
_NODE = f"id {_ID}, up {_ID}, place int, hashes string"

_ROW_LIMIT_CONF = "spark.sql.cteRecursionRowLimit"


@contextmanager
def unlimited_recursion(spark: SparkSession) -> Iterator[None]:
    """Let recursive queries that run inside return any number of rows."""
    before = spark.conf.get(_ROW_LIMIT_CONF, None)
    spark.conf.set(_ROW_LIMIT_CONF, "-1")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_ROW_LIMIT_CONF)
        else:
            spark.conf.set(_ROW_LIMIT_CONF, before)


def leaf_hash(columns: list[Column]) -> Column:
    """SHA-256 of the values, each with its length in bytes before it, so that no two rows read alike."""
    def written(column: Column) -> Column:
        value = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(written, columns)), 256)


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Number each group's rows from 0 (``number``), with the group's size (``nodes``) and an ascending id (``tree``).

    Rows are sorted across tasks, so a group may be of any size. Windows run over one
    row for each task and group.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (rows.repartitionByRange(parts, group, *order).sortWithinPartitions(group, *order)
            .withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    part, whole = F.shiftright("_row", 33), Window.partitionBy("_group")
    pieces = (rows.groupBy(part.alias("_part"), F.col(group).alias("_group")).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
              .withColumns({"tree": F.min("_first").over(whole), "nodes": F.sum("_n").over(whole),
                            "_to": F.sum("_n").over(whole.orderBy("_part"))}))
    return (rows.join(pieces, (part == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group")))
            .withColumn("number", F.col("_to") - F.col("_n") + F.col("_row") - F.col("_first"))
            .drop("_row", "_part", "_group", "_first", "_n", "_to"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The levels of the trees from the leaves up, each stored before the next is built.

    Inner nodes have the hashes of their children, joined in order, in ``hashes``.
    """
    levels = [leaves]
    while levels[-1].filter("nodes > 1").limit(1).count():
        children = F.array_sort(F.collect_list(F.struct("number", "hash")))
        levels.append(levels[-1].filter("nodes > 1").groupBy("tree", "nodes", F.expr(f"number div {FAN_OUT}").alias("up"))
                      .agg(F.array_join(children["hash"], "").alias("hashes"))
                      .select("tree", F.expr(f"(nodes + {FAN_OUT - 1}) div {FAN_OUT}").alias("nodes"),
                              F.col("up").alias("number"), "hashes", F.sha2("hashes", 256).alias("hash")).checkpoint())
    return levels


def _linked(levels: list[DataFrame], tops: DataFrame | None = None) -> list[DataFrame]:
    """Levels whose nodes name their parent (``up``) and their ``place`` among its children.

    The parent of a tree's last node is taken from ``tops``; without it, there is none.
    """
    out = []
    for height, level in enumerate(levels):
        up = F.struct("tree", F.lit(height + 1).alias("height"), F.expr(f"number div {FAN_OUT}").alias("number"))
        level = level.withColumn("id", F.struct("tree", F.lit(height).alias("height"), "number"))
        inner = level.filter("nodes > 1").withColumns({"up": up, "place": F.expr(f"int(number % {FAN_OUT})")})
        last = level.filter("nodes = 1")
        last = (last.join(tops, "tree") if tops is not None else
                last.withColumns({"up": F.lit(None).cast(inner.schema["up"].dataType), "place": F.lit(None).cast("int")}))
        out.append(inner.unionByName(last))
    return out


#: The inputs are groups of siblings and inner nodes above the first level; a row
#: without ``next`` has reached the root.
_CLIMB = f"""
WITH RECURSIVE climb(start, next, place, folded, proof, top) AS (
    SELECT start, next, place, folded, proof, top FROM {{groups}}
    UNION ALL
    SELECT c.start, n.up, n.place,
           transform_values(c.folded, (_, f) -> unhex(sha2(overlay(n.hashes PLACING lower(hex(f)) FROM {_HEX} * c.place + 1), 256))),
           concat(c.proof, unhex(overlay(n.hashes PLACING '' FROM {_HEX} * c.place + 1 FOR {_HEX}))),
           coalesce(c.top, if(n.id.tree = {_TOP}, substring(n.hashes, {_HEX} * c.place + 1, {_HEX}), NULL))
    FROM climb c JOIN {{nodes}} n ON c.next = n.id)
SELECT start, folded, proof, top FROM climb WHERE next IS NULL"""


def check_copy(docs: DataFrame, leaf: Column, received: Column, source: str = "source", key: str = "doc_id") -> DataFrame:
    """Build the manifest of a table and check a copy of its rows against it.

    ``leaf`` is the hash of a row and ``received`` that of its copy. Per row: the key,
    ``leaf``, ``subroot`` (the top of its source's tree), ``root``, ``proof_sha256``
    (the hash of all siblings on the way up), ``folded_root`` (the root that follows
    from the copy) and ``verified`` (whether it is the true one).
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    rows = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), leaf.alias("hash"), received.alias("received"))
    levels = _levels(_numbered(rows, "source", ["key", "hash"]))
    tops = reduce(DataFrame.union, [level.filter("nodes = 1").select(F.col("tree").alias("member"), "hash") for level in levels])
    top_levels = _levels(_numbered(tops.withColumn("all", F.lit(0)), "all", ["member"]).withColumn("tree", F.lit(_TOP).cast("bigint")))
    top = top_levels[-1].select("hash").first()  # a single row, or none in an empty table
    root = F.lit(top and top["hash"]).cast("string")
    top_levels = _linked(top_levels)
    leaves, *inner = _linked(levels, top_levels[0].select(F.col("member").alias("tree"), "up", "place"))
    none = spark.createDataFrame([], _NODE)
    nodes = reduce(DataFrame.union, [level.select(none.columns) for level in [*inner, *top_levels[1:]]], none).checkpoint()
    siblings = (leaves.filter("up IS NOT NULL").groupBy(F.col("up").alias("start"))
                .agg(F.map_from_entries(F.collect_list(F.struct("place", "received"))).alias("copies"))
                .join(nodes.withColumnRenamed("up", "next"), F.col("start") == F.col("id"))
                .selectExpr("start", "next", "place", f"""transform_values(copies, (at, copy) ->
                    unhex(sha2(overlay(hashes PLACING copy FROM {_HEX} * at + 1), 256))) AS folded""",
                            "X'' AS proof", "string(NULL) AS top").checkpoint())
    above = nodes.filter(f"id.height > 1 OR id.tree = {_TOP}")  # the others have only leaves below
    with unlimited_recursion(spark):
        climbed = spark.sql(_CLIMB, groups=siblings, nodes=above).checkpoint()
    climbed = climbed.join(nodes.select(F.col("id").alias("start"), "hashes"), "start")
    own = f"overlay(hashes PLACING '' FROM {_HEX} * place + 1 FOR {_HEX})"
    return (leaves.withColumnRenamed("up", "start").join(climbed, "start", "left").select(
        F.col("key").alias(key), F.col("hash").alias("leaf"),
        F.when(F.col("start.tree") == _TOP, F.col("hash")).otherwise(F.coalesce("top", root)).alias("subroot"),
        root.alias("root"),
        F.expr(f"sha2(concat(coalesce({own}, ''), coalesce(lower(hex(proof)), '')), 256)").alias("proof_sha256"),
        F.expr("coalesce(lower(hex(folded[place])), received)").alias("folded_root"))
        .withColumn("verified", F.col("folded_root") == F.col("root")))


def leaf_of(text: str = "text") -> Column:
    """The hash of a row of documents, its text taken from a column."""
    return leaf_hash([F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)])
