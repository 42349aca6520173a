"""Writing tables to shared storage.

``write_table`` stores a table under its name as a new version, so DataFrames that
read an older one stay usable; at a location of the caller's it replaces the table.
``publish_version`` writes a new version folder and lets readers see it only
once Spark's job commit has written its ``_SUCCESS`` marker, so a table is
published whole or not at all; ``read_published`` reads the newest complete
version. Both go through Spark's own writers, which retry lost tasks and
commit output only from successful attempts.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from paidtrail.session import tables_dir

_VERSION = re.compile(r"^v(\d{8})$")


def table_location(spark: SparkSession, name: str) -> str:
    return f"{tables_dir(spark)}/{name}"


def write_table(df: DataFrame, name: str, location: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Store a Parquet table and return it read back from storage.

    Reading back cuts the lineage: later steps start from the stored files,
    not from a recomputation of the whole plan.
    """
    spark = df.sparkSession
    path = location or _next_version(spark, table_location(spark, name))
    writer = df.write.mode("overwrite" if location else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def file_statuses(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, size, modification time) of every file under ``path``, nested folders included."""
    fs, hpath = _hadoop_fs(spark, path)
    files, out = fs.listFiles(hpath, True), []
    while files.hasNext():
        s = files.next()
        out.append((str(s.getPath()), int(s.getLen()), int(s.getModificationTime())))
    return sorted(out)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def _versions(spark: SparkSession, location: str) -> list[tuple[int, bool]]:
    """(version, complete) for every version folder of a published table."""
    fs, hpath = _hadoop_fs(spark, location)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and status.isDirectory():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((int(m.group(1)), bool(done)))
    return sorted(out)


def latest_version(spark: SparkSession, location: str) -> int | None:
    complete = [v for v, done in _versions(spark, location) if done]
    return complete[-1] if complete else None


def _next_version(spark: SparkSession, location: str) -> str:
    """The folder of the version after the newest one, complete or not."""
    existing = _versions(spark, location)
    return f"{location}/v{existing[-1][0] + 1 if existing else 1:08d}"


def publish_version(df: DataFrame, location: str) -> None:
    """Write ``df`` as the next version of the table at ``location``."""
    df.write.mode("errorifexists").parquet(_next_version(df.sparkSession, location))


def read_published(spark: SparkSession, location: str) -> DataFrame | None:
    version = latest_version(spark, location)
    if version is None:
        return None
    return spark.read.parquet(f"{location}/v{version:08d}")
