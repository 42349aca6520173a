"""Running incremental reports as Structured Streaming queries.

Raw tables are read as file streams under their declared schemas. Each report
is a streaming aggregation in update mode; ``foreachBatch`` upserts the
changed keys into a published table (a new complete version per micro-batch),
so readers never see a half-applied batch. Progress lives in a checkpoint
folder under the session's ``spark.checkpoint.dir``: a restart resumes from
the last committed batch and reads only files added since, and because update mode hands over each changed
key's full new value (not a delta), replaying a batch after a failure writes
the same rows again and counts nothing twice.

No watermark is set on purpose: a late row (even weeks late) must still
update its day, so state is kept for every key. The state store is RocksDB,
which keeps that state on local disk of the executors and in the checkpoint,
not on the JVM heap.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.session import checkpoint_dir, tables_dir
from paidtrail.sources import schemas
from paidtrail.sources.store import file_statuses, is_directory, publish_version, read_published
from paidtrail.sources.tables import table_path

_log = logging.getLogger(__name__)

# Bumped whenever a streaming query's definition changes in a way its old
# checkpoints cannot resume.
STATE_LAYOUT = "v5"

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as an unbounded stream of its files, under the declared schema.

    A table stored as a folder of files streams that folder; a table stored
    as a single ``<name>.parquet`` file streams its parent folder filtered to
    that file name, since file streams watch folders.
    """
    reader = spark.readStream.schema(schemas.RAW_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(folder, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))


def upsert_by_keys(current: DataFrame | None, changed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``current`` whose keys did not change, plus the changed rows.

    Keys compare NULL-safely, so a NULL key is replaced like any other.
    """
    if current is None:
        return changed
    cond = None
    for k in keys:
        c = current[k].eqNullSafe(changed[k])
        cond = c if cond is None else (cond & c)
    kept = current.join(changed.select(*keys), cond, "left_anti")
    return kept.unionByName(changed)


def stream_locations(spark: SparkSession, name: str, run_key: str) -> tuple[str, str]:
    """(table location, checkpoint location) of one streaming report.

    The checkpoint is keyed by the table's location as well, so a checkpoint
    always belongs to exactly one output table: progress recorded for one
    table is never taken as progress of another.
    """
    table = f"{tables_dir(spark)}/streams-{STATE_LAYOUT}/{name}/{run_key}"
    owner = hashlib.sha256(table.encode()).hexdigest()[:12]
    return table, f"{checkpoint_dir(spark)}/paidtrail-streams-{STATE_LAYOUT}/{name}/{run_key}-{owner}"


def stream_key(spark: SparkSession, name: str, folder: str, tables: Sequence[str]) -> str:
    """The key under which a report over these tables goes on where it stopped.

    It stays the same while files are only added, so a later run reads just those. If a
    file that was there before has been replaced or removed, what was counted from it
    cannot be taken back: the report gets a new key and starts afresh.
    """
    files = {status for table in tables for status in file_statuses(spark, table_path(folder, table))
             if not status[0].rsplit("/", 1)[-1].startswith(("_", "."))}
    place = hashlib.sha256(repr((folder.rstrip("/"), *tables)).encode()).hexdigest()[:12]
    record = f"{tables_dir(spark)}/streams-{STATE_LAYOUT}/{name}/inputs-{place}"
    known = read_published(spark, record)
    before = known.collect() if known is not None else []
    seen = {(r.path, r.size, r.modified) for r in before}
    key = before[0].run_key if before and seen <= files else uuid.uuid4().hex[:16]
    if seen != files and files:
        rows = [(key, *status) for status in sorted(files)]
        publish_version(spark.createDataFrame(rows, "run_key string, path string, size bigint, modified bigint").coalesce(1), record)
    return key


def run_upserting_stream(spark: SparkSession, name: str, run_key: str, updates: DataFrame,
                         keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Run an update-mode stream to the end of its input and return the table.

    ``updates`` is a streaming DataFrame whose micro-batches carry the new
    full value of every changed key.
    """
    location, checkpoint = stream_locations(spark, name, run_key)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Stored first, so that the stateful part of the query runs once however often its rows are used.
        staged = f"{location}/_staged/batch={batch_id:012d}"
        batch.select(*columns).write.mode("overwrite").parquet(staged)
        merged = upsert_by_keys(read_published(spark, location), spark.read.parquet(staged), keys)
        publish_version(merged, location)
        _log.info("%s: batch %d published", name, batch_id)

    query = (updates.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(apply)
             .trigger(availableNow=True)
             .queryName(f"paidtrail_{name}_{run_key}")
             .start())
    query.awaitTermination()
    result = read_published(spark, location)
    if result is None:
        result = spark.createDataFrame([], updates.select(*columns).schema)
    return result


def run_foreach_batch_stream(spark: SparkSession, name: str, run_key: str, rows: DataFrame,
                             handle: Callable[[DataFrame, int, str], None]) -> str:
    """Run an append stream whose batches ``handle(batch, batch_id, location)`` applies."""
    location, checkpoint = stream_locations(spark, name, run_key)
    query = (rows.writeStream.outputMode("append")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(lambda batch, batch_id: handle(batch, batch_id, location))
             .trigger(availableNow=True)
             .queryName(f"paidtrail_{name}_{run_key}")
             .start())
    query.awaitTermination()
    return location


def day_column(ts: str) -> F.Column:
    return F.to_date(F.col(ts))
