"""Idempotent micro-batch output for streaming jobs that write in ``foreachBatch``.

Every micro-batch writes into its own new folder and then commits one row,
``(batch_id, path)``, to the dataset's batch log. Readers read only
committed folders, so a batch that failed half-way is never seen. When a
stream restarts and replays a batch that already committed, the write is
skipped, so no row is written twice and nothing is ever deleted.

Two kinds of dataset use it: append-only ones (every committed batch is part
of the data) and change logs (each batch holds the rows it changed, and readers take
the newest row of every key).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks.operators.keyed import latest_per_key
from feedworks.session import new_version_id

LOG_DIR = "_batches"
BATCH_COLUMN = "_batch"
LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def _log(spark: SparkSession, root: str, name: str) -> list[tuple[int, str | None]]:
    """Committed ``(batch_id, path)`` pairs, first commit per batch id."""
    try:
        log = spark.read.schema(LOG_SCHEMA).json(f"{root}/{name}/{LOG_DIR}")
    except AnalysisException:
        return []
    rows = log.groupBy("batch_id").agg(F.min_by("path", "committed_at").alias("path")).collect()
    return sorted((r["batch_id"], r["path"]) for r in rows)


def is_committed(spark: SparkSession, root: str, name: str, batch_id: int) -> bool:
    try:
        log = spark.read.schema(LOG_SCHEMA).json(f"{root}/{name}/{LOG_DIR}")
    except AnalysisException:
        return False
    return not log.where(F.col("batch_id") == batch_id).isEmpty()


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> bool:
    """Write ``df`` as micro-batch ``batch_id`` of dataset ``name``.

    Returns False, writing nothing, when that batch already committed."""
    spark = df.sparkSession
    if is_committed(spark, root, name, batch_id):
        return False
    path = f"{root}/{name}/batch={batch_id}-{new_version_id()}"
    df.write.mode("errorifexists").parquet(path)
    _commit(spark, root, name, {batch_id: path})
    return True


def _commit(spark: SparkSession, root: str, name: str, paths: dict[int, str | None]) -> None:
    """Add batches to the log, all or none of them. A batch without rows has no path."""
    now = datetime.now(timezone.utc)
    entries = spark.createDataFrame([(batch_id, path, now) for batch_id, path in paths.items()], LOG_SCHEMA)
    entries.coalesce(1).write.mode("append").json(f"{root}/{name}/{LOG_DIR}")


def committed(spark: SparkSession, root: str, name: str) -> set[int]:
    """Ids of all committed batches."""
    return {batch_id for batch_id, _ in _log(spark, root, name)}


def write_batches(df: DataFrame, root: str, name: str, batch_ids: list[int]) -> None:
    """Write several batches that are not yet committed with one job and commit each of them.

    ``_batch`` holds the id of the batch that a row belongs to. Every batch gets
    its own folder and log entry, as if it had been written alone."""
    spark = df.sparkSession
    path = f"{root}/{name}/batches-{new_version_id()}"
    # Large batches are written by several tasks, and small ones share a task.
    df.hint("rebalance", BATCH_COLUMN).write.mode("errorifexists").partitionBy(BATCH_COLUMN).parquet(path)
    written = spark.read.schema(T.StructType([T.StructField(BATCH_COLUMN, T.LongType())])).parquet(path)
    filled = {r[0] for r in written.distinct().collect()}
    _commit(spark, root, name, {b: f"{path}/{BATCH_COLUMN}={b}" if b in filled else None for b in batch_ids})


def _read(spark: SparkSession, paths: list[str | None], schema: T.StructType) -> DataFrame:
    paths = [p for p in paths if p]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_appended(
    spark: SparkSession, root: str, name: str, schema: T.StructType, below: int | None = None
) -> DataFrame:
    """All committed batches of an append-only dataset (those before batch
    ``below`` when given)."""
    paths = [p for b, p in _log(spark, root, name) if below is None or b < below]
    return _read(spark, paths, schema)


def write_changes(df: DataFrame, root: str, name: str, batch_id: int) -> bool:
    """Append the rows that micro-batch ``batch_id`` changed to a change log.
    The cost depends on the changes, not on the size of the table."""
    return write_batch(df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")), root, name, batch_id)


def read_newest(spark: SparkSession, root: str, name: str, schema: T.StructType, key: list[str], order: list[Column] | None = None) -> DataFrame:
    """The table a change log describes: per key the row with the greatest
    ``order``, by default the one changed last. Null keys are keys too."""
    log = read_appended(spark, root, name, T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())]))
    return latest_per_key(log, key, order or [F.col(BATCH_COLUMN)], schema.names).select(*schema.names)


def read_batch(spark: SparkSession, root: str, name: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The committed output of one micro-batch (empty if none)."""
    return _read(spark, [p for b, p in _log(spark, root, name) if b == batch_id], schema)
