"""Stream sources, checkpoints and the run loop shared by the streaming jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from feedworks.session import work_dir
from feedworks.sources.files import path_exists


def stream_root(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Work folder (checkpoints and outputs) of one streaming job fed by one
    input folder; named by a digest of the input path so inputs never mix."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_dir(spark, "streams", tag, job)


def stream_parquet(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a landing folder of Parquet files as a stream, oldest file first.

    The file source watches folders, so a single file is named by a glob that
    matches nothing else."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path if path_exists(spark, path, folder=True) else f"{path[:-1]}[{path[-1]}]")


def run(writer: DataStreamWriter, checkpoint: str, until_caught_up: bool = True):
    """Start a streaming query with its checkpoint.

    With ``until_caught_up`` the query processes everything available now,
    in as many micro-batches as the source's limits make, and returns when
    done (a scheduled run); otherwise it keeps running and the handle is
    returned."""
    w = writer.option("checkpointLocation", checkpoint)
    if until_caught_up:
        q = w.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return w.start()
