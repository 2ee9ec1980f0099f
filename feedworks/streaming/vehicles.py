"""Continuous vehicle load and the reports it keeps current.

The decode feed is read as a stream of landing files, oldest first, and parsed
with the text profile. The first record of each partial VIN is kept as keyed state in
the stream's checkpoint: a micro-batch looks up only the VINs it holds, however many
vehicles are stored. New vehicles are appended once, together with what
they add to the model and segment counts. These outputs are written per batch through
the batch log, so a restart that replays a batch adds nothing twice.

Malformed lines and records go to the quarantine, by a stream of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks import schemas
from feedworks.operators import decode
from feedworks.operators.decode import ARRIVAL_ORDER
from feedworks.plans import lookup as L
from feedworks.plans.vehicle_reports import MODEL_KEYS, decode_quarantine_rows, top_k_models
from feedworks.sinks.batches import read_appended, read_batch, write_batch
from feedworks.sources.files import table_path
from feedworks.streaming.runner import run, stream_parquet, stream_root

VEHICLES = "vehicles"
QUARANTINE = "decode_quarantine"
MODEL_COUNTS = "model_counts"
SEGMENT_COUNTS = "segment_counts"

MODEL_COUNTS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in MODEL_KEYS] + [T.StructField("total_count", T.LongType())]
)
SEGMENT_COUNTS_SCHEMA = T.StructType(
    [T.StructField("bodysegment", T.StringType()), T.StructField("total_count", T.LongType())]
)


def first_records(lines: DataFrame) -> DataFrame:
    """Per partial VIN of a stream, its first record in arrival order and the
    times of the first and the last micro-batch that held the VIN.

    In update mode a micro-batch yields the VINs it holds. The two times are
    equal for those that no batch before it held. Records are reduced
    in each task before they are shuffled, so a hot VIN costs one row per task."""
    recs = decode.text_records(decode.records(lines)).withColumn("batch_time", F.current_timestamp())
    record = F.struct(*schemas.VEHICLES_TEXT.names)
    return recs.groupBy("Sent_VIN").agg(
        F.min_by(record, F.struct(*ARRIVAL_ORDER)).alias("record"),
        F.min("batch_time").alias("first_batch"),
        F.max("batch_time").alias("last_batch"),
    )


def process_batch(root: str, lookup: DataFrame):
    """The ``foreachBatch`` function of the vehicle stream; takes ``first_records``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch.where("first_batch = last_batch").select("record.*"), root, VEHICLES, batch_id)
        # What the batch adds to the counts is derived from its committed vehicles,
        # so a replay after a crash between the commits adds the same rows.
        added = read_batch(spark, root, VEHICLES, schemas.VEHICLES_TEXT, batch_id)
        models = added.groupBy(*MODEL_KEYS).agg(F.count("*").alias("total_count"))
        write_batch(models, root, MODEL_COUNTS, batch_id)
        kept = L.segment_join(L.resolve_lookup_ids(added, lookup), lookup).where(L.segment_filter())
        segments = kept.groupBy(F.col("LX_BodyClass_lvl1").alias("bodysegment")).agg(F.count("*").alias("total_count"))
        write_batch(segments, root, SEGMENT_COUNTS, batch_id)

    return process


def counts_so_far(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Model or segment counts: what all micro-batches added, summed up."""
    keys = schema.names[:-1]
    return read_appended(spark, root, name, schema).groupBy(*keys).agg(F.sum("total_count").alias("total_count"))


def vehicle_stream(
    spark: SparkSession,
    lines_path: str,
    lookup: DataFrame,
    root: str,
    max_files_per_trigger: int | None = None,
    until_caught_up: bool = True,
):
    """Run the vehicle stream over the landing folder ``lines_path`` with
    its checkpoint and outputs under ``root``."""
    lines = stream_parquet(spark, lines_path, schemas.DECODE_LINES, max_files_per_trigger)
    writer = first_records(lines).writeStream.outputMode("update").foreachBatch(process_batch(root, lookup))
    return run(writer, f"{root}/_checkpoint", until_caught_up)


def quarantine_stream(
    spark: SparkSession, lines_path: str, root: str, max_files_per_trigger: int | None = None, until_caught_up: bool = True
):
    """Append the malformed lines and records of ``lines_path`` to the quarantine under ``root``.

    Faults already appended are keyed state too, so a file delivered again adds none."""
    lines = stream_parquet(spark, lines_path, schemas.DECODE_LINES, max_files_per_trigger)
    writer = decode_quarantine_rows(lines).writeStream.format("parquet").option("path", f"{root}/{QUARANTINE}")
    return run(writer, f"{root}/_checkpoint_{QUARANTINE}", until_caught_up)


def _caught_up(spark: SparkSession, tables_dir: str) -> str:
    root = stream_root(spark, tables_dir, "keyed_vehicles")
    vehicle_stream(spark, table_path(tables_dir, "decode_lines"), L.body_lookup(spark, tables_dir), root)
    return root


def vin_stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles appended by the stream, one row per partial VIN."""
    root = _caught_up(spark, tables_dir)
    quarantine_stream(spark, table_path(tables_dir, "decode_lines"), root)
    return read_appended(spark, root, VEHICLES, schemas.VEHICLES_TEXT)


def top_models_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten model groups over the vehicles streamed so far."""
    root = _caught_up(spark, tables_dir)
    return top_k_models(counts_so_far(spark, root, MODEL_COUNTS, MODEL_COUNTS_SCHEMA))


def segment_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment report over the vehicles streamed so far."""
    root = _caught_up(spark, tables_dir)
    return counts_so_far(spark, root, SEGMENT_COUNTS, SEGMENT_COUNTS_SCHEMA).orderBy(F.col("total_count").desc(), "bodysegment")
