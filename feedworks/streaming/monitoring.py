"""Hourly monitoring of both feeds as streaming window aggregations.

Counts per UTC hour are kept in the aggregation state and each micro-batch
appends the windows it changed to a change log. Readers take the newest row of each
window, and a replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks import schemas
from feedworks.functions.time import batch_date_from_path, utc_date
from feedworks.plans import accounts as A
from feedworks.sinks.batches import read_newest, write_changes
from feedworks.sources.files import table_path
from feedworks.streaming.runner import run, stream_parquet, stream_root

ARRIVALS_BY_FILE = "feed_arrivals_by_file"
OUTCOMES_TABLE = "fetch_outcomes_hourly"
ARRIVALS_SCHEMA = T.StructType(
    [T.StructField("window_start", T.TimestampType()), T.StructField("feed_file", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("n_lines", "n_late_lines")]
)
OUTCOMES_SCHEMA = T.StructType(
    [T.StructField("window_start", T.TimestampType()), T.StructField("outcome", T.StringType()), T.StructField("n_fetches", T.LongType())]
)


def feed_arrivals_to(spark: SparkSession, lines: DataFrame, root: str, until_caught_up: bool = True) -> None:
    """Lines and late lines per landing hour and file. Files are counted
    per hour from this table, since a streaming aggregate cannot count
    distinct values itself; a file lands in one hour, so it stays small."""
    late = utc_date("received_at", spark) > batch_date_from_path("feed_file")
    per_file = lines.groupBy(F.window("received_at", "1 hour").start.alias("window_start"), "feed_file").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.coalesce(late, F.lit(False))).alias("n_late_lines")
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, root, ARRIVALS_BY_FILE, batch_id)

    run(per_file.writeStream.outputMode("update").foreachBatch(merge), f"{root}/_checkpoints/arrivals", until_caught_up)


def feed_arrival_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = stream_root(spark, tables_dir, "feed_arrivals")
    lines = stream_parquet(spark, table_path(tables_dir, "decode_lines"), schemas.DECODE_LINES)
    feed_arrivals_to(spark, lines, root)
    per_file = read_newest(spark, root, ARRIVALS_BY_FILE, ARRIVALS_SCHEMA, ["window_start", "feed_file"])
    return per_file.groupBy("window_start").agg(
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_late_lines").cast("long").alias("n_late_lines"),
    )


def fetch_outcomes_to(spark: SparkSession, fetches: DataFrame, root: str, until_caught_up: bool = True) -> None:
    """Fetch outcomes per fetch hour. A fetch counts in its own hour however
    late it lands: there is no watermark, and the state is at most one row per
    hour and outcome."""
    counts = A.with_outcome(fetches).groupBy(F.window("fetched_at", "1 hour"), "outcome").agg(F.count(F.lit(1)).alias("n_fetches"))
    counts = counts.select(F.col("window.start").alias("window_start"), "outcome", "n_fetches")

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, root, OUTCOMES_TABLE, batch_id)

    run(counts.writeStream.outputMode("update").foreachBatch(merge), f"{root}/_checkpoints/outcomes", until_caught_up)


def streamed_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return read_newest(spark, root, OUTCOMES_TABLE, OUTCOMES_SCHEMA, ["window_start", "outcome"])


def fetch_outcomes_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = stream_root(spark, tables_dir, "fetch_outcomes")
    fetches = stream_parquet(spark, table_path(tables_dir, "account_fetches"), schemas.ACCOUNT_FETCHES)
    fetch_outcomes_to(spark, fetches, root)
    return streamed_outcomes(spark, root)
