"""Continuous accounts pipeline: fetches -> bronze -> silver -> gold and
current accounts.

Bronze and silver are append-only folders written by Spark's file sink,
which commits each micro-batch's files in its own log, so a restart never
loses or repeats a row and readers see committed files only. Silver reads
bronze as a stream through that log. Gold is a streaming aggregation per
account and fetch month. Gold and the current accounts are change logs: each
micro-batch appends the rows it changed, and readers take each key's newest row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks import schemas
from feedworks.plans import accounts as A
from feedworks.sinks.batches import read_newest, write_changes
from feedworks.sources.files import table_path
from feedworks.streaming.runner import run, stream_parquet, stream_root

QUARANTINE_COLUMNS = ["fetch_id", "login_id", "fetched_at", "status_code", "reason"]
GOLD_KEY = ["accountId", "year", "month"]
GOLD_TABLE = "gold_stream_monthly"
LATEST_TABLE = "current_accounts_stream"
GOLD_SCHEMA = T.StructType([f for f in schemas.GOLD.fields if f.name in [*GOLD_KEY, "total_market_value"]])
LATEST_SCHEMA = T.StructType(
    [T.StructField("fetched_at", T.TimestampType()), *[f for f in schemas.SILVER_BY_SNAPSHOT.fields if f.name in [*A.LATEST_COLUMNS, "position"]]]
)


def fetch_stream(spark: SparkSession, fetches_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_parquet(spark, fetches_path, schemas.ACCOUNT_FETCHES, max_files_per_trigger)


def land_bronze_stream(spark: SparkSession, fetches: DataFrame, root: str, until_caught_up: bool = True) -> None:
    """Append landed payloads to ``root/bronze`` (partitioned by fetch date)
    and rejected fetches, with the reason, to ``root/bronze_quarantine``."""
    landed = A.bronze_rows(fetches, spark)
    run(
        landed.writeStream.format("parquet").option("path", f"{root}/bronze").partitionBy("fetch_date"),
        f"{root}/_checkpoints/bronze",
        until_caught_up,
    )
    rejected = A.with_outcome(fetches).where(F.col("outcome") != "landed")
    rejected = rejected.select(*QUARANTINE_COLUMNS[:-1], F.col("outcome").alias("reason"))
    run(
        rejected.writeStream.format("parquet").option("path", f"{root}/bronze_quarantine"),
        f"{root}/_checkpoints/bronze_quarantine",
        until_caught_up,
    )


def bronze_stream(spark: SparkSession, root: str) -> DataFrame:
    return spark.readStream.schema(schemas.BRONZE_FILES).parquet(f"{root}/bronze")


def silver_stream_to(spark: SparkSession, root: str, until_caught_up: bool = True) -> None:
    """Append silver rows, stamped with their fetch time, for every bronze
    payload as it lands."""
    silver = A.to_silver_by_snapshot(bronze_stream(spark, root), spark)
    run(silver.writeStream.format("parquet").option("path", f"{root}/silver"), f"{root}/_checkpoints/silver", until_caught_up)


def silver_rows_stream(spark: SparkSession, root: str) -> DataFrame:
    return spark.readStream.schema(schemas.SILVER_BY_SNAPSHOT).parquet(f"{root}/silver")


def gold_stream_to(spark: SparkSession, root: str, until_caught_up: bool = True) -> None:
    """Running totals per account and fetch month. The aggregation state
    holds one sum per group; each micro-batch emits the groups it changed,
    late snapshots included, and they are appended to the change log."""
    totals = A.monthly_totals(silver_rows_stream(spark, root), [F.col(k) for k in GOLD_KEY])

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, root, GOLD_TABLE, batch_id)

    run(totals.writeStream.outputMode("update").foreachBatch(merge), f"{root}/_checkpoints/gold", until_caught_up)


def latest_stream_to(spark: SparkSession, root: str, until_caught_up: bool = True) -> None:
    """Append each micro-batch's newest snapshot per account."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        newest = A.latest_accounts(batch.where(F.col("accountId").isNotNull()))
        write_changes(newest, root, LATEST_TABLE, batch_id)

    run(silver_rows_stream(spark, root).writeStream.foreachBatch(merge), f"{root}/_checkpoints/latest", until_caught_up)


def streamed_gold(spark: SparkSession, root: str) -> DataFrame:
    return read_newest(spark, root, GOLD_TABLE, GOLD_SCHEMA, GOLD_KEY)


def streamed_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest snapshot of every account; one that landed late never wins."""
    order = [F.col("fetched_at"), F.col("fetch_id"), -F.col("position")]
    return read_newest(spark, root, LATEST_TABLE, LATEST_SCHEMA, ["accountId"], order).select(*A.LATEST_COLUMNS)


def accounts_stream(
    spark: SparkSession,
    tables_dir: str,
    max_files_per_trigger: int | None = None,
    stages: Sequence[Callable[[SparkSession, str], None]] = (silver_stream_to, gold_stream_to, latest_stream_to),
) -> str:
    """Land fetches in bronze, then run each of ``stages``, all until caught up;
    returns the stages' root. Stages left out catch up when they next run."""
    root = stream_root(spark, tables_dir, "accounts")
    land_bronze_stream(spark, fetch_stream(spark, table_path(tables_dir, "account_fetches"), max_files_per_trigger), root)
    for stage in stages:
        stage(spark, root)
    return root


def bronze_stream_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = accounts_stream(spark, tables_dir, stages=())
    return spark.read.parquet(f"{root}/bronze").select(*schemas.BRONZE.fieldNames())


def silver_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = accounts_stream(spark, tables_dir, stages=(silver_stream_to,))
    return spark.read.schema(schemas.SILVER_BY_SNAPSHOT).parquet(f"{root}/silver")


def gold_stream_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streamed_gold(spark, accounts_stream(spark, tables_dir, stages=(silver_stream_to, gold_stream_to)))


def account_latest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streamed_latest(spark, accounts_stream(spark, tables_dir, stages=(silver_stream_to, latest_stream_to)))
