"""The accounts layers as files, and their reconciliation.

``silver_snapshot_files`` builds silver from JSON documents, one per landed
fetch, instead of from a table of payloads. ``accounts_layer_audit`` writes every
layer from the one before and checks that nothing got lost in between.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.time import run_stamp, utc_month, utc_year
from feedworks.plans import accounts as A
from feedworks.sinks.named_files import read_named_files, write_named_files
from feedworks.sinks.tables import publish, version_path


def write_snapshot_files(bronze: DataFrame, path: str) -> None:
    """Write each payload to a JSON file named after its snapshot, in a folder per
    UTC day. The fetch id in the name keeps equal snapshot names apart."""
    day = F.regexp_extract("snapshot", "([0-9]{8})T", 1)
    name = F.concat(day, F.lit("/"), "snapshot", F.lit("-"), F.col("fetch_id").cast("string"), F.lit(".json"))
    write_named_files(bronze.select(name.alias("name"), F.col("payload").alias("content")), path)


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """Every JSON document in the folders of ``path`` as one ``payload`` row, whatever its shape."""
    return read_named_files(spark, path).select(F.col("content").alias("payload"))


def silver_snapshot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay out bronze as JSON files and replace silver with what they hold."""
    root = A.layer_root(spark, tables_dir)
    folder = version_path(root, "snapshot_files")
    write_snapshot_files(A.bronze_of_input(spark, tables_dir), folder)
    silver = A.to_silver(read_snapshot_files(spark, folder), spark, run_stamp())
    return publish(spark, silver, "silver_from_files", root)


COUNTS = ["n_fetches", "n_landed", "n_quarantined", "n_elements", "n_silver", "n_rejected"]
VALUES = ["silver_value", "gold_value"]


def reconcile(measures: list[DataFrame]) -> DataFrame:
    """Combine monthly measures into one row per month of fetches, and tell
    whether each layer accounts for all of the one before."""
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), measures)
    months = together.groupBy("year", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS], *[F.max(c).alias(c) for c in VALUES]
    )
    balanced = (
        (F.col("n_fetches") == F.col("n_landed") + F.col("n_quarantined"))
        & (F.col("n_elements") == F.col("n_silver") + F.col("n_rejected"))
        & F.col("silver_value").eqNullSafe(F.col("gold_value"))
    )
    return months.withColumn("balanced", balanced)


def accounts_layer_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write bronze, silver and gold with their rejects, each from the layer
    written before it, and reconcile the written tables per month of fetch."""
    root = f"{A.layer_root(spark, tables_dir)}/audit"
    fetches = A.fetches_of(spark, tables_dir)
    bronze = publish(spark, A.bronze_rows(fetches, spark).drop("fetch_date"), "audit_bronze", root)
    quarantine = publish(spark, A.bronze_quarantine(spark, tables_dir), "audit_quarantine", root)
    silver = publish(spark, A.to_silver_by_snapshot(bronze, spark), "audit_silver", root)
    rejects = publish(spark, A.rejected_elements(bronze, ["fetch_id", "fetched_at"]), "audit_rejects", root)
    gold = publish(spark, A.to_gold(silver), "audit_gold", root)

    def monthly(rows: DataFrame, **measures) -> DataFrame:
        if "fetched_at" in rows.columns:
            rows = rows.withColumns({"year": utc_year("fetched_at", spark), "month": utc_month("fetched_at", spark)})
        return rows.groupBy("year", "month").agg(*[m.alias(name) for name, m in measures.items()])

    n = F.count(F.lit(1))
    elements = F.sum(F.size(F.filter(A.payload_accounts("payload"), A.is_object)).cast("long"))
    return reconcile([
        monthly(fetches, n_fetches=n),
        monthly(bronze, n_landed=n, n_elements=elements),
        monthly(quarantine, n_quarantined=n),
        monthly(silver, n_silver=n, silver_value=F.sum(A.cents("marketValueUSD")).cast(A.MONEY_TOTAL)),
        monthly(rejects, n_rejected=n),
        monthly(gold, gold_value=F.sum("total_market_value").cast(A.MONEY_TOTAL)),
    ])
