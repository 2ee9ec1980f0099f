"""Vehicle files written by an older exporter.

Each input row is one whole file: ``.json`` files hold one indented JSON
array of records, ``.ndjson`` files one record per non-blank line. Both are
decoded per row with ``try_parse_json``, so a file is read in one task and
its records keep their file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks import schemas
from feedworks.functions.json import as_array
from feedworks.operators.keyed import latest_per_key
from feedworks.plans.vehicles import text_vehicles, decode_lines_of
from feedworks.schemas import ATTRIBUTE_COLUMNS, VEHICLE_COLUMNS
from feedworks.plans.vehicle_reports import input_tag
from feedworks.session import work_dir
from feedworks.sinks.tables import publish, written
from feedworks.sources.files import path_exists, read_vehicle_exports, table_path

EXPORTS_TABLE = "vehicles_from_exports"
MERGED_TABLE = "vehicles_by_key"
MERGE_BUCKETS = 32


def export_records(files: DataFrame) -> DataFrame:
    """One row per record object of every export file, with its 0-based
    position in the file; absent fields are null, ``''`` stays ``''``.

    A file that can't be read as such fails the job with its name. One without
    content (null) has no records."""
    unreadable = F.raise_error(F.concat(F.lit("unreadable export file: "), "export_file"))
    is_ndjson = F.lower(F.col("export_file")).endswith(".ndjson")
    lines = F.filter(F.split(F.col("content"), r"\r?\n"), lambda s: F.btrim(s) != "")
    ndjson_docs = F.transform(lines, lambda s: F.coalesce(F.try_parse_json(s), unreadable))
    array_docs = F.coalesce(as_array(F.try_parse_json("content")), F.when(F.col("content").isNotNull(), unreadable))
    docs = F.when(is_ndjson, ndjson_docs).otherwise(array_docs)
    exploded = files.select("export_file", "exported_at", F.posexplode(docs).alias("position", "rec"))
    objects = exploded.where(F.schema_of_variant("rec").startswith("OBJECT"))
    return objects.select(
        "export_file",
        F.col("position").cast("long").alias("position"),
        "exported_at",
        *[F.try_variant_get("rec", f"$.{c}", "string").alias(c) for c in VEHICLE_COLUMNS],
    )


def exports_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_vehicle_exports(spark, table_path(tables_dir, "vehicle_exports"))


def vehicle_export_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the exports' vehicles table with every exported record."""
    rows = export_records(exports_of(spark, tables_dir)).select(*schemas.VEHICLE_EXPORT_ROWS.fieldNames())
    return publish(spark, rows, EXPORTS_TABLE, work_dir(spark, "warehouse"))


def latest_exported(records: DataFrame) -> DataFrame:
    """Freshest record per VIN: latest export time, then greatest file name,
    then earliest position in the file (a partial max_by aggregate)."""
    keyed = records.where(F.col("Sent_VIN").isNotNull() & (F.col("Sent_VIN") != ""))
    order = [F.col("exported_at"), F.col("export_file"), -F.col("position")]
    cols = [*VEHICLE_COLUMNS, "export_file", "exported_at"]
    return latest_per_key(keyed, ["Sent_VIN"], order, cols).select(*cols)


def export_latest_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_exported(export_records(exports_of(spark, tables_dir)))


def compare_sides(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per VIN on either side: new, missing, same or changed, and how many
    attribute columns differ (null-safe equality)."""
    o = old.select("Sent_VIN", *[F.col(c).alias(f"o_{c}") for c in ATTRIBUTE_COLUMNS], F.lit(True).alias("_o"))
    n = new.select("Sent_VIN", *[F.col(c).alias(f"n_{c}") for c in ATTRIBUTE_COLUMNS], F.lit(True).alias("_n"))
    j = o.join(n, "Sent_VIN", "full_outer")
    diffs = sum((~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))).cast("int") for c in ATTRIBUTE_COLUMNS)
    both = F.col("_o").isNotNull() & F.col("_n").isNotNull()
    status = (
        F.when(F.col("_o").isNull(), "new")
        .when(F.col("_n").isNull(), "missing")
        .when(diffs == 0, "same")
        .otherwise("changed")
    )
    return j.select("Sent_VIN", status.alias("status"), F.when(both, diffs).cast("int").alias("n_changed"))


def export_feed_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    old = export_latest_vehicles(spark, tables_dir)
    new = text_vehicles(decode_lines_of(spark, tables_dir))
    return compare_sides(old, new)


def add_new_keys(incoming: DataFrame, path: str, key: str = "Sent_VIN", buckets: int = MERGE_BUCKETS) -> None:
    """Add the rows of ``incoming`` whose key the table at ``path`` lacks.

    The table is a folder per ``bucket``, a hash of the key. Only keys are read, and
    only buckets that get new rows gain a file; no stored row is written again. A
    run that stopped halfway is completed by the next one."""
    spark = incoming.sparkSession
    rows = incoming.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    if path_exists(spark, path):
        known = spark.read.schema(rows.schema).parquet(path).select("bucket", key)
        rows = written(rows.join(known, ["bucket", key], "left_anti"), "new-keys")
        if rows.isEmpty():
            return
    rows.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(path)


def vehicle_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge today's parsed vehicles into the vehicles table (seeded from
    the freshest exports): known VINs keep their first record. A rerun finds
    nothing new and leaves the table as it is."""
    path = work_dir(spark, "warehouse", "merge", input_tag(tables_dir), MERGED_TABLE)
    if not path_exists(spark, path):
        seed = export_latest_vehicles(spark, tables_dir).select(*VEHICLE_COLUMNS)
        add_new_keys(seed.withColumn("origin", F.lit("existing")), path)
    incoming = text_vehicles(decode_lines_of(spark, tables_dir)).select(*VEHICLE_COLUMNS)
    add_new_keys(incoming.withColumn("origin", F.lit("incoming")), path)
    return spark.read.parquet(path).select(*VEHICLE_COLUMNS, "origin")
