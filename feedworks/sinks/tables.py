"""Writers and published tables.

A published table is a catalog table over one immutable version folder.
Replacing it writes a new version folder and then repoints the table, so a
failed write never damages the version readers see, and jobs that merge new
rows into a table can read the current version while writing the next one.
A one-row entry in the table log commits each version; a new session finds
the current version there.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks.session import new_version_id, work_dir

LOG_DIR = "_log"
LOG_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def write_ndjson(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write newline-delimited JSON parts, keeping null fields so that an
    all-null column survives a reload."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)


def write_parquet(
    df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None
) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _register(spark: SparkSession, name: str, path: str, fmt: str, schema: T.StructType) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=fmt, schema=schema)


def _commit(spark: SparkSession, root: str, name: str, version: str, path: str, fmt: str, schema: T.StructType) -> None:
    entry = [(name, version, path, fmt, schema.json(), datetime.now(timezone.utc))]
    spark.createDataFrame(entry, LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/{LOG_DIR}")


def publish_files(spark: SparkSession, name: str, path: str, fmt: str, schema: T.StructType, root: str) -> DataFrame:
    """Make already written files at ``path`` the current version of ``name``."""
    version = path.rstrip("/").rsplit("/", 1)[-1]
    _commit(spark, root, name, version, path, fmt, schema)
    _register(spark, name, path, fmt, schema)
    return spark.table(name)


def version_path(root: str, name: str) -> str:
    return f"{root}/{name}/{new_version_id()}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result once and return it read back, for plans
    that use it several times. It goes to a new folder in the shared work folder."""
    spark = df.sparkSession
    path = version_path(work_dir(spark, "steps"), name)
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


def publish(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    root: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Replace table ``name`` with the rows of ``df``; returns the table."""
    path = version_path(root, name)
    w = df.write.mode("errorifexists").format(fmt)
    if fmt == "json":
        w = w.option("ignoreNullFields", False)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return publish_files(spark, name, path, fmt, df.schema, root)


def current(spark: SparkSession, name: str, root: str) -> DataFrame | None:
    """The current version of a published table under ``root``, or None if
    it has none yet. The log under ``root`` is authoritative, so tables of
    the same name under different roots never mix."""
    try:
        log = spark.read.schema(LOG_SCHEMA).json(f"{root}/{LOG_DIR}")
    except AnalysisException:
        return None
    latest = (
        log.filter(F.col("table") == name)
        .orderBy(F.col("committed_at").desc(), F.col("version").desc())
        .limit(1)
        .collect()
    )
    if not latest:
        return None
    row = latest[0]
    schema = T.StructType.fromJson(json.loads(row["schema_json"]))
    return spark.read.schema(schema).format(row["format"]).load(row["path"])


def upsert(spark: SparkSession, updates: DataFrame, name: str, root: str, key: list[str]) -> DataFrame:
    """Replace the rows of ``name`` whose ``key`` appears in ``updates`` and
    add the others, as a new table version. Keys compare null-safely, so a
    null key column matches null. Rerunning with the same updates gives the
    same table, which makes a replayed micro-batch harmless."""
    existing = current(spark, name, root)
    if existing is None:
        return publish(spark, updates, name, root)
    upd_keys = updates.select(*[F.col(k).alias(f"_u_{k}") for k in key])
    cond = None
    for k in key:
        c = existing[k].eqNullSafe(upd_keys[f"_u_{k}"])
        cond = c if cond is None else cond & c
    kept = existing.join(upd_keys, cond, "left_anti")
    return publish(spark, kept.unionByName(updates.select(*existing.columns)), name, root)
