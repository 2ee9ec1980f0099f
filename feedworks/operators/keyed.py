"""Keyed operators: deduplication and latest-per-key.

Per-key choices are written so that a hot key (one holding a large share of
all rows) never lands whole in one task: ``row_number() == 1`` becomes a
partial ``WindowGroupLimit`` that keeps one row per key in every map task
before the shuffle, and ``max_by``/``min_by`` aggregate partially the same
way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_by_order(df: DataFrame, key: list[str], order: list[Column | str]) -> DataFrame:
    """Keep the first row of every key in the given order (ties keep any one
    of the tied rows, so the order should be total or ties identical)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def any_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Keep one whole row per key, whichever the engine meets first."""
    return df.dropDuplicates(key)


def latest_per_key(df: DataFrame, key: list[str], order: list[Column], columns: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` struct, computed
    with a partial ``max_by`` aggregate (map-side combine, skew-safe)."""
    picked = df.groupBy(*key).agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("_row"))
    return picked.select(*key, *[F.col(f"_row.{c}").alias(c) for c in columns if c not in key])
