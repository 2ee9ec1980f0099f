"""Distinct VINs of any range of dates, from one stored summary per batch date.

A summary holds a sketch of the date's partial VINs. Sketches merge without
counting a VIN twice, which daily counts can't do, so a question about a month
reads 30 small rows and not the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.time import batch_date_from_path
from feedworks.plans.vehicle_reports import input_tag, kept_text_records
from feedworks.plans.vehicles import decode_lines_of
from feedworks.session import work_dir
from feedworks.sinks.tables import current, publish

SUMMARIES = "vin_summaries"
#: Sketches have 2 ** PRECISION registers: a standard error of 0.8%.
PRECISION = 14


def updated_summaries(lines: DataFrame, stored: DataFrame | None) -> DataFrame:
    """``(date, n_lines, n_records, vins)`` for every batch date of ``lines``.

    Only dates whose number of lines differs from ``stored`` are parsed, so a
    late file costs its own date again and no other. A line delivered twice counts once."""
    dated = lines.withColumn("date", batch_date_from_path("feed_file")).where(F.col("date").isNotNull())
    found = dated.groupBy("date").agg(F.count("*").alias("n_lines"))
    if stored is not None:
        found = found.join(stored.select("date", "n_lines"), ["date", "n_lines"], "left_anti")
    records = kept_text_records(dated.join(found, "date", "left_semi").select(*lines.columns))
    sketches = records.groupBy(batch_date_from_path("feed_file").alias("date")).agg(
        F.count("*").alias("n_records"), F.hll_sketch_agg("Sent_VIN", PRECISION).alias("vins")
    )
    fresh = found.join(sketches, "date", "left").select("date", "n_lines", F.coalesce("n_records", F.lit(0)).alias("n_records"), "vins")
    return fresh if stored is None else stored.join(fresh.select("date"), "date", "left_anti").unionByName(fresh)


def distinct_in_periods(summaries: DataFrame, days: int) -> DataFrame:
    """``(date, n_vins, n_records)``: per calendar date, VINs and records of the ``days`` days up to it.

    Dates run from the first to the last one with a record."""
    held = summaries.where("n_records > 0")
    ends = held.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    calendar = ends.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("date"))
    reach = F.explode(F.sequence("date", F.date_add("date", days - 1))).alias("date")
    periods = held.select(reach, "n_records", "vins").groupBy("date").agg(
        F.hll_sketch_estimate(F.hll_union_agg("vins")).alias("n_vins"), F.sum("n_records").alias("n_records")
    )
    zero = F.lit(0).cast("long")
    return calendar.join(periods, "date", "left").select(
        "date", F.coalesce("n_vins", zero).alias("n_vins"), F.coalesce("n_records", zero).alias("n_records")
    )


def vins_last_30_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the stored summaries up to date, then answer from them alone."""
    root = work_dir(spark, "warehouse", "summaries", input_tag(tables_dir))
    summaries = updated_summaries(decode_lines_of(spark, tables_dir), current(spark, SUMMARIES, root))
    return distinct_in_periods(publish(spark, summaries, SUMMARIES, root), 30)
