"""Scheduled vehicle runs: the daily refresh and a day-by-day backfill.

The daily refresh publishes the vehicles and lookup tables and then builds
both reports from the tables just published, so the reports always describe
the versions readers see. The backfill adds to the vehicles table what replaying
landing days in order would, and commits one batch per day through the batch log:
rerunning a day that has not grown writes nothing, and a day can be rerun alone.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks import schemas
from feedworks.functions.time import utc_date
from feedworks.operators import decode
from feedworks.operators.decode import ARRIVAL_ORDER
from feedworks.operators.keyed import first_by_order
from feedworks.plans import lookup as L
from feedworks.plans import vehicle_reports as R
from feedworks.plans.vehicles import decode_lines_of, load_vehicles, text_vehicles
from feedworks.session import work_dir
from feedworks.sinks.batches import BATCH_COLUMN, committed, read_appended, write_batches
from feedworks.sinks.tables import publish

TOP_MODELS_TABLE = "top_models_report"
SEGMENTS_TABLE = "segment_report"


def vehicle_daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load vehicles and lookup, then write both reports from those tables."""
    root = work_dir(spark, "warehouse")
    vehicles = load_vehicles(spark, text_vehicles(decode_lines_of(spark, tables_dir)), schemas.VEHICLES_TEXT, root)
    lookup = publish(spark, L.body_lookup(spark, tables_dir), L.LOOKUP_TABLE, root)
    publish(spark, R.top_k_models(R.model_counts(vehicles)), TOP_MODELS_TABLE, root)
    kept = L.segment_join(L.resolve_lookup_ids(vehicles, lookup), lookup).where(L.segment_filter())
    return publish(spark, R.segment_report(kept), SEGMENTS_TABLE, root)


BACKFILL_TABLE = "vehicles_backfill"
BACKFILL_SCHEMA = T.StructType(schemas.VEHICLES_TEXT.fields + [T.StructField("loaded_on", T.DateType())])


def backfill_days(spark: SparkSession, lines: DataFrame, n_lines: dict[date, int], root: str) -> list[date]:
    """Merge the new VINs of landing days into the backfilled table, one
    committed batch per day. Returns the days that were not committed before.

    A batch id holds the day and its number of lines: a day commits once in
    each state, and once more after further files have landed. VINs already in
    the table keep their record. A VIN's first record lies in the first day that has the
    VIN, which is the day that adds it when days are merged in order. So all
    days are parsed together, however many there are."""
    batch_ids = {day: ((day - date(1970, 1, 1)).days << 40) + n for day, n in sorted(n_lines.items())}
    done = committed(spark, root, BACKFILL_TABLE)
    todo = [(day, batch_id) for day, batch_id in batch_ids.items() if batch_id not in done]
    if not todo:
        return []
    days = F.broadcast(spark.createDataFrame(todo, f"loaded_on date, {BATCH_COLUMN} long"))
    # A half-open range of UTC instants (not a function of the column), so
    # the filter reaches the Parquet scan and skips other days' row groups.
    start = datetime.combine(todo[0][0], time(0), timezone.utc)
    end = datetime.combine(todo[-1][0], time(0), timezone.utc) + timedelta(days=1)
    landed = lines.where((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end)))
    landed = landed.join(days, utc_date("received_at", spark) == days["loaded_on"], "left_semi")
    recs = decode.text_records(decode.records(landed))
    first = first_by_order(recs, ["Sent_VIN"], ARRIVAL_ORDER)
    seen = read_appended(spark, root, BACKFILL_TABLE, BACKFILL_SCHEMA).select("Sent_VIN")
    new = first.join(seen, "Sent_VIN", "left_anti").withColumn("loaded_on", utc_date("received_at", spark))
    rows = new.join(days, "loaded_on").select(*schemas.VEHICLE_COLUMNS, "loaded_on", BATCH_COLUMN)
    write_batches(rows, root, BACKFILL_TABLE, [batch_id for _, batch_id in todo])
    return [day for day, _ in todo]


def backfill_day(spark: SparkSession, lines: DataFrame, day: date, n_lines: int, root: str) -> bool:
    """Merge one landing day alone, as after a failure. False if it was already committed."""
    return bool(backfill_days(spark, lines, {day: n_lines}, root))


def vehicle_daily_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every landing day (UTC date of ``received_at``) in order.

    Only the days and their line counts reach the driver."""
    lines = decode_lines_of(spark, tables_dir)
    root = work_dir(spark, "warehouse", "backfill", R.input_tag(tables_dir))
    days = lines.groupBy(utc_date("received_at", spark).alias("day")).count().where("day is not null").collect()
    backfill_days(spark, lines, dict(map(tuple, days)), root)
    return read_appended(spark, root, BACKFILL_TABLE, BACKFILL_SCHEMA)
