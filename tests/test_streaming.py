"""Streaming jobs equal their batch counterparts, across several
micro-batches and a restart."""

import os
from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import data_dir
from feedworks import schemas
from feedworks.plans import accounts as A
from feedworks.plans import lookup as L
from feedworks.plans import vehicle_reports as R
from feedworks.plans import vehicles as V
from feedworks.sinks.batches import read_appended, read_newest, write_changes
from feedworks.streaming import accounts as SA
from feedworks.streaming import monitoring as M
from feedworks.streaming import vehicles as SV
from helpers import rows_of


def land_in_parts(df, order_col, n_parts, folder):
    """Write ``df`` as ``n_parts`` Parquet files in ``order_col`` order, each
    file modified later than the one before, as files landing over time."""
    os.makedirs(folder)
    table = df.orderBy(order_col).toArrow()
    size = -(-table.num_rows // n_parts)
    for i in range(n_parts):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))


def test_vehicle_stream_equals_batch_load(spark, scratch):
    d = data_dir("odd")
    lines = V.decode_lines_of(spark, d)
    landing = f"{scratch}/landing"
    land_in_parts(lines, ["received_at", "feed_file", "line_no"], 4, landing)
    lookup = L.body_lookup(spark, d)
    root = f"{scratch}/out"
    expected = rows_of(V.text_vehicles(lines))
    for _ in range(2):  # the second run restarts from the checkpoint
        SV.vehicle_stream(spark, landing, lookup, root, max_files_per_trigger=1)
        got = read_appended(spark, root, SV.VEHICLES, schemas.VEHICLES_TEXT)
        assert rows_of(got) == expected
        SV.quarantine_stream(spark, landing, root, max_files_per_trigger=1)
        assert rows_of(spark.read.parquet(f"{root}/{SV.QUARANTINE}")) == rows_of(R.decode_quarantine_rows(lines))
    models = SV.counts_so_far(spark, root, SV.MODEL_COUNTS, SV.MODEL_COUNTS_SCHEMA)
    assert rows_of(R.top_k_models(models)) == rows_of(R.top_models(spark, d))
    segs = SV.counts_so_far(spark, root, SV.SEGMENT_COUNTS, SV.SEGMENT_COUNTS_SCHEMA)
    assert rows_of(segs) == rows_of(R.segment_counts(spark, d))


def test_vehicle_stream_knows_vins_from_its_checkpoint_alone(spark, scratch):
    """Files landing later add only new VINs, also when no stored vehicle can be read."""
    lines = V.decode_lines_of(spark, data_dir("odd"))
    landing, lookup = f"{scratch}/landing", L.body_lookup(spark, data_dir("odd"))
    land_in_parts(lines, ["received_at", "feed_file", "line_no"], 2, landing)
    late = f"{landing}/part-001.parquet"
    second = pq.read_table(late)
    pq.write_table(second.slice(0, 0), late)
    first_root, next_root = f"{scratch}/first", f"{scratch}/next"
    SV.vehicle_stream(spark, landing, lookup, first_root)
    known = rows_of(read_appended(spark, first_root, SV.VEHICLES, schemas.VEHICLES_TEXT))
    pq.write_table(second, f"{landing}/part-002.parquet")
    # the same checkpoint, but outputs go to a folder that holds no vehicles yet
    stream = SV.stream_parquet(spark, landing, schemas.DECODE_LINES)
    writer = SV.first_records(stream).writeStream.outputMode("update").foreachBatch(SV.process_batch(next_root, lookup))
    SV.run(writer, f"{first_root}/_checkpoint")
    new = rows_of(read_appended(spark, next_root, SV.VEHICLES, schemas.VEHICLES_TEXT))
    assert known and new and sorted(known + new, key=repr) == rows_of(V.text_vehicles(lines))


def test_accounts_streams_equal_batch_layers(spark, scratch):
    d = data_dir("odd")
    fetches = A.fetches_of(spark, d)
    tables = f"{scratch}/tables"
    land_in_parts(fetches, "fetch_id", 3, f"{tables}/account_fetches.parquet")
    for _ in range(2):
        root = SA.accounts_stream(spark, tables, max_files_per_trigger=1)
    bronze = spark.read.parquet(f"{root}/bronze").select(*schemas.BRONZE.fieldNames())
    assert rows_of(bronze) == rows_of(A.bronze_of_input(spark, d))
    quarantine = spark.read.parquet(f"{root}/bronze_quarantine").select(*SA.QUARANTINE_COLUMNS)
    assert rows_of(quarantine) == rows_of(A.bronze_quarantine(spark, d))
    silver = spark.read.schema(schemas.SILVER_BY_SNAPSHOT).parquet(f"{root}/silver")
    assert rows_of(silver) == rows_of(A.silver_accounts_by_snapshot(spark, d))
    gold = SA.streamed_gold(spark, root)
    assert rows_of(gold) == rows_of(A.snapshot_month_totals(spark, d))
    latest = SA.streamed_latest(spark, root)
    assert rows_of(latest) == rows_of(A.latest_accounts(A.keyed_snapshots(spark, d)).select(*A.LATEST_COLUMNS))


def test_fetch_outcomes_hourly_equals_batch_counts(spark, scratch):
    d = data_dir("odd")
    fetches = A.fetches_of(spark, d)
    landing = f"{scratch}/fetches"
    land_in_parts(fetches, "fetch_id", 3, landing)
    stream = SA.fetch_stream(spark, landing, 1)
    M.fetch_outcomes_to(spark, stream, f"{scratch}/out")
    got = M.streamed_outcomes(spark, f"{scratch}/out")
    want = A.with_outcome(fetches).groupBy(
        F.window("fetched_at", "1 hour").start.alias("window_start"), "outcome"
    ).agg(F.count(F.lit(1)).alias("n_fetches"))
    assert rows_of(got) == rows_of(want)


def test_a_fetch_that_lands_ten_days_late_is_counted(spark, scratch):
    # Made-up fetches for the test: the third was fetched ten days before the second, but lands after it.
    at = [datetime(2026, 1, 20, 5), datetime(2026, 1, 21, 5), datetime(2026, 1, 11, 5)]
    landing = f"{scratch}/fetches"
    for i, fetched_at in enumerate(at):
        row = {"fetch_id": i, "fetched_at": fetched_at, "status_code": 200, "body": "[]"}
        row = [tuple(row.get(n) for n in schemas.ACCOUNT_FETCHES.fieldNames())]
        spark.createDataFrame(row, schemas.ACCOUNT_FETCHES).coalesce(1).write.mode("append").parquet(landing)
        M.fetch_outcomes_to(spark, SA.fetch_stream(spark, landing, 1), f"{scratch}/out")
    assert M.streamed_outcomes(spark, f"{scratch}/out").agg(F.sum("n_fetches")).first()[0] == 3


def test_arrivals_per_hour_equal_batch_counts(spark):
    d = data_dir("odd")
    per_hour = V.decode_lines_of(spark, d).groupBy(F.date_trunc("hour", "received_at").alias("h"))
    want = per_hour.agg(F.count(F.lit(1)), F.count_distinct("feed_file"))
    assert rows_of(M.feed_arrival_hourly(spark, d).select("window_start", "n_lines", "n_files")) == rows_of(want)


def test_a_change_log_holds_only_changes_and_ignores_replays(spark, scratch):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    batches = [[("a", 1), ("b", 1), (None, 1)], [("a", 2)], [(None, 3)]]
    for i, rows in enumerate(batches):
        assert write_changes(spark.createDataFrame(rows, schema), scratch, "t", i)
    assert not write_changes(spark.createDataFrame([("a", 9)], schema), scratch, "t", 1)
    assert read_appended(spark, scratch, "t", schema).count() == 5
    assert rows_of(read_newest(spark, scratch, "t", schema, ["k"])) == rows_of(spark.createDataFrame([("a", 2), ("b", 1), (None, 3)], schema))
