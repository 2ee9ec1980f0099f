"""Scheduled runs, sampling and backfill."""

import json
import math
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from conftest import data_dir
from feedworks.plans import vehicle_reports as R
from feedworks.plans import vehicle_runs as VR
from feedworks.plans import vehicles as V
from feedworks.session import work_dir
from feedworks.sinks.batches import committed
from feedworks.sinks.tables import current
from helpers import rows_of


def test_sample_is_reproducible_and_sized(spark):
    d = data_dir("sf0.01")
    recs = V.decode_record_facts(V.decode_lines_of(spark, d))
    n = recs.count()
    a = rows_of(R.sample_records(recs, 0.01, 7, ["feed_file", "line_no", "element"]))
    b = rows_of(R.sample_records(recs, 0.01, 7, ["feed_file", "line_no", "element"]))
    assert a == b and len(set(a)) == len(a)
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_daily_refresh_reports_and_rerun(spark):
    d = data_dir("odd")
    first = rows_of(VR.vehicle_daily_refresh(spark, d))
    assert first == rows_of(R.segment_counts(spark, d))
    root = work_dir(spark, "warehouse")
    top = current(spark, VR.TOP_MODELS_TABLE, root)
    assert rows_of(top) == rows_of(R.top_models(spark, d))
    assert rows_of(VR.vehicle_daily_refresh(spark, d)) == first


def test_backfill_equals_text_load_and_reruns_add_nothing(spark):
    d = data_dir("odd")
    lines = V.decode_lines_of(spark, d)
    once = VR.vehicle_daily_backfill(spark, d)
    assert rows_of(once.drop("loaded_on")) == rows_of(V.text_vehicles(lines))
    again = VR.vehicle_daily_backfill(spark, d)
    assert once.count() == again.count() == again.select("Sent_VIN").distinct().count()


def test_backfill_takes_in_files_that_land_later_the_same_day(spark, scratch):
    lines = V.decode_lines_of(spark, data_dir("odd"))
    day = F.to_date("received_at")
    last = lines.agg(F.max(day)).first()[0]
    files = sorted(r[0] for r in lines.where(day == last).select("feed_file").distinct().collect())
    late = F.col("feed_file").isin(files[len(files) // 2 :]) & (day == last)
    root = f"{scratch}/backfill"
    for part in (lines.where(~late), lines, lines):
        for d, n in sorted(part.groupBy(day).count().collect()):
            VR.backfill_day(spark, part, d, n, root)
    got = VR.read_appended(spark, root, VR.BACKFILL_TABLE, VR.BACKFILL_SCHEMA).drop("loaded_on")
    assert got.select("Sent_VIN").distinct().count() == got.count()
    assert {r[0] for r in got.select("Sent_VIN").collect()} == {r[0] for r in V.text_vehicles(lines).select("Sent_VIN").collect()}


def test_backfill_commits_each_day_with_jobs_that_do_not_grow_with_the_days(spark, scratch):
    # Made-up decodes: every day repeats the first day's VIN and adds one of its own, except the second.
    def lines_of(n_days):
        start = datetime(2026, 1, 1, 12, tzinfo=timezone.utc)
        vins = [["A"], ["A"], *[["A", f"D{k}"] for k in range(2, n_days)]]
        line = [json.dumps([{"SearchCriteria": f"VIN:{v}", "Results": [{"Variable": "Make", "Value": str(k)}]} for v in vs]) for k, vs in enumerate(vins)]
        rows = [(f"f{k}", k, text, start + timedelta(days=k)) for k, text in enumerate(line)]
        return spark.createDataFrame(rows, "feed_file string, line_no long, line string, received_at timestamp")

    def jobs_of(n_days):
        group = f"backfill-{n_days}"
        spark.sparkContext.setJobGroup(group, group)
        days = {date(2026, 1, 1) + timedelta(days=k): 1 for k in range(n_days)}
        assert VR.backfill_days(spark, lines_of(n_days), days, f"{scratch}/{n_days}") == sorted(days)
        assert VR.backfill_days(spark, lines_of(n_days), days, f"{scratch}/{n_days}") == []
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs_of(12) <= jobs_of(4) + 2
    assert len(committed(spark, f"{scratch}/12", VR.BACKFILL_TABLE)) == 12
    for n_days in (1, 2, 3, 12):  # the table as each day left it
        below = (date(2026, 1, 1) + timedelta(days=n_days) - date(1970, 1, 1)).days << 40
        table = VR.read_appended(spark, f"{scratch}/12", VR.BACKFILL_TABLE, VR.BACKFILL_SCHEMA, below)
        want = [("A", "0", "2026-01-01"), *[(f"D{k}", str(k), f"2026-01-{k + 1:02d}") for k in range(2, n_days)]]
        assert rows_of(table.select("Sent_VIN", "Make", "loaded_on")) == sorted(want)
