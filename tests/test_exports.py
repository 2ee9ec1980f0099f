"""Export-file jobs against DuckDB reference SQL."""

import glob
from datetime import datetime

import pytest

from conftest import data_dir
from feedworks import schemas
from feedworks.plans import exports as X
from feedworks.plans import exports_sql as XS
from feedworks.plans import vehicles as V
from helpers import duck_rows, rows_of

TABLES = ["vehicle_exports", "decode_lines"]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_export_jobs_match_sql(spark, folder):
    d = data_dir(folder)
    records = X.export_records(X.exports_of(spark, d)).select("export_file", "position", *schemas.VEHICLE_COLUMNS)
    assert rows_of(records) == duck_rows(d, TABLES, XS.VEHICLE_EXPORT_LOAD_SQL, records.columns)
    latest = X.export_latest_vehicles(spark, d)
    assert rows_of(latest) == duck_rows(d, TABLES, XS.EXPORT_LATEST_SQL, latest.columns)
    diff = X.export_feed_diff(spark, d)
    assert rows_of(diff) == duck_rows(d, TABLES, XS.EXPORT_FEED_DIFF_SQL, diff.columns)
    merged = X.vehicle_incremental_merge(spark, d)
    assert rows_of(merged) == duck_rows(d, TABLES, XS.VEHICLE_INCREMENTAL_MERGE_SQL, merged.columns)


def test_merges_of_two_input_folders_stay_apart(spark):
    counts = {}
    for name in ("odd", "sf0.001", "odd", "sf0.001"):
        counts.setdefault(name, set()).add(X.vehicle_incremental_merge(spark, data_dir(name)).count())
    for name, n in counts.items():
        old = X.export_latest_vehicles(spark, data_dir(name)).select("Sent_VIN")
        new = V.text_vehicles(V.decode_lines_of(spark, data_dir(name))).select("Sent_VIN")
        assert n == {old.unionAll(new).distinct().count()}


def test_merge_touches_only_buckets_with_new_keys(spark, scratch):
    def files():
        return set(glob.glob(f"{scratch}/t/bucket=*/*.parquet"))

    def merge(keys, note):
        X.add_new_keys(spark.createDataFrame([(k, note) for k in keys], "Sent_VIN string, note string"), f"{scratch}/t")

    merge([f"vin{n}" for n in range(500)], "first")
    before = files()
    merge(["vin3", "vin499"], "again")
    assert files() == before
    merge(["vin3", "new"], "later")
    assert before < files() and len(files() - before) == 1
    got = {r["Sent_VIN"]: r["note"] for r in spark.read.parquet(f"{scratch}/t").collect()}
    assert len(got) == 501 and got["vin3"] == "first" and got["new"] == "later"


def test_an_unreadable_export_fails_with_its_name(spark):
    # Made-up files: one good, one without content, then one that is cut short on purpose.
    def records(*files):
        rows = [(name, datetime(2026, 1, 20), content) for name, content in files]
        return X.export_records(spark.createDataFrame(rows, "export_file string, exported_at timestamp, content string")).collect()

    good = [("a.json", '[{"Sent_VIN": "1"}]'), ("b.ndjson", '{"Sent_VIN": "2"}\n\n'), ("c.json", None), ("d.ndjson", None)]
    assert [r["Sent_VIN"] for r in records(*good)] == ["1", "2"]
    for bad in [("cut.json", '[{"Sent_VIN": "1"'), ("cut.ndjson", '{"Sent_VIN": "1"}\n{"Sent'), ("object.json", "{}")]:
        with pytest.raises(Exception, match=f"unreadable export file: {bad[0]}"):
            records(*good, bad)
