"""Sources and sinks: exact round trips on files the tests write."""

import gzip
import json
import os

from pyspark.sql import functions as F

from conftest import data_dir
from feedworks import schemas
from feedworks.plans import lookup as L
from feedworks.plans import vehicles as V
from feedworks.sinks.tables import current, publish, upsert, write_ndjson
from feedworks.sources import files as S
from helpers import rows_of


def test_gzip_jsonl_scan_numbers_lines_per_file(spark, scratch):
    lines = V.decode_lines_of(spark, data_dir("odd")).dropDuplicates(["feed_file", "line_no"])
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(os.path.basename(r["feed_file"]), []).append((r["line_no"], r["line"]))
    want = []
    for name, rows in by_file.items():
        rows.sort()
        with gzip.open(f"{scratch}/{name}", "wt", encoding="utf-8", newline="\n") as f:
            f.write("".join(text + "\n" for _, text in rows))
        want += [(name, i + 1, text) for i, (_, text) in enumerate(rows)]
    got = S.scan_gzip_jsonl(spark, scratch).select(
        F.element_at(F.split("feed_file", "/"), -1).alias("f"), "line_no", "line"
    )
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_ndjson_and_json_array_round_trip(spark, scratch):
    vehicles = V.text_vehicles(V.decode_lines_of(spark, data_dir("odd")))
    write_ndjson(vehicles, f"{scratch}/nd")
    assert rows_of(S.scan_ndjson(spark, f"{scratch}/nd", schemas.VEHICLES_TEXT)) == rows_of(vehicles)
    records = [r.asDict() for r in vehicles.collect()]
    with open(f"{scratch}/vehicles.json", "w", encoding="utf-8") as f:
        json.dump(records, f, indent=4)
    back = S.scan_json_array(spark, f"{scratch}/vehicles.json", schemas.VEHICLES_TEXT)
    assert rows_of(back) == rows_of(vehicles)


def test_csv_file_scan_equals_line_parsing(spark, scratch):
    lines = S.read_body_csv_lines(spark, S.table_path(data_dir("odd"), "body_class_csv"))
    text = [r["line"] for r in lines.orderBy("line_no").collect()]
    with open(f"{scratch}/lookup.csv", "w", encoding="utf-8") as f:
        f.write("\n".join(text) + "\n")
    assert rows_of(S.scan_csv(spark, f"{scratch}/lookup.csv")) == rows_of(L.lookup_from_lines(lines))


def test_publish_replaces_and_upsert_merges(spark, scratch):
    root = f"{scratch}/warehouse"
    a = spark.createDataFrame([("k1", 1), ("k2", 2)], "k string, v int")
    publish(spark, a, "t_io", root)
    publish(spark, a, "t_io", root)
    assert rows_of(current(spark, "t_io", root)) == [("k1", "1"), ("k2", "2")]
    upsert(spark, spark.createDataFrame([("k2", 20), (None, 0)], "k string, v int"), "t_io", root, ["k"])
    upsert(spark, spark.createDataFrame([(None, 5)], "k string, v int"), "t_io", root, ["k"])
    assert rows_of(current(spark, "t_io", root)) == sorted([("k1", "1"), ("k2", "20"), (None, "5")], key=repr)


def write_feed_files(lines, folder):
    """Write each feed file's distinct lines as a gzip file whose
    modification time is the file's landing time."""
    by_file = {}
    for r in lines.dropDuplicates(["feed_file", "line_no"]).collect():
        by_file.setdefault(r["feed_file"], (r["received_at"], []))[1].append((r["line_no"], r["line"]))
    for name, (landed, rows) in by_file.items():
        path = f"{folder}/{name.replace('/', '_')}"
        with gzip.open(path, "wt", encoding="utf-8", newline="\n") as f:
            f.write("".join(text + "\n" for _, text in sorted(rows)))
        os.utime(path, (landed.timestamp(), landed.timestamp()))


def test_load_from_gzip_files_equals_table_load(spark, scratch):
    lines = V.decode_lines_of(spark, data_dir("odd"))
    os.makedirs(f"{scratch}/feed")
    write_feed_files(lines, f"{scratch}/feed")
    for profile in ("text", "typed"):
        loaded = V.load_vehicle_files(spark, f"{scratch}/feed", profile, table=f"vehicles_{profile}_files")
        parse = V.text_vehicles if profile == "text" else V.typed_vehicles
        assert rows_of(loaded) == rows_of(parse(lines))


def test_json_glob_and_table_scans(spark, scratch):
    # Made-up API payloads for the test.
    docs = ['{"accounts":[{"number":"1","type":null}],"userId":1}', '{"accounts":[],"userId":2}']
    for i, doc in enumerate(docs):
        with open(f"{scratch}/snap_{i}.json", "w", encoding="utf-8") as f:
            f.write(doc + "\n")
    df = S.scan_json_glob(spark, f"{scratch}/snap_*.json")
    assert sorted(r["userId"] for r in df.collect()) == [1, 2]
    publish(spark, df, "t_glob", f"{scratch}/warehouse")
    assert S.scan_table(spark, "t_glob", alias="g").select("g.userId").count() == 2


def test_csv_fields_keep_doubled_quotes_and_backslashes(spark, scratch):
    # A made-up lookup row for the test.
    names = schemas.BODY_LOOKUP.fieldNames()
    text = {f.name for f in schemas.BODY_LOOKUP.fields if f.dataType.simpleString() == "string"}
    value = 'say "hi", ok \\ end'
    quoted = '"' + value.replace('"', '""') + '"'
    row = ",".join(quoted if n in text else "" for n in names)
    with open(f"{scratch}/lookup.csv", "w", encoding="utf-8") as f:
        f.write(",".join(names) + "\n" + row + "\n")
    lines = spark.createDataFrame([(1, ",".join(names)), (2, row)], "line_no long, line string")
    want = tuple(value if n in text else None for n in names)
    assert [tuple(r) for r in L.lookup_from_lines(lines).collect()] == [want]
    assert [tuple(r) for r in S.scan_csv(spark, f"{scratch}/lookup.csv").collect()] == [want]
