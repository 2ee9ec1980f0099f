"""Vehicle loads and reports against DuckDB and against hand-built lines."""

import json
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from feedworks import schemas
from feedworks.operators import decode
from feedworks.plans import vehicle_reports as R
from feedworks.plans import vehicles as V
from feedworks.plans import vehicles_sql as VS
from feedworks.plans.vehicles_sql import TEXT_VEHICLES_SQL, TYPED_VEHICLES_SQL
from helpers import duck_rows, rows_of

COLS = schemas.VEHICLE_COLUMNS


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_text_load_matches_sql(spark, folder):
    d = data_dir(folder)
    got = rows_of(V.text_vehicles(V.decode_lines_of(spark, d)))
    assert got == duck_rows(d, ["decode_lines"], TEXT_VEHICLES_SQL, COLS)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_typed_load_matches_sql(spark, folder):
    d = data_dir(folder)
    got = rows_of(V.typed_vehicles(V.decode_lines_of(spark, d)))
    assert got == duck_rows(d, ["decode_lines"], TYPED_VEHICLES_SQL, COLS)


def test_top_models_is_top_of_all_counts(spark):
    d = data_dir("odd")
    counts = R.model_counts(V.text_vehicles(V.decode_lines_of(spark, d)))
    top = R.top_models(spark, d).collect()
    assert len(top) == min(10, counts.count())
    # brute force: sort every group by count desc, keys ascending, nulls first
    allc = [tuple(r) for r in counts.collect()]
    key = lambda r: (-r[3], *[(x is not None, x or "") for x in r[:3]])
    assert [tuple(r) for r in top] == sorted(allc, key=key)[:10]


def lines_df(spark, lines):
    # Made-up feed lines for the test, one file, landing in line order.
    rows = [("f/2026/01/02/a.jsonl.gz", i + 1, datetime(2026, 1, 2, 3), s) for i, s in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.DECODE_LINES)


def test_record_rules_of_both_profiles(spark):
    item = lambda var, val: {"Variable": var, "Value": val}
    import json

    def rec(sc, results="__absent__"):
        d = {"SearchCriteria": sc} if sc != "__absent__" else {}
        if results != "__absent__":
            d["Results"] = results
        return d

    lines = [
        json.dumps([rec("VIN:AAA", [item("Make", "X")]), 5, rec("VIN:BBB", [item("Make", "Y"), "junk"])]),
        json.dumps(rec("VIN:CCC", [item("Make", "Z"), item("Make", None)])),
        "{bad json",
        "",
        json.dumps(rec("x VIN:D1 VIN:D2", [item("Model", "M")])),
        json.dumps(rec("K1")),
        json.dumps(rec(None, [])),
        json.dumps(rec(7, [])),
        json.dumps(rec("VIN:EEE", None)),
        json.dumps(rec("VIN:FFF", [{"Value": "no variable"}])),
        json.dumps(rec("VIN:AAA", [item("Make", "later")])),
        json.dumps(rec("VIN:GGG", [{"Variable": "Make"}])),
    ]
    df = lines_df(spark, lines)
    text = {r["Sent_VIN"]: r for r in V.text_vehicles(df).collect()}
    typed = {r["Sent_VIN"]: r for r in V.typed_vehicles(df).collect()}
    assert set(text) == {"AAA", "BBB", "CCC", "x D1 D2", "K1", "EEE", "GGG"}
    assert text["AAA"]["Make"] == "X"  # first record wins
    assert text["CCC"]["Make"] is None  # last item wins, even when null
    assert text["K1"]["Make"] == ""  # absent attribute is ''
    assert text["GGG"]["Make"] == ""  # item without Value is ''
    assert set(typed) == {"AAA", "CCC", "D1", "FFF", "GGG"}
    assert typed["FFF"]["Make"] is None and typed["GGG"]["Make"] is None


def test_attributes_come_from_the_last_item_of_their_name(spark):
    items = '{"Variable":"Make","Value":"first"},null,7,{"Variable":7,"Value":"x"},{"Variable":null,"Value":"x"},{"Variable":{"Make":1}},'
    items += '{"Variable":"Make","Value":{"a":[1,null]}},{"Variable":"make","Value":"x"},{"Variable":"Model","Value":12},{"Variable":"Trim","Value":null}'
    lines = [f'{{"SearchCriteria":"VIN:A","Results":[{items}]}}', '{"SearchCriteria":"VIN:B","Results":{"Variable":"Make","Value":"x"}}']
    got = {r["Sent_VIN"]: r for r in V.text_vehicles(lines_df(spark, [*lines, f"[[{lines[0]}]]"])).collect()}
    assert [got["A"][c] for c in ("Make", "Model", "Trim", "Model_Year")] == ['{"a":[1,null]}', "12", None, ""]
    assert {got["B"][c] for c in schemas.ATTRIBUTE_COLUMNS} == {""}
    facts = decode.records(lines_df(spark, lines)).orderBy("line_no").select("n_items", "results_kind", "item_without_variable", "non_object_item", "items").collect()
    assert [tuple(r)[:4] for r in facts] == [(8, "array", False, True), (None, "other", False, False)]
    assert [i["variable"] for i in facts[0]["items"]] == ["Make", None, None, None, None, None, "Make", "make", "Model", "Trim"]


def test_vehicle_loads_leave_out_facts_of_single_items(spark):
    """Facts of every item cost more than parsing the line; loads need ten items only."""
    lines = lines_df(spark, ['{"SearchCriteria":"VIN:A","Results":[]}'])
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert "has_variable" in plan(decode.records(lines).select("items"))
    assert "has_variable" not in plan(V.text_vehicles(lines)) + plan(V.typed_vehicles(lines))


def test_generated_code_of_vehicle_loads_is_compiled(spark):
    """The JVM leaves methods of more than 8,000 bytes interpreted."""
    recs = decode.records(V.decode_lines_of(spark, data_dir("sf0.001")))
    for kept in (decode.text_records(recs), decode.typed_records(recs)):
        stages = kept._jdf.queryExecution().debug().codegenToSeq()
        assert max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())) <= 8000


def test_only_lines_of_the_wanted_shape_are_parsed(spark):
    lines = ['{"SearchCriteria":"VIN:A"}', '\u3000 [{"SearchCriteria":"VIN:B"},[]]', "[{bad", "{bad", "", "7", None, ' {"SearchCriteria":"VIN:C"}']
    keys = lambda shape: [r[0] for r in decode.records(lines_df(spark, lines), shape).orderBy("line_no").select("search_criteria").collect()]
    assert (keys("any"), keys("array"), keys("object")) == (["VIN:A", "VIN:B", "VIN:C"], ["VIN:B"], ["VIN:A", "VIN:C"])
    plan = V.vehicle_text_load_array_lines(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("parseJson") < plan.rindex("Filter")  # inputs stand below what reads them
    with pytest.raises(Exception, match=r"line_no 4"):
        V.strict_text_vehicles(lines_df(spark, [*lines[:2], "[]", "{bad"]), "array").collect()


def test_fail_fast_load_names_the_faulty_line(spark, tmp_path):
    good = lines_df(spark, ['{"SearchCriteria":"VIN:A","Results":[]}'])
    assert [r["Sent_VIN"] for r in V.strict_text_vehicles(good).collect()] == ["A"]
    bad = lines_df(spark, ['{"SearchCriteria":"VIN:A","Results":[]}', "{oops"])
    with pytest.raises(Exception, match=r"line_no 2"):
        V.strict_text_vehicles(bad).collect()


def test_feed_file_summary_counts_every_distinct_line(spark):
    d = data_dir("odd")
    lines = V.decode_lines_of(spark, d)
    summary = R.feed_file_summary(spark, d)
    assert summary.agg(F.sum("n_lines")).first()[0] == lines.select("feed_file", "line_no").distinct().count()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_model_reports_match_sql(spark, folder):
    d = data_dir(folder)
    top = R.top_models(spark, d)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW decode_lines AS SELECT * FROM read_parquet('{d}/decode_lines.parquet')")
    assert [tuple(r) for r in top.collect()] == [tuple(r) for r in con.execute(VS.TOP_MODELS_SQL).fetchall()]
    fill = R.attribute_fill_rates(spark, d)
    assert rows_of(fill) == duck_rows(d, ["decode_lines"], VS.ATTRIBUTE_FILL_RATES_SQL, fill.columns)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_decode_records_match_sql(spark, folder):
    d = data_dir(folder)
    df = V.decode_records(spark, d)
    assert rows_of(df) == duck_rows(d, ["decode_lines"], VS.DECODE_RECORDS_SQL, df.columns)


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_segment_counts_match_sql(spark, folder, scratch):
    d = data_dir(folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW decode_lines AS SELECT * FROM read_parquet('{d}/decode_lines.parquet')")
    text = [r[0] for r in con.execute(
        f"SELECT line FROM read_parquet('{d}/body_class_csv.parquet') ORDER BY line_no").fetchall()]
    with open(f"{scratch}/lookup.csv", "w", encoding="utf-8") as f:
        f.write("\n".join(text) + "\n")
    con.execute(
        f"CREATE VIEW body_lookup AS SELECT * FROM read_csv('{scratch}/lookup.csv', header=true, quote='\"', "
        "types={'Vehicle_Type_ID': 'BIGINT', 'Body_Class_ID': 'BIGINT', 'Incomplete_Chassis': 'BOOLEAN'})"
    )
    want = sorted((tuple(r) for r in con.execute(VS.SEGMENT_COUNTS_SQL).fetchall()), key=repr)
    got = sorted((tuple(r) for r in R.segment_counts(spark, d).collect()), key=repr)
    assert got == want and len(got) > 0


def test_typed_profile_fail_mode(spark):
    good = lines_df(spark, ['{"SearchCriteria":"VIN:A","Results":[{"Variable":"Model Year","Value":"2020"}]}'])
    assert [(r["Sent_VIN"], r["Model_Year"]) for r in V.typed_vehicles(good, on_error="fail").collect()] == [("A", 2020)]
    bad = lines_df(spark, ['{"SearchCriteria":"VIN:A","Results":[]}', '{"SearchCriteria":"K1"}'])
    assert [r["Sent_VIN"] for r in V.typed_vehicles(bad).collect()] == ["A"]
    with pytest.raises(Exception, match=r"line_no 2"):
        V.typed_vehicles(bad, on_error="fail").collect()


def test_dedup_any_picks_one_typed_record_per_vin(spark):
    d = data_dir("odd")
    lines = V.decode_lines_of(spark, d)
    anyrow = rows_of(V.typed_vehicles_any(lines))
    first = rows_of(V.typed_vehicles(lines))
    assert [r[0] for r in anyrow] == [r[0] for r in first]
    from feedworks.operators import decode

    candidates = set(rows_of(decode.vehicle_columns(decode.typed_records(decode.records(lines)))))
    assert all(r in candidates for r in anyrow)


def test_attribute_rows_of_files_delivered_once_stay_in_their_task(spark):
    # Made-up decodes in four partitions, one file each; f3 is delivered twice. A later item of a name wins, also without a value.
    items = [("b", "1"), ("a", "2"), ("b", "3"), ("B", None), ("a ", "4")]
    line = json.dumps({"SearchCriteria": "VIN:X", "Results": [*[{"Variable": n, "Value": v} for n, v in items], {"Variable": "a"}, 5]})
    files = spark.range(0, 4, 1, 4).select(
        F.concat(F.lit("f"), "id").alias("feed_file"), F.lit(1).cast("long").alias("line_no"), F.lit(line).alias("line"), F.current_timestamp().alias("received_at")
    )
    got = V.attributes_long(files.unionAll(files.where("feed_file = 'f3'"))).withColumn("task", F.spark_partition_id()).collect()
    want = {("a", ""), ("b", "3"), ("B", None), ("a ", "4")}
    for f in ("f0", "f1", "f2", "f3"):
        rows = [(r["variable"], r["value"]) for r in got if r["feed_file"] == f]
        assert len(rows) == 4 and set(rows) == want
    assert len({r["task"] for r in got if r["feed_file"] != "f3"}) == 3
