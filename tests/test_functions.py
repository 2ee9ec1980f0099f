"""Column functions on small hand-built rows, odd values included."""

from pyspark.sql import functions as F

from feedworks.functions.json import json_type, parse_json_line, value_as_text
from feedworks.functions.text import (
    digits_to_long,
    lenient_float,
    normalize_label,
    resolve_label_id,
    strip_unicode,
    text_key,
    typed_key,
)


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strip_unicode_matches_python_strip(spark):
    vals = [" a ", " b ", "\tc\n", "　d ", "e", "", "\x1cf\x1f"]
    assert one_col(spark, vals, strip_unicode) == [v.strip() for v in vals]


def test_text_key_removes_every_marker(spark):
    vals = ["VIN:ABC", "x VIN:A VIN:B", "K1", "VIN: ", "", "vin:abc", " VIN: ZZ "]
    assert one_col(spark, vals, text_key) == ["ABC", "x A B", "K1", None, None, "vin:abc", "ZZ"]


def test_typed_key_takes_text_after_first_marker(spark):
    vals = ["VIN:ABC", "x VIN:A VIN:B", "K1", "VIN: ", "vin:abc", "VIN:\tQ "]
    assert one_col(spark, vals, typed_key) == ["ABC", "A", None, None, None, "Q"]


def test_digits_to_long_is_strict(spark):
    vals = ["007", "12", " 12", "-1", "1.0", "", None, "99999999999999999999"]
    assert one_col(spark, vals, digits_to_long) == [7, 12, None, None, None, None, None, None]


def test_lenient_float(spark):
    vals = ["1.5", " 2e3 ", "$5", "1,000", "", "nan", "-inf", "Infinity", ".5"]
    out = one_col(spark, vals, lenient_float)
    assert out[0] == 1.5 and out[1] == 2000.0 and out[2] is None and out[3] is None and out[4] is None
    assert out[5] != out[5]
    assert out[6] == float("-inf") and out[7] == float("inf") and out[8] == 0.5


def test_normalize_and_resolve_labels(spark):
    assert one_col(spark, ["Multi-Purpose Vehicle (MPV)", " truck ", "--", None], normalize_label) == [
        "MULTIPURPOSEVEHICLEMPV",
        "TRUCK",
        None,
        None,
    ]
    df = spark.createDataFrame([("12", 5), ("Truck", 3), ("Truck", None)], "label string, id long")
    assert [r[0] for r in df.select(resolve_label_id("label", "id")).collect()] == [12, 3, None]


def test_json_kinds_and_values(spark):
    lines = ['{"a":1}', "[1,2]", '"s"', "12", "null", "{bad", "", '{"a":1} x', "  [ ]  "]
    df = spark.createDataFrame([(v,) for v in lines], "line string").select(parse_json_line("line").alias("j"))
    kinds = [r[0] for r in df.select(json_type("j")).collect()]
    assert kinds == ["object", "array", "string", "number", "null", None, None, None, "array"]
    texts = [r[0] for r in df.select(value_as_text("j")).collect()]
    assert texts[2] == "s" and texts[3] == "12" and texts[4] is None


def test_text_after_a_document_is_invalid_json(spark):
    bad = ['{"a":1} {"b":2}', '{"a":1}}', "1 2", "1,2", "[1],[2]", '{"a":1}],[1', "", "nul", '"a" "b"']
    bad += ["1,2],[3", "1],[2", "[1,]", "{'a':1}", "01"]
    good = ['{"a":[1,{"b":null}]}', " [1, 2] ", "null", "-1.5", '"x\\"y"', "true", "{}", "[]"]
    df = spark.createDataFrame([(v,) for v in bad + good], "line string")
    got = {r[0]: r[1] for r in df.select("line", parse_json_line("line").isNotNull()).collect()}
    assert got == {**dict.fromkeys(bad, False), **dict.fromkeys(good, True)}


def test_last_value_of_a_repeated_name_counts(spark):
    df = spark.createDataFrame([('{"a":1,"b":{"c":1,"c":2},"a":null}',)], "line string")
    assert df.select(F.to_json(parse_json_line("line"))).first()[0] == '{"a":null,"b":{"c":2}}'
