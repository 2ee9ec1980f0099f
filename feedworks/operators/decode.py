"""Decode-feed operators: lines to records, record rules and the pivot.

A line holds one decode response (a JSON object) or a JSON array of them.
Everything here is a narrow transformation: one scan, a ``posexplode`` of the
array elements and native expressions over each record. Nothing shuffles
until a caller deduplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.json import as_array, members, parse_json_line, value_as_text
from feedworks.functions.text import UNICODE_WHITESPACE, digits_to_long, lenient_float, text_key, typed_key
from feedworks.schemas import (
    ATTRIBUTE_COLUMNS,
    TYPED_FLOAT_COLUMNS,
    TYPED_INTEGER_COLUMNS,
    VEHICLE_ATTRIBUTES,
    VEHICLE_COLUMNS,
)

# Arrival order of records: landing time, file, line, then array position.
ARRIVAL_ORDER = ["received_at", "feed_file", "line_no", "element"]
POSITION = ["feed_file", "line_no", "element"]

SHAPES = ("any", "array", "object")
OPENING = {"array": "[", "object": "{"}


def repeated_files(lines: DataFrame) -> DataFrame:
    """``feed_file`` of every file with a line that was delivered more than once.

    Tasks mark the line numbers they meet in bitmaps (4 KB per 32,768 lines of a file),
    so no line is shuffled and only two columns are read."""
    marks = F.bitmap_construct_agg(F.bitmap_bit_position("line_no"))
    parts = lines.groupBy("feed_file", F.bitmap_bucket_number("line_no")).agg(
        F.count("*").alias("n"), F.bitmap_count(marks).alias("n_distinct")
    )
    return parts.where("n > n_distinct").select("feed_file").distinct()


def _first_character(line: Column) -> Column:
    return F.substring(F.ltrim(line, F.lit(UNICODE_WHITESPACE)), 1, 1)


def line_kind(line: Column | str, parsed: Column | str) -> Column:
    """``invalid``, ``object``, ``array`` or ``scalar`` (strings, numbers,
    booleans and ``null``). A valid document's first character fixes its
    kind, which is far cheaper than inspecting the decoded value."""
    line = F.col(line) if isinstance(line, str) else line
    parsed = F.col(parsed) if isinstance(parsed, str) else parsed
    first = _first_character(line)
    return (
        F.when(parsed.isNull(), "invalid")
        .when(first == OPENING["object"], "object")
        .when(first == OPENING["array"], "array")
        .otherwise("scalar")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``doc`` (the decoded line as a variant, null if invalid) and
    ``kind`` (see :func:`line_kind`) to a frame of feed lines."""
    with_doc = lines.withColumn("doc", parse_json_line("line"))
    return with_doc.withColumn("kind", line_kind("line", "doc"))


def _item_facts(items: Column) -> Column:
    """Facts of every ``Results`` element, from its ``Variable``/``Value`` struct.

    The types have a ``transform`` of their own so that each is computed once per
    item: lambda variables defeat common-subexpression elimination.
    """
    typed = F.transform(items, lambda m: F.struct(m.alias("m"), F.schema_of_variant(m["Variable"]).alias("var_type")))
    return F.transform(
        typed,
        lambda x: F.struct(
            x["m"].isNotNull().alias("is_object"),
            x["m"]["Variable"].isNotNull().alias("has_variable"),
            F.when(x["var_type"] == "STRING", F.variant_get(x["m"]["Variable"], "$", "string")).alias("variable"),
            x["m"]["Value"].isNotNull().alias("has_value"),
            value_as_text(x["m"]["Value"]).alias("value"),
        ),
    )


def _last_named(items: Column, backwards: Column) -> Column:
    """For each of the 10 attribute names, whether the last item carrying exactly
    that ``Variable`` has a ``Value``, and its text, as one array in name order.
    ``backwards`` lists the items' ``Variable`` texts from last to first.

    One expression serves all names: written out per name, the generated code
    outgrows what the JVM compiles, and runs interpreted."""
    names = F.array(*[F.lit(v) for v, _ in VEHICLE_ATTRIBUTES])
    position = lambda name: F.size(backwards) - F.array_position(backwards, name).cast("int")
    values = F.transform(names, lambda name: F.get(items, position(name))["Value"])
    return F.transform(values, lambda v: F.struct(v.isNotNull().alias("has_value"), value_as_text(v).alias("value")))


def _criteria_kind(sc: Column, sc_type: Column) -> Column:
    return (
        F.when(sc.isNull(), "absent")
        .when(sc_type == "VOID", "null")
        .when(sc_type == "STRING", "string")
        .when(sc_type.isin("BOOLEAN") | sc_type.startswith("OBJECT") | sc_type.startswith("ARRAY"), "other")
        .otherwise("number")
    )


def _results_kind(res: Column, items: Column) -> Column:
    return (
        F.when(res.isNull(), "absent")
        .when(F.is_variant_null(res), "null")
        .when(items.isNotNull(), "array")
        .otherwise("other")
    )


def _record_facts(recs: Column) -> Column:
    """Per element of a line: null for a non-object, else a struct of the
    record's key and ``Results`` facts, computed in stages (see ``_item_facts``)."""
    staged = F.transform(
        recs,
        lambda r: F.when(
            r.isNotNull(),
            F.struct(
                r["SearchCriteria"].alias("sc"),
                F.schema_of_variant(r["SearchCriteria"]).alias("sc_type"),
                r["Results"].alias("res"),
                as_array(r["Results"], ["Variable", "Value"]).alias("items"),
            ),
        ),
    )
    return F.transform(
        staged,
        lambda x: F.when(
            x.isNotNull(),
            F.struct(
                _criteria_kind(x["sc"], x["sc_type"]).alias("criteria_kind"),
                F.when(x["sc_type"] == "STRING", F.variant_get(x["sc"], "$", "string")).alias("search_criteria"),
                _results_kind(x["res"], x["items"]).alias("results_kind"),
                F.size(F.filter(x["items"], lambda i: i.isNotNull())).alias("n_objects"),
                F.coalesce(
                    F.exists(x["items"], lambda i: i.isNotNull() & i["Variable"].isNull()), F.lit(False)
                ).alias("item_without_variable"),
                F.coalesce(F.exists(x["items"], lambda i: i.isNull()), F.lit(False)).alias("non_object_item"),
                x["items"].alias("items"),
            ),
        ),
    )


RECORD_COLUMNS = [
    "criteria_kind",
    "search_criteria",
    "results_kind",
    "item_without_variable",
    "non_object_item",
]


def line_facts(shape: str = "any") -> Column:
    """The record facts of a parsed line, one struct per element; null where
    the element is no object, and no array for a line of another shape."""
    doc, kind = F.col("doc"), F.col("kind")
    arrays = F.when(kind == "array", as_array(doc, ["SearchCriteria", "Results"]))
    objects = F.when(kind == "object", F.array(members(doc, ["SearchCriteria", "Results"])))
    return _record_facts({"any": F.coalesce(arrays, objects), "array": arrays, "object": objects}[shape])


def _fault(where: str) -> Column:
    return F.raise_error(
        F.concat(
            F.lit(f"malformed {where}: feed_file "),
            F.col("feed_file"),
            F.lit(" line_no "),
            F.col("line_no").cast("string"),
        )
    )


def records(
    lines: DataFrame, shape: str = "any", keep: list[str] | None = None, on_error: str = "drop"
) -> DataFrame:
    """One row per response record of the feed.

    A record is an object line (``element`` 0) or an object element of an
    array line (``element`` is its index among all elements). ``shape``
    restricts records to array lines or to object lines. Columns:
    ``feed_file, line_no, received_at, element, criteria_kind,
    search_criteria, results_kind, n_items, item_without_variable,
    non_object_item, items, last``. ``items`` lists one struct of facts per
    element of ``Results``; ``last`` holds, per attribute name, the last
    object item with that ``Variable``, as ``has_value`` and ``value``.
    ``keep`` names extra line columns to carry along (e.g. ``line``).

    The facts that filters need are computed inside the generator's input, once
    per line, so later filters read plain columns instead of re-decoding JSON.
    ``items`` and ``last`` are computed after it, and only where a caller uses them.
    """
    if shape not in SHAPES:
        raise ValueError(f"shape must be one of {SHAPES}, got {shape!r}")
    if on_error not in ("drop", "fail"):
        raise ValueError(f"on_error must be 'drop' or 'fail', got {on_error!r}")
    keep = keep or []
    if shape != "any" and on_error == "drop":
        # A line of another shape has no records, so it isn't parsed.
        lines = lines.where(_first_character(F.col("line")) == OPENING[shape])
    parsed = parse_lines(lines)
    if on_error == "fail":
        # The check runs inside the scan's stage: the first invalid line a
        # task meets fails the job, without a separate validation pass.
        parsed = parsed.where(F.when(F.col("kind") == "invalid", _fault("line")).isNull())
    exploded = parsed.select(
        "feed_file",
        "line_no",
        "received_at",
        *keep,
        F.posexplode(line_facts(shape)).alias("element", "r"),
    ).where(F.col("r").isNotNull())
    recs = exploded.select(
        "feed_file",
        "line_no",
        "received_at",
        F.col("element").cast("int").alias("element"),
        *keep,
        *[F.col(f"r.{c}").alias(c) for c in RECORD_COLUMNS],
        F.when(F.col("r.results_kind") == "array", F.col("r.n_objects").cast("long")).alias("n_items"),
        F.col("r.items").alias("_items"),
        F.reverse(F.transform("r.items", lambda i: F.try_variant_get(i["Variable"], "$", "string"))).alias("_backwards"),
    )
    items, last = _item_facts(F.col("_items")), _last_named(F.col("_items"), F.col("_backwards"))
    return recs.withColumns({"items": items, "last": last}).drop("_items", "_backwards")


def has_item_without_variable() -> Column:
    return F.col("item_without_variable")


def has_non_object_item() -> Column:
    return F.col("non_object_item")


def text_attributes(last: Column | str = "last") -> list[Column]:
    """The 10 attribute columns of the text profile: the ``Value`` of the
    last item with that exact ``Variable``; ``''`` when there is no such item
    or it lacks ``Value``; null when ``Value`` is null."""
    last = F.col(last) if isinstance(last, str) else last
    out = []
    for k, (_, column) in enumerate(VEHICLE_ATTRIBUTES):
        out.append(F.when(last[k]["has_value"], last[k]["value"]).otherwise(F.lit("")).alias(column))
    return out


def typed_attributes(last: Column | str = "last") -> list[Column]:
    """The 10 attribute columns of the typed profile: the last matching
    ``Value`` or null; digit-only integers and lenient floats where typed."""
    last = F.col(last) if isinstance(last, str) else last
    out = []
    for k, (_, column) in enumerate(VEHICLE_ATTRIBUTES):
        value = last[k]["value"]
        if column in TYPED_INTEGER_COLUMNS:
            value = digits_to_long(value)
        elif column in TYPED_FLOAT_COLUMNS:
            value = lenient_float(value)
        out.append(value.alias(column))
    return out


def kept_text_key() -> Column:
    """The key of a record that the text profile keeps, else null: a string
    ``SearchCriteria`` without any ``VIN:`` marker, stripped and non-empty, and no
    object item of an array ``Results`` without ``Variable``."""
    kept = (F.col("criteria_kind") == "string") & ~has_item_without_variable()
    return F.when(kept, text_key("search_criteria"))


def kept_typed_key() -> Column:
    """The key of a record that the typed profile keeps, else null: the text
    after the ``VIN:`` marker of a string ``SearchCriteria``, where ``Results`` is
    absent or an array of objects only."""
    kept = (F.col("criteria_kind") == "string") & F.col("results_kind").isin("absent", "array") & ~has_non_object_item()
    return F.when(kept, typed_key("search_criteria"))


def text_records(recs: DataFrame) -> DataFrame:
    """Records that the text profile keeps (see :func:`kept_text_key`), with
    ``Sent_VIN``, the text attributes and the position columns."""
    kept = recs.withColumn("Sent_VIN", kept_text_key()).where(F.col("Sent_VIN").isNotNull())
    return kept.select(*ARRIVAL_ORDER, "Sent_VIN", *text_attributes())


def strict_text_records(recs: DataFrame) -> DataFrame:
    """Text-profile records that fail the job on a malformed record: a
    ``SearchCriteria`` that is null or not a string, or an object item
    without ``Variable``. Records without ``SearchCriteria`` or with an
    empty key are skipped, as in the text profile."""
    bad = F.col("criteria_kind").isin("null", "number", "other") | has_item_without_variable()
    checked = recs.where(F.when(bad, _fault("record")).isNull())
    return text_records(checked)


def typed_records(recs: DataFrame, on_error: str = "drop") -> DataFrame:
    """Records that the typed profile keeps, typed: ``SearchCriteria`` must be
    a string with a ``VIN:`` marker and a non-empty key after it; ``Results``
    must be absent or an array of objects only. With ``on_error="fail"`` a
    record breaking these rules fails the job instead of being dropped."""
    key = kept_typed_key()
    ok = key.isNotNull()
    if on_error == "fail":
        recs = recs.where(F.when(~ok, _fault("record")).isNull())
    kept = recs.withColumn("Sent_VIN", key).where(ok)
    return kept.select(*ARRIVAL_ORDER, "Sent_VIN", *typed_attributes())


def vehicle_columns(df: DataFrame) -> DataFrame:
    return df.select(*VEHICLE_COLUMNS)


__all__ = [
    "ARRIVAL_ORDER",
    "ATTRIBUTE_COLUMNS",
    "POSITION",
    "has_item_without_variable",
    "has_non_object_item",
    "parse_lines",
    "records",
    "text_attributes",
    "text_records",
    "typed_attributes",
    "typed_records",
    "vehicle_columns",
]
