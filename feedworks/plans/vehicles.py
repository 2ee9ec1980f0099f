"""Vehicle loads: the decode feed parsed into one row per partial VIN.

Two profiles exist. The **text** profile keeps every attribute as text,
fills an absent attribute with ``''`` and keys a record by its
``SearchCriteria`` with every ``VIN:`` marker removed. The **typed** profile
keys by the text after the first marker, drops records with a malformed
``Results`` and parses years, IDs and prices. Both keep the first surviving
record of each VIN in arrival order.

Plan shape: one scan of the lines, narrow parsing, then a single shuffle on
``Sent_VIN`` for deduplication, after a map-side partial top-1 per VIN so a
hot VIN ships one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks import schemas
from feedworks.functions.text import text_key, typed_key
from feedworks.operators import decode
from feedworks.operators.decode import ARRIVAL_ORDER, ATTRIBUTE_COLUMNS, POSITION
from feedworks.operators.keyed import any_per_key, first_by_order
from feedworks.operators.partitioning import spread
from feedworks.session import work_dir
from feedworks.sinks.tables import publish, version_path, write_ndjson
from feedworks.sources.files import read_decode_files, read_decode_lines, scan_gzip_jsonl, scan_ndjson, table_path, unzip_lines

VEHICLES_TABLE = "vehicles"


def decode_lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decode feed of a folder of tables, spread before parsing
    if the session asks for it."""
    return spread(read_decode_lines(spark, table_path(tables_dir, "decode_lines")))


def delivered_lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decode feed unzipped from the delivered files of a folder of tables."""
    return unzip_lines(spread(read_decode_files(spark, table_path(tables_dir, "decode_files"))))


# ---------------------------------------------------------------- transforms


def text_vehicles(lines: DataFrame, shape: str = "any") -> DataFrame:
    """Text profile: one all-text row per ``Sent_VIN``, first record wins."""
    recs = decode.text_records(decode.records(lines, shape))
    return decode.vehicle_columns(first_by_order(recs, ["Sent_VIN"], ARRIVAL_ORDER))


def strict_text_vehicles(lines: DataFrame, shape: str = "any") -> DataFrame:
    """Text profile that fails, naming the feed file and line, on the first
    malformed line or record it meets instead of dropping it."""
    recs = decode.strict_text_records(decode.records(lines, shape, on_error="fail"))
    return decode.vehicle_columns(first_by_order(recs, ["Sent_VIN"], ARRIVAL_ORDER))


def typed_vehicles(lines: DataFrame, shape: str = "any", on_error: str = "drop") -> DataFrame:
    """Typed profile: one typed row per ``Sent_VIN``, first record wins.
    ``on_error="fail"`` fails on the first line or record it would drop."""
    recs = decode.typed_records(decode.records(lines, shape, on_error=on_error), on_error)
    return decode.vehicle_columns(first_by_order(recs, ["Sent_VIN"], ARRIVAL_ORDER))


def typed_vehicles_any(lines: DataFrame) -> DataFrame:
    """Typed profile where any surviving record may stand for its VIN, as a
    reduce-by-key would choose; cheaper than ordering the records."""
    recs = decode.typed_records(decode.records(lines))
    return decode.vehicle_columns(any_per_key(recs, ["Sent_VIN"]))


def decode_record_facts(lines: DataFrame) -> DataFrame:
    """Every response record with its position and shape facts."""
    recs = decode.records(lines)
    return recs.select(
        "feed_file",
        "line_no",
        "element",
        "received_at",
        "search_criteria",
        "criteria_kind",
        "results_kind",
        "n_items",
    ).dropDuplicates(POSITION)


def key_comparison(lines: DataFrame) -> DataFrame:
    """The text and typed key rules side by side for every string criteria."""
    recs = decode.records(lines).where(F.col("criteria_kind") == "string").dropDuplicates(POSITION)
    t, y = text_key("search_criteria"), typed_key("search_criteria")
    same = F.when(t.isNull() & y.isNull(), F.lit(None).cast("boolean")).otherwise(F.coalesce(t == y, F.lit(False)))
    return recs.select(
        "feed_file",
        "line_no",
        "element",
        "search_criteria",
        t.alias("text_key"),
        y.alias("typed_key"),
        same.alias("same"),
    )


def _last_of_each_variable(items: Column) -> Column:
    """The last object item of every ``Variable``, as structs ``variable, k, value``."""
    named = F.filter(items, lambda i: i["is_object"] & i["variable"].isNotNull())
    value = lambda i: F.when(~i["has_value"], F.lit("")).otherwise(i["value"])
    ordered = F.sort_array(F.transform(named, lambda i, k: F.struct(i["variable"].alias("variable"), k.alias("k"), value(i).alias("value"))))
    # The outer transform binds the sorted array, which is so computed once per record.
    return F.transform(
        F.array(ordered), lambda s: F.filter(s, lambda x, k: ~F.get(s, k + 1)["variable"].eqNullSafe(x["variable"]))
    )[0]


def attributes_long(lines: DataFrame) -> DataFrame:
    """Every decoded variable of every kept record, one row per record and
    distinct variable name, valued by the name's last item.

    Only rows of files delivered more than once are shuffled, to merge the copies
    of a line; all others leave the task that parsed them."""
    repeated = F.broadcast(decode.repeated_files(lines).withColumnRenamed("feed_file", "repeated"))
    in_repeated = F.col("feed_file").eqNullSafe(F.col("repeated"))

    def rows(part: DataFrame) -> DataFrame:
        recs = decode.records(part).withColumn("Sent_VIN", decode.kept_text_key()).where(F.col("Sent_VIN").isNotNull())
        return recs.select(*POSITION, "Sent_VIN", F.inline(_last_of_each_variable(F.col("items"))))

    once = rows(lines.join(repeated, in_repeated, "left_anti")).drop("k")
    copies = rows(lines.join(repeated, in_repeated, "left_semi"))
    merged = copies.groupBy(*POSITION, "Sent_VIN", "variable").agg(F.max_by("value", "k").alias("value"))
    return once.unionByName(merged)


# ---------------------------------------------------------------- loads


def load_vehicles(
    spark: SparkSession,
    vehicles: DataFrame,
    schema,
    root: str,
    table: str = VEHICLES_TABLE,
) -> DataFrame:
    """Publish parsed vehicles: write newline-delimited JSON parts (null
    fields kept), then replace ``table`` with the contents of those files.
    Every run writes new version folders, so a rerun yields the same table
    and a failed run leaves the previous version in place."""
    ndjson_dir = version_path(root, f"{table}_ndjson")
    write_ndjson(vehicles, ndjson_dir)
    loaded = scan_ndjson(spark, ndjson_dir, schema)
    return publish(spark, loaded, table, root)


PROFILES = {"text": (text_vehicles, schemas.VEHICLES_TEXT), "typed": (typed_vehicles, schemas.VEHICLES_TYPED)}


def load_vehicle_files(
    spark: SparkSession, paths: str | list[str], profile: str = "text", table: str = VEHICLES_TABLE
) -> DataFrame:
    """Daily load straight from delivered ``.jsonl.gz`` feed files: each
    file is one arrival, landing at its modification time. Malformed lines
    and records are dropped; the table is replaced."""
    parse, schema = PROFILES[profile]
    lines = spread(scan_gzip_jsonl(spark, paths))
    return load_vehicles(spark, parse(lines), schema, work_dir(spark, "warehouse"), table)


def vehicle_text_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily load, text profile: decode feed -> vehicles table."""
    vehicles = text_vehicles(decode_lines_of(spark, tables_dir))
    return load_vehicles(spark, vehicles, schemas.VEHICLES_TEXT, work_dir(spark, "warehouse"))


def vehicle_files_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily load from the delivered gzip files. A damaged file fails the
    run before anything is published."""
    vehicles = text_vehicles(delivered_lines_of(spark, tables_dir))
    return load_vehicles(spark, vehicles, schemas.VEHICLES_TEXT, work_dir(spark, "warehouse"))


def filled_vehicles(recs: DataFrame) -> DataFrame:
    """One row per ``Sent_VIN``: the first record's attributes, with its
    nulls and empty texts replaced by the first filled value of later records.

    ``n_filled`` counts the replaced attributes. All picks are partial
    aggregates, so a hot VIN ships one row per task."""
    order = F.struct(*ARRIVAL_ORDER)
    filled = [F.min_by(c, F.when(F.col(c) != "", order)).alias(f"_{c}") for c in ATTRIBUTE_COLUMNS]
    picked = recs.groupBy("Sent_VIN").agg(F.min_by(F.struct(*ATTRIBUTE_COLUMNS), order).alias("_first"), *filled)
    first = {c: F.col(f"_first.{c}") for c in ATTRIBUTE_COLUMNS}
    gained = [(F.col(f"_{c}").isNotNull() & ~F.coalesce(first[c] != "", F.lit(False))).cast("int") for c in ATTRIBUTE_COLUMNS]
    return picked.select(
        "Sent_VIN", *[F.coalesce(f"_{c}", first[c]).alias(c) for c in ATTRIBUTE_COLUMNS], sum(gained[1:], gained[0]).alias("n_filled")
    )


def vehicle_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish vehicles whose gaps are filled from their later decodes."""
    recs = decode.text_records(decode.records(decode_lines_of(spark, tables_dir)))
    return publish(spark, filled_vehicles(recs), "vehicles_completed", work_dir(spark, "warehouse"))


def vehicle_typed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster load, typed profile: decode feed -> vehicles table."""
    vehicles = typed_vehicles(decode_lines_of(spark, tables_dir))
    return load_vehicles(spark, vehicles, schemas.VEHICLES_TYPED, work_dir(spark, "warehouse"))


def vehicle_load_fail_fast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict daily load: any malformed line or record aborts the write, so
    the previous vehicles table stays current and nothing is published."""
    vehicles = strict_text_vehicles(decode_lines_of(spark, tables_dir))
    return load_vehicles(spark, vehicles, schemas.VEHICLES_TEXT, work_dir(spark, "warehouse"))


def vehicle_typed_load_object_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed profile that reads only lines holding one JSON object."""
    return typed_vehicles(decode_lines_of(spark, tables_dir), shape="object")


def vehicle_text_load_array_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text profile that reads only lines holding a JSON array."""
    return text_vehicles(decode_lines_of(spark, tables_dir), shape="array")


def vehicle_dedup_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_vehicles_any(decode_lines_of(spark, tables_dir))


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_record_facts(decode_lines_of(spark, tables_dir))


def vin_key_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_comparison(decode_lines_of(spark, tables_dir))


def vehicle_attributes_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attributes_long(decode_lines_of(spark, tables_dir))


def profile_key_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which keys each profile publishes. Every record yields its key under
    either profile from a single parse."""
    recs = decode.records(decode_lines_of(spark, tables_dir))
    keys = F.array(
        F.struct(decode.kept_text_key().alias("Sent_VIN"), F.lit(True).alias("in_text"), F.lit(False).alias("in_typed")),
        F.struct(decode.kept_typed_key().alias("Sent_VIN"), F.lit(False).alias("in_text"), F.lit(True).alias("in_typed")),
    )
    found = recs.select(F.inline(keys)).where(F.col("Sent_VIN").isNotNull())
    return found.groupBy("Sent_VIN").agg(F.bool_or("in_text").alias("in_text"), F.bool_or("in_typed").alias("in_typed"))


__all__ = [
    "attributes_long",
    "decode_record_facts",
    "key_comparison",
    "load_vehicles",
    "text_vehicles",
    "typed_vehicles",
    "typed_vehicles_any",
]
