"""Segment lookup: the body-class lookup parsed from its CSV text.

The lookup arrives as CSV lines (line 1 is the header). Each data line is
parsed with Spark's CSV parser (RFC 4180 quoting, empty field -> null) into
the declared types. The lookup is a small dimension table of a few hundred
rows at most, which the planner broadcasts by its measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks import schemas
from feedworks.functions.text import normalize_label, resolve_label_id
from feedworks.session import work_dir
from feedworks.sinks.tables import publish
from feedworks.sources.files import read_body_csv_lines, table_path

LOOKUP_TABLE = "body_lookup"


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def parse_lookup_lines(lines: DataFrame, schema=schemas.BODY_LOOKUP) -> DataFrame:
    """Parse CSV data lines (every line after line 1) into typed lookup rows.

    ``from_csv`` applies the CSV reader's quoting rules to each line, so a
    quoted field may hold commas and doubled quotes; an empty field is null and ``TRUE`` /
    ``FALSE`` become booleans.
    """
    parsed = F.from_csv(F.col("line"), _ddl(schema), {"mode": "PERMISSIVE", "nullValue": "", "escape": '"'})
    data = lines.where(F.col("line_no") > 1)
    return data.select(parsed.alias("r")).select(*[F.col(f"r.`{n}`").alias(n) for n in schema.fieldNames()])


def header_columns(lines: DataFrame) -> list[str]:
    """Column names in the header line (one row read)."""
    head = lines.where(F.col("line_no") == 1).select("line").limit(1).collect()
    return [c.strip() for c in head[0]["line"].split(",")] if head else []


def lookup_from_lines(lines: DataFrame) -> DataFrame:
    """Typed lookup rows, after checking that the header names the expected
    columns in the expected order."""
    got = header_columns(lines)
    want = schemas.BODY_LOOKUP.fieldNames()
    if got != want:
        raise ValueError(f"lookup header {got} does not match {want}")
    return parse_lookup_lines(lines)


def body_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup_from_lines(read_body_csv_lines(spark, table_path(tables_dir, "body_class_csv")))


def body_lookup_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the lookup table with the parsed CSV; returns the table."""
    return publish(spark, body_lookup(spark, tables_dir), LOOKUP_TABLE, work_dir(spark, "warehouse"))


# ---------------------------------------------------------------- label resolution


def label_ids(lookup: DataFrame, label_col: str, id_col: str) -> DataFrame:
    """Distinct (normalized label -> ID) pairs of one lookup label column."""
    return (
        lookup.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(normalize_label(label_col).alias("_norm"), F.col(id_col).alias("_id"))
        .where(F.col("_norm").isNotNull())
        .dropDuplicates(["_norm"])
    )


def _resolve(vehicles: DataFrame, lookup: DataFrame, column: str, label_col: str) -> DataFrame:
    pairs = label_ids(lookup, label_col, column)
    norm = f"_norm_{column}"
    joined = vehicles.withColumn(norm, normalize_label(column)).join(
        pairs.withColumnRenamed("_norm", norm), norm, "left"
    )
    return joined.withColumn(column, resolve_label_id(F.col(column), F.col("_id"))).drop(norm, "_id")


def resolve_lookup_ids(vehicles: DataFrame, lookup: DataFrame) -> DataFrame:
    """Turn the text profile's ``Vehicle_Type_ID`` and ``Body_Class_ID``
    labels into lookup IDs: digit-only labels are their own ID, other labels
    match the lookup label after upper-casing and dropping everything but
    A-Z and 0-9; unknown labels give null. Two broadcast left joins against
    the lookup's distinct labels; the vehicles never shuffle."""
    out = _resolve(vehicles, lookup, "Vehicle_Type_ID", "Vehicle_Type")
    return _resolve(out, lookup, "Body_Class_ID", "Body_Class")


def label_resolution(vehicles: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every distinct label of the two ID columns with its resolved ID and the
    number of vehicles carrying it. Each vehicle yields both labels, so they are
    counted in one pass."""
    sources = [("Vehicle_Type_ID", "Vehicle_Type"), ("Body_Class_ID", "Body_Class")]
    labels = F.array(*[F.struct(F.lit(c).alias("source_column"), F.col(c).alias("label")) for c, _ in sources])
    counts = vehicles.select(F.inline(labels)).where(F.col("label").isNotNull())
    counts = counts.groupBy("source_column", "label").agg(F.count(F.lit(1)).alias("n_vehicles"))
    ids = [label_ids(lookup, label, c).withColumn("source_column", F.lit(c)) for c, label in sources]
    j = counts.withColumn("_norm", normalize_label("label")).join(ids[0].unionByName(ids[1]), ["source_column", "_norm"], "left")
    return j.select("source_column", "label", resolve_label_id(F.col("label"), F.col("_id")).alias("resolved_id"), "n_vehicles")


def segment_join(vehicles: DataFrame, lookup: DataFrame, null_safe: bool = False) -> DataFrame:
    """Vehicles (with resolved IDs) joined to their lookup row on both IDs.

    With ``null_safe`` a vehicle without a body class matches its type's
    default row (the one with a null ``Body_Class_ID``). The planner
    broadcasts the lookup side by its measured size."""
    lk = (
        lookup.select(
            F.col("Vehicle_Type_ID").alias("_t"),
            F.col("Body_Class_ID").alias("_b"),
            "LX_BodyClass_lvl1",
            "LX_BodyClass_lvl2",
        )
    )
    body = F.col("Body_Class_ID").eqNullSafe(F.col("_b")) if null_safe else F.col("Body_Class_ID") == F.col("_b")
    cond = (F.col("Vehicle_Type_ID") == F.col("_t")) & body
    return vehicles.join(lk, cond, "inner").drop("_t", "_b")


# Segments the segment report leaves out.
EXCLUDED_SEGMENTS = ["MOTORCYCLE", "BUS"]


def segment_filter() -> Column:
    """Segment report rule: a known level-1 segment other than motorcycles and
    buses, and no passenger-car convertible. ``NOT (a AND b)`` under
    three-valued logic also drops a passenger car whose level 2 is null."""
    lvl1, lvl2 = F.col("LX_BodyClass_lvl1"), F.col("LX_BodyClass_lvl2")
    not_excluded = ~lvl1.isin(*EXCLUDED_SEGMENTS)
    not_convertible = ~((lvl1 == "PASSENGER CAR") & (lvl2 == "CONVERTIBLE"))
    return F.coalesce(not_excluded & not_convertible, F.lit(False))
