"""Estimates over the vehicles table: body class and base price.

Both learn per-group statistics from the vehicles that carry the value and
apply them to those that lack it, falling back from the most specific peer
group to broader ones. Statistics are partial (map-side) aggregates, so a
make holding a third of all vehicles is combined before any shuffle, and
each statistics table has one row per group, which is what the vehicles are
joined to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.text import strip_unicode
from feedworks.plans import lookup as L
from feedworks.plans.vehicle_reports import text_vehicles_of, usable_price
from feedworks.sinks.tables import written

# Peer groups for the body class, most specific first.
BODY_LEVELS: list[tuple[str, list[str]]] = [
    ("make_model_type", ["make_key", "model_key", "Vehicle_Type_ID"]),
    ("make_type", ["make_key", "Vehicle_Type_ID"]),
    ("type", ["Vehicle_Type_ID"]),
]
# Peer groups for the base price, most specific first.
PRICE_LEVELS: list[tuple[str, list[str]]] = [
    ("make_model_year_segment", ["make_key", "model_key", "Model_Year", "bodysegment"]),
    ("make_model_segment", ["make_key", "model_key", "bodysegment"]),
    ("make_segment", ["make_key", "bodysegment"]),
    ("segment", ["bodysegment"]),
]


def name_key(c: str) -> Column:
    """Make or model compared without case or surrounding whitespace."""
    v = F.upper(strip_unicode(c))
    return F.when(v != "", v)


def with_keys(vehicles: DataFrame) -> DataFrame:
    return vehicles.withColumn("make_key", name_key("Make")).withColumn("model_key", name_key("Model"))


def _fallback(targets: DataFrame, stats: list[tuple[str, list[str], DataFrame]], value: str) -> DataFrame:
    """Join each level's statistics (left, on its keys) and keep the first
    level that has a value. The statistics derive from the vehicles, so
    counting them up front would repeat the whole parse; adaptive execution
    measures them after their aggregation and broadcasts them only when the
    measured size is under its broadcast threshold."""
    out = targets
    for i, (_, keys, st) in enumerate(stats):
        renamed = st.select(*keys, *[F.col(c).alias(f"_{c}_{i}") for c in st.columns if c not in keys])
        out = out.join(renamed, keys, "left")
    level = F.lit(None).cast("string")
    for i, (name, _, _) in reversed(list(enumerate(stats))):
        level = F.when(F.col(f"_{value}_{i}").isNotNull(), F.lit(name)).otherwise(level)
    out = out.withColumn("level", level)
    for c in [c for c in stats[0][2].columns if c not in stats[0][1]]:
        picked = F.coalesce(*[F.col(f"_{c}_{i}") for i in range(len(stats))])
        out = out.withColumn(c, picked)
    return out.drop(*[c for c in out.columns if c.startswith("_") and c[-1].isdigit()])


# ---------------------------------------------------------------- body class


def body_class_modes(class_counts: DataFrame, keys: list[str]) -> DataFrame:
    """Most common body class per peer group (ties: smallest ID), with the
    group's size and the mode's share of it, from per-class counts ``_n``."""
    per_class = class_counts.groupBy(*keys, "Body_Class_ID").agg(F.sum("_n").alias("_n"))
    per_group = per_class.groupBy(*keys).agg(
        F.min_by("Body_Class_ID", F.struct((-F.col("_n")).alias("n"), F.col("Body_Class_ID").alias("id"))).alias(
            "predicted_body_class_id"
        ),
        F.max("_n").alias("_top"),
        F.sum("_n").alias("support"),
    )
    return per_group.select(
        *keys, "predicted_body_class_id", "support", (F.col("_top") / F.col("support")).alias("confidence")
    )


def impute_body_class(train: DataFrame, targets: DataFrame) -> DataFrame:
    """Predict ``Body_Class_ID`` of ``targets`` from ``train`` (vehicles with
    resolved IDs and name keys), falling back through ``BODY_LEVELS``.

    The vehicles are counted once, per class at the finest level (a partial
    aggregate); broader levels roll up from those counts, so the vehicles
    are not scanned again per level."""
    known = train.where(F.col("Body_Class_ID").isNotNull() & F.col("Vehicle_Type_ID").isNotNull())
    finest = BODY_LEVELS[0][1]
    counts = known.groupBy(*finest, "Body_Class_ID").agg(F.count(F.lit(1)).alias("_n"))
    stats = []
    for name, keys in BODY_LEVELS:
        complete = counts
        for k in keys:
            complete = complete.where(F.col(k).isNotNull())
        stats.append((name, keys, body_class_modes(complete, keys)))
    return _fallback(targets, stats, "predicted_body_class_id")


def body_class_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles whose decode has no body class, with a predicted body class
    learned from vehicles of the same make, model and type."""
    lookup = L.body_lookup(spark, tables_dir)
    raw = text_vehicles_of(spark, tables_dir).withColumn("_raw_body", F.col("Body_Class_ID"))
    v = with_keys(L.resolve_lookup_ids(raw, lookup))
    lacking = v.where(F.col("_raw_body").isNull() | (strip_unicode("_raw_body") == ""))
    targets = lacking.select("Sent_VIN", "Make", "Model", "Vehicle_Type_ID", "make_key", "model_key")
    predicted = impute_body_class(v, targets)
    labels = (
        lookup.where(F.col("Body_Class_ID").isNotNull())
        .groupBy(F.col("Body_Class_ID").alias("predicted_body_class_id"))
        .agg(F.min("Body_Class").alias("predicted_body_class"))
    )
    return predicted.join(labels, "predicted_body_class_id", "left").select(
        "Sent_VIN",
        "Make",
        "Model",
        "Vehicle_Type_ID",
        "predicted_body_class_id",
        "predicted_body_class",
        "level",
        "support",
        "confidence",
    )


# ---------------------------------------------------------------- base price


def price_stats(priced: DataFrame, keys: list[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate median price (a fixed-size sketch per group) and count."""
    return priced.groupBy(*keys).agg(
        F.percentile_approx("_price", 0.5, accuracy).alias("estimated_price"),
        F.count(F.lit(1)).alias("n_peers"),
    )


def estimate_price(train: DataFrame, targets: DataFrame) -> DataFrame:
    """Estimate ``targets``' price from the priced rows of ``train`` (which
    carry ``_price``), falling back through ``PRICE_LEVELS``."""
    priced = train.where(F.col("_price").isNotNull())
    stats = [(name, keys, price_stats(priced, keys)) for name, keys in PRICE_LEVELS]
    return _fallback(targets, stats, "estimated_price")


def vehicles_with_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles with resolved IDs, their segment (null when no lookup row
    matches) and their usable price."""
    lookup = L.body_lookup(spark, tables_dir)
    v = L.resolve_lookup_ids(text_vehicles_of(spark, tables_dir), lookup)
    seg = (
        lookup.select(
            F.col("Vehicle_Type_ID").alias("_t"), F.col("Body_Class_ID").alias("_b"),
            F.col("LX_BodyClass_lvl1").alias("bodysegment"),
        )
    )
    cond = (F.col("Vehicle_Type_ID") == F.col("_t")) & (F.col("Body_Class_ID") == F.col("_b"))
    joined = v.join(seg, cond, "left").drop("_t", "_b")
    price = usable_price("Base_Price")
    return with_keys(joined).withColumn("_price", F.when(price > 0, price))


def base_price_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles without a usable base price, with the median price of their
    closest priced peers (null when no peer group has a price). The parsed
    vehicles are written once, since every level of peers reads them."""
    v = vehicles_with_segment(spark, tables_dir).select(
        "Sent_VIN", "Make", "Model", "Model_Year", "bodysegment", "make_key", "model_key", "_price"
    )
    v = written(v, "priced_vehicles")
    targets = v.where(F.col("_price").isNull()).select(
        "Sent_VIN", "Make", "Model", "Model_Year", "bodysegment", "make_key", "model_key"
    )
    est = estimate_price(v, targets)
    return est.select("Sent_VIN", "Make", "Model", "Model_Year", "bodysegment", "estimated_price", "level", "n_peers")
