"""Reports over the decode feed and the vehicles it yields.

Inputs are the ``decode_lines`` table (one row per delivered line) and the
lookup's CSV lines, read from a folder of Parquet tables. Every report is
one lazy plan: narrow parsing, then aggregations whose partial (map-side)
step runs before any shuffle, so a hot VIN or make ships one row per task.
Spark broadcasts the lookup side of joins by its measured size.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.text import strip_unicode, text_key
from feedworks.functions.time import batch_date_from_path, utc_date
from feedworks.operators import decode
from feedworks.operators.decode import ARRIVAL_ORDER, POSITION, repeated_files
from feedworks.operators.sequence import merge_history, runs, touched_rows
from feedworks.plans import lookup as L
from feedworks.plans.vehicles import decode_lines_of, decode_record_facts, delivered_lines_of, text_vehicles
from feedworks.schemas import ATTRIBUTE_COLUMNS
from feedworks.session import work_dir
from feedworks.sinks.tables import current, publish

MODEL_KEYS = ["Model_Year", "Make", "Model"]


def input_tag(tables_dir: str) -> str:
    """Short digest of an input folder's path, to keep outputs of different
    inputs apart."""
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def text_vehicles_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_vehicles(decode_lines_of(spark, tables_dir))


def kept_text_records(lines: DataFrame) -> DataFrame:
    """Records that pass the text profile's record rules, before
    deduplication by VIN; a line delivered twice contributes once."""
    return decode.text_records(decode.records(lines)).dropDuplicates(POSITION)


# ---------------------------------------------------------------- model counts


def model_counts(vehicles: DataFrame) -> DataFrame:
    """Distinct VINs per model year, make and model (null keys group)."""
    return vehicles.groupBy(*MODEL_KEYS).agg(F.count_distinct("Sent_VIN").alias("total_count"))


def top_k_models(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest groups; ties by the keys ascending, nulls first.
    ``orderBy`` next to ``limit`` plans as a top-k per task, not a sort."""
    order = [F.col("total_count").desc(), *[F.col(c).asc_nulls_first() for c in MODEL_KEYS]]
    return counts.orderBy(*order).limit(k)


def top_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_k_models(model_counts(text_vehicles_of(spark, tables_dir)))


def top_models_of_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top models, read straight from the delivered gzip files."""
    return top_k_models(model_counts(text_vehicles(delivered_lines_of(spark, tables_dir))))


def model_counts_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_counts(text_vehicles_of(spark, tables_dir))


def top_models_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Top ten groups by HyperLogLog++ distinct-VIN estimates: each group
    keeps a fixed-size sketch, so the aggregate never holds its VINs."""
    v = text_vehicles_of(spark, tables_dir)
    counts = v.groupBy(*MODEL_KEYS).agg(F.approx_count_distinct("Sent_VIN", rsd).alias("total_count"))
    return top_k_models(counts)


# ---------------------------------------------------------------- segments


def resolved_vehicles(spark: SparkSession, tables_dir: str, lookup: DataFrame | None = None) -> DataFrame:
    lookup = L.body_lookup(spark, tables_dir) if lookup is None else lookup
    return L.resolve_lookup_ids(text_vehicles_of(spark, tables_dir), lookup)


def segment_vehicles(spark: SparkSession, tables_dir: str, null_safe: bool = False) -> DataFrame:
    """Vehicles the segment report keeps, with their lookup segment."""
    lookup = L.body_lookup(spark, tables_dir)
    joined = L.segment_join(resolved_vehicles(spark, tables_dir, lookup), lookup, null_safe)
    return joined.where(L.segment_filter())


def segment_report(kept: DataFrame, count=F.count_distinct) -> DataFrame:
    out = kept.groupBy(F.col("LX_BodyClass_lvl1").alias("bodysegment")).agg(count("Sent_VIN").alias("total_count"))
    return out.orderBy(F.col("total_count").desc(), "bodysegment")


def segment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_report(segment_vehicles(spark, tables_dir))


def segment_counts_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_report(segment_vehicles(spark, tables_dir, null_safe=True))


def segment_counts_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    return segment_report(
        segment_vehicles(spark, tables_dir), count=lambda c: F.approx_count_distinct(c, rsd)
    )


def segment_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = segment_vehicles(spark, tables_dir)
    return kept.groupBy(F.col("LX_BodyClass_lvl1").alias("bodysegment"), "Model_Year").agg(
        F.count_distinct("Sent_VIN").alias("total_count")
    )


def body_label_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.label_resolution(text_vehicles_of(spark, tables_dir), L.body_lookup(spark, tables_dir))


def lookup_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles assigned to every lookup row by the plain-equality join,
    zero for unused rows (the lookup is the small, preserved side)."""
    lk = L.body_lookup(spark, tables_dir)
    v = resolved_vehicles(spark, tables_dir, lk)
    per_pair = v.where(F.col("Vehicle_Type_ID").isNotNull() & F.col("Body_Class_ID").isNotNull()).groupBy(
        "Vehicle_Type_ID", "Body_Class_ID"
    ).agg(F.count_distinct("Sent_VIN").alias("n_vehicles"))
    rows = lk.select("Vehicle_Type_ID", "Body_Class_ID", "LX_BodyClass_lvl1", "LX_BodyClass_lvl2")
    cond = (rows["Vehicle_Type_ID"] == per_pair["Vehicle_Type_ID"]) & (
        rows["Body_Class_ID"] == per_pair["Body_Class_ID"]
    )
    j = rows.join(per_pair, cond, "left")
    return j.select(
        rows["Vehicle_Type_ID"],
        rows["Body_Class_ID"],
        "LX_BodyClass_lvl1",
        "LX_BodyClass_lvl2",
        F.coalesce(per_pair["n_vehicles"], F.lit(0)).alias("n_vehicles"),
    )


# Price text: optional sign, digits with an optional fraction, optional exponent.
PRICE_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def usable_price(c) -> F.Column:
    """A finite decimal or exponent price, else null ('$', separators,
    ``''``, nan and infinities give none)."""
    s = strip_unicode(c)
    v = F.when(s.rlike(PRICE_PATTERN), s.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != float("inf")), v)


def price_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = segment_vehicles(spark, tables_dir).withColumn("_price", usable_price("Base_Price"))
    kept = kept.dropDuplicates(["Sent_VIN", "LX_BodyClass_lvl1"])
    return kept.groupBy(F.col("LX_BodyClass_lvl1").alias("bodysegment")).agg(
        F.count("_price").alias("n_priced"),
        F.min("_price").alias("min_price"),
        F.max("_price").alias("max_price"),
        F.avg("_price").alias("avg_price"),
    )


# ---------------------------------------------------------------- data quality


def attribute_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, empty and filled counts per attribute, in one aggregate pass."""
    v = text_vehicles_of(spark, tables_dir)
    aggs = []
    for c in ATTRIBUTE_COLUMNS:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(F.col(c) == "").alias(f"{c}__empty"),
            F.count_if(F.col(c) != "").alias(f"{c}__filled"),
        ]
    wide = v.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__null`, `{c}__empty`, `{c}__filled`" for c in ATTRIBUTE_COLUMNS)
    return wide.selectExpr(
        f"stack({len(ATTRIBUTE_COLUMNS)}, {stack}) AS (column_name, n_null, n_empty, n_filled)"
    )


def make_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = text_vehicles_of(spark, tables_dir).where(F.col("Make").isNotNull() & (F.col("Make") != ""))
    v = v.withColumn("make_key", F.upper(strip_unicode("Make")))
    per_spelling = v.groupBy("make_key", "Make").agg(F.count_distinct("Sent_VIN").alias("_n"))
    per_key = per_spelling.groupBy("make_key").agg(
        F.count(F.lit(1)).alias("n_spellings"),
        # most vehicles first, then the smallest spelling
        F.min_by("Make", F.struct((-F.col("_n")).alias("n"), F.col("Make").alias("m"))).alias("top_spelling"),
    )
    n_vins = v.groupBy("make_key").agg(F.count_distinct("Sent_VIN").alias("n_vins"))
    return (
        per_key.where(F.col("n_spellings") >= 2)
        .join(n_vins, "make_key")
        .select("make_key", "n_spellings", "n_vins", "top_spelling")
    )


def vin_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = kept_text_records(decode_lines_of(spark, tables_dir))
    return recs.groupBy("Sent_VIN").agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("feed_file").alias("n_files"),
    )


def _attribute_tuple() -> F.Column:
    return F.struct(*[F.col(c) for c in ATTRIBUTE_COLUMNS])


def vin_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VINs with two or more records and how many distinct attribute tuples
    they carry. Some record differs from the first exactly when there are
    two or more tuples. Both levels are partial aggregates, so a hot VIN is
    combined map-side."""
    recs = kept_text_records(decode_lines_of(spark, tables_dir)).withColumn("_t", _attribute_tuple())
    per_tuple = recs.groupBy("Sent_VIN", "_t").agg(F.count(F.lit(1)).alias("_n"))
    per_vin = per_tuple.groupBy("Sent_VIN").agg(
        F.sum("_n").alias("n_records"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return per_vin.where(F.col("n_records") >= 2).select(
        "Sent_VIN",
        "n_records",
        "n_versions",
        (F.col("n_versions") > 1).alias("first_differs"),
    )


def version_history(recs: DataFrame) -> DataFrame:
    """Every distinct consecutive decode of each VIN as a dated version,
    found with the skew-safe run operator (sliced by feed file)."""
    order = [F.col(c) for c in ARRIVAL_ORDER]
    r = runs(recs, ["Sent_VIN"], order, ARRIVAL_ORDER, ATTRIBUTE_COLUMNS, F.struct("received_at", "feed_file"))
    return r.select(
        "Sent_VIN",
        F.col("run_no").alias("version_no"),
        F.col("received_at").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        F.col("n_rows").alias("n_records"),
        *ATTRIBUTE_COLUMNS,
    )


VERSION_HISTORY_TABLE = "vehicle_version_history"
VERSION_HISTORY_COLUMNS = ["Sent_VIN", "version_no", "valid_from", "valid_to", "n_records", *ATTRIBUTE_COLUMNS]


def vehicle_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the version history table by merge: records landed after
    the table's high-water mark select the VINs whose versions are
    recomputed and merged in as a new table version."""
    root = work_dir(spark, "warehouse", "history", input_tag(tables_dir))
    lines = decode_lines_of(spark, tables_dir)
    recs = kept_text_records(lines)
    existing = current(spark, VERSION_HISTORY_TABLE, root)
    mark = None if existing is None else existing.agg(F.max("through_received_at")).first()[0]
    fresh = version_history(touched_rows(recs, ["Sent_VIN"], "received_at", mark))
    fresh = fresh.withColumn("through_received_at", lines.select(F.max("received_at")).scalar())
    merged = merge_history(existing, fresh, ["Sent_VIN"])
    return publish(spark, merged, VERSION_HISTORY_TABLE, root).select(*VERSION_HISTORY_COLUMNS)


def feed_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, deliveries, faults and lateness of every feed file.

    Each line is parsed once, into its three counts. A file delivered several
    times repeats its lines, so the counts are taken once per line number."""
    facts = decode.parse_lines(decode_lines_of(spark, tables_dir)).withColumn("facts", decode.line_facts())
    keyed = lambda r: (r["criteria_kind"] == "string") & text_key(r["search_criteria"]).isNotNull()
    counts = facts.select(
        "feed_file",
        "line_no",
        "received_at",
        (F.col("kind") == "invalid").cast("int").alias("invalid"),
        F.coalesce(F.size(F.filter("facts", lambda r: r.isNotNull())), F.lit(0)).alias("records"),
        F.coalesce(F.size(F.filter("facts", keyed)), F.lit(0)).alias("keyed"),
    )
    per_line = counts.groupBy("feed_file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("received_at"), *[F.max(c).alias(c) for c in ("invalid", "records", "keyed")]
    )
    per_file = per_line.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        (F.sum("copies") / F.count(F.lit(1))).cast("long").alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        *[F.sum(c).alias(f"n_{c}") for c in ("invalid", "records", "keyed")],
    )
    batch = batch_date_from_path("feed_file")
    return per_file.select(
        "feed_file",
        batch.alias("batch_date"),
        "n_lines",
        "deliveries",
        "first_received_at",
        F.date_diff(utc_date("first_received_at", spark), batch).cast("int").alias("late_days"),
        "n_invalid",
        "n_records",
        "n_keyed",
    )


def decode_latency(recs: DataFrame, spark: SparkSession) -> DataFrame:
    """Days from a feed file's batch date to the first decode of each VIN,
    per month of batch date. A file without a date in its path counts for no month."""
    first = recs.groupBy("Sent_VIN").agg(F.min(F.struct("received_at", "feed_file")).alias("f"))
    batch = batch_date_from_path("f.feed_file")
    days = first.select(batch.alias("batch"), F.date_diff(utc_date("f.received_at", spark), batch).alias("days"))
    return days.where(F.col("batch").isNotNull()).groupBy(F.year("batch").alias("year"), F.month("batch").alias("month")).agg(
        F.count(F.lit(1)).alias("n_vins"),
        F.count_if(F.col("days") > 0).alias("n_late"),
        F.avg("days").alias("avg_days"),
        F.max("days").alias("max_days"),
    )


def vin_decode_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long new VINs take from batch date to first decode, per month."""
    return decode_latency(decode.text_records(decode.records(decode_lines_of(spark, tables_dir))), spark)


def distinct_vins_daily_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    recs = kept_text_records(decode_lines_of(spark, tables_dir))
    return recs.groupBy(batch_date_from_path("feed_file").alias("batch_date")).agg(
        F.approx_count_distinct("Sent_VIN", rsd).alias("n_vins"),
        F.count(F.lit(1)).alias("n_records"),
    ).where(F.col("batch_date").isNotNull())


def heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Values of ``column`` that hold at least ``share`` of all rows:
    ``column, est_count, n_total``.

    Every task fills one sketch of fixed size and only the sketches are shuffled. An
    estimate is never too low, and too high by at most 2.7% of ``share`` of the rows. It is exact
    while the column has no more than ``100 / share`` values."""
    top = f"approx_top_k({column}, {math.ceil(2 / share)}, {math.ceil(100 / share)})"
    sketch = df.agg(F.expr(top).alias("top"), F.count("*").alias("n_total"))
    found = sketch.select(F.inline("top").alias(column, "est_count"), "n_total")
    return found.where(F.col("est_count") >= F.lit(share) * F.col("n_total"))


def frequent_vins(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """VINs holding at least ``share`` of all kept records.

    Only records of files delivered more than once are shuffled, to count each
    once; all others go straight into the sketches."""
    lines = decode_lines_of(spark, tables_dir)
    repeated = repeated_files(lines).withColumnRenamed("feed_file", "repeated")
    in_repeated = F.col("feed_file").eqNullSafe(F.col("repeated"))
    once = decode.text_records(decode.records(lines.join(repeated, in_repeated, "left_anti")))
    more = kept_text_records(lines.join(repeated, in_repeated, "left_semi"))
    return heavy_hitters(once.select("Sent_VIN").unionByName(more.select("Sent_VIN")), "Sent_VIN", share)


def sample_records(recs: DataFrame, fraction: float, seed: int, key: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by
    a seeded hash of its key: the same seed keeps the same rows whatever the
    partitioning or the number of runs."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    u = F.pmod(h, F.lit(1 << 40)).cast("double") / float(1 << 40)
    return recs.where(u < fraction)


def decode_record_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    recs = decode_record_facts(decode_lines_of(spark, tables_dir))
    return sample_records(recs, fraction, seed, POSITION)


def decode_quarantine_rows(lines: DataFrame) -> DataFrame:
    """Lines and records the text profile drops as malformed, with the reason.

    A line is parsed once and yields its faults: one for the whole line, or one
    per malformed record. Raw lines are never shuffled; only the quarantined rows,
    a small share, are deduplicated to count a line delivered twice once."""

    def record_fault(r: F.Column, element: F.Column) -> F.Column:
        key_ok = (r["criteria_kind"] == "string") & text_key(r["search_criteria"]).isNotNull()
        reason = F.when(r.isNull(), None).when(~F.coalesce(key_ok, F.lit(False)), "bad_key")
        return F.struct(element.cast("int").alias("element"), reason.when(r["item_without_variable"], "item_without_variable").alias("reason"))

    parsed = decode.parse_lines(lines).withColumn("facts", decode.line_facts())
    no_records = ~F.coalesce(F.exists("facts", lambda r: r.isNotNull()), F.lit(False))
    line_reason = F.when(F.col("kind") == "invalid", "invalid_json").when(no_records, "no_records")
    line_fault = F.array(F.struct(F.lit(None).cast("int").alias("element"), line_reason.alias("reason")))
    faults = F.when(line_reason.isNotNull(), line_fault).otherwise(F.transform("facts", record_fault))
    rows = parsed.select("feed_file", "line_no", "line", F.inline(F.filter(faults, lambda f: f["reason"].isNotNull())))
    return rows.select("feed_file", "line_no", "element", "reason", "line").dropDuplicates(["feed_file", "line_no", "element"])


def decode_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine to its own folder and return it as written."""
    rows = decode_quarantine_rows(decode_lines_of(spark, tables_dir))
    return publish(spark, rows, "decode_quarantine", work_dir(spark, "warehouse"))
