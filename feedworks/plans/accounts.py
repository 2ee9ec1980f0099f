"""Accounts pipeline: API fetches -> bronze -> silver -> gold, and reports.

Bronze keeps every successful API response unchanged, appended once per
fetch. Silver explodes each payload's ``accounts`` array into one row per
account object. Gold totals market value per account and month beside the
total over all accounts.

Payloads are decoded with ``try_parse_json`` into variants and fields are
read with ``try_variant_get``, so one malformed or oddly typed field never
loses its siblings, and an absent field is told apart from a JSON null.
"""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks import schemas
from feedworks.functions.json import as_array, parse_json_text
from feedworks.functions.time import run_stamp, snapshot_name, stamp_literal, utc_date, utc_month, utc_year
from feedworks.operators.keyed import latest_per_key
from feedworks.operators.sequence import merge_history, runs, touched_rows
from feedworks.session import work_dir
from feedworks.sinks.tables import current, publish, write_parquet
from feedworks.sources.files import read_account_fetches, table_path

ACCOUNT_FIELD_NAMES = [n for n, _ in schemas.ACCOUNT_FIELDS]
MONEY_ROW = "decimal(28,2)"
MONEY_SUM = "decimal(28,2)"
MONEY_TOTAL = "decimal(38,2)"


def fetches_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_account_fetches(spark, table_path(tables_dir, "account_fetches"))


def layer_root(spark: SparkSession, tables_dir: str) -> str:
    """Work folder of the bronze, silver and gold layers fed by one input
    folder (named by a digest of its path, so inputs never mix)."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_dir(spark, "accounts", tag)


# ---------------------------------------------------------------- bronze


def fetch_outcome() -> Column:
    """'landed' for a status-200 fetch whose body is one valid JSON value,
    else the reason it did not land."""
    valid = parse_json_text(F.col("body")).isNotNull()
    return (
        F.when(F.col("status_code").isNull(), "no_response")
        .when(F.col("status_code") != 200, "http_error")
        .when(F.col("body").isNull() | ~valid, "invalid_json")
        .otherwise("landed")
    )


def with_outcome(fetches: DataFrame) -> DataFrame:
    return fetches.withColumn("outcome", fetch_outcome())


def bronze_rows(fetches: DataFrame, spark: SparkSession) -> DataFrame:
    """Landable fetches as bronze rows: ``fetch_id, snapshot, fetched_at,
    payload`` plus the UTC fetch date that partitions the bronze folder."""
    landed = with_outcome(fetches).where(F.col("outcome") == "landed")
    return landed.select(
        "fetch_id",
        snapshot_name("fetched_at", spark).alias("snapshot"),
        "fetched_at",
        F.col("body").alias("payload"),
        utc_date("fetched_at", spark).alias("fetch_date"),
    )


def read_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame | None:
    try:
        return spark.read.schema(schemas.BRONZE_FILES).parquet(bronze_dir)
    except AnalysisException:
        return None


def land_bronze_rows(spark: SparkSession, fetches: DataFrame, bronze_dir: str) -> DataFrame:
    """Append fetches not yet in bronze, partitioned by fetch date; earlier
    files are never rewritten. Returns the bronze rows of these fetches.

    The anti join against bronze includes the partition column, so only the
    dates present in this batch are read from the existing layer."""
    new = bronze_rows(fetches, spark)
    existing = read_bronze(spark, bronze_dir)
    if existing is not None:
        new = new.join(existing.select("fetch_date", "fetch_id"), ["fetch_date", "fetch_id"], "left_anti")
    write_parquet(new, bronze_dir, mode="append", partition_by=["fetch_date"])
    landed = read_bronze(spark, bronze_dir)
    ids = fetches.select(utc_date("fetched_at", spark).alias("fetch_date"), "fetch_id")
    return landed.join(ids, ["fetch_date", "fetch_id"], "left_semi").select(*schemas.BRONZE.fieldNames())


def land_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = layer_root(spark, tables_dir)
    return land_bronze_rows(spark, fetches_of(spark, tables_dir), f"{root}/bronze")


def bronze_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = with_outcome(fetches_of(spark, tables_dir)).where(F.col("outcome") != "landed")
    return q.select("fetch_id", "login_id", "fetched_at", "status_code", F.col("outcome").alias("reason"))


# ---------------------------------------------------------------- silver


def payload_accounts(payload: Column | str) -> Column:
    """The elements of a payload's ``accounts`` array, null if it has none."""
    return as_array(F.try_variant_get(F.try_parse_json(payload), "$.accounts", "variant"))


def is_object(element: Column) -> Column:
    return F.schema_of_variant(element).startswith("OBJECT")


def account_elements(bronze: DataFrame) -> DataFrame:
    """One row per element of each payload's ``accounts`` array: the other
    columns of ``bronze``, ``position`` and ``acct`` (a variant, null when the
    element is not an object)."""
    rest = [c for c in bronze.columns if c != "payload"]
    exploded = bronze.select(*rest, F.posexplode(payload_accounts("payload")).alias("position", "e"))
    return exploded.select(*rest, F.col("position").cast("int").alias("position"), F.when(is_object(F.col("e")), F.col("e")).alias("acct"))


def account_columns(acct: Column) -> list[Column]:
    """The account fields with their declared types (absent or JSON null ->
    null)."""
    return [
        F.try_variant_get(acct, f"$.{name}", t.simpleString()).alias(name) for name, t in schemas.ACCOUNT_FIELDS
    ]


def required_present() -> Column:
    return F.coalesce(
        F.col("number").isNotNull() & F.col("type").isNotNull() & F.col("status").isNotNull(), F.lit(False)
    )


def silver_elements(bronze: DataFrame, keep: list[str]) -> DataFrame:
    """Object elements with typed account columns, before the required-field
    filter: the ``keep`` columns (of ``bronze``, or ``position``) and the account fields."""
    e = account_elements(bronze).where(F.col("acct").isNotNull())
    return e.select(*keep, *account_columns(F.col("acct")))


def audit_columns(stamp: Column, spark: SparkSession) -> list[Column]:
    return [
        stamp.alias("processed_at"),
        utc_date(stamp, spark).alias("date"),
        utc_year(stamp, spark).alias("year"),
        utc_month(stamp, spark).alias("month"),
    ]


def to_silver(bronze: DataFrame, spark: SparkSession, stamp: datetime | None = None) -> DataFrame:
    """Silver as the daily job builds it: every kept account row stamped with
    the run's start (one value for the whole run)."""
    rows = silver_elements(bronze, []).where(required_present())
    return rows.select(*ACCOUNT_FIELD_NAMES, *audit_columns(stamp_literal(stamp), spark))


def to_silver_by_snapshot(bronze: DataFrame, spark: SparkSession) -> DataFrame:
    """Silver stamped with each snapshot's own fetch time, with lineage."""
    rows = silver_elements(bronze, ["fetch_id", "fetched_at", "position"]).where(required_present())
    return rows.select("fetch_id", "position", *ACCOUNT_FIELD_NAMES, *audit_columns(F.col("fetched_at"), spark))


def bronze_of_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze rows of an input folder's fetches, computed without
    writing (the same rows land_bronze appends)."""
    return bronze_rows(fetches_of(spark, tables_dir), spark).drop("fetch_date")


SILVER_TABLE = "silver_accounts"
GOLD_TABLE = "gold_account_months"


def rebuild_silver(spark: SparkSession, bronze: DataFrame, root: str, stamp: datetime) -> DataFrame:
    """Replace silver with Parquet built from ``bronze``: a new version
    folder under ``root`` becomes current; earlier versions stay intact."""
    return publish(spark, to_silver(bronze, spark, stamp), SILVER_TABLE, root)


def silver_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = layer_root(spark, tables_dir)
    land_bronze_rows(spark, fetches_of(spark, tables_dir), f"{root}/bronze")
    return rebuild_silver(spark, read_bronze(spark, f"{root}/bronze"), root, run_stamp())


def silver_accounts_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_silver_by_snapshot(bronze_of_input(spark, tables_dir), spark)


def rejected_elements(bronze: DataFrame, keep: list[str]) -> DataFrame:
    """Account objects that silver drops, with the ``keep`` columns of ``bronze``
    and the required fields they lack."""
    rows = silver_elements(bronze, [*keep, "position"]).where(~required_present())
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in schemas.ACCOUNT_REQUIRED])
    return rows.select(*keep, "position", "accountId", missing.alias("missing"))


def silver_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected_elements(bronze_of_input(spark, tables_dir), ["fetch_id"])


# ---------------------------------------------------------------- gold


def cents(c: Column | str) -> Column:
    """Market value rounded half-up to cents, as a decimal."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, 2).cast(MONEY_ROW)


def monthly_totals(silver: DataFrame, keys: list[Column]) -> DataFrame:
    return silver.groupBy(*keys).agg(F.sum(cents("marketValueUSD")).cast(MONEY_SUM).alias("total_market_value"))


def with_grand_total(totals: DataFrame) -> DataFrame:
    """Add the total over all rows as a scalar subquery: one small aggregate
    job, no single-partition window and no join."""
    grand = totals.select(F.sum("total_market_value").cast(MONEY_TOTAL)).scalar()
    return totals.withColumn("total_market_value_usd_all_accounts", grand)


def to_gold(silver: DataFrame, stamp: datetime | None = None) -> DataFrame:
    totals = monthly_totals(silver, [F.col("accountId"), F.col("year"), F.col("month")])
    return with_grand_total(totals).withColumn("processed_at", stamp_literal(stamp)).select(
        *schemas.GOLD.fieldNames()
    )


def rebuild_gold(spark: SparkSession, silver: DataFrame, root: str, stamp: datetime) -> DataFrame:
    """Replace gold with Parquet sorted by year, month, accountId, as a new
    current version under ``root``."""
    gold = to_gold(silver, stamp).orderBy("year", "month", "accountId")
    return publish(spark, gold, GOLD_TABLE, root)


def gold_account_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    stamp = run_stamp()
    root = layer_root(spark, tables_dir)
    silver = to_silver(bronze_of_input(spark, tables_dir), spark, stamp)
    return rebuild_gold(spark, silver, root, stamp)


def gold_account_table(spark: SparkSession, tables_dir: str, output_table: str) -> DataFrame:
    """Publish gold to the table named by ``output_table`` (replaced on
    every run). A missing name fails before anything is written."""
    if not output_table:
        raise ValueError("output_table is required")
    stamp = run_stamp()
    gold = to_gold(to_silver(bronze_of_input(spark, tables_dir), spark, stamp), stamp)
    return publish(spark, gold, output_table, work_dir(spark, "warehouse"))


def accounts_daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land new fetches in bronze, rebuild silver from all of bronze, then
    gold from that silver, with one processing stamp for the run."""
    stamp = run_stamp()
    root = layer_root(spark, tables_dir)
    land_bronze_rows(spark, fetches_of(spark, tables_dir), f"{root}/bronze")
    silver = rebuild_silver(spark, read_bronze(spark, f"{root}/bronze"), root, stamp)
    return rebuild_gold(spark, silver, root, stamp)


def snapshot_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_accounts_by_snapshot(spark, tables_dir)
    return monthly_totals(s, [F.col("accountId"), F.col("year"), F.col("month")])


def gold_snapshot_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_gold(silver_accounts_by_snapshot(spark, tables_dir))


def gold_month_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's monthly total beside its month's total. The month
    totals are a second aggregate (one row per month) joined back, instead
    of a window that would put a whole month in one task."""
    totals = snapshot_month_totals(spark, tables_dir)
    months = totals.groupBy("year", "month").agg(F.sum("total_market_value").cast(MONEY_TOTAL).alias("month_total"))
    j = totals.join(months, ["year", "month"])
    share = F.when(F.col("month_total") != 0, F.col("total_market_value").cast("double") / F.col("month_total").cast("double"))
    return j.select("accountId", "year", "month", "total_market_value", "month_total", share.alias("share"))


# ---------------------------------------------------------------- account state


def keyed_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_accounts_by_snapshot(spark, tables_dir).where(F.col("accountId").isNotNull())


def snapshot_order() -> list[Column]:
    """Newest last: fetch time, then fetch id, then earliest position."""
    return [F.col("processed_at"), F.col("fetch_id"), -F.col("position")]


LATEST_COLUMNS = ["accountId", "number", "type", "status", "marketValueUSD", "fetched_at", "fetch_id"]


def latest_accounts(snapshots: DataFrame) -> DataFrame:
    s = snapshots.withColumn("fetched_at", F.col("processed_at"))
    order = [F.col("fetched_at"), F.col("fetch_id"), -F.col("position")]
    cols = LATEST_COLUMNS + ["position"]
    return latest_per_key(s, ["accountId"], order, cols).select(*LATEST_COLUMNS, "position")


def merge_latest(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert: per account keep whichever of the current and incoming rows
    is newer, so an older snapshot never replaces a newer one."""
    both = incoming if existing is None else existing.unionByName(incoming)
    order = [F.col("fetched_at"), F.col("fetch_id"), -F.col("position")]
    return latest_per_key(both, ["accountId"], order, LATEST_COLUMNS + ["position"]).select(
        *LATEST_COLUMNS, "position"
    )


def account_latest(spark: SparkSession, tables_dir: str, table: str = "current_accounts") -> DataFrame:
    root = layer_root(spark, tables_dir)
    incoming = latest_accounts(keyed_snapshots(spark, tables_dir))
    merged = merge_latest(current(spark, table, root), incoming)
    return publish(spark, merged, table, root).select(*LATEST_COLUMNS)


def account_month_end_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = keyed_snapshots(spark, tables_dir)
    picked = s.groupBy("accountId", "year", "month").agg(
        F.max_by(F.struct("processed_at", "marketValueUSD"), F.struct(*snapshot_order())).alias("_r")
    )
    return picked.select(
        "accountId", "year", "month", F.col("_r.processed_at").alias("as_of"), F.col("_r.marketValueUSD").alias("market_value")
    )


def status_history(snapshots: DataFrame, spark: SparkSession) -> DataFrame:
    # fetch order: fetch time, then fetch id, then position in the payload
    order = [F.col("processed_at"), F.col("fetch_id"), F.col("position")]
    r = runs(
        snapshots, ["accountId"], order, ["fetched_at", "fetch_id", "_pos"], ["status", "type"],
        F.date_trunc("hour", "processed_at"),
    )
    return r.select(
        "accountId",
        "status",
        "type",
        F.col("fetched_at").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        F.col("n_rows").alias("n_snapshots"),
    )


STATUS_HISTORY_TABLE = "account_status_history"
STATUS_HISTORY_COLUMNS = ["accountId", "status", "type", "valid_from", "valid_to", "n_snapshots"]


def account_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the status history table by merge. Snapshots with a fetch
    id beyond the table's high-water mark select the accounts to update;
    their versions are recomputed and merged in as a new table version."""
    root = layer_root(spark, tables_dir)
    snaps = keyed_snapshots(spark, tables_dir)
    existing = current(spark, STATUS_HISTORY_TABLE, root)
    mark = None if existing is None else existing.agg(F.max("through_fetch_id")).first()[0]
    fresh = status_history(touched_rows(snaps, ["accountId"], "fetch_id", mark), spark)
    fresh = fresh.withColumn("through_fetch_id", fetches_of(spark, tables_dir).select(F.max("fetch_id")).scalar())
    merged = merge_history(existing, fresh, ["accountId"])
    return publish(spark, merged, STATUS_HISTORY_TABLE, root).select(*STATUS_HISTORY_COLUMNS)


def account_daily_value_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-end value per account and its change since the previous day with
    a snapshot. The per-day pick is a partial aggregate; the window then
    runs over one row per account and day, never over raw snapshots."""
    s = keyed_snapshots(spark, tables_dir).withColumn("day", utc_date("processed_at", spark))
    days = s.groupBy("accountId", "day").agg(
        # last row of the day: greatest fetch time, then fetch id, then position
        F.max_by("marketValueUSD", F.struct("processed_at", "fetch_id", "position")).alias("day_value"),
        F.count(F.lit(1)).alias("n_snapshots"),
    )
    w = Window.partitionBy("accountId").orderBy("day")
    prev_day, prev_value = F.lag("day").over(w), F.lag("day_value").over(w)
    return days.select(
        "accountId", "day", "day_value", prev_day.alias("prev_day"), (F.col("day_value") - prev_value).alias("change"), "n_snapshots"
    )


# ---------------------------------------------------------------- monitoring


def fetch_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = with_outcome(fetches_of(spark, tables_dir))
    return f.groupBy(utc_date("fetched_at", spark).alias("date"), "outcome").agg(
        F.count(F.lit(1)).alias("n_fetches"), F.count_distinct("login_id").alias("n_logins")
    )


def account_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field name of the account objects: how many objects carry it,
    how many as JSON null, in how many fetches, first and last seen. Keys
    come from casting each object to a map, so names are exact and unknown fields
    appear as soon as the API sends them."""
    e = account_elements(bronze_of_input(spark, tables_dir)).where(F.col("acct").isNotNull())
    as_map = F.try_variant_get("acct", "$", "map<string,variant>")
    fields = e.select("fetch_id", "fetched_at", F.explode(as_map).alias("field", "value"))
    return fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.count_if(F.is_variant_null("value")).alias("n_null"),
        F.count_distinct("fetch_id").alias("n_fetches"),
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
    )


def account_value_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 per fetch month from a fixed-size
    quantile sketch per month (rank error at most 1/accuracy)."""
    s = silver_accounts_by_snapshot(spark, tables_dir)
    v = s.where(F.col("marketValueUSD").isNotNull() & ~F.isnan("marketValueUSD"))
    q = F.percentile_approx("marketValueUSD", [0.5, 0.9, 0.99], accuracy)
    out = v.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
    return out.select("year", "month", "n_values", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


# ---------------------------------------------------------------- anomalies

# A snapshot is compared with the account's snapshots of the previous
# BASELINE_DAYS days and flagged when it lies ANOMALY_Z standard deviations
# or more from their mean (or differs at all from a constant history).
BASELINE_DAYS = 30
MIN_BASELINE = 5
ANOMALY_Z = 4.0


def value_anomalies(snapshots: DataFrame, spark: SparkSession) -> DataFrame:
    """Every valued snapshot with its account's trailing baseline and flag.

    Per account and UTC day the count, sum and sum of squares are partial
    aggregates; the trailing window runs over those daily rows (one per
    account and day), never over raw snapshots, so a hot account's history
    is not pulled into one task. Snapshots join their own day's baseline."""
    v = snapshots.where(F.col("marketValueUSD").isNotNull() & ~F.isnan("marketValueUSD"))
    v = v.withColumn("_day", F.unix_date(utc_date("processed_at", spark)))
    daily = v.groupBy("accountId", "_day").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("marketValueUSD").alias("_s"),
        F.sum(F.col("marketValueUSD") * F.col("marketValueUSD")).alias("_ss"),
    )
    w = Window.partitionBy("accountId").orderBy("_day").rangeBetween(-BASELINE_DAYS, -1)
    base = daily.select(
        "accountId", "_day", F.sum("_n").over(w).alias("n"), F.sum("_s").over(w).alias("s"), F.sum("_ss").over(w).alias("ss")
    )
    mean = F.col("s") / F.col("n")
    var = F.greatest(F.col("ss") / F.col("n") - mean * mean, F.lit(0.0))
    base = base.select("accountId", "_day", F.col("n").alias("baseline_n"), mean.alias("baseline_mean"), F.sqrt(var).alias("baseline_std"))
    j = v.join(base, ["accountId", "_day"], "left")
    z = (F.col("marketValueUSD") - F.col("baseline_mean")) / F.col("baseline_std")
    # Cancellation makes a constant history's deviation tiny but not zero.
    flat = F.col("baseline_std") <= F.abs(F.col("baseline_mean")) * 1e-9
    flagged = F.coalesce(F.col("baseline_n") >= MIN_BASELINE, F.lit(False)) & F.when(
        flat, F.abs(F.col("marketValueUSD") - F.col("baseline_mean")) > F.abs(F.col("baseline_mean")) * 1e-6
    ).otherwise(F.abs(z) >= ANOMALY_Z)
    return j.select(
        "accountId",
        "fetch_id",
        "position",
        F.col("processed_at").alias("fetched_at"),
        "marketValueUSD",
        F.coalesce("baseline_n", F.lit(0)).cast("long").alias("baseline_n"),
        "baseline_mean",
        "baseline_std",
        F.when(~flat, z).alias("z_score"),
        F.coalesce(flagged, F.lit(False)).alias("is_anomaly"),
    )


def account_value_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots flagged as departing sharply from the account's own last
    30 days of snapshots."""
    return value_anomalies(keyed_snapshots(spark, tables_dir), spark).where(F.col("is_anomaly"))


# ---------------------------------------------------------------- closures


def closures(history: DataFrame, spark: SparkSession) -> DataFrame:
    """Status changes from Active to Closed, counted per UTC month of the
    first Closed snapshot. The window runs over one row per version of an
    account (its changes), never over its raw snapshots."""
    w = Window.partitionBy("accountId").orderBy("valid_from")
    h = history.withColumn("_prev", F.lag("status").over(w))
    closed = h.where((F.col("status") == "Closed") & (F.col("_prev") == "Active"))
    return closed.groupBy(
        utc_year("valid_from", spark).alias("year"), utc_month("valid_from", spark).alias("month")
    ).agg(F.count(F.lit(1)).alias("n_closures"), F.count_distinct("accountId").alias("n_accounts"))


def account_closures_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that turned from Active to Closed, per month."""
    return closures(status_history(keyed_snapshots(spark, tables_dir), spark), spark)
