"""Reports on the accounts each login sees: fetches, churn and month-end values.

A login may hold a third of all snapshots. Snapshots are therefore reduced to one row
per login, month and account by partial aggregates first, and later steps only see those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.functions.time import utc_month, utc_year
from feedworks.operators.sequence import runs
from feedworks.plans import accounts as A
from feedworks.sinks.tables import written


def month_number(ts: str, spark: SparkSession) -> Column:
    """UTC months since the year 0, so that neighbours differ by one."""
    return utc_year(ts, spark) * 12 + utc_month(ts, spark) - 1


def calendar_month(number: str) -> list[Column]:
    return [F.floor(F.col(number) / 12).cast("int").alias("year"), (F.col(number) % 12 + 1).cast("int").alias("month")]


def landed_with_login(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = A.with_outcome(A.fetches_of(spark, tables_dir)).where(F.col("outcome") == "landed")
    return landed.select("fetch_id", "login_id", "fetched_at", F.col("body").alias("payload"))


# ---------------------------------------------------------------- fetches


def login_fetch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per login: fetches, landed fetches and the accounts its snapshots show.

    A fetch yields one row without an account, which counts it, and one row per
    account that silver keeps, so every payload is parsed once."""
    f = A.with_outcome(A.fetches_of(spark, tables_dir))
    landed = F.col("outcome") == "landed"
    fields = F.transform(A.payload_accounts("body"), lambda e: F.struct(*[F.try_variant_get(e, f"$.{c}", "string").alias(c) for c in ("accountId", *A.schemas.ACCOUNT_REQUIRED)]))
    kept = F.filter(fields, lambda a: a["number"].isNotNull() & a["type"].isNotNull() & a["status"].isNotNull() & a["accountId"].isNotNull())
    ids = F.when(landed, F.array_distinct(F.transform(kept, lambda a: a["accountId"])))
    marked = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(ids, F.array().cast("array<string>")))
    rows = f.select("login_id", F.when(landed, F.col("fetched_at")).alias("landed_at"), F.explode(marked).alias("accountId"))
    per_account = rows.groupBy("login_id", "accountId").agg(
        F.count(F.lit(1)).alias("n"), F.count("landed_at").alias("n_landed"), F.max("landed_at").alias("landed_at")
    )
    is_fetch = F.col("accountId").isNull()
    return per_account.groupBy("login_id").agg(
        F.sum(F.when(is_fetch, F.col("n"))).alias("n_fetches"),
        F.sum(F.when(is_fetch, F.col("n_landed"))).alias("n_landed"),
        F.max("landed_at").alias("last_landed_at"),
        F.count("accountId").alias("n_accounts"),
    )


# ---------------------------------------------------------------- stale periods


def stale_periods(outcomes: DataFrame) -> DataFrame:
    """Periods in which a login's data went stale: one row per unbroken run of failed fetches.

    ``outcomes`` has ``login_id, fetch_id, fetched_at, failed``. A fetch that landed late
    counts by its fetch time. ``stale_hours`` runs from the last good fetch to the next one."""
    order = [F.col("fetched_at"), F.col("fetch_id")]
    r = runs(outcomes, ["login_id"], order, ["failed_at", "first_fetch_id"], ["failed"], F.date_trunc("hour", "fetched_at"))
    micros = F.unix_micros("next_start") - F.unix_micros("prev_end")
    return r.where("failed").select(
        "login_id",
        "first_fetch_id",
        "failed_at",
        F.col("n_rows").alias("n_failed"),
        F.col("prev_end").alias("last_good_at"),
        F.col("next_start").alias("recovered_at"),
        (micros / 3_600_000_000).alias("stale_hours"),
    )


def login_stale_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each login's account data went stale because its fetches failed, and for how long."""
    outcomes = A.with_outcome(A.fetches_of(spark, tables_dir)).withColumn("failed", F.col("outcome") != "landed")
    return stale_periods(written(outcomes.select("login_id", "fetch_id", "fetched_at", "failed"), "fetch_outcomes"))


# ---------------------------------------------------------------- churn


def account_churn(shown: DataFrame) -> DataFrame:
    """Accounts that appear in or disappear from a login's snapshots.

    ``shown`` has distinct ``login_id, m, accountId``: the accounts of each month
    ``m`` and, for every month with a snapshot, a row whose account is null. A month is
    compared with the login's latest earlier month that has a snapshot."""
    per_login = Window.partitionBy("login_id").orderBy("m")
    months = shown.where(F.col("accountId").isNull()).select(
        "login_id", "m", F.lag("m").over(per_login).alias("before"), F.lead("m").over(per_login).alias("after")
    )
    per_account = Window.partitionBy("login_id", "accountId").orderBy("m")
    seen = shown.where(F.col("accountId").isNotNull()).withColumns(
        {"seen_before": F.lag("m").over(per_account), "seen_after": F.lead("m").over(per_account)}
    )
    new = F.when(F.col("before").isNotNull() & ~F.col("seen_before").eqNullSafe(F.col("before")), F.col("m"))
    gone = F.when(F.col("after").isNotNull() & ~F.col("seen_after").eqNullSafe(F.col("after")), F.col("after"))
    changes = F.array(
        F.struct(new.alias("at"), F.lit("appeared").alias("change")), F.struct(gone.alias("at"), F.lit("disappeared").alias("change"))
    )
    rows = seen.join(months, ["login_id", "m"]).select("login_id", "accountId", F.inline(changes)).where(F.col("at").isNotNull())
    return rows.select("login_id", *calendar_month("at"), "accountId", "change")


def login_account_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that appeared or disappeared per login and month of fetch."""
    ids = F.transform(A.payload_accounts("payload"), lambda e: F.try_variant_get(e, "$.accountId", "string"))
    marked = F.array_distinct(F.concat(F.array(F.lit(None).cast("string")), ids))
    rows = landed_with_login(spark, tables_dir).select(
        "login_id", month_number("fetched_at", spark).alias("m"), F.explode(marked).alias("accountId")
    )
    return account_churn(written(rows.distinct(), "accounts_shown"))


# ---------------------------------------------------------------- month ends


def month_end_portfolio(latest: DataFrame) -> DataFrame:
    """Accounts and their total value per login at the end of every month.

    ``latest`` has one row per account and month ``m`` with a snapshot: the login and
    value as of that month's end. A row adds its account and value to its login in that
    month and takes them away in the month of the account's next row. The running sums of these
    changes are the month-end totals, so no account is repeated for months without news."""
    last = latest.select(F.max("m")).scalar()
    until = F.lead("m").over(Window.partitionBy("accountId").orderBy("m"))
    changes = F.array(
        F.struct("m", F.lit(1).alias("n"), F.lit(1).alias("fresh"), F.col("value").alias("v")),
        F.struct(F.col("until").alias("m"), F.lit(-1).alias("n"), F.lit(0).alias("fresh"), (-F.col("value")).alias("v")),
    )
    rows = latest.withColumn("until", until).select("login_id", F.inline(changes)).where(F.col("m").isNotNull())
    per_month = rows.groupBy("login_id", "m").agg(F.sum("n").alias("n"), F.sum("fresh").alias("fresh"), F.sum("v").alias("v"))
    w = Window.partitionBy("login_id").orderBy("m")
    totals = per_month.select(
        "login_id", "m", "fresh", F.sum("n").over(w).alias("n_accounts"), F.sum("v").over(w).cast(A.MONEY_SUM).alias("total_value"),
        F.coalesce(F.lead("m").over(w) - 1, last).alias("through"),
    )
    filled = totals.where(F.col("n_accounts") > 0).select("*", F.explode(F.sequence("m", "through")).alias("at"))
    carried = F.col("n_accounts") - F.when(F.col("at") == F.col("m"), F.col("fresh")).otherwise(0)
    return filled.select(*calendar_month("at"), "login_id", "n_accounts", carried.alias("n_carried"), "total_value")


def login_month_end_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value of each login's accounts at every month end, at their latest known value."""
    rows = A.silver_elements(landed_with_login(spark, tables_dir), ["fetch_id", "login_id", "fetched_at", "position"])
    rows = rows.where(A.required_present() & F.col("accountId").isNotNull() & F.col("marketValueUSD").isNotNull())
    order = F.struct("fetched_at", "fetch_id", -F.col("position"))
    latest = rows.groupBy("accountId", month_number("fetched_at", spark).alias("m")).agg(
        F.max_by(F.struct("login_id", A.cents("marketValueUSD").alias("value")), order).alias("r")
    )
    return month_end_portfolio(written(latest.select("accountId", "m", "r.*"), "account_months"))
