"""Largest fall of an account's market value from an earlier peak.

The peak at a snapshot is a running maximum over the account's whole history. An account
may hold a third of all snapshots, so the running maximum is taken inside each hour first.
The peak before an hour comes from a window over one row per account and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.plans import accounts as A
from feedworks.sinks.tables import written


def max_drawdowns(values: DataFrame) -> DataFrame:
    """One row per account: ``max_fall`` as a share of the peak, and when and at which
    values the peak and the low were.

    ``values`` has ``accountId, fetched_at, fetch_id, position, value`` with positive values.
    Of equal falls the first counts, and of equal peaks the first. An account that never fell
    has a fall of 0 and nulls."""
    order = ["fetched_at", "fetch_id", "position"]
    # The greatest value wins; of equal ones, that with the greatest negated time, the earliest.
    point = F.struct("value", (-F.unix_micros("fetched_at")).alias("before"), F.col("fetched_at").alias("at"))
    sliced = values.withColumns({"hour": F.date_trunc("hour", "fetched_at"), "point": point})
    hours = sliced.groupBy("accountId", "hour").agg(F.max("point").alias("top"))
    earlier = Window.partitionBy("accountId").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("accountId", "hour", F.max("top").over(earlier).alias("peak_before"))
    in_hour = F.max("point").over(Window.partitionBy("accountId", "hour").orderBy(*order))
    peaks = sliced.withColumn("peak_in_hour", in_hour).join(hours, ["accountId", "hour"])
    rows = peaks.withColumn("peak", F.greatest("peak_before", "peak_in_hour"))
    rows = rows.withColumn("fall", (F.col("peak.value") - F.col("value")) / F.col("peak.value"))
    first_low = F.struct((-F.col("fall")).alias("fall"), *order)
    worst = rows.groupBy("accountId").agg(F.min_by(F.struct("fall", "peak", "fetched_at", "value"), first_low).alias("w"))
    fell = F.col("w.fall") > 0
    return worst.select(
        "accountId",
        F.col("w.fall").alias("max_fall"),
        F.when(fell, F.col("w.peak.at")).alias("peak_at"),
        F.when(fell, F.col("w.peak.value")).alias("peak_value"),
        F.when(fell, F.col("w.fetched_at")).alias("low_at"),
        F.when(fell, F.col("w.value")).alias("low_value"),
    )


def account_max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much an investor could have lost in each account. A closed account reports 0,
    which is no loss, so only positive values count."""
    value = F.col("marketValueUSD")
    valued = A.keyed_snapshots(spark, tables_dir).where((value > 0) & (value < float("inf")))
    rows = valued.select("accountId", F.col("processed_at").alias("fetched_at"), "fetch_id", "position", value.alias("value"))
    return max_drawdowns(written(rows, "account_values"))
