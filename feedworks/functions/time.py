"""Column functions for UTC calendar fields and snapshot names.

Spark renders timestamps in the session time zone. These helpers shift an
instant to its UTC wall-clock time first, so dates, months and names are the
same whatever ``spark.sql.session.timeZone`` the cluster uses.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Prefix of a bronze snapshot name; the fetch time in UTC follows it.
SNAPSHOT_PREFIX = "accounts_raw_"
# UTC fetch time inside a snapshot name: no colons, six fraction digits.
SNAPSHOT_TIME_FORMAT = "yyyyMMdd'T'HHmmssSSSSSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone") or "UTC"


def utc_wall_clock(ts: Column | str, spark: SparkSession) -> Column:
    """The instant ``ts`` as a timestamp whose rendering is its UTC time."""
    tz = session_time_zone(spark)
    c = _col(ts)
    return c if tz in ("UTC", "Etc/UTC", "Z", "+00:00") else F.to_utc_timestamp(c, tz)


def utc_date(ts: Column | str, spark: SparkSession) -> Column:
    return F.to_date(utc_wall_clock(ts, spark))


def utc_year(ts: Column | str, spark: SparkSession) -> Column:
    return F.year(utc_wall_clock(ts, spark))


def utc_month(ts: Column | str, spark: SparkSession) -> Column:
    return F.month(utc_wall_clock(ts, spark))



def snapshot_name(ts: Column | str, spark: SparkSession, prefix: str = SNAPSHOT_PREFIX) -> Column:
    """Name of a landed snapshot: the prefix and the UTC fetch time."""
    return F.concat(F.lit(prefix), F.date_format(utc_wall_clock(ts, spark), SNAPSHOT_TIME_FORMAT))


def batch_date_from_path(path: Column | str) -> Column:
    """The date in a path's ``yyyy/mm/dd`` segments, or null."""
    m = F.regexp_extract(_col(path), r"(?:^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})(?:/|$)", 0)
    digits = F.regexp_replace(m, r"[^0-9]", "")
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def run_stamp() -> datetime:
    """Start time of a job run, captured once so that every output of the
    run carries the same processing stamp."""
    return datetime.now(timezone.utc)


def stamp_literal(stamp: datetime | None) -> Column:
    return F.lit(stamp if stamp is not None else run_stamp()).cast("timestamp")
