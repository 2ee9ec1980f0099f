"""Parallelism of CPU-heavy narrow work.

JSON decoding costs far more per byte than scanning. A large input arrives
as many file splits and is parsed in parallel as it is scanned. A small input may
be a single row group, which one task reads; the setting below spreads its lines first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Session setting: spread feed lines over this many partitions before parsing.
#: Unset, lines are parsed where they are scanned, without a shuffle.
PARSE_PARTITIONS_KEY = "spark.feedworks.parsePartitions"


def spread(df: DataFrame) -> DataFrame:
    """``df`` repartitioned round-robin if the session asks for it. Streams are left alone."""
    wanted = df.sparkSession.conf.get(PARSE_PARTITIONS_KEY, None)
    return df.repartition(int(wanted)) if wanted and not df.isStreaming else df
