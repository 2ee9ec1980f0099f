"""Tables written in the middle of a job, in the folder all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from feedworks.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return it read back.

    What follows reads the files instead of running the plan again, also after
    the loss of executors. Each call writes to a new folder below the one named
    by ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    path = work_dir(spark, "steps", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
