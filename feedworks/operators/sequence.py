"""Ordered runs per key ("gaps and islands") that stay skew-safe.

A change history needs each row's predecessor in key order. A window over
the whole key would put every row of a hot key (an account fetched a
million times, a VIN decoded in every file) into one task. Instead:

1. rows are split by ``(key, bucket)``, where the bucket is a coarse,
   order-compatible slice such as the hour or the feed file; a window inside each
   slice finds the predecessor of every row but the slice's first;
2. the last row of every slice (its number is the slice's row count) gives
   the next non-empty slice's first row its predecessor, and the number of
   rows before the slice and in the whole key;
3. only rows that start a run are kept; a window over those (one row per
   change, not per snapshot) closes each run at the next one's start.

Every window therefore sees at most one slice of one key, or one row per
slice or per change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def runs(
    df: DataFrame,
    key: list[str],
    order: list[Column],
    order_names: list[str],
    values: list[str],
    bucket: Column,
) -> DataFrame:
    """One row per maximal run of consecutive rows (in ``order`` within
    ``key``) whose ``values`` are equal, null equal to null.

    ``bucket`` must not decrease along ``order``. Returns ``key``, the
    ``order_names`` columns of the run's first row, ``values``,
    ``run_no`` (1-based), ``n_rows``, ``next_start`` (the first
    ``order_names[0]`` of the next run, null for the last run) and ``prev_end`` (the
    last ``order_names[0]`` of the run before, null for the first run).
    """
    vals = F.struct(*[F.col(v) for v in values])
    row = F.struct(F.col(order_names[0]).alias("at"), vals.alias("values"))
    t = df.select(*key, *[o.alias(n) for o, n in zip(order, order_names)], *values, bucket.alias("_b"))
    in_slice = Window.partitionBy(*key, "_b").orderBy(*[F.col(n) for n in order_names])
    t = t.withColumns({
        "_rn": F.row_number().over(in_slice),
        "_prev": F.lag(row).over(in_slice),
        "_more": F.lead(F.lit(True)).over(in_slice),
    })

    summary = t.where(F.col("_more").isNull()).select(*key, "_b", F.col("_rn").cast("long").alias("_n"), row.alias("_last"))
    across = Window.partitionBy(*key).orderBy("_b")
    summary = summary.select(
        *key,
        "_b",
        F.lag("_last").over(across).alias("_prev_last"),
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy(*key)).alias("_total"),
    )
    j = t.join(summary, [*key, "_b"])
    prev = F.when(F.col("_rn") == 1, F.col("_prev_last")).otherwise(F.col("_prev"))
    starts = j.where(prev.isNull() | ~vals.eqNullSafe(prev["values"])).select(
        *key, *order_names, *values, (F.col("_before") + F.col("_rn")).alias("_ord"), "_total", prev["at"].alias("prev_end")
    )
    per_key = Window.partitionBy(*key).orderBy("_ord")
    out = starts.select(
        *key,
        *order_names,
        *values,
        F.row_number().over(per_key).cast("int").alias("run_no"),
        (F.coalesce(F.lead("_ord").over(per_key), F.col("_total") + 1) - F.col("_ord")).alias("n_rows"),
        F.lead(order_names[0]).over(per_key).alias("next_start"),
        "prev_end",
    )
    return out


def merge_history(existing: DataFrame | None, fresh: DataFrame, key: list[str]) -> DataFrame:
    """Merge recomputed versions into a history table: every version of a
    key present in ``fresh`` is replaced (its open version closed, new ones
    inserted); other keys keep their rows untouched."""
    if existing is None:
        return fresh
    kept = existing.join(fresh.select(*key).distinct(), key, "left_anti")
    return kept.unionByName(fresh.select(*existing.columns))


def touched_rows(rows: DataFrame, key: list[str], mark: str, high_water) -> DataFrame:
    """All rows of the keys that have a row at or beyond ``high_water`` in
    column ``mark`` (every row when there is no mark yet). Recomputing runs over
    these keys' whole rows keeps a late row that falls inside an old
    version correct, and rows that share the mark's time may have landed after it."""
    if high_water is None:
        return rows
    keys = rows.where(F.col(mark) >= F.lit(high_water)).select(*key).distinct()
    return rows.join(keys, key, "left_semi")
