"""Shards of nearly equal size from sampled splitters.

Records are ordered by key and cut into shards of equal bytes. No task sorts
the whole table: splitters drawn from a sample divide the keys into ranges,
ranges that turn out too large are divided again, and exact totals per range
say where in the global order each record lies.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedworks.llm.storage import stored

SHARDS = 40
#: Sampled records per range; more make the ranges more even.
OVERSAMPLING = 16
#: A range is divided again if it holds over so many times its share.
SLACK = 2.0
RECORD_OVERHEAD = 16

#: A record's place in the global order: key, then a hash and a row number that part equal keys.
_ORDER = ["key", "tie", "row"]


def _place(key, tie: int, row: int) -> tuple:
    return (key is not None, key, tie, row)


def _with_ranges(records: DataFrame, splitters: list[tuple]) -> DataFrame:
    """Add ``range``: how many splitters are not above the record."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = zip(*(batch.column(c).to_pylist() for c in _ORDER), strict=True)
            found = pa.array([bisect_right(splitters, _place(*p)) for p in places], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, "range"])

    return records.mapInArrow(assign, records.withColumn("range", F.lit(0)).schema)


def sampled_splitters(records: DataFrame, ranges: int) -> tuple[list[tuple], dict[int, int]]:
    """Splitters for about ``ranges`` ranges of equal size, and each range's size.

    ``records`` has ``key, tie, row, size``. A record is drawn with a chance in
    proportion to its size, by a fixed hash. The driver receives about
    ``ranges * OVERSAMPLING`` sampled places, however many records there are.
    Ranges over ``SLACK`` times their share are sampled again and divided.
    """
    total = records.agg(F.sum("size")).first()[0] or 0
    share, splitters = max(1, total // ranges), []
    sizes = {0: total}
    for turn in range(8):
        full = {r: s for r, s in sizes.items() if s > (SLACK if turn else 1) * share}
        if not full:
            break
        chance = F.pmod(F.xxhash64("key", "tie", "row", F.lit(turn)), F.lit(1 << 40)) / float(1 << 40)
        drawn = (
            _with_ranges(records, splitters)
            .where(F.col("range").isin(list(full)) & (chance < F.col("size") * (OVERSAMPLING / share)))
            .select("range", *_ORDER)
            .collect()
        )
        by_range: dict[int, list[tuple]] = {}
        for r in drawn:
            by_range.setdefault(r["range"], []).append(_place(r["key"], r["tie"], r["row"]))
        for r, places in by_range.items():
            parts = max(2, -(-full[r] // share))
            places.sort()
            splitters += [places[i * len(places) // parts] for i in range(1, parts)]
        splitters = sorted(set(splitters))
        measured = _with_ranges(records, splitters).groupBy("range").agg(F.sum("size").alias("size")).collect()
        sizes = {r["range"]: r["size"] for r in measured}
    return splitters, sizes


def range_number(key: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are not above an integer key.

    Bounds are looked up in two short steps, so that thousands of ranges cost little per row.
    """
    if not bounds:
        return F.lit(0)
    step = math.isqrt(len(bounds)) + 1
    parts = [np.array(bounds[i : i + step], np.int64) for i in range(0, len(bounds), step)]
    part = F.size(F.filter(F.lit(np.array([p[0] for p in parts])), lambda b: b <= key))
    inside = F.element_at(F.array(*map(F.lit, parts)), F.greatest(part, F.lit(1)))
    return F.when(part == 0, 0).otherwise((part - 1) * step + F.size(F.filter(inside, lambda b: b <= key)))


def shard_by_bytes(
    docs: DataFrame,
    shards: int = SHARDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    records_per_range: int = 500_000,
) -> DataFrame:
    """``(id, size, text_crc32, shard, slot)`` for every row of ``docs``.

    Rows are ordered by id and cut into ``shards`` runs whose sizes differ by
    no more than a record. ``size`` is the UTF-8 length of the text plus 16;
    ``slot`` counts a shard's rows from 0 without gaps. A null text has no
    bytes. Null ids come first. Equal ids are ordered by size and checksum and
    may lie on both sides of a cut. With fewer rows than shards some
    shards stay empty, as all do for an empty table. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("key"),
        (F.octet_length(text) + F.lit(RECORD_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    records = stored(
        rows.select("*", F.xxhash64("size", "text_crc32").alias("tie"), F.monotonically_increasing_id().alias("row")),
        "record-sizes",
    )
    splitters, sizes = sampled_splitters(records, max(4 * shards, -(-records.count() // records_per_range)))
    total, before, offsets = max(1, sum(sizes.values())), 0, []
    for r in range(len(splitters) + 1):
        offsets.append((r, before))
        before += sizes.get(r, 0)
    starts = records.sparkSession.createDataFrame(offsets, "range int, start long")

    in_range = Window.partitionBy("range").orderBy(*_ORDER)
    middle = F.col("start") + F.col("upto") - F.col("size") / 2
    placed = stored(
        _with_ranges(records, splitters)
        .withColumns({"upto": F.sum("size").over(in_range), "place": F.row_number().over(in_range)})
        .join(starts, "range")
        .withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / total)).cast("int"))
        .select("key", "size", "text_crc32", "range", "place", "shard"),
        "placed-records",
    )
    pieces = placed.groupBy("shard", "range").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    earlier = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        "shard", "range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")
    )
    return placed.join(pieces, ["shard", "range"]).select(
        F.col("key").alias("id"), "size", "text_crc32", "shard", (F.col("place") + F.col("shift")).alias("slot")
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document in 40 shards of equal bytes."""
    placed = shard_by_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return placed.select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def with_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with a ``shard`` column, which replaces one of that name.

    Rows that share an id, or have none, go to the first of their shards together.
    """
    placed = shard_by_bytes(docs, shards, id_col).groupBy("id").agg(F.min("shard").alias("shard"))
    own = [docs[c] for c in docs.columns if c != "shard"]
    return docs.join(placed, docs[id_col].eqNullSafe(placed["id"])).select(*own, placed["shard"])
