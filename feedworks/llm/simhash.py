"""SimHash near-duplicate detection over a Gray-ordered index.

A document's fingerprint has one bit per majority vote of its shingle hashes.
Fingerprints that differ in few bits are linked, and linked documents form
groups. Exact copies meet in one fingerprint, so large groups of copies cost
one index entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.components import component_roots, smallest_member
from feedworks.llm.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
FANOUT = 8
#: Pairs of index nodes that are compared at once.
FRONTIER = 1 << 20
#: Shingle hashes that are counted at once.
HASHES = 1 << 16


def fingerprint(text: bytes | None, width: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """The 64-bit SimHash of one UTF-8 text.

    Letters A to Z are lower-cased and words end at ASCII white space. Every
    run of ``width`` words is hashed, repeats included; a shorter text is one
    run. A bit is set if over half of the hashes have it. Null and blank texts
    have fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    total, ones = max(1, len(words) - width + 1), np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, total, HASHES):
        part = words[at : at + HASHES + width - 1] if total > 1 else words
        runs = map(b" ".join, zip(*(part[i:] for i in range(width)))) if total > 1 else [b" ".join(part)]
        hashes = np.array([digest(run, seed) for run in runs], np.dtype("<u8"))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fp)`` for every row; ``fp`` holds the 64 bits as a signed long."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), width) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(scan, f"id {kind}, fp long")


def _gray_rank(fp: np.ndarray) -> np.ndarray:
    """Position of each pattern in the sequence of Gray codes."""
    rank = fp.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Fingerprints in Gray order under a tree of shared bit patterns.

    ``groups`` keeps fingerprints apart that need not be compared. Level 0
    holds the fingerprints. Each node above covers up to ``FANOUT`` neighbours
    of one group and stores the bits they all share: a mask and the pattern.
    """

    def __init__(self, groups: np.ndarray, fps: np.ndarray):
        order = np.lexsort((_gray_rank(fps), groups))
        self.fps, group = fps[order], groups[order]
        self.levels = [(np.full(len(fps), ~np.uint64(0)), self.fps)]
        self.children: list[np.ndarray] = []
        while len(group) and (group[1:] == group[:-1]).any():
            first = np.r_[True, group[1:] != group[:-1]]
            start = np.flatnonzero(first)
            place = np.arange(len(group)) - np.repeat(start, np.diff(np.r_[start, len(group)]))
            child = np.flatnonzero(place % FANOUT == 0)
            mask, pattern = self.levels[-1]
            all_one = np.bitwise_and.reduceat(pattern & mask, child)
            all_zero = np.bitwise_and.reduceat(~pattern & mask, child)
            self.levels.append((all_one | all_zero, all_one))
            self.children.append(np.r_[child, len(group)])
            group = group[child]
        self.roots = len(group)

    def links(self, max_bits: int = MAX_BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of places in ``fps`` that differ in at most ``max_bits`` bits.

        The search descends over pairs of nodes. Bits that both nodes share
        and that differ are a lower bound for all pairs below, so whole groups
        drop out together.
        """
        root = np.arange(self.roots)
        todo = [(len(self.levels) - 1, root, root)]
        while todo:
            level, a, b = todo.pop()
            if len(a) > FRONTIER:
                todo += [(level, a[i : i + FRONTIER], b[i : i + FRONTIER]) for i in range(0, len(a), FRONTIER)]
                continue
            mask, pattern = self.levels[level]
            near = np.bitwise_count((pattern[a] ^ pattern[b]) & mask[a] & mask[b]) <= max_bits
            a, b = a[near], b[near]
            if level == 0:
                yield a[a != b], b[a != b]
                continue
            bounds = self.children[level - 1]
            for i, j in product(range(FANOUT), repeat=2):
                x, y = bounds[a] + i, bounds[b] + j
                real = (x < bounds[a + 1]) & (y < bounds[b + 1]) & (x <= y)
                if real.any():
                    todo.append((level - 1, x[real], y[real]))


def _band_keys(fp: Column, max_bits: int) -> Column:
    """Keys of which two fingerprints within ``max_bits`` bits share at least one.

    The 64 bits are cut into ``max_bits + 1`` parts, one of which must be equal
    in both. The other bits are cut the same way again, so that a key fixes
    about 28 of the 64 bits and few unrelated fingerprints share it.
    """
    parts = max_bits + 1
    keys = []
    for i in range(parts):
        own = [b for b in range(64) if b * parts // 64 == i]
        rest = [b for b in range(64) if b not in own]
        for j in range(parts):
            bits = own + [b for k, b in enumerate(rest) if k * parts // len(rest) == j]
            mask = sum(1 << b for b in bits)
            signed = mask - (1 << 64) if mask >> 63 else mask
            keys.append(F.struct(F.lit(i * parts + j).alias("band"), fp.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.explode(F.array(*keys))


def _local_links(max_bits: int):
    """Links inside each band key, as a spanning forest: at most one row per fingerprint."""

    def search(groups: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
        index = GrayIndex(groups, fps)
        label = component_roots(len(fps), index.links(max_bits))
        linked = np.flatnonzero(label != np.arange(len(fps)))
        ends = [pa.array(index.fps[x].view(np.int64)) for x in (linked, label[linked])]
        return pa.RecordBatch.from_arrays(ends, names=["a", "b"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        size = 0
        for batch in batches:
            held.append(tuple(batch.column(i).to_numpy() for i in range(3)))
            size += batch.num_rows
            if size >= 200_000:
                band, bits, fp = map(np.concatenate, zip(*held))
                change = np.flatnonzero((band[1:] != band[:-1]) | (bits[1:] != bits[:-1]))
                cut = change[-1] + 1 if len(change) else 0  # the last key may go on
                if cut:
                    yield search(_group_numbers(band[:cut], bits[:cut]), fp[:cut].view(np.uint64))
                held, size = [(band[cut:], bits[cut:], fp[cut:])], len(band) - cut
        if size:
            band, bits, fp = map(np.concatenate, zip(*held))
            yield search(_group_numbers(band, bits), fp.view(np.uint64))

    return scan


def _group_numbers(band: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return np.cumsum(np.r_[0, (band[1:] != band[:-1]) | (bits[1:] != bits[:-1])])


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(id, fp, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links of at
    most ``max_bits`` differing bits. Null and blank texts share fingerprint 0,
    which links like any other. Rows with a null id belong to the group of
    their fingerprint and never name it. Repeated rows stay; an empty table
    gives an empty one. Other columns are not looked at.
    """
    prints = stored(fingerprints(docs, id_col, text_col, width), "fingerprints")
    nodes = prints.groupBy("fp").agg(F.min("id").alias("least"))
    keyed = nodes.select(_band_keys(F.col("fp"), max_bits).alias("k"), "fp").select("k.band", "k.bits", "fp")
    links = keyed.repartition("band", "bits").sortWithinPartitions("band", "bits").mapInArrow(
        _local_links(max_bits), "a long, b long"
    )
    groups = smallest_member(nodes.select(F.col("fp").alias("node"), "least"), stored(links.distinct(), "links"))
    return prints.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "id", "fp", F.col("least").alias("component_id")
    )


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicate_groups(docs).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The row with the smallest id of each near-duplicate group; of rows with
    that id, one. Blank texts are one group. Rows without an id all stay."""
    groups = near_duplicate_groups(docs.where(F.col(id_col).isNotNull()), id_col)
    surplus = groups.where("id <> component_id").select(F.col("id").alias(id_col)).distinct()
    kept = docs.join(surplus, id_col, "left_anti").select(docs.columns)
    repeated = groups.groupBy("id").count().where("count > 1").select(F.col("id").alias(id_col))
    once = kept.join(repeated, id_col, "left_semi").select(docs.columns).dropDuplicates([id_col])
    return kept.join(repeated, id_col, "left_anti").select(docs.columns).unionAll(once)
