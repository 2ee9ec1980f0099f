"""Near-duplicate texts by bottom-k sketches of their shingle sets.

Two texts are linked if their sets of word shingles have a Jaccard similarity of
``percent`` or more. One hash function orders all shingles, and a text's sketch
keeps its smallest hashes:

1. Texts with equal sets become one node, so copies cost nothing further.
2. Inverted lists bring nodes together. A list holds the nodes that retain the
   same few neighbouring values; one value alone would bring together all texts
   with a common passage. Linked texts share such a run, but for a chance below ``MISS``.
3. Every node is compared with the smallest node of each of its lists. That
   links most copies without looking at all pairs of them.
4. Nodes that share a list and are not connected yet are compared with each other.

Each comparison first estimates the similarity from the sketch of the union, and
then confirms the link on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil, comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.components import component_roots, smallest_member
from feedworks.llm.storage import stored
from feedworks.llm.text_bytes import mix

WORDS = 5
PERCENT = 80
#: Hashes kept in a sketch.
SKETCH = 96
#: Chance of missing a link, at the similarity where it is most likely.
MISS = 1e-9
#: Groups of up to this many nodes are compared by a join, larger ones in blocks of ``BLOCK``.
JOINED = 50
BLOCK = 1_000
#: Hashes by which nodes are compared in blocks: enough to settle most pairs, as near copies of one text are many.
FINE = 1_024
#: Word hashes that a task remembers.
REMEMBERED = 200_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_PAD = ~np.uint64(0)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: bytes | None, width: int, known: dict[bytes, int]) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words of a UTF-8 text.

    Letters A to Z are lower-cased and words end at ASCII white space. Fewer
    words than ``width`` are one run; without words the set is empty.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        runs = mix((runs + hashes[i : i + len(runs)]) * _STEP)
    return np.unique(runs)


def run_length(percent: int) -> int:
    """Neighbouring values that two small linked sets always share, 3 at most.

    The worst case is one differing value in the middle of the smallest union that allows it.
    """
    return max(1, min(3, ceil((ceil(100 / (100 - percent)) - 1) / 2)))


def values_listed(percent: int) -> int:
    """How many of the smallest values must enter lists so that a link is missed with a chance below ``MISS``."""
    same, run, count = percent / 100, run_length(percent), 0
    ends = [1.0] + [0.0] * (run - 1)  # chance of no full run so far, by the length of the current one
    while sum(ends) > MISS:
        ends = [sum(ends) * (1 - same), *(p * same for p in ends[:-1])]
        count += 1
    return count


def least_overlap(percent: int, size: int = SKETCH) -> int:
    """Values of a union's sketch that linked sets have in common, but for a chance below ``MISS``."""
    chance, p = 0.0, percent / 100
    for n in range(size + 1):
        chance += comb(size, n) * p**n * (1 - p) ** (size - n)
        if chance > MISS:
            return n
    return size


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """``(id, text_key, n, digest, sketch)`` of ``docs`` (``id, text_key, text``)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            sets = [shingle_set(t.as_py(), width, known) for t in batch.column("text")]
            sketches = [s[:SKETCH].view(np.int64) for s in sets]
            ends = np.cumsum([0, *map(len, sketches)], dtype=np.int32)
            columns = [
                batch.column("id"),
                batch.column("text_key"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sketches) if sketches else [], pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "text_key", "n", "digest", "sketch"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(scan, f"id {kind}, text_key binary, n long, digest binary, sketch array<long>")


def _padded(column: pa.ListArray) -> np.ndarray:
    """Sketches as rows of one matrix, filled up with the largest value."""
    size = column.value_lengths().to_numpy().astype(np.int64)
    out = np.full((len(size), SKETCH), _PAD)
    out[np.arange(SKETCH) < size[:, None]] = column.flatten().to_numpy().view(np.uint64)
    return out


def _likely(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sketches may belong to linked sets; exact if both sketches hold the whole sets."""
    union = np.sort(np.concatenate([a, b], axis=1), axis=1)
    twice = (union[:, 1:] == union[:, :-1]) & (union[:, 1:] != _PAD)
    rank = np.arange(1, 2 * SKETCH) - np.cumsum(twice, axis=1)
    common = (twice & (rank < SKETCH)).sum(axis=1)
    shared = twice.sum(axis=1)
    whole = np.maximum(n_a, n_b) <= SKETCH
    return np.where(whole, 100 * shared >= percent * (n_a + n_b - shared), common >= least_overlap(percent))


def _likely_pairs(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose similarity, estimated from the union's sketch, may suffice."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (_padded(batch.column(c)) for c in ("sketch_a", "sketch_b"))
            keep = _likely(a, b, batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy(), percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    def side(name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))

    near = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    sizes = pairs.join(nodes.select(F.col("node").alias("a"), F.col("n").alias("n_a")), "a")
    sizes = sizes.join(nodes.select(F.col("node").alias("b"), F.col("n").alias("n_b")), "b").where(near).select("a", "b")
    return sizes.join(side("b"), "b").join(side("a"), "a").mapInArrow(scan, "a long, b long")


def _full_sets(wanted: DataFrame, nodes: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """``(node, members)`` of the ``wanted`` nodes: their sorted shingle hashes, 8 bytes each, from one text per node."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            for node, text in zip(batch.column("node"), batch.column("text"), strict=True):
                one = pa.array([shingle_set(text.as_py(), width, known).tobytes()], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([node.as_py()], pa.int64()), one], names=["node", "members"])

    origin = nodes.join(wanted.distinct(), "node", "left_semi").select("node", "origin.*").alias("o")
    same = F.col("d.id").eqNullSafe(F.col("o.id")) & (F.col("d.text_key") == F.col("o.text_key"))
    texts = docs.alias("d").join(origin, same).select("node", "text").dropDuplicates(["node"])
    return stored(texts.mapInArrow(scan, "node long, members binary"), "shingle-sets")


def _confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that are links, judged on the full sets."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                a, b = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                shared = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = _full_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")), nodes, docs, width)
    one, other = (sets.select(F.col("node").alias(c), F.col("members").alias(f"set_{c}")) for c in "ab")
    return pairs.join(other, "b").join(one, "a").mapInArrow(scan, "a long, b long")


def _block_pairs(percent: int):
    """Pairs of two blocks of one group that are not connected and share enough of their ``FINE`` smallest hashes.

    These hashes settle whether smaller sets are linked. Such links are ``sure``, and a
    node gets at most one, to the first node that it is connected with.
    """

    def compare(table: pa.Table) -> pa.Table:
        node, comp, n, block = (table.column(c).to_numpy() for c in ("node", "comp", "n", "block"))
        left, right = (np.flatnonzero(block == table.column(c)[0].as_py()) for c in ("i", "j"))
        values = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("members")]
        row = np.repeat(np.arange(len(node)), [len(v) for v in values])
        _, place, count = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
        several = count[place] > 1
        row, place = row[several], (np.cumsum(count > 1) - 1)[place[several]]
        order = np.argsort(place, kind="stable")
        row, place = row[order], place[order]
        overlap = np.zeros((len(left), len(right)), np.float32)
        for begin in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
            part = slice(*np.searchsorted(place, [begin, begin + 4096]))
            has = np.zeros((len(node), 4096), np.float32)
            has[row[part], place[part] - begin] = 1
            overlap += has[left] @ has[right].T
        small, large = np.minimum.outer(n[left], n[right]), np.maximum.outer(n[left], n[right])
        enough = np.where(large <= FINE, 100 * overlap >= percent * (small + large - overlap), overlap >= least_overlap(percent, FINE))
        x, y = np.nonzero(enough & (comp[left][:, None] != comp[right]) & (100 * small >= percent * large))
        sure, x, y = (large <= FINE)[x, y], left[x], right[y]
        first = component_roots(len(node), [(x[sure], y[sure])])
        joined = np.flatnonzero(first != np.arange(len(node)))
        ends = np.sort([node[np.r_[first[joined], x[~sure]]], node[np.r_[joined, y[~sure]]]], axis=0)
        return pa.table({"a": ends[0], "b": ends[1], "sure": np.arange(len(ends[0])) < len(joined)})

    return compare


def _open_pairs(groups: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs of nodes in one of ``groups`` (``leader, node, comp``) that may be links and are not connected yet."""
    sizes = groups.groupBy("leader").agg(F.count("*").alias("size"), F.min("comp").alias("low"), F.max("comp").alias("high"))
    mixed = stored(groups.join(sizes.where("low < high").select("leader", "size"), "leader"), "open-groups")
    small, large = mixed.where(F.col("size") <= JOINED), mixed.where(F.col("size") > JOINED)
    other = small.select("leader", F.col("node").alias("b"), F.col("comp").alias("other"))
    joined = small.join(other, "leader").where("node < b and comp <> other").select(F.col("node").alias("a"), "b").distinct()
    likely = _likely_pairs(joined, nodes, percent)

    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    partner = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("partner")
    dealt = large.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int")).select("*", partner)
    dealt = dealt.withColumns({"i": F.least("block", "partner"), "j": F.greatest("block", "partner")})
    fine = _full_sets(large.select("node"), nodes, docs, width).select(
        "node", (F.length("members") / 8).cast("long").alias("n"), F.substring("members", 1, 8 * FINE).alias("members")
    )
    compared = dealt.join(fine, "node").groupBy("leader", "i", "j").applyInArrow(_block_pairs(percent), "a long, b long, sure boolean")
    return likely.withColumn("sure", F.lit(False)).unionAll(compared).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links. Null and blank
    texts have an empty set and are linked with nothing: their component is
    their own id. Rows with a null id belong to the group of their text and
    never name it. Repeated rows stay, an empty table gives an empty one, and
    other columns are not looked at.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    texts = texts.select("id", F.unhex(F.md5("text")).alias("text_key"), "text")
    sets = stored(_sets(texts, width), "sketches")
    nodes = sets.where("n > 0").groupBy("digest").agg(
        F.min("id").alias("least"), F.min(F.struct("id", "text_key")).alias("origin"), F.first("n").alias("n"), F.first("sketch").alias("sketch")
    )
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "sketch-nodes")

    run, listed = run_length(percent), F.slice("sketch", 1, values_listed(percent))
    first = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(listed) - run + 1))
    entries = nodes.select("node", F.explode(F.transform(first, lambda i: F.xxhash64(F.slice(listed, i, run)))).alias("key"))
    leaders = entries.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    groups = stored(entries.join(leaders, "key").select("leader", "node").distinct(), "sketch-groups")

    def links(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "likely-pairs")
        judged = _confirmed(pairs.where("not sure").select("a", "b"), nodes, texts, width, percent)
        return stored(pairs.where("sure").select("a", "b").unionAll(judged), "near-links")

    stars = groups.where("leader < node").select(F.col("leader").alias("a"), F.col("node").alias("b"))
    found = links(_likely_pairs(stars, nodes, percent).withColumn("sure", F.lit(False)))
    parts = smallest_member(nodes.select("node", F.col("node").alias("least")), found).withColumnRenamed("least", "comp")
    parts = stored(parts, "near-parts")
    rest = links(_open_pairs(groups.join(parts, "node"), nodes, texts, width, percent))
    for end in "ab":
        rest = rest.join(parts.select(F.col("node").alias(end), "comp"), end).drop(end).withColumnRenamed("comp", end)
    placed = nodes.select("digest", "node", F.col("least").alias("own")).join(parts, "node")
    whole = placed.groupBy("comp").agg(F.min("own").alias("least")).withColumnRenamed("comp", "node")
    members = smallest_member(whole, stored(rest.distinct(), "part-links")).withColumnRenamed("node", "comp")
    named = placed.join(members, "comp").select("digest", "least")
    return sets.join(named, "digest", "left").select(
        "id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id")
    )


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, and the one to keep of each."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=3, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
