"""Remove passages that repeat earlier text, found by sorting suffixes.

A byte goes if it lies in a string of ``length`` bytes that also starts
earlier in the corpus. All such strings are found, at any offset:

1. Every window of ``length`` bytes has an anchor, the k-gram with the smallest
   hash. Neighbouring windows with one anchor form a run. Equal windows have equal
   anchors, so only runs whose anchor occurs again can repeat.
2. A run that is equal to an earlier one goes as a whole. Runs are equal if their
   lengths and 128-bit BLAKE2 digests are, for which no two different texts are known.
3. The different runs of an anchor are compared window by window. Their
   suffixes are sorted by merging, and two suffixes are compared by a binary search
   for their common extension over prefix hashes. Neighbours that agree over
   the full length are verified byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedworks.llm.storage import stored
from feedworks.llm.text_bytes import PrefixHash, blocks, mix

LENGTH = 100
GRAM = 32
#: Anchors with more different runs than this are compared by grouping their windows, which any number of tasks can share.
MAX_RUNS_SORTED = 2_000
#: Suffixes that are sorted at once, about.
SORTED_AT_ONCE = 500_000

_PLACE = np.uint64(0xFFFFFFFF)


def _sliding_min(a: np.ndarray, width: int) -> np.ndarray:
    n = 1
    while 2 * n <= width:
        a = np.minimum(a[:-n], a[n:])
        n *= 2
    return np.minimum(a[: len(a) - (width - n)], a[width - n :]) if n < width else a


def _text_runs(starts: np.ndarray, data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows in one block: document, first window, number of windows, anchor, and the two halves of the digest of the run's bytes."""
    n = len(data) - length + 1
    if n <= 0:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.int64, np.int64))
    grams = mix(PrefixHash(data).sliding(gram))
    # the leftmost smallest gram: half of the hash, then the place
    ranked = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    place = _sliding_min(ranked, length - gram + 1) & _PLACE
    doc = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    inside = doc[:n] == doc[length - 1 :]
    new = np.r_[True, (place[1:] != place[:-1]) | (doc[1:n] != doc[: n - 1]) | (inside[1:] != inside[:-1])]
    first = np.flatnonzero(new)
    end = np.r_[first[1:], n]
    first, end = first[inside[first]], end[inside[first]]
    view = memoryview(np.ascontiguousarray(data))
    digests = b"".join([blake2b(view[x:y], digest_size=16).digest() for x, y in zip(first.tolist(), (end - 1 + length).tolist())])
    halves = np.frombuffer(digests, np.int64).reshape(-1, 2)
    return doc[first], first - starts[doc[first]], end - first, grams[place[first].astype(np.int64)], halves[:, 0], halves[:, 1]


_RUNS = "id long, start int, windows int, anchor long, run long, run2 long, known boolean"


def _joined(id_: np.ndarray, start: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join runs that follow each other. They get their document as anchor, as known runs need not meet."""
    order = np.lexsort((start, id_))
    id_, start, end = id_[order], start[order], (start + windows)[order]
    first = np.flatnonzero(np.r_[True, (id_[1:] != id_[:-1]) | (start[1:] != end[:-1])][: len(id_)])
    last = np.r_[first[1:], len(id_)][: len(first)] - 1
    return id_[first], start[first], end[last] - start[first], id_[first].astype(np.uint64), id_[first], id_[first]


def _run_rows(id_, start, windows, anchor, run, run2, known: bool) -> pa.RecordBatch:
    columns = [id_, start.astype(np.int32), windows.astype(np.int32), anchor.view(np.int64), run, run2, np.full(len(id_), known)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "start", "windows", "anchor", "run", "run2", "known"])


def _scan_runs(length: int, gram: int):
    """Runs of each text. Of equal runs in one batch only the first is compared
    with other batches; the others are ``known`` to repeat and join to long runs."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            parts = []
            for row, starts, data in blocks(batch.column(1)):
                doc, *rest = _text_runs(starts, data, length, gram)
                parts.append((ids[doc + row], *rest))
            if not parts:
                continue
            id_, start, windows, anchor, run, run2 = map(np.concatenate, zip(*parts))
            order = np.lexsort((start, id_, windows, run2, run, anchor))
            id_, start, windows, anchor, run, run2 = (x[order] for x in (id_, start, windows, anchor, run, run2))
            same = [x[1:] == x[:-1] for x in (anchor, run, run2, windows)]
            known = np.r_[False, np.logical_and.reduce(same)][: len(id_)]
            new = ~known
            yield _run_rows(id_[new], start[new], windows[new], anchor[new], run[new], run2[new], False)
            yield _run_rows(*_joined(id_[known], start[known], windows[known]), True)

    return scan


class SuffixSorter:
    """Sorts windows of a text by their bytes, equal ones by the order of ``seat``.

    Windows come in buckets that agree in their first eight bytes. Within each
    bucket sorted blocks are merged in pairs, all buckets at once: a window's place is
    its place in its own block plus its rank in the other block.
    """

    def __init__(self, data: np.ndarray, length: int):
        self.data, self.length, self.hashes = data, length, PrefixHash(data)
        self.words = np.ndarray(max(0, len(data) - 7), "<u8", np.ascontiguousarray(data), strides=(1,))
        self.steps = [1 << b for b in reversed(range(length.bit_length()))]

    def common(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Length of the common extension of two suffixes, up to ``length``."""
        same = np.zeros(len(x), np.int64)
        for step in self.steps:
            fits = same + step <= self.length
            a, b = x + same, y + same
            enda, endb = np.where(fits, a + step, a), np.where(fits, b + step, b)
            same += step * (fits & (self.hashes.of(a, enda) == self.hashes.of(b, endb)))
        return same

    def equal(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether two windows hold the same bytes."""
        same = np.ones(len(x), bool)
        for at in [*range(0, self.length - 8, 8), self.length - 8]:
            same &= self.words[x + at] == self.words[y + at]
        return same

    def less(self, x: np.ndarray, y: np.ndarray, seat_x: np.ndarray, seat_y: np.ndarray) -> np.ndarray:
        same = self.common(x, y)
        whole = same == self.length
        at = np.where(whole, 0, same)
        return np.where(whole, seat_x < seat_y, self.data[x + at] < self.data[y + at])

    def sort(self, at: np.ndarray, seat: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        """Order of the windows at ``at``; ``bucket`` numbers are ascending."""
        first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        size = np.diff(np.r_[first, len(bucket)])
        low, count = np.repeat(first, size), np.repeat(size, size)
        order, width = np.arange(len(at)), 1
        while width < size.max(initial=0):
            place = np.flatnonzero(count > width)
            start, many = low[place], count[place]
            offset = place - start
            block = offset // width
            other = (block ^ 1) * width
            lo, hi = np.minimum(other, many), np.minimum(other + width, many)
            base, me = lo.copy(), order[place]
            while (open_ := np.flatnonzero(lo < hi)).size:
                middle = (lo[open_] + hi[open_]) // 2
                rival, own = order[start[open_] + middle], me[open_]
                under = self.less(at[rival], at[own], seat[rival], seat[own])
                lo[open_] = np.where(under, middle + 1, lo[open_])
                hi[open_] = np.where(under, hi[open_], middle)
            target = start + (block // 2) * 2 * width + (offset - block * width) + (lo - base)
            order[target] = me
            width *= 2
        return order


def repeated_windows(anchor: np.ndarray, id_: np.ndarray, start: np.ndarray, texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """``(id, from, to)`` of the bytes in windows that also occur earlier in a run with the same anchor."""
    (_, bounds, data), = blocks(texts, 1 << 62)
    windows = np.diff(bounds) - length + 1
    run = np.repeat(np.arange(len(windows)), windows)
    offset = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
    at, sorter = bounds[run] + offset, SuffixSorter(data, length)
    head, key = sorter.words[at], anchor[run]
    order = np.lexsort((head, key))
    new = np.r_[True, (key[order][1:] != key[order][:-1]) | (head[order][1:] != head[order][:-1])]
    bucket = np.cumsum(new)
    several = np.bincount(bucket)[bucket] > 1
    order, bucket = order[several], bucket[several]
    seat = np.empty(len(run), np.int64)
    seat[np.lexsort((start[run] + offset, id_[run]))] = np.arange(len(run))
    order = order[sorter.sort(at[order], seat[order], bucket)]
    x, y = order[:-1], order[1:]
    alike = np.flatnonzero(bucket[1:] == bucket[:-1])
    alike = alike[sorter.equal(at[x[alike]], at[y[alike]])]
    repeats = np.zeros(len(run), bool)
    repeats[y[alike]] = True
    edge = np.diff(np.r_[0, repeats.astype(np.int8), 0])
    cut = np.flatnonzero(np.r_[False, run[1:] != run[:-1]] & repeats & np.r_[False, repeats[:-1]])
    begin, end = np.sort(np.r_[np.flatnonzero(edge == 1), cut]), np.sort(np.r_[np.flatnonzero(edge == -1), cut]) - 1
    owner = run[begin]
    return id_[owner], start[owner] + offset[begin], start[owner] + offset[end] + length


def _compare_runs(length: int):
    def found(table: pa.Table) -> pa.RecordBatch:
        anchor, id_, start = (table.column(c).to_numpy() for c in ("anchor", "id", "start"))
        spans = repeated_windows(anchor, id_, start.astype(np.int64), table.column("bytes").combine_chunks(), length)
        return pa.RecordBatch.from_arrays([pa.array(s.astype(np.int64)) for s in spans], names=["id", "from", "to"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            if held.num_rows * (length - GRAM) // 2 < SORTED_AT_ONCE:
                continue
            anchor = held.column("anchor").to_numpy()
            ends = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
            done = 0
            while len(ends) and ends[-1] > done:  # whole anchors, a bounded number of runs at a time
                cut = int(ends[max(np.searchsorted(ends, done, side="right"), np.searchsorted(ends, done + MAX_RUNS_SORTED, side="right") - 1)])
                yield found(held.slice(done, cut - done))
                done = cut
            held = held.slice(done)
        if held is not None and held.num_rows:
            yield found(held)

    return scan


def _windows_seen_before(runs: DataFrame, length: int) -> DataFrame:
    """As ``repeated_windows``, for anchors with very many runs: equal windows meet in an aggregate."""
    offsets = F.explode(F.sequence(F.lit(0), F.length("bytes") - length)).alias("offset")
    windows = runs.select("id", "start", "bytes", offsets).select(
        "id", (F.col("start") + F.col("offset")).cast("long").alias("from"), F.expr(f"substring(bytes, offset + 1, {length})").alias("window")
    )
    first = windows.groupBy("window").agg(F.min(F.struct("id", "from")).alias("first"))
    return windows.join(first, "window").where(F.struct("id", "from") > F.col("first")).select("id", "from", (F.col("from") + length).alias("to"))


def _repeated_runs(runs: DataFrame) -> DataFrame:
    """Runs whose anchor occurs again: whether each is the ``first`` of its equals, and how many ``different`` ones its anchor has."""
    anchor = Window.partitionBy("anchor", "known")
    equal = Window.partitionBy("anchor", "known", "run", "run2", "windows").orderBy("id", "start")
    return (
        runs.repartition("anchor", "known")  # serves both windows, which would otherwise shuffle all runs once each
        .withColumn("first", (F.rank().over(equal) == 1) & ~F.col("known"))
        .withColumns({"total": F.count("*").over(anchor), "different": F.count_if("first").over(anchor)})
        .where("known or total > 1")
        .select("id", "start", "windows", "anchor", "first", "different")
    )


def repeated_spans(docs: DataFrame, length: int = LENGTH, max_runs_sorted: int = MAX_RUNS_SORTED) -> DataFrame:
    """``(id, from, to)``: byte ranges of ``docs`` (``id, bytes``) that repeat earlier text. Ranges may overlap."""
    runs = stored(_repeated_runs(docs.mapInArrow(_scan_runs(length, GRAM), _RUNS)), "repeated-runs")
    whole = runs.where(~F.col("first")).select(
        "id", F.col("start").cast("long").alias("from"), (F.col("start") + F.col("windows") + F.lit(length - 1)).cast("long").alias("to")
    )
    contested = (
        runs.where("first and different > 1")
        .join(docs, "id")
        .select("anchor", "id", "start", "different", F.expr(f"substring(bytes, start + 1, windows + {length - 1})").alias("bytes"))
    )
    contested = stored(contested, "contested-runs")
    sorted_ = (
        contested.where(F.col("different") <= max_runs_sorted)
        .select("anchor", "id", "start", "bytes")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_compare_runs(length), "id long, from long, to long")
    )
    grouped = _windows_seen_before(contested.where(F.col("different") > max_runs_sorted), length)
    return whole.unionAll(sorted_).unionAll(grouped)


def _merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for begin, end in sorted((s["from"], s["to"]) for s in spans or ()):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, kept = [], []
        for text, found in zip(batch.column("bytes"), batch.column("found").to_pylist(), strict=True):
            data, merged, at, parts = text.as_py() or b"", _merged(found), 0, []
            for begin, end in merged:
                parts.append(data[at:begin])
                at = end
            kept.append(b"".join([*parts, data[at:]]))
            spans.append([{"from": b, "to": e} for b, e in merged])
        kind = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, kind), pa.array(kept, pa.binary())], names=["id", "removed", "kept"])


def remove_repeats(
    docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text", max_runs_sorted: int = MAX_RUNS_SORTED
) -> DataFrame:
    """``(id, removed, kept)`` per document.

    ``removed`` lists the maximal byte ranges that repeat earlier text and
    ``kept`` holds the other bytes, which need not be valid UTF-8 on their own.
    Earlier means a smaller id, or an earlier place in the same document.
    Null texts are empty. Ids are integers; a null id comes first. Rows that
    share an id are one document: the smallest of their texts. Other columns are ignored.
    """
    least = -(1 << 63)
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(least)).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("bytes"),
    )
    if not texts.groupBy("id").count().where("count > 1").isEmpty():
        texts = texts.groupBy("id").agg(F.min("bytes").alias("bytes"))
    spans = repeated_spans(texts, length, max_runs_sorted).groupBy("id").agg(F.collect_list(F.struct("from", "to")).alias("found"))
    cut = texts.join(spans, "id", "left").mapInArrow(
        _cut, "id long, removed array<struct<from: long, to: long>>, kept binary"
    )
    return cut.withColumn("id", F.nullif("id", F.lit(least)))


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What repeats earlier text in every document, and a digest of the rest."""
    cut = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"])
    return cut.select(
        F.col("id").alias("doc_id"),
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
