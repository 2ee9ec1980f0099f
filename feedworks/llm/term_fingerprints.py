"""I-Match fingerprints over randomised lexicons.

Terms that are neither too common nor too rare make up the lexicon. A document's
distinct lexicon terms, in sorted order, are hashed once for each of several random subsets of
the lexicon. Small changes leave many of these hashes as they were.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from feedworks.llm.benchmark_overlap import words_of
from feedworks.llm.storage import stored
from feedworks.llm.text_bytes import blocks, mix, powers

#: Terms are counted in this many hashed slots (as a power of two), so the lexicon has a fixed size.
SLOT_BITS = 22
#: Inverse document frequencies, as natural logarithms, of terms in the lexicon.
MIN_IDF, MAX_IDF = 1.5, 9.0
#: Subsets hold one term in so many; there are SUBSETS of each kind, and no two of a kind share a term.
RATES = (32, 128, 512, 4096)
SUBSETS = 32
#: Hex digits of each subset's hash in a fingerprint.
DIGITS = 4
#: The finest kind of subset with at least this many non-empty ones decides how alike two fingerprints are.
MIN_FILLED = 8


def _terms(starts: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct lower-cased words of each document: ``(document, term hash)``, sorted."""
    doc, hashes, _ = words_of(starts, data)
    hashes = mix(hashes)
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.r_[True, (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])][: len(doc)]
    return doc[new], hashes[new]


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << SLOT_BITS, np.int32)
    for batch in batches:
        for _, starts, data in blocks(batch.column(0)):
            if len(data):
                np.add.at(total, _slot(_terms(starts, data)[1]), 1)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used].astype(np.int64))], names=["slot", "n"])


def fit_lexicon(docs: DataFrame, text_col: str = "text", min_idf: float = MIN_IDF, max_idf: float = MAX_IDF) -> np.ndarray:
    """Which hashed slots hold terms in the band, from all documents.

    The result has one bit per slot, packed: half a megabyte whatever the corpus.
    """
    total = docs.count()
    counts = docs.select(text_col).mapInArrow(_document_counts, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    idf = F.log(F.lit(float(max(1, total))) / F.col("n"))
    kept = stored(counts.where(idf.between(min_idf, max_idf)).select("slot"), "lexicon").toArrow()
    band = np.zeros(1 << SLOT_BITS, bool)
    band[kept.column("slot").to_numpy()] = True
    return np.packbits(band)


def _fingerprints(starts: np.ndarray, data: np.ndarray, band: np.ndarray) -> np.ndarray:
    """One row of subset hashes per document; 0 stands for a subset without terms."""
    docs = len(starts) - 1
    out = np.zeros((docs, len(RATES) * SUBSETS), np.uint64)
    if not len(data):
        return out.astype(">u2")
    doc, term = _terms(starts, data)
    kept = band[_slot(term)]
    doc, term = doc[kept], term[kept]
    for k, rate in enumerate(RATES):
        subset = (mix(term + np.uint64(k + 1)) % np.uint64(rate)).astype(np.int64)
        chosen = np.flatnonzero(subset < SUBSETS)
        cell = doc[chosen] * SUBSETS + subset[chosen]
        order = np.argsort(cell, kind="stable")  # terms stay sorted inside each subset
        cell, terms = cell[order], term[chosen][order]
        first = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]][: len(cell)])
        if not len(first):
            continue
        place = np.arange(len(cell)) - np.repeat(first, np.diff(np.r_[first, len(cell)]))
        hashed = np.add.reduceat(terms * powers(0x9E3779B97F4A7C15, place.max() + 1)[place], first)
        row, column = np.divmod(cell[first], SUBSETS)
        out[row, k * SUBSETS + column] = mix(hashed) % np.uint64(0xFFFF) + np.uint64(1)
    return out.astype(">u2")


def with_fingerprint(docs: DataFrame, lexicon: np.ndarray, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``text_col`` as hex digits, replacing a column of that name.

    Equal texts have equal fingerprints. Null and empty texts, and those without a term in the lexicon, have all zeros.
    Repeated rows stay; other columns are kept as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    kept = [c for c in docs.columns if c != name]
    schema = docs.select(*kept).withColumn(name, F.lit(None).cast("string")).schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            prints: list[str] = []
            for _, starts, data in blocks(batch.column("_text")):
                prints += [row.tobytes().hex() for row in _fingerprints(starts, data, band)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(prints, pa.string())], names=[*kept, name])

    return docs.select(*kept, F.col(text_col).alias("_text")).mapInArrow(scan, schema)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """How alike two fingerprints are, from 0 to 1.

    It is the share of equal hashes among the subsets in which either document has terms,
    taken at the finest kind of subset that has enough of them. Equal fingerprints give 1; a null counts as all zeros.
    """
    empty = "0" * (DIGITS * SUBSETS * len(RATES))
    x, y = (np.frombuffer(bytes.fromhex("".join(s.fillna(empty))), ">u2").reshape(len(s), len(RATES), SUBSETS) for s in (a, b))
    filled = ((x != 0) | (y != 0)).sum(axis=2)
    same = ((x == y) & (x != 0)).sum(axis=2)
    enough = filled >= np.where(np.arange(len(RATES)) > 0, MIN_FILLED, 1)
    kind = np.where(enough.any(axis=1), len(RATES) - 1 - enough[:, ::-1].argmax(axis=1), 0)
    rows = np.arange(len(a))
    share = same[rows, kind] / np.maximum(1, filled[rows, kind])
    return pd.Series(np.where((x == y).all(axis=(1, 2)), 1.0, share))
