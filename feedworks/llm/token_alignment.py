"""Which tokens of one tokenizer cover the same bytes as which tokens of another.

Both tokenizers cut the same bytes. Where a token of each ends at one byte, the text
falls apart into groups that can be compared on their own:

1. The ends of both token lists are intersected by galloping. Each end of the
   shorter list starts from an earlier one's place in the longer list, doubles its step
   until it has gone too far, and then searches by halves.
2. Common ends cut the groups. The difference of two neighbouring ends' places is
   the range of tokens of the longer list that a token of the shorter one overlaps.
3. Each overlap is a link. How often an id pair is linked in the whole corpus says how
   usual a link is, so texts that are cut in unusual ways stand out.

Texts are handled in chunks. A chunk lists its different id pairs once, so the corpus-wide
counts come back to it as one row per pair instead of one per link.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.storage import stored

FIRST = "byte_bpe_50k.json"
SECOND = "piece_bpe_32k.model"
#: Characters of text in a chunk, about; a longer text is a chunk of its own.
CHUNK = 1 << 20
#: Stretches of text whose tokens a task remembers.
REMEMBERED = 300_000
#: Ends of the shorter list that gallop from one starting point.
STRIDE = 8
#: An id pair is one integer: the first tokenizer's id times this, plus the second's.
PAIR = 1 << 20

#: A token never goes on over a space that follows another character.
_CUT = re.compile(r"(?<=\S)(?= )")
_SEPARATORS = (b",", b"|", b";", b"")


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each value of the ascending ``short``, how many values of the ascending ``long`` are below it."""
    if not len(short) or not len(long):
        return np.zeros(len(short), np.int64)
    low = np.repeat(gallop(short[::STRIDE], long), STRIDE)[: len(short)] if len(short) > 1 else np.zeros(1, np.int64)
    high, step, last = low.copy(), 1, len(long) - 1
    moving = np.flatnonzero((low <= last) & (long[np.minimum(low, last)] < short))
    while len(moving):
        low[moving] = high[moving] + 1
        high[moving] = np.minimum(high[moving] + step, last + 1)
        step *= 2
        moving = moving[(high[moving] <= last) & (long[np.minimum(high[moving], last)] < short[moving])]
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) >> 1
        below = long[middle] < short[open_]
        low[open_] = np.where(below, middle + 1, low[open_])
        high[open_] = np.where(below, high[open_], middle)
        open_ = open_[low[open_] < high[open_]]
    return low


def _byte_characters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write the 256 bytes: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Ragged(NamedTuple):
    """Lists of ids, end to end."""

    flat: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, lists: list[list[int]]) -> Ragged:
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        return cls(np.fromiter(chain.from_iterable(lists), np.int64, int(sizes.sum())), sizes)

    def plus(self, other: Ragged) -> Ragged:
        return Ragged(np.r_[self.flat, other.flat], np.r_[self.sizes, other.sizes])

    def take(self, chosen: np.ndarray) -> Ragged:
        size = self.sizes[chosen]
        shift = (np.cumsum(self.sizes) - self.sizes)[chosen] - (np.cumsum(size) - size)
        return Ragged(self.flat[np.repeat(shift, size) + np.arange(size.sum())], size)


def _gives_back(tokens: Ragged, written: list[bytes], data: list[bytes]) -> np.ndarray:
    """Of each list of tokens, whether its bytes are those of ``data``."""
    found = list(map(written.__getitem__, tokens.flat.tolist()))
    ends = np.cumsum(tokens.sizes).tolist()
    return np.array([b"".join(found[x:y]) == d for x, y, d in zip([0, *ends], ends, data)], bool)


class _Places(dict):
    """Numbers keys from 0 in the order in which they are first looked up, and lists the ``new`` ones."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self.new.append(key)
        self[key] = place = len(self)
        return place


class TokenPair:
    """A byte-level BPE of ``tokenizers`` and a BPE of ``sentencepiece`` with byte fallback, applied to the same text."""

    def __init__(self, first: str, second: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first, self.second = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
        self.first.encode_special_tokens = True
        characters = _byte_characters()
        entries = {i: bytes(characters.get(c, 63) for c in token) for token, i in self.first.get_vocab().items()}
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.bytes_a = [entries.get(i, b"") for i in range(max(entries) + 1)]
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.length_a, self.length_b = (np.array([len(t) for t in table]) for table in (self.bytes_a, self.bytes_b))
        count = max(len(self.bytes_a), len(self.bytes_b))
        self.written = np.array([b"%d%s" % (i, s) for i in range(count) for s in _SEPARATORS], object)
        self.space = self.second.piece_to_id("▁")
        self.separable = not any(re.search("[^▁]▁", p) for p in pieces)
        self.forget()

    def stretches(self, text: str) -> list[str]:
        """``text``, which starts with a space, cut where neither tokenizer joins bytes. Each part starts with a space."""
        return _CUT.split(text) if self.separable else [text]

    def forget(self) -> None:
        """Start anew with no known stretches."""
        self.places = _Places()
        self.tokens = Ragged.of([]), Ragged.of([])
        self.same = np.zeros(0, bool)

    def places_of(self, parts: Iterable[str], count: int) -> np.ndarray:
        """Places of ``count`` stretches in ``tokens`` and ``same``, which gain those not seen before.

        ``same`` tells that both token lists give back the bytes of the stretch."""
        if len(self.places) > REMEMBERED:
            self.forget()
        found = np.fromiter(map(self.places.__getitem__, parts), np.int64, count)
        new, self.places.new = self.places.new, []
        if new:
            encoded = self.first.encode_batch_fast(new, add_special_tokens=False)
            a = Ragged.of([e.ids for e in encoded])
            b = Ragged.of([x or [self.space] for x in self.second.encode([p[1:] for p in new], num_threads=1)])  # adds the space again
            data = [p.encode() for p in new]
            same = _gives_back(a, self.bytes_a, data) & _gives_back(b, self.bytes_b, data)
            self.tokens = self.tokens[0].plus(a), self.tokens[1].plus(b)
            self.same = np.r_[self.same, same]
        return found


@lru_cache
def _pair(first: str, second: str) -> TokenPair:
    return TokenPair(first, second)


def align(texts: list[str | None], pair: TokenPair) -> dict[str, np.ndarray | list]:
    """Groups and links of some texts.

    Per text: ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links`` (for each link the
    place of its id pair in ``pairs``). ``pairs`` and ``times`` are the different id pairs and their links.
    """
    parts = [pair.stretches(" " + t) if t else [] for t in texts]
    doc = np.repeat(np.arange(len(texts)), [len(ps) for ps in parts])
    chosen = pair.places_of(chain.from_iterable(parts), len(doc))
    whole = np.bincount(doc[~pair.same[chosen]], minlength=len(texts)) == 0
    doc, chosen = doc[whole[doc]], chosen[whole[doc]]
    (a, size_a), (b, size_b) = (tokens.take(chosen) for tokens in pair.tokens)
    n_a, n_b = (np.bincount(doc, size, len(texts)).astype(np.int64) for size in (size_a, size_b))

    ends = [np.cumsum(pair.length_a[a]), np.cumsum(pair.length_b[b])]
    swap = len(b) < len(a)
    short, long = ends[::-1] if swap else ends
    place = gallop(short, long)
    common = long[place] == short if len(short) else np.zeros(0, bool)
    # a token of the shorter list overlaps those from after the end before it up to its own end
    begin = np.r_[0, (place + common)[:-1]][: len(place)]
    width = place - begin + 1
    one = np.repeat(np.arange(len(short)), width)
    other = np.arange(len(one)) - np.repeat(np.cumsum(width) - width, width) + np.repeat(begin, width)
    i, j = (other, one) if swap else (one, other)
    pairs, link, times = np.unique(a[i] * PAIR + b[j], return_inverse=True, return_counts=True)

    last = [np.zeros(len(a), bool), np.zeros(len(b), bool)]
    last[swap][common], last[not swap][place[common]] = True, True
    group_a, group_b = (np.cumsum(x) - x for x in last)
    upto_a, upto_b = np.flatnonzero(last[0]) + 1, np.flatnonzero(last[1]) + 1  # tokens up to the end of each group
    final = np.zeros(len(b), bool)
    final[np.cumsum(n_b)[n_b > 0] - 1] = True
    written = np.empty(len(a) + len(b), object)
    written[np.arange(len(a)) + np.r_[0, upto_b][group_a]] = pair.written[4 * a + last[0]]
    written[np.arange(len(b)) + upto_a[group_b]] = pair.written[4 * b + np.where(final, 3, 2 * last[1])]
    edges = np.cumsum(np.r_[0, n_a + n_b])
    doc_of_a = np.repeat(np.arange(len(texts)), n_a)
    return {
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": np.bincount(doc_of_a[last[0]], minlength=len(texts)),
        "groups": [b"".join(written[x:y]) for x, y in zip(edges[:-1], edges[1:])],
        "links": np.split(link.astype(np.int32), np.cumsum(np.bincount(doc_of_a[i], minlength=len(texts)))[:-1]),
        "pairs": pairs,
        "times": times,
    }


_ALIGNED = "chunk long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<int>, pairs array<struct<pair: long, times: long>>"


def align_tokens(
    docs: DataFrame, first: str | None = None, second: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, chunk, n_a, n_b, n_groups, n_links, groups, links, pairs)`` for every row of ``docs``.

    ``first`` and ``second`` are the files of the tokenizers, by default two in
    the folder named by ``TOKENIZER_DIR``. Texts are encoded behind one space and without
    special tokens. ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``. ``links`` and
    ``pairs`` are the input of ``with_link_counts``.

    A null or empty text, and one that the tokens of either tokenizer don't give back
    byte by byte, has no tokens: its counts are 0 and ``groups`` is empty. Repeated rows
    and null ids stay. An empty table gives an empty one, and other columns are not looked at.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    files = first or os.path.join(folder, FIRST), second or os.path.join(folder, SECOND)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, chunk = _pair(*files), TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column("text").to_pylist()
            size = np.cumsum([len(t or "") for t in texts])
            bounds = [0, *(np.flatnonzero(np.diff(size // CHUNK)) + 1), len(texts)] if texts else []
            for begin, end in zip(bounds[:-1], bounds[1:]):
                found = align(texts[begin:end], pair)
                n = [len(x) for x in found["links"]]
                pairs = pa.StructArray.from_arrays([pa.array(found["pairs"]), pa.array(found["times"])], ["pair", "times"])
                none = [len(pairs)] * (end - begin)  # the first row of a chunk has its pairs
                columns = [
                    batch.column("id").slice(begin, end - begin),
                    pa.array(np.full(end - begin, chunk)),
                    *(pa.array(found[c]) for c in ("n_a", "n_b", "n_groups")),
                    pa.array(n, pa.int64()),
                    pa.array(found["groups"], pa.binary()).cast(pa.string()),
                    pa.ListArray.from_arrays(np.cumsum([0, *n], dtype=np.int32), np.concatenate(found["links"])),
                    pa.ListArray.from_arrays(np.array([0, *none], np.int32), pairs),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["id", *(c.split(":")[0].split()[0] for c in _ALIGNED.split(", ")[:8])])
                chunk += 1

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(scan, f"id {kind}, {_ALIGNED}")


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to a stored result of ``align_tokens``; ``links`` and ``pairs`` go.

    A link counts as often as its id pair is linked in all of ``aligned``. ``count_sum`` adds
    these counts over a row's links. ``n_best`` is the number of links whose second id is
    linked with no other first id more often.
    """
    listed = aligned.select(F.col("chunk").alias("of"), F.posexplode("pairs").alias("place", "p")).select("of", "place", "p.pair", "p.times")
    counts = stored(listed.groupBy("pair").agg(F.sum("times").alias("count")), "pair-counts")
    token = F.col("pair") % PAIR
    most = counts.groupBy(token.alias("token")).agg(F.max("count").alias("most"))
    judged = counts.join(most, token == F.col("token")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    scores = listed.join(judged, "pair").select("of", "place", "count", "best")
    rest = [c for c in aligned.columns if c not in ("links", "pairs")]

    def add(rows: pa.Table, scores: pa.Table) -> pa.Table:
        place = scores.column("place").to_numpy()
        count, best = np.zeros((2, len(place) + 1), np.int64)
        count[place], best[place] = scores.column("count").to_numpy(), scores.column("best").to_numpy()
        links = rows.column("links").combine_chunks()
        link, edge = links.flatten().to_numpy(), np.cumsum(np.r_[0, links.value_lengths().to_numpy()])
        sums = [np.diff(np.r_[0, np.cumsum(x[link])][edge]) for x in (best, count)]
        return rows.select(rest).append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name in rest)
    return aligned.drop("pairs").groupBy("chunk").cogroup(scores.groupBy("of")).applyInArrow(add, f"{schema}, n_best long, count_sum long")


def document_token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How two tokenizers cut every document, and how usual the links between their tokens are."""
    aligned = align_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = with_link_counts(stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens"))
    return counted.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
