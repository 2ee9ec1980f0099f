"""Find benchmark questions in documents, also with other names and numbers.

Texts are reduced to templates: whole numbers such as 1,250.50 or twelve, runs of capitalised names
and units after a number become one typed placeholder each. Windows of template words are joined by
hash. A document holds a question if enough of its windows follow each other
as in the question and every placeholder stands for one value throughout.

Words put in, left out or changed break the windows over them. The matches on both sides
of such an edit are chained, and the windows between them count as found. Questions are also
indexed with their names as plain words, for texts in small or capital letters only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.storage import stored
from feedworks.llm.text_bytes import PrefixHash, blocks, mix

WINDOW = 8
#: Of the words of a window, at least this share must be no placeholders.
LITERAL_SHARE = 0.5
#: Share of a question's windows that a document must hold.
MIN_SHARE = 0.5
#: Matches are chained if edits move them by no more words than this.
MAX_MOVE = 8
#: Bits of the filter that keeps most windows out of the join; its size is fixed.
FILTER_BITS = 22

UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres "
    "mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons tonne tonnes "
    "ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hr hour hours "
    "day days week weeks month months year years dollar dollars euro euros cent cents percent degrees mph kmh"
).split()

#: Number words and their digits. "One" is left out, as it is more often a pronoun.
NUMBER_WORDS = {
    word: str(n)
    for n, word in enumerate(
        "two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split(), 2
    )
} | {word: str(n) for n, word in zip(range(20, 100, 10), "twenty thirty forty fifty sixty seventy eighty ninety".split())}
NUMBER_WORDS |= {"hundred": "100", "thousand": "1000", "million": "1000000"}

NUMBER, NAME, UNIT = (np.uint64(x) for x in (11, 13, 17))

_codes = np.arange(256)
_DIGIT = (_codes >= 48) & (_codes <= 57)
_UPPER = (_codes >= 65) & (_codes <= 90)
_WORD = _DIGIT | _UPPER | ((_codes >= 97) & (_codes <= 122)) | (_codes >= 128)
_SEPARATOR = np.isin(_codes, list(b",."))
#: What may stand between the parts of a name.
_NAME_GAP = np.isin(_codes, list(b" \t\r\n-'"))
_LOWER = np.where(_UPPER, _codes + 32, _codes).astype(np.uint8)


def _word_hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    return PrefixHash(data).of(np.r_[0, ends[:-1]], ends)


_UNIT_HASHES = _word_hashes(UNITS)
_SPELLED, _SPELLED_AS = np.array(sorted(zip(_word_hashes(list(NUMBER_WORDS)), _word_hashes(list(NUMBER_WORDS.values()))))).T.copy()


def words_of(starts: np.ndarray, data: np.ndarray, split_units: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of a block, runs of letters and digits: document, hash in lower case, first byte.

    With ``split_units`` a word also ends between a digit and a letter, as in 12km."""
    inside = _WORD[data]
    border = starts[:-1][np.diff(starts) > 0]
    begins = inside & ~np.r_[False, inside[:-1]]
    begins[border] = inside[border]
    ends = inside & ~np.r_[inside[1:], False]
    before = border[border > 0] - 1
    ends[before] = inside[before]
    if split_units:
        joint = np.flatnonzero(_DIGIT[data[:-1]] & (_WORD & ~_DIGIT)[data[1:]])
        begins[joint + 1] = ends[joint] = True
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    return np.searchsorted(starts, first, side="right") - 1, PrefixHash(_LOWER[data]).of(first, last + 1), first


def _template(starts: np.ndarray, data: np.ndarray, names: bool = True) -> tuple[np.ndarray, ...]:
    """Of each word, number or name in a block: its document, hash of its whole text, hash that must
    stay the same throughout a document, template value and whether that is a placeholder.

    A name is known by its last word, as a capitalised word that starts a sentence can stand before it.
    A word in capitals is a name if the words beside it are not in capitals. Without ``names`` all names are plain words.
    """
    doc, hashes, first = words_of(starts, data, split_units=True)
    head = data[first]
    second = np.where(first + 1 < starts[doc + 1], data[np.minimum(first + 1, len(data) - 1)], 0)
    place = np.minimum(np.searchsorted(_SPELLED, hashes), len(_SPELLED) - 1)
    spelled = _SPELLED[place] == hashes
    hashes = np.where(spelled, _SPELLED_AS[place], hashes)
    number = _DIGIT[head] | spelled
    loud = _UPPER[head] & _UPPER[second]
    beside = loud[1:] & loud[:-1] & (doc[1:] == doc[:-1])
    alone = loud & ~np.r_[False, beside][: len(loud)] & ~np.r_[beside, False][: len(loud)]
    article = np.isin(head, list(b"AI")) & ~_WORD[second]
    # capitals from A-grave to thorn are the byte C3 and one of 80 to 9E
    capital = (_UPPER[head] & ~_UPPER[second] & ~article) | alone | ((head == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    capital &= ~number & names
    unit = np.isin(hashes, _UNIT_HASHES) & np.r_[False, number[:-1]][: len(first)] & np.r_[False, doc[1:] == doc[:-1]][: len(first)]
    value = np.where(number, NUMBER, np.where(unit, UNIT, np.where(capital, NAME, hashes)))

    breaks = np.cumsum(~(_WORD | _NAME_GAP)[data], dtype=np.int32)[first]
    more_digits = number[1:] & number[:-1] & _SEPARATOR[data[first[1:] - 1]] & _DIGIT[data[first[1:] - 2]]
    more_digits |= spelled[1:] & spelled[:-1] & np.isin(data[first[1:] - 1], list(b" -")) & _WORD[data[first[1:] - 2]]
    more_name = capital[1:] & capital[:-1] & (breaks[1:] == breaks[:-1])
    begin = np.flatnonzero(np.r_[True, ~((more_digits | more_name) & (doc[1:] == doc[:-1]))][: len(first)])
    end = np.r_[begin[1:], len(first)][: len(begin)]
    whole = PrefixHash(hashes, 1).of(begin, end)
    return doc[begin], whole, np.where(capital[begin], hashes[end - 1], whole), value[begin], (number | unit | capital)[begin]


_WINDOWS = "id long, hash long, place int, width int, slots array<long>, text long"


def _windows(widths: list[int], accept: np.ndarray | None = None, names: bool = True):
    """Template windows of each text. ``accept`` is a filter on their hashes;
    without it a text shorter than the largest width gives one window of its own length."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for row, starts, data in blocks(batch.column(1)):
                if not len(data):
                    continue
                doc, whole, hashes, value, slot = _template(starts, data, names)
                words = np.bincount(doc, minlength=len(starts) - 1)
                first_word = np.r_[0, np.cumsum(words)][:-1]
                sums, texts, slots_before = PrefixHash(value, 1), PrefixHash(whole), np.r_[0, np.cumsum(slot)]
                for width in widths:
                    if len(doc) < width:
                        continue
                    at = np.arange(len(doc) - width + 1)
                    hash_ = mix(sums.sliding(width))
                    free = slots_before[width:] - slots_before[:-width]
                    good = (doc[at] == doc[at + width - 1]) & (free <= (1 - LITERAL_SHARE) * width)
                    if accept is None:
                        good &= (width == max(widths)) | (words[doc[at]] == width)
                    else:
                        good &= accept[hash_ >> np.uint64(64 - FILTER_BITS)]
                    at = at[good]
                    free = slots_before[at + width] - slots_before[at]
                    places = np.flatnonzero(slot)
                    # places of the placeholders of each window, window after window
                    ends = np.cumsum(free)
                    index = np.repeat(slots_before[at] - np.r_[0, ends[:-1]], free) + np.arange(ends[-1] if len(at) else 0)
                    values = pa.array(hashes[places[index]].view(np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [
                            ids.take(pa.array(doc[at] + row)),
                            pa.array(hash_[good].view(np.int64)),
                            pa.array((at - first_word[doc[at]]).astype(np.int32)),
                            pa.array(np.full(len(at), width, np.int32)),
                            pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), values),
                            pa.array(texts.of(at, at + width).view(np.int64)),
                        ],
                        names=["id", "hash", "place", "width", "slots", "text"],
                    )

    return scan


def _ids_and_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_share: float = MIN_SHARE,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """``(id, item_id, windows, share, exact)`` per document and question it holds.

    ``windows`` counts the question's windows found in order in one place of the document, with
    those between matches on both sides of an edit, and ``share`` is their part of all. ``exact`` tells that the
    whole question is there with the same words, names and numbers, whatever their case.
    Questions shorter than a window are compared as a whole; windows that are
    mostly placeholders do not count. Null texts hold nothing, and rows without an
    id are skipped on either side. Repeated rows give one result. Empty tables give none.
    """
    questions = _ids_and_text(benchmark, item_col, text_col).where("id is not null").distinct()
    forms = [
        questions.mapInArrow(_windows(list(range(1, window + 1)), names=names), _WINDOWS).withColumn("names", F.lit(names)) for names in (True, False)
    ]
    items = stored(forms[0].unionAll(forms[1]), "benchmark-windows")
    widths = [r[0] for r in items.select("width").distinct().collect()]  # at most as many as a window has words
    accept = np.zeros(1 << FILTER_BITS, bool)
    bits = items.select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).cast("int").alias("bit")).distinct().toArrow()
    accept[bits.column("bit").to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(accept)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _windows(widths, shared.value)(batches)

    found = _ids_and_text(docs, id_col, text_col).where("id is not null").mapInArrow(scan, _WINDOWS)
    sides = items.select(
        F.col("id").alias("item_id"), "names", "hash", "width", F.col("place").alias("at"), F.col("slots").alias("own"), F.col("text").alias("own_text")
    )
    question = ["item_id", "names", "width"]
    matched = found.join(sides, ["hash", "width"]).select(
        "id",
        *question,
        "at",
        (F.col("place") - F.col("at")).alias("shift"),
        F.arrays_zip("own", "slots").alias("pairs"),
        (F.col("text") == F.col("own_text")).alias("same"),
    )
    pairs = F.array_distinct(F.flatten(F.collect_set("pairs")))
    runs = matched.groupBy("id", *question, "shift").agg(F.collect_set("at").alias("at"), pairs.alias("pairs"), F.bool_and("same").alias("same"))
    totals = items.groupBy(F.col("id").alias("item_id"), "names", "width").agg(F.collect_set("place").alias("places"))
    totals = totals.select(*question, _spanned("places").alias("total"), F.size("places").alias("places"))
    return (
        _chains(runs.where(_one_value_each(F.col("pairs"))), ["id", *question])
        .join(totals, question)
        .select("id", "item_id", _spanned("at").alias("windows"), "total", (F.col("same") & (F.size("at") == F.col("places"))).alias("exact"))
        .withColumn("share", F.col("windows") / F.col("total"))
        .where(F.col("share") >= min_share)
        .groupBy("id", "item_id")
        .agg(F.max(F.struct("share", "exact", "windows")).alias("best"))
        .select("id", "item_id", "best.windows", "best.share", "best.exact")
    )


def _one_value_each(pairs: Column) -> Column:
    """Whether each placeholder of a question stands for one value."""
    return F.size(pairs) == F.size(F.array_distinct(pairs["own"]))


def _spanned(places: str) -> Column:
    """How many windows in a row would cover as many words as the windows at ``places``."""
    words = F.flatten(F.transform(places, lambda p: F.sequence(p, p + F.col("width") - 1)))
    return F.size(F.array_distinct(words)) - F.col("width") + 1


def _chains(runs: DataFrame, key: list[str]) -> DataFrame:
    """``(*key, at, same)``: runs of one question whose places in the document differ by a few words, put together.

    Starting from the longest, a run joins if all placeholders keep their values. A chain has at most
    two runs for each word of ``MAX_MOVE``. Runs are looked at in two overlapping grids, so none are parted by a border.
    """
    reach = 2 * MAX_MOVE
    grids = F.array(*(F.struct(F.lit(g).alias("grid"), F.floor((F.col("shift") + g * MAX_MOVE) / reach).alias("cell")) for g in (0, 1)))
    near = runs.withColumn("cell", F.explode(grids)).groupBy(*key, "cell")
    run = F.struct(F.size("at").alias("n"), "shift", "at", "pairs", "same")
    chains = near.agg(F.sort_array(F.collect_list(run), asc=False).alias("runs"))

    def add(chain: Column, run: Column) -> Column:
        pairs = F.array_union(chain["pairs"], run["pairs"])
        longer = F.struct(F.array_union(chain["at"], run["at"]).alias("at"), pairs.alias("pairs"), chain["same"].alias("same"))
        return F.when(_one_value_each(pairs), longer).otherwise(chain)

    first = F.col("runs")[0]
    start = F.struct(first["at"].alias("at"), first["pairs"].alias("pairs"), first["same"].alias("same"))
    return chains.select(*key, F.aggregate(F.slice("runs", 2, reach), start, add).alias("chain")).select(*key, "chain.at", "chain.same")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, with the question."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_overlaps(docs, benchmark).withColumnRenamed("id", "doc_id")


def remove_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Documents that hold no benchmark question. Rows without an id stay."""
    leaks = find_overlaps(docs, benchmark, id_col=id_col).select(F.col("id").alias(id_col)).distinct()
    return docs.join(leaks, id_col, "left_anti").select(docs.columns)
