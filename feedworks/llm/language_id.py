"""Language identification with multinomial naive Bayes.

Features are character n-grams of one to four characters, hashed into a fixed number
of slots. The model is one matrix of log-probabilities, slots by languages;
its size depends on these two numbers only, so it can go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.storage import stored

SLOT_BITS = 16
SLOTS = 1 << SLOT_BITS
#: Rows of labelled text that a model is fitted on for each language, about, if there are more.
FIT_ROWS = 10_000
#: Very long texts are counted in pieces of this many characters.
PIECE_CHARS = 1 << 20
#: Numbers looked up at once when a text is scored: characters times languages.
CELLS = 1 << 23
#: Log-probabilities in a model at most (256 MB). With many languages, neighbouring slots share one.
MATRIX = 1 << 26
#: A column with more values than this doesn't hold languages; about 8,000 have a code.
MAX_LANGUAGES = 10_000
#: Languages that a task counts before it hands on what it has.
COUNTED_AT_ONCE = 100
#: Texts below this evidence are noise or in a language that the model lacks. Ordinary texts have about 1.
MIN_EVIDENCE = 0.4
UNDETERMINED = "und"
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, and log-probabilities as ``(slots, languages)``."""

    languages: tuple[str, ...]
    log_prob: np.ndarray
    log_prior: np.ndarray

    def evidence(self, best: int, mean: float) -> float:
        """Where a mean log-probability per n-gram lies between that of chance n-grams (0) and of the language itself (1)."""
        own = self.log_prob[:, best].astype(np.float64)
        usual = float(np.exp(own) @ own / np.exp(own).sum())
        return (mean - own.mean()) / (usual - own.mean()) if usual > own.mean() else 1.0


def _slots(text: str) -> list[np.ndarray]:
    """Slots of the n-grams that start at each character, for n of 1 to 4."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    out, h = [], np.zeros(len(codes), np.uint64)
    for n, multiplier in enumerate(_MULTIPLIERS):
        if len(codes) <= n:
            break
        h = h[: len(codes) - n] + codes[n:] * np.uint64(multiplier)
        mixed = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
        out.append((mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64))
    return out


def _normal(text: str) -> str:
    return f" {text.lower()} "


def _all_slots(text: str, size: int = PIECE_CHARS) -> Iterator[np.ndarray]:
    text = _normal(text)
    for at in range(0, len(text), size):
        yield from _slots(text[at : at + size])


def _sums(counts: dict[str, np.ndarray], rows: dict[str, int]) -> Iterator[pa.RecordBatch]:
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict(
            {
                "lang": pa.array([lang] * (len(used) + 1)),
                "slot": pa.array(np.append(used, -1).astype(np.int32)),
                "n": pa.array(np.append(total[used], rows[lang])),
            }
        )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    rows: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            if lang not in counts and len(counts) == COUNTED_AT_ONCE:
                yield from _sums(counts, rows)
                counts, rows = {}, {}
            total = counts.setdefault(lang, np.zeros(SLOTS, np.int64))
            rows[lang] = rows.get(lang, 0) + 1
            for slots in _all_slots(text):
                np.add.at(total, slots, 1)
    yield from _sums(counts, rows)


def fit(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    fit_rows: int = FIT_ROWS,
) -> LanguageModel:
    """Fit a model on labelled rows.

    If a language has more than ``fit_rows`` rows with text, about so many are
    chosen by a hash of id and language; of rarer languages all rows count. Chosen
    texts are used whole. How common each language is comes from all rows. The
    sample is the same on every run. Without labelled rows the model has no
    language and every text is undetermined. More than ``MAX_LANGUAGES``
    different labels are an error.
    """
    lang = F.col(lang_col).cast("string")
    labelled = docs.where(lang.isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    sizes = dict(labelled.groupBy(lang.alias("lang")).count().limit(MAX_LANGUAGES + 1).collect())
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages in {lang_col}")
    draw = F.pmod(F.xxhash64(id_col, lang_col), F.lit(1_000_000_000))
    chosen = F.lit(True)
    for name, rows in sizes.items():
        if rows > fit_rows:
            chosen &= (lang != name) | (draw < round(fit_rows / rows * 1_000_000_000))
    counts = (
        labelled.where(chosen)
        .select(lang.alias("lang"), F.col(text_col).alias("text"))
        .mapInArrow(_count, "lang string, slot int, n long")
        .groupBy("lang", "slot")
        .agg(F.sum("n").alias("n"))
    )
    counts = stored(counts, "language-counts")
    languages = tuple(sorted(r["lang"] for r in counts.where("slot = -1").select("lang").collect()))
    place = {lang: i for i, lang in enumerate(languages)}
    shift = 0
    while (SLOTS >> shift) * len(languages) > MATRIX:
        shift += 1
    weight = np.full((SLOTS >> shift, len(languages)), 0.5, np.float32)
    if languages:
        table = counts.where("slot >= 0").toArrow()
        columns = np.array([place[x] for x in table.column("lang").to_pylist()], np.int64)
        np.add.at(weight, (table.column("slot").to_numpy() >> shift, columns), table.column("n").to_numpy())
    log_prob = np.log(weight / weight.sum(axis=0, keepdims=True)).astype(np.float32)
    rows = np.array([sizes[lang] for lang in languages], float)
    return LanguageModel(languages, log_prob, np.log(rows / rows.sum()) if languages else rows)


def _scores(text: str, model: LanguageModel) -> tuple[int, float, float]:
    """The best language of a text, its share of the probability and the evidence for it."""
    total, count = np.zeros(len(model.languages)), 0
    shift = (SLOTS // len(model.log_prob)).bit_length() - 1
    for slots in _all_slots(text, max(1_000, CELLS // len(model.languages))):
        total += model.log_prob.take(slots >> shift, axis=0).sum(axis=0, dtype=np.float64)
        count += len(slots)
    # n-grams overlap and are not independent: weigh the evidence of one in eight
    odds = total + model.log_prior
    share = np.exp((odds - odds.max()) / 8)
    best = int(share.argmax())
    return best, float(share[best] / share.sum()), total[best] / count


def predict(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", names: tuple[str, str, str] = ("lang_pred", "score", "evidence")
) -> DataFrame:
    """Add the language, a score from 0 to 1 and the evidence to every row, in columns of these ``names``.

    The score compares the languages of the model with each other. The evidence says
    whether the text looks like the chosen one at all: about 1 if it does, 0 for n-grams by chance.

    Whole texts are scored. A null text or one without a letter gets ``und``
    with score and evidence 0. Existing columns of these names are replaced. Repeated
    rows stay; of languages that tie, the first in alphabetical order wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in names]
    schema = docs.select(*kept).withColumns({names[0]: F.lit("").cast("string"), names[1]: F.lit(0.0), names[2]: F.lit(0.0)}).schema
    for field in schema:
        field.nullable = True

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, known = shared.value, {}
        for batch in batches:
            langs, scores, evidence = [], [], []
            for text, letters in zip(batch.column(text_col), batch.column("_letters").to_pylist(), strict=True):
                best, share, mean = _scores(text.as_py(), m) if letters and m.languages else (-1, 0.0, 0.0)
                if best >= 0 and best not in known:  # evidence is a straight line in the mean
                    known[best] = m.evidence(best, 0.0), m.evidence(best, 1.0) - m.evidence(best, 0.0)
                langs.append(m.languages[best] if best >= 0 else UNDETERMINED)
                scores.append(share)
                evidence.append(known[best][0] + known[best][1] * mean if best >= 0 else 0.0)
            columns = [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(evidence, pa.float64())]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *columns], names=[*kept, *names])

    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return docs.select(*kept, letters.alias("_letters")).mapInArrow(score, schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, from a model that never saw a
    third of them.

    Documents whose ``crc32(doc_id)`` leaves 1 when divided by 3 are held out
    of fitting, so accuracy on them is an honest estimate.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit(docs.where(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    return predict(rows, model).select("doc_id", "held_out", "lang_pred", "score")


def keep_identified(docs: DataFrame, model: LanguageModel, min_evidence: float = MIN_EVIDENCE) -> DataFrame:
    """Documents that are in a language of the model, with their own columns only.

    Texts without a letter go, and so do noise and texts whose n-grams are unusual in
    every known language. One rule holds for short and long texts. Texts that several known languages
    explain equally well stay."""
    found = predict(docs, model, names=("_language", "_share", "_evidence"))
    return found.where((F.col("_language") != UNDETERMINED) & (F.col("_evidence") >= min_evidence)).select(docs.columns)
