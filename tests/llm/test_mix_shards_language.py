"""Mixing to weights, shards of equal bytes and language identification."""

import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedworks.llm import language_id
from feedworks.llm.sharding import shard_by_bytes
from feedworks.llm.source_mixing import leaf_budgets, mix


def shared_out(budget, children):
    """Plain version: give each child its part, pass on what is left over, again and again."""
    given = dict.fromkeys(children, 0.0)
    while budget > 1e-9:
        able = {c: w for c, (w, cap) in children.items() if w > 0 and cap - given[c] > 1e-9}
        if not able:
            break
        parts = {c: min(budget * w / sum(able.values()), children[c][1] - given[c]) for c, w in able.items()}
        for c, part in parts.items():
            given[c] += part
        budget -= sum(parts.values())
    return given


@pytest.mark.parametrize("budget", [0, 100, 700, 10_000])
def test_budgets_go_to_siblings_before_ancestors(spark, budget):
    caps = {("a", "x"): 10, ("a", "y"): 500, ("b", "x"): 60, ("b", "y"): 40, ("c", "x"): 300, ("c", "z"): 0}
    weights = {("a",): 3.0, ("c", "x"): 2.0, ("b", "y"): 0.0}
    tops = defaultdict(int)
    for (top, _), cap in caps.items():
        tops[top] += cap
    top_budget = shared_out(budget, {t: (weights.get((t,), 1.0), cap) for t, cap in tops.items()})
    want = {}
    for top, given in top_budget.items():
        own = {k: (weights.get(k, 1.0), cap) for k, cap in caps.items() if k[0] == top}
        want |= shared_out(given, own)
    leaves = spark.createDataFrame([(*k, cap) for k, cap in caps.items()], "p string, q string, capacity long")
    got = {(r["p"], r["q"]): r["budget"] for r in leaf_budgets(leaves, ["p", "q"], weights, F.lit(float(budget))).collect()}
    assert got == pytest.approx(want, abs=1e-6)


def test_a_mix_spends_each_leafs_budget_up_to_a_document(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(1, 9), rng.choice("aaaab"), rng.choice(["en", None])) for i in range(600)]
    rows += [(600, None, None, "en"), (601, " ", "a", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    used = mix(docs, levels, {("en",): 3.0}, budget_share=0.5, max_epochs=2).collect()
    assert len(used) == 602 and {r["copies"] for r in used} <= {0, 1, 2}
    total, spent = sum(r["tokens"] for r in used), sum(r["tokens"] * r["copies"] for r in used)
    assert total * 0.5 - 5 * 9 <= spent <= total * 0.5
    english = sum(r["tokens"] * r["copies"] for r in used if r["lang"] == "en")
    assert english / spent == pytest.approx(0.75, abs=0.05)


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(2_000), "é" * rng.randrange(40)) for _ in range(3_000)] + [(None, "x"), (5, None), (5, None), (6, "y" * 900)]
    got = shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), shards=7).collect()
    size = lambda t: len((t or "").encode()) + 16
    want = sorted((str(i), size(t), zlib.crc32((t or "").encode())) for i, t in rows)
    assert sorted((str(r["id"]), r["size"], r["text_crc32"]) for r in got) == want
    of = defaultdict(list)
    for r in got:
        of[r["shard"]].append(r)
    assert sorted(of) == list(range(7))
    totals = [sum(r["size"] for r in rs) for rs in of.values()]
    assert max(totals) - min(totals) <= 2 * max(size(t) for _, t in rows)
    last = -1
    for shard in range(7):
        assert sorted(r["slot"] for r in of[shard]) == list(range(len(of[shard])))
        ids = [r["id"] if r["id"] is not None else -1 for r in sorted(of[shard], key=lambda r: r["slot"])]
        assert ids == sorted(ids) and ids[0] >= last
        last = ids[-1]


def test_languages_of_unseen_texts(spark):
    rng = random.Random(8)
    # Made-up languages that prefer different letters.
    letters = {"aa": "aaaeeioklmnp", "bb": "uuuoorstvwzy", "cc": "абвгдежзий"}
    text = lambda lang: " ".join("".join(rng.choices(letters[lang], k=rng.randrange(2, 9))) for _ in range(40))
    rows = [(i, lang, text(lang)) for i in range(300) for lang in letters]
    rows += [(900, "aa", None), (901, "aa", ""), (902, "bb", "12 !"), (903, None, text("aa"))]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language_id.fit(docs.where("doc_id < 150"))
    got = language_id.predict(docs.where("doc_id >= 150"), model).collect()
    assert all(r["lang_pred"] == (r["lang"] or "aa") for r in got if r["doc_id"] not in (900, 901, 902))
    assert [(r["lang_pred"], r["score"]) for r in got if r["doc_id"] in (900, 901, 902)] == [("und", 0.0)] * 3
    assert all(0 <= r["score"] <= 1 for r in got)
    none = language_id.fit(docs.where("lang is null"))
    assert {r["lang_pred"] for r in language_id.predict(docs, none).collect()} == {"und"}


def test_a_rare_language_is_learned_from_all_its_rows(spark):
    # Made-up languages: one has 3 rows among 3,000 of the other.
    rows = [(i, "aa", "mana kole pina") for i in range(3_000)] + [(3_000 + i, "bb", "бегав жидаг зевиб") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language_id.fit(docs, fit_rows=30)
    assert model.languages == ("aa", "bb")
    assert {(r["lang"], r["lang_pred"]) for r in language_id.predict(docs, model).collect()} == {("aa", "aa"), ("bb", "bb")}


def test_long_texts_are_learned_to_their_end(spark):
    # Made-up languages: the long texts of one open with a notice in the other.
    rows = [(i, "aa", "бегав " * 1_000 + "mana kole pina " * 1_000) for i in range(5)]
    rows += [(5 + i, "bb", "бегав жидаг зевиб") for i in range(5)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    short = spark.createDataFrame([("mana kole pina",)], "text string")
    assert language_id.predict(short, model).first()["lang_pred"] == "aa"


def test_texts_are_kept_without_a_high_score_at_any_length(spark):
    # Made-up languages that can't be told apart, so each gets a third of the probability.
    rows = [(i, lang, "mana kole pina") for i, lang in enumerate(["aa", "bb", "cc"])]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    docs = spark.createDataFrame([(1, "Re."), (2, "mana kole pina " * 20), (3, "12 !"), (4, None)], "doc_id long, text string")
    assert [r["doc_id"] for r in language_id.keep_identified(docs, model).collect()] == [1, 2]


def test_noise_and_unknown_languages_are_dropped(spark):
    # Made-up languages: words of a few syllables each.
    rng = random.Random(8)
    syllables = {"aa": ["ma", "na", "ko", "le", "pi"], "bb": ["бе", "гав", "жи", "даг", "зе"]}

    def text(lang, n):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randrange(1, 4))) for _ in range(n))

    rows = [(i, lang, text(lang, 100)) for i in range(50) for lang in syllables]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    clean = [text(lang, n) for lang in syllables for n in (1, 3, 200)]
    letters = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(200))
    noise = [letters, "".join(rng.choices("0123456789abcdef", k=900)), "είναι όλα ελληνικά " * 20, "12 !", None]
    docs = spark.createDataFrame(list(enumerate(clean + noise)), "doc_id long, text string")
    assert sorted(r["doc_id"] for r in language_id.keep_identified(docs, model).collect()) == list(range(len(clean)))


def test_more_than_a_hundred_languages(spark, monkeypatch):
    # Made-up languages: each repeats two letters of its own.
    monkeypatch.setattr(language_id, "MATRIX", 1 << 20)
    rows = [(i, f"l{i:03d}", f"{chr(0x4E00 + 2 * i)}{chr(0x4E01 + 2 * i)} " * 30) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").coalesce(1)
    model = language_id.fit(docs)
    assert len(model.languages) == 150 and model.log_prob.size <= 1 << 20
    assert language_id.predict(docs, model).where("lang = lang_pred").count() == 150
