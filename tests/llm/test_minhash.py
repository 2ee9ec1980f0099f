"""Groups of texts with similar shingle sets, against all pairs."""

import random

import pytest

from feedworks.llm import minhash

DOC = "doc_id long, text string, node string, n int"


def plain_set(text, width):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lower.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def all_pairs(rows, width, percent):
    sets = [plain_set(t, width) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            least[g] = min(doc_id, least.get(g, doc_id))
    return sorted(((d, len(s), least.get(g)) for (d, _), s, g in zip(rows, sets, group)), key=repr)


def made_up_rows():
    rng = random.Random(4)
    passage = [f"common{n}" for n in range(30)]
    texts = [None, "", " \t\n", "one", "One", "one\x0btwo", "one two", " ", "a b c d e f g h i", "a b c d e f g h", "x " * 5_000]
    for size in (9, 12, 30, 90, 400):
        for _ in range(4):
            words = [f"W{rng.randrange(5_000)}" for _ in range(size)]
            for _ in range(9):
                texts.append(" ".join(words + passage * (size == 90)))
                for _ in range(rng.randrange(1 + size // 40, 2 + size // 25)):
                    words[rng.randrange(size)] = rng.choice(["changed é", "other", ""])
    ids = rng.sample(range(-500, 5_000), len(texts))
    rows = list(zip(ids, texts))
    return rows + rows[:14] + [(None, texts[40]), (None, "found nowhere else"), (None, None)]


@pytest.mark.parametrize("width, percent, blocks", [(3, 85, False), (3, 85, True), (5, 80, False)])
def test_groups_equal_all_pairs(spark, monkeypatch, width, percent, blocks):
    if blocks:
        monkeypatch.setattr(minhash, "JOINED", 2)
        monkeypatch.setattr(minhash, "BLOCK", 3)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], DOC).repartition(3)
    got = minhash.near_duplicates(docs, width=width, percent=percent).collect()
    want = all_pairs(rows, width, percent)
    assert sorted(map(tuple, got), key=repr) == want
    assert len({c for _, _, c in want}) < len(rows) - 40


def test_empty_table(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], DOC)).collect() == []


def test_limits_follow_from_the_similarity():
    assert [minhash.run_length(p) for p in (60, 80, 85, 95)] == [1, 2, 3, 3]
    assert minhash.values_listed(95) < minhash.values_listed(85) <= minhash.SKETCH
    assert minhash.least_overlap(80) < minhash.least_overlap(85) < 0.85 * minhash.SKETCH
