"""Aligned tokens against a comparison of all pairs of tokens."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from feedworks.llm import token_alignment
from feedworks.llm.token_alignment import FIRST, SECOND, TokenPair, align_tokens, gallop, with_link_counts


@pytest.fixture(scope="module")
def pair():
    return TokenPair(*(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (FIRST, SECOND)))


def made_up_texts():
    rng = random.Random(9)
    words = ["naïve", "plain", "words", "Tokenization", "don't", "<|endoftext|>", "</s>", "12,345", "日本語", "🙂", "x" * 300, "antidisestablishment", "é"]
    gaps = [" ", " ", " ", "  ", "\n", " \n ", "\t", " ", "　 ", "\r\n", "-"]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(1, 40))) for _ in range(60)]
    return texts + [None, "", " ", "   ", "a", " a", "a ", "a  ", "\n", "é fi ﬁ Å", "\x00 null", "under▁score", "wide　 space", texts[0], "word " * 20_000]


def whole_text_tokens(text, pair):
    """Both token lists with their byte ranges, from one call per text."""
    if not text:
        return [], []
    a, b, data = pair.first.encode(" " + text, add_special_tokens=False).ids, pair.second.encode(text), (" " + text).encode()
    out = []
    for ids, table in ((a, pair.bytes_a), (b, pair.bytes_b)):
        if b"".join(table[i] for i in ids) != data:
            return [], []
        end, ranges = 0, []
        for i in ids:
            ranges.append((i, end, end + len(table[i])))
            end += len(table[i])
        out.append(ranges)
    return out


def test_alignment_equals_all_pairs(spark, pair, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK", 500)
    texts = made_up_texts()
    tokens = [whole_text_tokens(t, pair) for t in texts]
    links, groups = [], []
    for a, b in tokens:
        near = (((x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]) if len(a) < 5_000 else ((x[0], y[0]) for x, y in zip(a, b)))
        links.append(Counter(near))
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        parts, starts = [], {0, *cuts}
        for side in (a, b):
            text = ""
            for i, begin, _ in side:
                text += (";" if begin in starts else ",") + str(i)
            parts.append(text[1:].split(";"))
        groups.append(";".join(f"{x}|{y}" for x, y in zip(*parts)) if a else "")
    total = sum(links, Counter())
    most = Counter()
    for (_, b), n in total.items():
        most[b] = max(most[b], n)
    want = []
    for i, ((a, b), own, text) in enumerate(zip(tokens, links, groups)):
        best = sum(n for (x, y), n in own.items() if total[x, y] == most[y])
        count = sum(n * total[p] for p, n in own.items())
        want.append((i, len(a), len(b), text.count("|"), own.total(), text, best, count))

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    path = f"{spark.conf.get('spark.checkpoint.dir')}/aligned"
    align_tokens(docs).write.parquet(path)
    got = with_link_counts(spark.read.parquet(path)).drop("chunk").collect()
    assert sorted(map(tuple, got)) == want
    assert sum(w[1] > 0 for w in want) > 60
    assert with_link_counts(align_tokens(docs.limit(0))).collect() == []


def test_gallop_equals_searchsorted():
    rng = np.random.default_rng(3)
    for short, long in ((0, 5), (5, 0), (1, 1), (1, 900), (40, 41), (300, 9_000), (9_000, 300)):
        a, b = (np.unique(rng.integers(0, 20_000, n)) for n in (short, long))
        assert (gallop(a, b) == np.searchsorted(b, a)).all()
