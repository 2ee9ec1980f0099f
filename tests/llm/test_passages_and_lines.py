"""Repeated passages and widespread lines against brute-force versions."""

import random

import numpy as np
import pytest

from feedworks.llm.line_spread import remove_widespread_lines
from feedworks.llm.repeated_passages import _RUNS, _repeated_runs, remove_repeats

DOC = "doc_id long, text string, source string"


def made_up(rng, n):
    return "".join(rng.choice("abcdé \n") for _ in range(n))


def brute_repeats(docs, length):
    seen, out = set(), {}
    for i, text in sorted(docs.items()):
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - length + 1):
            window = data[at : at + length]
            if window in seen:
                gone.update(range(at, at + length))
            seen.add(window)
        out[i] = bytes(b for at, b in enumerate(data) if at not in gone)
    return out


@pytest.mark.parametrize("max_runs_sorted", [2_000, 1])
def test_repeats_equal_brute_force(spark, max_runs_sorted):
    rng = random.Random(3)
    shared = [made_up(rng, n) for n in (99, 100, 140, 400)]
    docs = {i: made_up(rng, 60).join(rng.choices(shared, k=rng.randrange(4))) + made_up(rng, 50) for i in range(60)}
    docs |= {60: None, 61: "", 62: "x" * 700, 63: "x" * 350, 64: "ab" * 300, 65: docs[5], 66: docs[5], -4: docs[7]}
    df = spark.createDataFrame([(i, t, "s") for i, t in docs.items()], DOC).repartition(5)
    got = {r["id"]: bytes(r["kept"]) for r in remove_repeats(df, max_runs_sorted=max_runs_sorted).collect()}
    assert got == brute_repeats(docs, 100)


def test_texts_with_equal_polynomial_hashes_both_stay(spark):
    """Two different texts whose difference vanishes under every polynomial hash modulo 2**64 with an odd base."""
    p = np.array([1])
    for e in [8] * 8 + [2, 100]:  # coefficients of (x^8 - 1)^8 (x^2 - 1) (x^100 - 1)
        q = np.zeros(len(p) + e, int)
        q[e:] += p
        q[:-e] -= p
        p = q
    change = np.zeros(168, int)
    change[: len(p)] = p
    rng, docs = np.random.default_rng(1), []
    low, high = np.maximum(32, 32 - change), np.minimum(126, 126 - change)
    for _ in range(300):
        one = rng.integers(low, high + 1)
        docs += [bytes(one.astype(np.uint8)).decode(), bytes((one + change).astype(np.uint8)).decode()]
    df = spark.createDataFrame([(i, t, "s") for i, t in enumerate(docs)], DOC)
    got = {r["id"]: bytes(r["kept"]) for r in remove_repeats(df).collect()}
    assert got == brute_repeats(dict(enumerate(docs)), 100)


def test_widespread_lines_are_those_on_enough_sites(spark):
    rng = random.Random(5)
    spread = {f"line {n}": n for n in range(1, 16)}
    rows = [(100 * n + s, f"{line}\n\nown {n} {s}", f"site{s}") for line, n in spread.items() for s in range(n)]
    rows += [(9_000 + i, "line 3\nline 3", "site0") for i in range(50)]
    rows += [(9_100, None, "a"), (9_101, "", None), (None, "line 9", "site1"), (9_102, " line 9 ", None)]
    rng.shuffle(rows)
    got = remove_widespread_lines(spark.createDataFrame(rows, DOC), min_sites=8).collect()
    assert len(got) == len(rows)
    common = {line for line, n in spread.items() if n >= 8}
    want = []
    for i, text, _ in rows:
        lines = [] if text is None else text.split("\n")
        kept = [x for x in lines if x.strip() not in common]
        want.append((i, len(lines), len(lines) - len(kept), None if text is None else "\n".join(kept)))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_runs_are_shuffled_once(spark):
    # Made-up runs: two equal ones and another with the same anchor, one known to repeat, one with its own anchor.
    rows = [(1, 0, 5, 7, 1, 1, False), (2, 3, 5, 7, 1, 1, False), (3, 0, 4, 7, 2, 2, False), (4, 0, 9, 4, 4, 4, True), (5, 0, 5, 8, 1, 1, False)]
    runs = _repeated_runs(spark.createDataFrame(rows, _RUNS))
    assert runs._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r["id"], r["first"], r["different"]) for r in runs.collect()) == [(1, True, 2), (2, False, 2), (3, True, 2), (4, False, 0)]
