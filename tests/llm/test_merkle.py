"""The hash tree of a dataset against one built row by row."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from feedworks.llm.merkle import folded_root, proof_digest, row_digest, with_proofs

ROW = "doc_id long, source string, text string, path string, n int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_digest(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(digests, fanout):
    """Root, and the siblings of each leaf from below to the top."""
    proofs, under = ["" for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        for i, leaves in enumerate(under):
            start = i - i % fanout
            for leaf in leaves:
                proofs[leaf] += "".join(d for j, d in enumerate(digests[start : start + fanout], start) if j != i)
        runs = range(0, len(digests), fanout)
        digests = [sha("".join(digests[i : i + fanout])) for i in runs]
        under = [sum(under[i : i + fanout], []) for i in runs]
    return digests[0], proofs


def made_up_rows():
    sizes = {None: 4, "": 1, "a": 3, "B": 10, "é": 28, "z": 82, "￿": 2, "\U0001f600": 1}
    rows = [(7 * i % 101 - 3, s, f"text {i}\n" if i % 3 else None, "clash", i) for s, n in sizes.items() for i in range(n)]
    return rows + [(None, "a", "x" * 300_000, "clash", 1), (None, "a", "y", "clash", 2), rows[5], rows[5]]


@pytest.mark.parametrize("fanout", [3, 2])
def test_proofs_equal_a_tree_built_row_by_row(spark, fanout):
    rows = made_up_rows()
    def key(r):
        return r[1] is not None, (r[1] or "").encode()

    subroots, want = [], []
    for _, source in groupby(sorted(rows, key=key), key):
        leaves = sorted((r[0] is not None, r[0] or 0, plain_digest(*r[:3])) for r in source)
        root, proofs = plain_tree([x[2] for x in leaves], fanout)
        want.append([(i if known else None, d, root, p) for (known, i, d), p in zip(leaves, proofs)])
        subroots.append(root)
    root, upper = plain_tree(subroots, fanout)
    want = sorted(((i, d, s, root, sha(p + u)) for tree, u in zip(want, upper) for i, d, s, p in tree), key=repr)

    docs = spark.createDataFrame(rows, ROW).repartition(4).withColumn("leaf", row_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    proven = with_proofs(docs, fanout=fanout).withColumn("folded", folded_root(F.col("leaf"), F.col("path")))
    wrong = folded_root(F.sha2("leaf", 256), F.col("path")) == F.col("root")
    got = proven.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")), "folded", wrong).collect()
    assert sorted((tuple(r)[:5] for r in got), key=repr) == want
    assert all(r[5] == root and not r[6] for r in got)


def test_one_row_is_its_own_root_and_none_give_none(spark):
    docs = spark.createDataFrame([(1, None, None, "clash", 0)], ROW).withColumn("leaf", row_digest(F.col("doc_id")))
    (row,) = with_proofs(docs).collect()
    assert (row["subroot"], row["root"], row["path"]) == (plain_digest(1), plain_digest(1), [])
    assert with_proofs(docs.where("doc_id > 1")).collect() == []


def test_values_cannot_move_between_columns(spark):
    pairs = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("abc", None), (None, "abc"), ("abc", ""), ("-", "abc")], "x string, y string")
    assert pairs.select(row_digest(F.col("x"), F.col("y"))).distinct().count() == 6
