"""Near copies: SimHash groups and term fingerprints."""

import random

import xxhash

from feedworks.llm.simhash import keep_one_per_group, near_duplicate_groups
from feedworks.llm.term_fingerprints import fit_lexicon, likeness, with_fingerprint

DOC = "doc_id long, text string"


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def made_up_texts():
    rng = random.Random(11)
    texts = []
    for _ in range(25):
        words = [f"W{rng.randrange(3_000)}" for _ in range(500)]
        for _ in range(6):
            texts.append(" ".join(words))
            words[rng.randrange(500)] = "changed é"
    return texts + [None, "", " \t\n", "one", "One", "one\x0btwo", "one two"]


def test_groups_equal_brute_force(spark):
    texts = made_up_texts()
    order = random.Random(2).sample(range(1, 1_000), len(texts))
    prints = {i: plain_fingerprint(t) for i, t in zip(order, texts)}
    least = {i: i for i in order}
    changed = True
    while changed:
        changed = False
        for i in order:
            near = min(least[j] for j in order if (prints[i] ^ prints[j]).bit_count() <= 3)
            changed |= near < least[i]
            least[i] = min(near, least[i])
    docs = spark.createDataFrame(list(zip(order, texts)), DOC)
    got = {r["id"]: (r["fp"] % 2**64, r["component_id"]) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (prints[i], least[i]) for i in order}
    assert len(set(least.values())) < len(order)
    kept = keep_one_per_group(docs.unionAll(docs.limit(3)))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(least.values()))


def test_term_fingerprints_tell_edits_from_other_texts(spark):
    rng = random.Random(7)
    words = [f"word{n}" for n in range(20_000)]
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(60)]
    edited = [" ".join(["other", *t.split()[1:]]) for t in texts]
    rows = [(i, t, edited[i], texts[i - 1]) for i, t in enumerate(texts)] + [(90, None, "", "?!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string, next string")
    out = with_fingerprint(docs, fit_lexicon(docs), name="a")
    for column in ("edited", "next"):
        out = with_fingerprint(out, fit_lexicon(docs), column, name=f"{column}_fp")
    got = out.select("doc_id", likeness("a", "a"), likeness("a", "edited_fp"), likeness("a", "next_fp")).collect()
    assert len(got) == 61 and all(r[1] == 1.0 for r in got)
    assert min(r[2] for r in got) > 0.8 and max(r[3] for r in got if r[0] < 90) < 0.3
