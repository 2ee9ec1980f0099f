"""Archives read back as written; operators on empty tables and clashing columns."""

import base64
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from feedworks.llm import benchmark_overlap, language_id, sharding, simhash, source_mixing
from feedworks.llm.license_scan import scan_licenses
from feedworks.llm.line_spread import remove_widespread_lines
from feedworks.llm.repeated_passages import remove_repeats
from feedworks.llm.term_fingerprints import fit_lexicon, with_fingerprint
from feedworks.llm.web_archive import read_archives, write_archives


def test_archives_return_every_page_and_store_equal_payloads_once(spark, scratch):
    rng = random.Random(6)
    rows = [(i, f"http://host{i % 5}.test/é{i}", rng.choice(["<p>same</p>", f"<p>{i} ü</p>" * 50])) for i in range(400)]
    rows += [(400, None, None), (401, "http://empty.test/", ""), (402, "http://long.test/", "z" * 3_000_000)]
    rng.shuffle(rows)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(6)
    write_archives(pages, f"file://{scratch}/archive")
    got = {r["key"]: r for r in read_archives(spark, f"file://{scratch}/archive").collect()}
    first = {}
    for i, _, html in sorted(rows, key=lambda r: r[0]):
        data = (html or "").encode()
        original = first.setdefault(data, i)
        r = got.pop(i)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if original == i else ("revisit", original))
        assert original != i or bytes(r["payload"]) == data
    assert not got


def test_damaged_archives_are_noticed(spark, scratch):
    write_archives(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string"), f"file://{scratch}/archive")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(f"{scratch}/archive")
    path = files.first()["path"].removeprefix("file:")
    with open(path, "ab") as f:
        f.write(b"x")
    with pytest.raises(Exception, match="manifest"):
        read_archives(spark, f"file://{scratch}/archive").collect()


# columns that operators also use inside
CLASHING = ["id", "key", "size", "shard", "range", "bytes", "found", "score", "lang_pred", "fp", "copies", "tokens", "hash"]


def stages(spark):
    benchmark = spark.createDataFrame([(1, "what is the way to the old mill by the river today")], "item_id long, text string")
    return {
        "language": lambda d: language_id.keep_identified(d, language_id.fit(d)),
        "copies": simhash.keep_one_per_group,
        "overlaps": lambda d: benchmark_overlap.remove_overlaps(d, benchmark),
        "mix": source_mixing.select_mix,
        "shards": sharding.with_shards,
        "fingerprint": lambda d: with_fingerprint(d, fit_lexicon(d)),
    }


def test_stages_keep_all_columns_and_take_odd_rows(spark):
    rows = [(i, f"document {i} speaks of matter {i * 7} and of nothing else", "en", "s") for i in range(20)]
    rows += [(3, rows[3][1], "en", "s"), (None, "no id here at all", None, None), (21, None, None, None), (22, "", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.withColumns({c: F.lit("own") for c in CLASHING})
    for name, stage in stages(spark).items():
        out = stage(docs)
        added = {"shards": {"shard"}, "fingerprint": {"fingerprint"}}.get(name, set())
        assert set(out.columns) == set(docs.columns) | added, name
        got = out.collect()
        assert 0 < len(got) <= len(rows), name
        assert all(r[c] == "own" for r in got for c in set(CLASHING) - added), name


def test_empty_tables_give_empty_results(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, path string, url string, page_id long, html string")
    for name, stage in stages(spark).items():
        assert stage(docs).count() == 0, name
    for result in (remove_repeats(docs), remove_widespread_lines(docs), scan_licenses(docs), sharding.shard_by_bytes(docs)):
        assert result.count() == 0
    write_archives(docs, f"file://{scratch}/archive")
    assert read_archives(spark, f"file://{scratch}/archive").count() == 0
