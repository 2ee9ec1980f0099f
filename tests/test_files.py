"""Jobs that work on files: delivered gzip files and JSON snapshots."""

import gzip
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from feedworks import schemas
from feedworks.plans import account_layers as Y
from feedworks.plans import account_logins as G
from feedworks.plans import accounts as A
from feedworks.plans import vehicle_reports as R
from feedworks.plans import vehicles as V
from feedworks.sinks.named_files import write_named_files
from feedworks.sources.files import unzip_lines
from helpers import rows_of

LANDED = datetime(2026, 1, 20, 5)


def files_of(spark, contents):
    return spark.createDataFrame([(name, LANDED, bytearray(c)) for name, c in contents.items()], schemas.DECODE_FILES)


def test_unzipped_lines_are_numbered_across_members(spark):
    # Made-up files: two members with a line across them, CRLF ends, a blank line, no content, many lines.
    many = "".join(f"{i}\n" for i in range(5000))
    contents = {
        "two": gzip.compress(b'{"a":1}\r\n\n{"b"') + gzip.compress(b":2}"), "none": b"", "empty": gzip.compress(b""), "many": gzip.compress(many.encode())
    }
    got = unzip_lines(files_of(spark, contents))
    assert got.schema == schemas.DECODE_LINES
    assert [tuple(r) for r in got.where("feed_file <> 'many'").orderBy("line_no").collect()] == [
        ("two", 1, LANDED, '{"a":1}'), ("two", 2, LANDED, ""), ("two", 3, LANDED, '{"b":2}')
    ]
    assert got.where("feed_file = 'many' and line = line_no - 1").count() == 5000


def test_a_damaged_file_fails_and_keeps_the_table(spark, scratch):
    # Made-up file, cut short on purpose.
    whole = gzip.compress(b'{"SearchCriteria": "VIN:1", "Results": []}\n' * 50)
    tables = f"{scratch}/tables"
    files_of(spark, {"2026/01/20/a": whole}).write.parquet(f"{tables}/decode_files.parquet")
    assert rows_of(V.vehicle_files_load(spark, tables).select("Sent_VIN")) == [("1",)]
    files_of(spark, {"2026/01/21/b": whole[:-9]}).write.mode("append").parquet(f"{tables}/decode_files.parquet")
    for job in (V.vehicle_files_load, R.top_models_of_files):
        with pytest.raises(Exception, match="2026/01/21/b"):
            job(spark, tables).collect()
    assert rows_of(spark.table(V.VEHICLES_TABLE).select("Sent_VIN")) == [("1",)]


def test_load_from_files_equals_load_from_their_lines(spark, scratch):
    d = data_dir("odd")
    files = spark.read.parquet(f"{d}/decode_files.parquet")
    rows = []
    for f in files.collect():
        text = gzip.decompress(f["content"]).decode().split("\n")
        rows += [(f["feed_file"], i + 1, f["received_at"], line) for i, line in enumerate(text)]
    lines = spark.createDataFrame(rows, schemas.DECODE_LINES)
    assert rows_of(V.vehicle_files_load(spark, d)) == rows_of(V.text_vehicles(lines))
    assert rows_of(R.top_models_of_files(spark, d)) == rows_of(R.top_k_models(R.model_counts(V.text_vehicles(lines))))


def test_silver_from_snapshot_files_equals_silver_from_the_table(spark):
    d = data_dir("odd")
    want = A.to_silver(A.bronze_of_input(spark, d), spark).select(*A.ACCOUNT_FIELD_NAMES)
    got = Y.silver_snapshot_files(spark, d)
    assert got.columns == schemas.SILVER.fieldNames()
    assert got.select("processed_at").distinct().count() == 1
    assert rows_of(got.select(*A.ACCOUNT_FIELD_NAMES)) == rows_of(want)


def test_snapshot_files_carry_the_names_of_their_snapshots(spark, scratch):
    bronze = A.bronze_of_input(spark, data_dir("odd")).dropDuplicates(["fetch_id"])
    Y.write_snapshot_files(bronze, f"{scratch}/files")
    Y.write_snapshot_files(bronze, f"{scratch}/files")  # as a repeated task would
    found = {p.name: p.read_bytes().decode() for p in Path(scratch, "files").rglob("*") if p.is_file() and p.name != "_SUCCESS"}
    assert found == {f"{r['snapshot']}-{r['fetch_id']}.json": r["payload"] for r in bronze.collect()}
    assert not list(Path(scratch, "files").glob("_staging*"))


def test_named_files_are_listed_by_tasks(spark, scratch):
    # Made-up documents, of which one is larger than a task holds at once; one name is no plain ASCII.
    want = [("d1/a.json", "1\n"), ("d1/b ü.json", "x" * (9 << 20)), ("d2/a.json", "{}"), ("d2/e/a.json", "ü")]
    write_named_files(spark.createDataFrame(want, "name string, content string"), f"{scratch}/files")
    got = Y.read_snapshot_files(spark, f"{scratch}/files")
    assert got.inputFiles() == []  # the plan holds no list of files
    assert sorted(r[0] for r in got.collect()) == sorted(c for _, c in want)


def test_a_failed_write_of_named_files_is_not_marked_complete(spark, scratch):
    # Made-up rows; the name of one fails while it is written.
    rows = spark.range(4).select(F.when(F.col("id") < 3, "a").otherwise(F.raise_error(F.lit("no name"))).alias("name"), F.lit("x").alias("content"))
    with pytest.raises(Exception, match="no name"):
        write_named_files(rows, f"{scratch}/files")
    assert not Path(scratch, "files", "_SUCCESS").exists()


@pytest.mark.parametrize("bodies", [[], ['{"accounts": null}', "[1]", "3", '{"accounts":\n {}}']])
def test_accounts_jobs_on_fetches_without_accounts(spark, scratch, bodies):
    # Made-up responses that hold no accounts; all were fetched at the same time.
    rows = [(i, 7, LANDED, 200, b) for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, schemas.ACCOUNT_FETCHES).write.parquet(f"{scratch}/account_fetches.parquet")
    assert Y.silver_snapshot_files(spark, scratch).count() == 0
    assert G.login_account_churn(spark, scratch).count() == 0
    assert G.login_month_end_portfolio(spark, scratch).count() == 0
    audit = Y.accounts_layer_audit(spark, scratch).select("n_landed", "n_elements", "balanced")
    assert rows_of(audit) == ([(str(len(bodies)), "0", "True")] if bodies else [])


def test_reconciliation_finds_a_lost_row(spark):
    month = {"year": F.lit(2026), "month": F.lit(1)}
    counts = {"n_fetches": 3, "n_landed": 2, "n_quarantined": 1, "n_elements": 5, "n_silver": 4, "n_rejected": 1}
    one = spark.range(1).select(*[c.alias(n) for n, c in month.items()], *[F.lit(v).alias(n) for n, v in counts.items()])
    one = one.withColumns({"silver_value": F.lit(None).cast("decimal(38,2)"), "gold_value": F.lit(None).cast("decimal(38,2)")})
    assert Y.reconcile([one]).first()["balanced"]
    assert not Y.reconcile([one.withColumn("n_silver", F.lit(3))]).first()["balanced"]
    assert not Y.reconcile([one.withColumn("gold_value", F.lit(1).cast("decimal(38,2)"))]).first()["balanced"]
