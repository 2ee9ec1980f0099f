"""Accounts layers against DuckDB, and the bronze landing rules."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from feedworks import schemas
from feedworks.plans import accounts as A
from feedworks.plans import accounts_sql as S
from helpers import duck_rows, rows_of

FOLDERS = ["odd", "sf0.001"]


def both(spark, folder, df, sql):
    d = data_dir(folder)
    return rows_of(df), duck_rows(d, ["account_fetches"], sql, df.columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_bronze_quarantine(spark, folder):
    got, want = both(spark, folder, A.bronze_quarantine(spark, data_dir(folder)), S.BRONZE_QUARANTINE_SQL)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_landed_and_quarantined_cover_every_fetch_once(spark, folder):
    d = data_dir(folder)
    landed = A.bronze_of_input(spark, d).select("fetch_id")
    rejected = A.bronze_quarantine(spark, d).select("fetch_id")
    ids = landed.unionByName(rejected)
    assert ids.count() == ids.distinct().count() == A.fetches_of(spark, d).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_fetch_status_daily(spark, folder):
    got, want = both(spark, folder, A.fetch_status_daily(spark, data_dir(folder)), S.FETCH_STATUS_DAILY_SQL)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_silver_by_snapshot(spark, folder):
    df = A.silver_accounts_by_snapshot(spark, data_dir(folder))
    got, want = both(spark, folder, df, S.SILVER_BY_SNAPSHOT_SQL)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_snapshot_month_totals(spark, folder):
    df = A.snapshot_month_totals(spark, data_dir(folder))
    got, want = both(spark, folder, df, S.SNAPSHOT_MONTH_TOTALS_SQL)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_account_latest_rows(spark, folder):
    d = data_dir(folder)
    df = A.latest_accounts(A.keyed_snapshots(spark, d)).select(*A.LATEST_COLUMNS)
    got, want = both(spark, folder, df, S.ACCOUNT_LATEST_SQL)
    assert got == want


def test_gold_total_is_sum_of_groups(spark):
    d = data_dir("odd")
    gold = A.to_gold(A.to_silver(A.bronze_of_input(spark, d), spark))
    total = gold.agg(F.sum("total_market_value")).first()[0]
    assert {r[0] for r in gold.select("total_market_value_usd_all_accounts").distinct().collect()} == {total}
    assert [f.name for f in gold.schema.fields] == schemas.GOLD.fieldNames()


def test_land_bronze_twice_lands_nothing_twice(spark):
    d = data_dir("odd")
    first = A.land_bronze(spark, d).count()
    again = A.land_bronze(spark, d).count()
    root = A.layer_root(spark, d)
    stored = A.read_bronze(spark, f"{root}/bronze")
    assert first == again == stored.count() == stored.select("fetch_id").distinct().count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_account_field_drift(spark, folder):
    df = A.account_field_drift(spark, data_dir(folder))
    got, want = both(spark, folder, df, S.ACCOUNT_FIELD_DRIFT_SQL)
    assert got == want


def test_status_history_merge_equals_full_recompute(spark):
    from feedworks.operators.sequence import merge_history, touched_rows

    d = data_dir("odd")
    snaps = A.keyed_snapshots(spark, d)
    cut = snaps.approxQuantile("fetch_id", [0.5], 0.0)[0]
    first = A.status_history(snaps.where(F.col("fetch_id") <= cut), spark)
    fresh = A.status_history(touched_rows(snaps, ["accountId"], "fetch_id", int(cut)), spark)
    merged = merge_history(first, fresh, ["accountId"])
    assert rows_of(merged) == rows_of(A.status_history(snaps, spark))


def test_silver_carries_one_run_stamp_and_snapshot_rows(spark):
    d = data_dir("odd")
    silver = A.silver_accounts(spark, d)
    stamps = silver.select("processed_at", "date", "year", "month").distinct().collect()
    assert len(stamps) == 1
    cols = [n for n, _ in schemas.ACCOUNT_FIELDS]
    assert rows_of(silver.select(*cols)) == rows_of(A.silver_accounts_by_snapshot(spark, d).select(*cols))


def test_gold_one_row_per_account_and_table_parameter(spark):
    d = data_dir("odd")
    gold = A.gold_account_months(spark, d)
    assert gold.count() == gold.select("accountId").distinct().count()
    silver = A.silver_accounts_by_snapshot(spark, d)
    want = silver.groupBy("accountId").agg(F.sum(A.cents("marketValueUSD")).alias("t"))
    assert rows_of(gold.select("accountId", "total_market_value")) == rows_of(want)
    with pytest.raises(ValueError):
        A.gold_account_table(spark, d, output_table="")
    first = A.gold_account_table(spark, d, output_table="gold_test_table").count()
    assert A.gold_account_table(spark, d, output_table="gold_test_table").count() == first == gold.count()


def test_daily_refresh_rerun_keeps_figures(spark):
    d = data_dir("odd")
    a = A.accounts_daily_refresh(spark, d).select("accountId", "total_market_value")
    a_rows = rows_of(a)
    b = A.accounts_daily_refresh(spark, d).select("accountId", "total_market_value")
    assert rows_of(b) == a_rows


def test_account_closures_match_brute_force(spark):
    d = data_dir("odd")
    rows = A.keyed_snapshots(spark, d).select("accountId", "processed_at", "fetch_id", "position", "status").collect()
    by_acct = {}
    for r in rows:
        by_acct.setdefault(r["accountId"], []).append(r)
    want = {}
    for snaps in by_acct.values():
        snaps.sort(key=lambda r: (r["processed_at"], r["fetch_id"], r["position"]))
        for prev, cur in zip(snaps, snaps[1:]):
            if prev["status"] == "Active" and cur["status"] == "Closed":
                key = (cur["processed_at"].year, cur["processed_at"].month)
                want[key] = want.get(key, 0) + 1
    got = {(r["year"], r["month"]): r["n_closures"] for r in A.account_closures_monthly(spark, d).collect()}
    assert got == want
