"""Reports compared with DuckDB reference SQL on the odd and smallest tables."""

import pytest

from conftest import data_dir
from feedworks.plans import account_drawdown as D
from feedworks.plans import account_layers as Y
from feedworks.plans import account_logins as G
from feedworks.plans import accounts as A
from feedworks.plans import accounts_sql as AS
from feedworks.plans import lookup as L
from feedworks.plans import vehicle_reports as R
from feedworks.plans import vehicles as V
from feedworks.plans import vehicles_sql as VS
from helpers import duck_rows, rows_of

CASES = {
    "land_bronze_rows": (lambda s, d: A.bronze_of_input(s, d), AS.LAND_BRONZE_SQL, "account_fetches"),
    "silver_rejects": (A.silver_rejects, AS.SILVER_REJECTS_SQL, "account_fetches"),
    "gold_month_share": (A.gold_month_share, AS.GOLD_MONTH_SHARE_SQL, "account_fetches"),
    "account_month_end_value": (A.account_month_end_value, AS.ACCOUNT_MONTH_END_VALUE_SQL, "account_fetches"),
    "account_daily_value_change": (A.account_daily_value_change, AS.ACCOUNT_DAILY_VALUE_CHANGE_SQL, "account_fetches"),
    "login_fetch_summary": (G.login_fetch_summary, AS.LOGIN_FETCH_SUMMARY_SQL, "account_fetches"),
    "login_account_churn": (G.login_account_churn, AS.LOGIN_ACCOUNT_CHURN_SQL, "account_fetches"),
    "login_month_end_portfolio": (G.login_month_end_portfolio, AS.LOGIN_MONTH_END_PORTFOLIO_SQL, "account_fetches"),
    "login_stale_periods": (G.login_stale_periods, AS.LOGIN_STALE_PERIODS_SQL, "account_fetches"),
    "account_max_drawdown": (D.account_max_drawdown, AS.ACCOUNT_MAX_DRAWDOWN_SQL, "account_fetches"),
    "accounts_layer_audit": (Y.accounts_layer_audit, AS.ACCOUNTS_LAYER_AUDIT_SQL, "account_fetches"),
    "vehicle_gap_fill": (V.vehicle_gap_fill, VS.VEHICLE_GAP_FILL_SQL, "decode_lines"),
    "vin_decode_latency": (R.vin_decode_latency, VS.VIN_DECODE_LATENCY_SQL, "decode_lines"),
    "vin_first_seen": (R.vin_first_seen, VS.VIN_FIRST_SEEN_SQL, "decode_lines"),
    "vin_key_compare": (V.vin_key_compare, VS.VIN_KEY_COMPARE_SQL, "decode_lines"),
    "text_array_lines": (V.vehicle_text_load_array_lines, VS.TEXT_VEHICLES_ARRAY_LINES_SQL, "decode_lines"),
    "typed_object_lines": (V.vehicle_typed_load_object_lines, VS.TYPED_VEHICLES_OBJECT_LINES_SQL, "decode_lines"),
    "feed_file_summary": (R.feed_file_summary, VS.FEED_FILE_SUMMARY_SQL, "decode_lines"),
    "decode_quarantine": (
        lambda s, d: R.decode_quarantine_rows(V.decode_lines_of(s, d)),
        VS.DECODE_QUARANTINE_SQL,
        "decode_lines",
    ),
    "profile_key_diff": (V.profile_key_diff, VS.PROFILE_KEY_DIFF_SQL, "decode_lines"),
    "make_spelling_variants": (R.make_spelling_variants, VS.MAKE_SPELLING_VARIANTS_SQL, "decode_lines"),
    "vehicle_attributes_long": (V.vehicle_attributes_long, VS.VEHICLE_ATTRIBUTES_LONG_SQL, "decode_lines"),
    "status_history": (
        lambda s, d: A.status_history(A.keyed_snapshots(s, d), s),
        AS.ACCOUNT_STATUS_HISTORY_SQL,
        "account_fetches",
    ),
    "vin_conflicts": (R.vin_conflicts, VS.VIN_CONFLICTS_SQL, "decode_lines"),
    "frequent_vins": (R.frequent_vins, VS.FREQUENT_VINS_SQL, "decode_lines"),
    "version_history": (
        lambda s, d: R.version_history(R.kept_text_records(R.decode_lines_of(s, d))),
        VS.VEHICLE_VERSION_HISTORY_SQL,
        "decode_lines",
    ),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, folder):
    fn, sql, table = CASES[name]
    d = data_dir(folder)
    df = fn(spark, d)
    assert rows_of(df) == duck_rows(d, [table], sql, df.columns)




LOOKUP_CASES = {
    "body_lookup": (lambda s, d: L.body_lookup(s, d), VS.BODY_LOOKUP_SQL),
    "segment_counts": (R.segment_counts, VS.SEGMENT_COUNTS_FROM_LINES_SQL),
    "segment_counts_null_safe": (R.segment_counts_null_safe, VS.SEGMENT_COUNTS_NULL_SAFE_SQL),
    "segment_year_counts": (R.segment_year_counts, VS.SEGMENT_YEAR_COUNTS_SQL),
    "price_by_segment": (R.price_by_segment, VS.PRICE_BY_SEGMENT_SQL),
    "lookup_match_counts": (R.lookup_match_counts, VS.LOOKUP_MATCH_COUNTS_SQL),
    "body_label_resolution": (R.body_label_resolution, VS.BODY_LABEL_RESOLUTION_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(LOOKUP_CASES))
def test_lookup_report_matches_sql(spark, name, folder):
    fn, sql = LOOKUP_CASES[name]
    d = data_dir(folder)
    df = fn(spark, d)
    assert rows_of(df) == duck_rows(d, ["decode_lines", "body_class_csv"], sql, df.columns)
