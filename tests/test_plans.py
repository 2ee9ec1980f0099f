"""Physical plans keep the properties large inputs need."""

import pytest

from conftest import data_dir
from feedworks.plans import accounts as A
from feedworks.plans import vehicle_reports as R


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


PLANS = {
    "top_models": lambda s, d: R.top_models(s, d),
    "segment_counts": lambda s, d: R.segment_counts(s, d),
    "vin_conflicts": lambda s, d: R.vin_conflicts(s, d),
    "frequent_vins": lambda s, d: R.frequent_vins(s, d),
    "silver_by_snapshot": lambda s, d: A.silver_accounts_by_snapshot(s, d),
    "gold_snapshot_months": lambda s, d: A.gold_snapshot_months(s, d),
    "gold_month_share": lambda s, d: A.gold_month_share(s, d),
    "account_month_end_value": lambda s, d: A.account_month_end_value(s, d),
    "status_history": lambda s, d: A.status_history(A.keyed_snapshots(s, d), s),
    "daily_value_change": lambda s, d: A.account_daily_value_change(s, d),
    "value_anomalies": lambda s, d: A.account_value_anomalies(s, d),
}


@pytest.mark.parametrize("name", sorted(PLANS))
def test_no_cartesian_or_nested_loop_join(spark, capsys, name):
    plan = plan_of(PLANS[name](spark, data_dir("sf0.001")), capsys)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_first_per_vin_is_limited_before_the_shuffle(spark, capsys):
    plan = plan_of(R.top_models(spark, data_dir("sf0.001")), capsys)
    tree = plan.split("\n\n")[0]
    # a partial WindowGroupLimit sits below the exchange on Sent_VIN
    assert tree.count("WindowGroupLimit") == 2
    assert "TakeOrderedAndProject" in tree


def test_account_scans_read_only_needed_columns(spark, capsys):
    plan = plan_of(A.fetch_status_daily(spark, data_dir("sf0.001")), capsys)
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all("fetch_id" not in line for line in read)
