"""Estimates: anomaly baselines by brute force, imputation by held-out
accuracy, price fallback on hand-built rows."""

import math

from pyspark.sql import functions as F

from conftest import data_dir
from feedworks.plans import accounts as A
from feedworks.plans import estimates as E
from feedworks.plans import lookup as L
from feedworks.plans.vehicle_reports import text_vehicles_of


def test_anomaly_baseline_matches_brute_force(spark):
    d = data_dir("odd")
    snaps = A.keyed_snapshots(spark, d)
    got = {(r["fetch_id"], r["position"]): r for r in A.value_anomalies(snaps, spark).collect()}
    rows = [
        r for r in snaps.select("accountId", "fetch_id", "position", "processed_at", "marketValueUSD").collect()
        if r["marketValueUSD"] is not None and not math.isnan(r["marketValueUSD"])
    ]
    by_acct = {}
    for r in rows:
        by_acct.setdefault(r["accountId"], []).append(r)
    checked = 0
    for r in rows:
        day = r["processed_at"].date()
        prev = [p["marketValueUSD"] for p in by_acct[r["accountId"]] if 1 <= (day - p["processed_at"].date()).days <= 30]
        g = got[(r["fetch_id"], r["position"])]
        assert g["baseline_n"] == len(prev)
        if prev:
            assert math.isclose(g["baseline_mean"], sum(prev) / len(prev), rel_tol=1e-9, abs_tol=1e-6)
            checked += 1
    assert checked > 0


def test_body_class_imputation_beats_majority_on_held_out(spark):
    d = data_dir("sf0.01")
    v = E.with_keys(L.resolve_lookup_ids(text_vehicles_of(spark, d), L.body_lookup(spark, d)))
    known = v.where(F.col("Body_Class_ID").isNotNull() & F.col("Vehicle_Type_ID").isNotNull())
    held = F.pmod(F.xxhash64("Sent_VIN"), F.lit(5)) == 0
    train, test = known.where(~held), known.where(held)
    targets = test.select("Sent_VIN", "make_key", "model_key", "Vehicle_Type_ID", F.col("Body_Class_ID").alias("truth"))
    pred = E.impute_body_class(train, targets).collect()
    assert pred
    acc = sum(r["predicted_body_class_id"] == r["truth"] for r in pred) / len(pred)
    majority = train.groupBy("Body_Class_ID").count().orderBy(F.desc("count")).first()[0]
    base = sum(r["truth"] == majority for r in pred) / len(pred)
    assert acc > base


def test_price_estimate_falls_back_to_broader_groups(spark):
    cols = "Sent_VIN string, make_key string, model_key string, Model_Year string, bodysegment string, _price double"
    # Made-up vehicles for the test.
    train = spark.createDataFrame(
        [
            ("A1", "ACME", "ROAD", "2020", "SUV", 100.0),
            ("A2", "ACME", "ROAD", "2020", "SUV", 300.0),
            ("A3", "ACME", "ROAD", "2021", "SUV", 1000.0),
            ("B1", "BOLT", "ZIP", "2020", "TRUCK", 50.0),
            ("C1", "ACME", "ROAD", "2020", "SUV", None),
        ],
        cols,
    )
    targets = spark.createDataFrame(
        [
            ("T1", "ACME", "ROAD", "2020", "SUV", None),
            ("T2", "ACME", "ROAD", "2019", "SUV", None),
            ("T3", "NEWCO", "X", "2020", "TRUCK", None),
            ("T4", "NEWCO", "X", "2020", "VAN", None),
            ("T5", None, None, None, None, None),
        ],
        cols,
    ).drop("_price")
    out = {r["Sent_VIN"]: r for r in E.estimate_price(train, targets).collect()}
    assert out["T1"]["level"] == "make_model_year_segment" and out["T1"]["n_peers"] == 2
    assert out["T1"]["estimated_price"] in (100.0, 300.0)
    assert out["T2"]["level"] == "make_model_segment" and out["T2"]["n_peers"] == 3
    assert out["T3"]["level"] == "segment" and out["T3"]["estimated_price"] == 50.0
    assert out["T4"]["level"] is None and out["T4"]["estimated_price"] is None
    assert out["T5"]["estimated_price"] is None
    assert len(out) == 5
