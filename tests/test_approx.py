"""Approximate reports stay within their error bounds of exact answers."""

import math
from datetime import timedelta

from pyspark.sql import functions as F

from conftest import data_dir
from feedworks.functions.time import batch_date_from_path
from feedworks.plans import accounts as A
from feedworks.plans import vehicle_reports as R
from feedworks.plans import vehicles as V
from feedworks.plans.vin_summaries import updated_summaries, vins_last_30_days

FOLDER = "sf0.01"


def close(est, exact):
    return abs(est - exact) <= max(2, 0.05 * exact)


def test_top_models_approx(spark):
    d = data_dir(FOLDER)
    exact = {tuple(r[:3]): r[3] for r in R.model_counts(R.text_vehicles_of(spark, d)).collect()}
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    got = R.top_models_approx(spark, d).collect()
    assert len(got) == min(10, len(exact))
    for r in got:
        key = tuple(r[:3])
        assert close(r["total_count"], exact[key]) and exact[key] >= 0.9 * tenth


def test_segment_counts_approx(spark):
    d = data_dir(FOLDER)
    exact = {r[0]: r[1] for r in R.segment_counts(spark, d).collect()}
    got = {r[0]: r[1] for r in R.segment_counts_approx(spark, d).collect()}
    assert set(got) == set(exact) and all(close(got[k], exact[k]) for k in exact)


def test_distinct_vins_daily_approx(spark):
    d = data_dir(FOLDER)
    recs = R.kept_text_records(V.decode_lines_of(spark, d))
    exact = {
        r[0]: (r[1], r[2])
        for r in recs.groupBy(batch_date_from_path("feed_file"))
        .agg(F.count_distinct("Sent_VIN"), F.count(F.lit(1)))
        .collect()
        if r[0] is not None
    }
    got = {r["batch_date"]: r for r in R.distinct_vins_daily_approx(spark, d).collect()}
    assert set(got) == set(exact)
    for k, (vins, n) in exact.items():
        assert close(got[k]["n_vins"], vins) and got[k]["n_records"] == n


def test_account_value_quantiles_ranks(spark):
    d = data_dir(FOLDER)
    s = A.silver_accounts_by_snapshot(spark, d)
    values = {}
    for r in s.select("year", "month", "marketValueUSD").collect():
        v = r["marketValueUSD"]
        if v is not None and not math.isnan(v):
            values.setdefault((r["year"], r["month"]), []).append(v)
    got = {(r["year"], r["month"]): r for r in A.account_value_quantiles(spark, d).collect()}
    assert set(got) == set(values)
    for k, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[k]["n_values"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[k][col]]
            assert any(abs(rank - target) <= 0.01 * n for rank in ranks)


def test_vins_of_30_days_come_from_daily_summaries(spark):
    d = data_dir("odd")
    recs = R.kept_text_records(V.decode_lines_of(spark, d)).select(batch_date_from_path("feed_file").alias("day"), "Sent_VIN")
    seen = {}
    for day, vin in recs.where("day is not null").collect():
        seen.setdefault(day, []).append(vin)
    got = vins_last_30_days(spark, d).collect()
    first, last = min(seen), max(seen)
    assert sorted(r["date"] for r in got) == [first + timedelta(n) for n in range((last - first).days + 1)]
    for date, n_vins, n_records in got:
        period = [v for day, vins in seen.items() if date - timedelta(30) < day <= date for v in vins]
        assert n_records == len(period) and close(n_vins, len(set(period)))


def test_late_file_updates_the_summary_of_its_date_only(spark):
    lines = V.decode_lines_of(spark, data_dir("odd"))
    late = lines.select(F.max("feed_file")).first()[0]
    before = updated_summaries(lines.where(F.col("feed_file") != late), None)
    # made-up marks: a date that is parsed again loses its mark
    marked = spark.createDataFrame(before.withColumn("n_records", F.lit(-1).cast("long")).collect(), before.schema)
    after = {r["date"]: r for r in updated_summaries(lines, marked).collect()}
    parsed_again = [date for date, r in after.items() if r["n_records"] != -1]
    assert parsed_again == [lines.where(F.col("feed_file") == late).select(batch_date_from_path("feed_file")).first()[0]]
    whole = {r["date"]: r for r in updated_summaries(lines, None).collect()}
    assert set(after) == set(whole) and after[parsed_again[0]] == whole[parsed_again[0]]


def test_heavy_hitters_of_many_values(spark):
    # 200,000 values outgrow the sketch; two hold 2% and 1.2% of the rows, one 0.8%
    value = F.when(F.col("id") % 50 == 0, "a").when(F.col("id") % 250 < 4, "b").when(F.col("id") % 125 == 7, "c")
    rows = spark.range(200_000).select(F.coalesce(value, F.col("id").cast("string")).alias("v"))
    exact = {r["v"]: r["count"] for r in rows.groupBy("v").count().where("count > 1").collect()}
    got = {r["v"]: r for r in R.heavy_hitters(rows, "v", 0.01).collect()}
    assert set(got) == {v for v, n in exact.items() if n >= 2000}
    assert all(r["n_total"] == 200_000 and 0 <= r["est_count"] - exact[v] <= 200 for v, r in got.items())
    assert R.heavy_hitters(rows.limit(0), "v", 0.01).count() == 0


def test_files_with_a_repeated_line(spark):
    # Made-up positions: only "b" repeats a line
    lines = [("a", 1), ("a", 2), ("a", 40_000), ("b", 1), ("b", 40_000), ("b", 40_000), (None, 1), ("d", 1)]
    df = spark.createDataFrame(lines, "feed_file string, line_no long")
    assert [r[0] for r in R.repeated_files(df).collect()] == ["b"]
    assert {r[0] for r in R.repeated_files(df.unionAll(df.where("feed_file is null"))).collect()} == {"b", None}
