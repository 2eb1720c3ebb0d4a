"""Streaming jobs: several micro-batches, a restart from the checkpoint, and late files."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from cohortcraft.operators import audits, cohorts, models
from cohortcraft.schemas import AD_SPEND, USERS, staged_schema
from cohortcraft.sources import load_ad_spend, load_listings, load_predictions, load_users
from cohortcraft.streaming import jobs as stream_jobs
from cohortcraft.streaming.landing import control_totals, land_csv


def _split_into_files(spark, source, folder, name, parts):
    """Write ``source`` into ``folder/name`` as ``parts`` files; returns them in order."""
    df = source.repartition(parts)
    df.write.mode("errorifexists").parquet(f"{folder}/{name}")


def test_channel_spend_stream_survives_restart_and_late_files(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/ad_spend_daily.parquet")
    early, late = raw.randomSplit([0.7, 0.3], seed=3)
    src, out = f"{scratch}/in", f"{scratch}/out"
    _split_into_files(spark, early, src, AD_SPEND, 3)
    stream_jobs.channel_spend(spark, src, out, max_files_per_trigger=1)
    # Late rows arrive as new files, including rows for old days.
    late.repartition(2).write.mode("append").parquet(f"{src}/{AD_SPEND}")
    stream_jobs.channel_spend(spark, src, out, max_files_per_trigger=1)
    # A rerun with nothing new counts nothing twice.
    got = stream_jobs.channel_spend(spark, src, out, max_files_per_trigger=1)
    expected = models.channel_spend(load_ad_spend(spark, sf001))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_signups_stream_counts_each_user_once(spark, scratch):
    day = dt.date(2022, 1, 1)
    # Made-up snapshot rows: repeats, a later change and a late first row.
    rows = [
        ("U1", day, "CA", "active", "facebook", day),
        ("U1", day, "CA", "active", "facebook", day),
        ("U1", day, "TX", "paused", "facebook", day + dt.timedelta(days=9)),
        ("U2", day, "NY", "active", " referral ", day),
        ("U3", day + dt.timedelta(days=1), "WA", "active", None, day + dt.timedelta(days=1)),
        ("U4", day, "WA", "active", "tiktok", day + dt.timedelta(days=3)),
        ("U5", day + dt.timedelta(days=2), "OR", "active", "facebook", day + dt.timedelta(days=2)),
    ]
    # Late rows: U4's signup row, a repeat for U2, and an earlier signup day for U5.
    late_rows = [("U4", day, "WA", "active", "tiktok", day), ("U2", day, "NY", "active", "referral", day),
                 ("U5", day, "OR", "active", "instagram", day)]
    src, out = f"{scratch}/in", f"{scratch}/out"
    spark.createDataFrame(rows, staged_schema(USERS)).repartition(2).write.parquet(f"{src}/{USERS}")
    stream_jobs.signups(spark, src, out, max_files_per_trigger=1)
    spark.createDataFrame(late_rows, staged_schema(USERS)).coalesce(1).write.mode("append").parquet(f"{src}/{USERS}")
    got = stream_jobs.signups(spark, src, out, max_files_per_trigger=1)
    batch = audits.signup_channel_counts(load_users(spark, src))
    assert sorted(got.collect()) == sorted(batch.collect())
    assert sum(r.user_count for r in got.collect()) == 5
    assert {(r.join_date, r.channel) for r in got.collect() if r.channel == "instagram"} == {(day, "instagram")}


def test_ltv_cac_stream_equals_the_batch_table(spark, data_root, scratch):
    sample = f"{data_root}/sf0.001"
    src, out = f"{scratch}/in", f"{scratch}/out"
    for name in ("users_daily_snapshot", "listings_daily_snapshot", "listing_predictions", AD_SPEND):
        _split_into_files(spark, spark.read.parquet(f"{sample}/{name}.parquet"), src, name, 2)
    got = stream_jobs.ltv_cac_daily(spark, src, out, max_files_per_trigger=1,
                                    order=(AD_SPEND, "listing_predictions", "listings_daily_snapshot",
                                           "users_daily_snapshot"))
    expected = cohorts.ltv_cac(load_users(spark, sample), load_listings(spark, sample),
                               load_predictions(spark, sample), load_ad_spend(spark, sample), "daily")
    assert sorted(got.collect()) == sorted(expected.collect())


def test_late_spend_sets_aside_rows_behind_the_watermark(spark, scratch):
    base = dt.date(2022, 3, 1)
    first = [(base + dt.timedelta(days=i), "C1", "facebook", Decimal("10.00"), 100, 1) for i in range(20)]
    late = [(base, "C2", "facebook", Decimal("5.00"), 50, 0),
            (base + dt.timedelta(days=18), "C2", "facebook", Decimal("7.00"), 70, 0)]
    schema = "date date, campaign_id string, campaign_name string, channel string, " \
             "spend_amount decimal(12,2), impressions int, attributed_signups int"
    src, out = f"{scratch}/in", f"{scratch}/out"
    spark.createDataFrame([(d, c, "n", ch, s, i, a) for d, c, ch, s, i, a in first], schema) \
        .coalesce(1).write.parquet(f"{src}/{AD_SPEND}")
    stream_jobs.late_spend(spark, src, out, lateness_days=7, max_files_per_trigger=1)
    spark.createDataFrame([(d, c, "n", ch, s, i, a) for d, c, ch, s, i, a in late], schema) \
        .coalesce(1).write.mode("append").parquet(f"{src}/{AD_SPEND}")
    cells, set_aside = stream_jobs.late_spend(spark, src, out, lateness_days=7, max_files_per_trigger=1)
    assert [r.date for r in set_aside.collect()] == [base]
    by_day = {r.date: r for r in cells.collect()}
    assert by_day[base + dt.timedelta(days=18)].total_spend == 17
    assert by_day[base].total_spend == 10 and by_day[base].closed
    assert not by_day[base + dt.timedelta(days=19)].closed


def test_csv_files_land_once_with_their_text_unchanged(spark, scratch):
    # Rows made up for this test.
    lines = {
        "users_daily_snapshot": ["user_id,join_date,state,status,acquisition_channel,snapshot_date",
                                 'U1,2022-01-05, CA ,active,"a, ""b""\nc",2022-01-05', "U1,2022-01-05,,active,\"\","],
        "listings_daily_snapshot": ["snapshot_date,listing_id,host_user_id,status,city,state,monthly_price,listed_date",
                                    "2022-01-06,L1,U1,active,Zürich,CA,10.50,2022-01-06"],
        "listing_predictions": ["prediction_id,listing_id,host_ltv,model_version,predicted_at",
                                "P1,L1,,m,2022-01-06T23:59:59.5"],
        "ad_spend_daily": ["date,campaign_id,campaign_name,channel,spend_amount,impressions,attributed_signups",
                           "2022-01-05,C1,name,tiktok,-1.25,3,0", "2022-01-05,C1,name,tiktok,-1.25,3,0"],
        "reservations": ["reservation_id,user_id,listing_id,reservation_date,duration_months,amount",
                         "R1,U1,L1,2022-01-07,2,21.00"],
    }

    def deliver(name, rows):
        spark.createDataFrame([("\n".join(rows),)], "value string").coalesce(1).write.mode("append").text(
            f"{scratch}/in/{name}.csv")

    for name, rows in lines.items():
        deliver(name, rows)
    land_csv(spark, f"{scratch}/in", f"{scratch}/out")
    landed = land_csv(spark, f"{scratch}/in", f"{scratch}/out")
    assert {(r.state, r.acquisition_channel, r.snapshot_date) for r in landed[USERS].collect()} == {
        (" CA ", 'a, "b"\nc', dt.date(2022, 1, 5)), (None, None, None)}
    assert {tuple(r) for r in control_totals(landed).collect()} == {
        ("users_daily_snapshot", dt.date(2022, 1, 5), 1, 20, Decimal("0.00")),
        ("users_daily_snapshot", None, 1, 8, Decimal("0.00")),
        ("listings_daily_snapshot", dt.date(2022, 1, 6), 1, 18, Decimal("10.50")),
        ("listing_predictions", dt.date(2022, 1, 6), 1, 5, Decimal("0.00")),
        ("ad_spend_daily", dt.date(2022, 1, 5), 2, 24, Decimal("-2.50")),
        ("reservations", dt.date(2022, 1, 7), 1, 6, Decimal("21.00")),
    }
    deliver("reservations", [lines["reservations"][0], "R2,U1,L1,2022-13-07,2,21.00"])
    with pytest.raises(StreamingQueryException):
        land_csv(spark, f"{scratch}/in", f"{scratch}/out")
