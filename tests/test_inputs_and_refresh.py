"""Strict reading, streams over every stored form, whole refreshes, and components of long chains."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from example import USERS, write_tables

from cohortcraft.operators import audits, graph, models, valuation
from cohortcraft.plans import jobs, refresh
from cohortcraft.schemas import AD_SPEND, staged_schema
from cohortcraft.schemas import USERS as USERS_TABLE
from cohortcraft.sources import load_ad_spend, load_users, read_table, stage_predictions
from cohortcraft.streaming import jobs as stream_jobs


@pytest.mark.parametrize("day", ["2022", "2022-1-5", "2022-01-05 garbage"])
def test_dates_must_be_written_in_full(spark, scratch, day):
    folder = write_tables(scratch, users_daily_snapshot=USERS + f"U8,{day},CA,active,facebook,2022-01-01\n")
    with pytest.raises(Exception, match="cannot read"):
        load_users(spark, folder).collect()


def test_instants_read_as_utc_whatever_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    raw = spark.sql("SELECT 'P' prediction_id, 'L' listing_id, 1.00 host_ltv, 'v' model_version, "
                    "timestamp_micros(1640995200123456) predicted_at")
    try:
        seen = set()
        for name in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", name)
            seen.add(stage_predictions(raw).selectExpr("cast(predicted_at as string)").first()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert seen == {"2022-01-01 00:00:00.123456"}


@pytest.mark.parametrize("form", ["file.parquet", "folder.parquet", "folder", "file.csv", "folder.csv"])
def test_streams_read_every_form_that_batch_jobs_read(spark, sf001, scratch, form):
    raw = spark.read.parquet(f"{sf001}/{AD_SPEND}.parquet")
    kind, _, suffix = form.partition(".")
    os.makedirs(f"{scratch}/in")
    target = f"{scratch}/in/{AD_SPEND}" + (f".{suffix}" if suffix else "")
    write = raw.coalesce(1 if kind == "file" else 3).write.options(
        header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    landing = target if kind == "folder" else f"{scratch}/landing"
    write.csv(landing) if suffix == "csv" else write.parquet(landing)
    if kind == "file":
        part = next(p for p in os.listdir(landing) if p.startswith("part-"))
        os.rename(f"{landing}/{part}", target)
    got = stream_jobs.channel_spend(spark, f"{scratch}/in", f"{scratch}/out")
    assert sorted(got.collect()) == sorted(models.channel_spend(load_ad_spend(spark, sf001)).collect())


def test_of_tied_signup_rows_the_first_to_arrive_wins(spark, scratch):
    day = dt.date(2022, 1, 1)
    for n, channels in enumerate((["tiktok", "facebook"], ["facebook", "tiktok"])):
        src = f"{scratch}/{n}"
        for channel in channels:
            spark.createDataFrame([("U1", day, "CA", "active", channel, day)], staged_schema(USERS_TABLE)).coalesce(1) \
                .write.mode("append").parquet(f"{src}/in/{USERS_TABLE}")
            got = stream_jobs.signups(spark, f"{src}/in", f"{src}/out")
        assert [tuple(r) for r in got.collect()] == [(day, channels[0], 1)]


def test_quarantined_and_clean_rows_equal_the_input(spark, data_root):
    folder = f"{data_root}/odd"
    tables = {name: read_table(spark, folder, name) for name, _, _ in audits.QUARANTINE_RULES}
    bad, clean = audits.quarantine(tables)
    per_table = {r[0]: r[1] for r in bad.groupBy("table_name").count().collect()}
    for name, column, _ in audits.QUARANTINE_RULES:
        both = clean[name].unionByName(tables[name].where(f"{column} is null"))
        assert both.exceptAll(tables[name]).count() == 0 and both.count() == tables[name].count()
        assert per_table.get(name, 0) == tables[name].count() - clean[name].count()


def test_preflight_fails_once_naming_every_problem(spark, scratch):
    folder = write_tables(scratch, listing_predictions=None, reservations=None)
    with pytest.raises(Exception, match="listing_predictions.*reservations"):
        jobs.preflight_inputs(spark, folder)


def test_a_stopped_refresh_leaves_the_previous_one_whole(spark, scratch, monkeypatch):
    example_dir, out = write_tables(scratch), f"{scratch}/out"
    assert refresh.latest_refresh(spark, out) is None
    first = refresh.full_refresh(spark, example_dir, out)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(refresh, "check_export", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.full_refresh(spark, example_dir, out)
    seen = refresh.latest_refresh(spark, out)
    assert seen.store.root.endswith(first.store.root.split("/out/")[1])
    assert sorted(seen.cohorts.collect()) == sorted(first.cohorts.collect())
    report = {r.measure: r.value for r in spark.read.parquet(seen.report_dir).collect()}
    assert len(report) == 15 and report["total_users"] == 6 and report["total_ad_spend"] == 275
    assert report["rows_fct_ltv_cac_weekly"] == report["exported_weekly"] == 3


def test_long_chains_settle_in_few_rounds(spark):
    names = [f"u{i:05d}" for i in range(1000)]
    random.Random(5).shuffle(names)
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src string, dst string")
    stars, rounds = graph.star_rounds(edges)
    assert rounds <= 15 and {r.src for r in stars.collect()} == {"u00000"} and stars.count() == 999


def test_value_model_takes_any_number_of_states(spark):
    features = spark.range(1000).selectExpr("cast(id as string) listing_id", "cast(id % 7 as double) price",
                                            "concat('S', id % 500) state_key", "cast(id as double) listed_day")
    labels = features.where("listing_id % 2 = 0").selectExpr("listing_id", "price * 10 AS label")
    assert valuation.fit_and_score(features, labels).where("predicted_ltv >= 0").count() == 1000
