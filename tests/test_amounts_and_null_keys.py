"""Amounts that do not fit fail, and rows without a day or channel are neither lost nor doubled."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortcraft.operators import models
from cohortcraft.schemas import AD_SPEND
from cohortcraft.sources import load_ad_spend, staging
from cohortcraft.streaming import jobs as stream_jobs

MONEY_TABLES = {
    "listings_daily_snapshot": ("monthly_price", staging.stage_listings),
    "listing_predictions": ("host_ltv", staging.stage_predictions),
    "ad_spend_daily": ("spend_amount", staging.stage_ad_spend),
    "reservations": ("amount", staging.stage_reservations),
}


@pytest.mark.parametrize("name", MONEY_TABLES)
@pytest.mark.parametrize("kind", ["string", "decimal(12,4)", "double"])
def test_amounts_are_never_rounded(spark, data_root, name, kind):
    column, stage = MONEY_TABLES[name]
    raw = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(1)
    staged = lambda text: stage(raw.withColumn(column, F.lit(text).cast(kind))).select(column).first()[0]
    assert staged("10.230") == Decimal("10.23") and staged("-0.1") == Decimal("-0.10")
    with pytest.raises(Exception, match="cannot read"):
        staged("10.239")


@pytest.fixture()
def spend_files(spark, scratch):
    """Three files of made-up spend, each with rows that lack a date or a channel."""
    rows = [(dt.date(2024, 1, day) if day else None, "C1", "made up", channel, Decimal(amount), 1, 0)
            for day, channel, amount in [(1, "a", 1), (0, "a", 2), (3, None, 4), (0, None, 8), (30, "a", 16)]]
    schema = ("date date, campaign_id string, campaign_name string, channel string, spend_amount decimal(12,2), "
              "impressions int, attributed_signups int")
    for _ in range(3):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in/{AD_SPEND}")
    return f"{scratch}/in"


def cells(df):
    return sorted((str(r.date), str(r.channel), r.total_spend, r.total_impressions) for r in df.collect())


def test_spend_stream_keeps_one_row_per_null_key(spark, spend_files, scratch):
    got = stream_jobs.channel_spend(spark, spend_files, f"{scratch}/out", max_files_per_trigger=1)
    assert cells(got) == cells(models.channel_spend(load_ad_spend(spark, spend_files)))


def test_accepted_and_late_rows_add_up_to_the_input(spark, spend_files, scratch):
    accepted, late = stream_jobs.late_spend(spark, spend_files, f"{scratch}/out", lateness_days=7, max_files_per_trigger=1)
    late_rows = late.collect()
    assert {r.date for r in late_rows} == {dt.date(2024, 1, 1), dt.date(2024, 1, 3)}
    assert sum(r.total_spend for r in accepted.collect()) + sum(r.spend_amount for r in late_rows) == 3 * 31
    assert {r.date: r.closed for r in accepted.collect()}[None] is False
