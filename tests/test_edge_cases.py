"""Edge cases: each changes the worked example in one way."""

from __future__ import annotations

from decimal import Decimal

import pytest
from example import LISTINGS, PREDICTIONS, SPEND, USERS, write_tables

from cohortcraft.functions import round_ratio
from cohortcraft.operators import cohorts, models, reports
from cohortcraft.plans import refresh
from cohortcraft.sources import (
    InputError,
    input_problems,
    load_ad_spend,
    load_listings,
    load_predictions,
    load_reservations,
    load_users,
    require_inputs,
)


def _inputs(spark, folder):
    return (load_users(spark, folder), load_listings(spark, folder),
            load_predictions(spark, folder), load_ad_spend(spark, folder))


def _by_period(df):
    return {r.cohort_period.isoformat(): r for r in df.collect()}


def test_second_prediction_adds_value_not_listings(spark, scratch):
    folder = write_tables(scratch, listing_predictions=PREDICTIONS + "P5,L1,10.00,v2,2023-01-01T00:00:00\n")
    yearly = _by_period(cohorts.ltv_cac(*_inputs(spark, folder), grain="yearly"))
    assert yearly["2021-01-01"].total_ltv == Decimal("1510.50")
    assert yearly["2021-01-01"].listing_count == 2


def test_prediction_for_unknown_listing_changes_nothing(spark, scratch):
    folder = write_tables(scratch, listing_predictions=PREDICTIONS + "P9,L99,77.00,v1,2022-01-01T00:00:00\n")
    yearly = _by_period(cohorts.ltv_cac(*_inputs(spark, folder), grain="yearly"))
    assert yearly["2022-01-01"].total_ltv == Decimal("300.00")


def test_unknown_channel_is_paid_and_matches_its_own_spend(spark, scratch):
    users = USERS.replace("U3,2022-01-02,WA,active,tiktok", "U3,2022-01-02,WA,active,podcast")
    spend = SPEND + "2022-01-02,C9,Pods,podcast,5.00,50,1\n"
    folder = write_tables(scratch, users_daily_snapshot=users, ad_spend_daily=spend)
    daily = _by_period(cohorts.ltv_cac(*_inputs(spark, folder), grain="daily"))
    assert daily["2022-01-02"].total_cac == Decimal("5.00")


def test_padding_on_the_spend_side_is_not_trimmed(spark, scratch):
    spend = SPEND.replace("2022-01-02,C3,Clips,tiktok", "2022-01-02,C3,Clips, tiktok")
    folder = write_tables(scratch, ad_spend_daily=spend)
    daily = _by_period(cohorts.ltv_cac(*_inputs(spark, folder), grain="daily"))
    assert daily["2022-01-02"].total_cac == Decimal("0.00")
    assert daily["2022-01-02"].ltv_cac_ratio is None


def test_a_tab_in_the_channel_is_kept(spark, scratch):
    users = USERS.replace('U2,2021-12-31,NY,active," facebook "', 'U2,2021-12-31,NY,active,"facebook\t"')
    folder = write_tables(scratch, users_daily_snapshot=users)
    dim = {r.user_id: r.acquisition_channel for r in models.dim_users(load_users(spark, folder)).collect()}
    assert dim["U2"] == "facebook\t"


def test_no_listings_gives_zero_cohort_value_and_null_overall_value(spark, scratch):
    header = LISTINGS.splitlines()[0] + "\n"
    predictions_header = PREDICTIONS.splitlines()[0] + "\n"
    folder = write_tables(scratch, listings_daily_snapshot=header, listing_predictions=predictions_header)
    users, listings, preds, spend = _inputs(spark, folder)
    daily = cohorts.ltv_cac(users, listings, preds, spend, "daily").collect()
    assert all(r.total_ltv == Decimal("0.00") for r in daily)
    rows = models.listing_ltv(models.first_listing(listings), preds)
    overall = reports.overall_totals(models.dim_users(users), rows).first()
    assert overall.total_hosts == 0 and overall.total_ltv is None


def test_no_users_gives_empty_tables_with_the_full_schema(spark, scratch):
    folder = write_tables(scratch, users_daily_snapshot=USERS.splitlines()[0] + "\n")
    monthly = cohorts.ltv_cac(*_inputs(spark, folder), grain="monthly")
    assert monthly.count() == 0
    assert monthly.columns == ["cohort_period", "user_count", "host_count", "listing_count",
                               "total_ltv", "total_cac", "ltv_cac_ratio"]


def test_column_order_of_a_csv_does_not_matter(spark, scratch):
    lines = [line.split(",") for line in SPEND.strip().splitlines()]
    reordered = "\n".join(",".join(reversed(cols)) for cols in lines) + "\n"
    folder = write_tables(scratch, ad_spend_daily=reordered)
    total = reports.total_ad_spend(load_ad_spend(spark, folder)).first().total_spend
    assert total == Decimal("275.00")


def test_missing_inputs_fail_once_naming_all(spark, scratch):
    folder = write_tables(scratch, listing_predictions=None, ad_spend_daily=None)
    with pytest.raises(InputError) as failure:
        require_inputs(spark, folder)
    assert "listing_predictions" in str(failure.value) and "ad_spend_daily" in str(failure.value)
    with pytest.raises(InputError):
        refresh.full_refresh(spark, folder, f"{scratch}/out")


def test_missing_required_column_is_reported(spark, scratch):
    spend = SPEND.replace("campaign_name,", "").replace("Winter A,", "").replace("Winter B,", "")
    spend = spend.replace("Clips,", "").replace("Stories,", "")
    folder = write_tables(scratch, ad_spend_daily=spend)
    with pytest.raises(InputError, match="campaign_name"):
        require_inputs(spark, folder)


def test_repeated_signup_row_with_another_state_picks_one_winner_every_time(spark, scratch):
    users = USERS + "U1,2021-12-31,AZ,active,facebook,2021-12-31\n"
    folder = write_tables(scratch, users_daily_snapshot=users)
    winners = {
        models.dim_users(load_users(spark, folder).repartition(n)).where("user_id = 'U1'").first().state
        for n in (1, 3, 7)
    }
    assert len(winners) == 1
    assert models.dim_users(load_users(spark, folder)).where("user_id = 'U1'").count() == 1


def test_undated_listing_row_loses_to_a_dated_one(spark, scratch):
    listings = LISTINGS + "L1,U2,active,Fresno,CA,100.00,2022-06-01,\n"
    folder = write_tables(scratch, listings_daily_snapshot=listings)
    first = {r.listing_id: r.host_user_id for r in models.first_listing(load_listings(spark, folder)).collect()}
    assert first["L1"] == "U1"


def test_malformed_date_fails_instead_of_turning_null(spark, scratch):
    users = USERS + "U8,2022-13-45,CA,active,facebook,2022-01-01\n"
    folder = write_tables(scratch, users_daily_snapshot=users)
    with pytest.raises(Exception, match="cannot read"):
        load_users(spark, folder).collect()


def test_oversized_amount_fails(spark, scratch):
    spend = SPEND + "2022-01-05,C5,Big,facebook,123456789012345.00,10,0\n"
    folder = write_tables(scratch, ad_spend_daily=spend)
    with pytest.raises(Exception, match="cannot read"):
        load_ad_spend(spark, folder).collect()


def test_reservations_are_optional(spark, scratch):
    folder = write_tables(scratch, reservations=None)
    staged = load_reservations(spark, folder)
    assert staged.count() == 0
    assert staged.columns == ["reservation_id", "user_id", "listing_id", "reservation_date",
                              "duration_months", "amount"]
    require_inputs(spark, folder, tables=("users_daily_snapshot", "listings_daily_snapshot",
                                          "listing_predictions", "ad_spend_daily"))


def test_preflight_rows_name_each_problem_once(spark, scratch):
    users = USERS.replace("acquisition_channel", "Acquisition_Channel")
    listings = "extra," + LISTINGS.replace("\n", "\nx,").rstrip("x,")
    folder = write_tables(scratch, users_daily_snapshot=users, listings_daily_snapshot=listings,
                          reservations=None)
    rows = sorted((r.table_name, r.column_name, r.problem) for r in input_problems(spark, folder).collect())
    assert rows == [
        ("reservations", None, "missing_table"),
        ("users_daily_snapshot", "acquisition_channel", "missing_column"),
    ]


def test_report_ratio_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([(0.00015,), (-0.00015,), (10.00325,), (2.5e-5,), (None,)], "r double")
    got = [row[0] for row in df.select(round_ratio(df["r"])).collect()]
    assert got == [0.0002, -0.0002, 10.0033, 0.0, None]
