"""Each query against its reference SQL, run by DuckDB over the same Parquet tables.

Runs on the sf0.01 tables and on the odd tables (NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb
import pytest

from cohortcraft.operators import reference_sql as sql
from cohortcraft.plans import jobs

INPUTS = ["users_daily_snapshot", "listings_daily_snapshot", "listing_predictions",
          "ad_spend_daily", "reservations"]

QUERIES = [
    "ingest_users_snapshot", "ingest_listings_snapshot", "ingest_listing_predictions",
    "ingest_ad_spend", "ingest_reservations",
    "dim_users", "first_listing_snapshot", "listing_ltv", "channel_spend_daily",
    "cohort_value_daily", "cohort_cost_daily",
    "ltv_cac_daily", "ltv_cac_weekly", "ltv_cac_monthly", "ltv_cac_yearly",
    "ltv_cac_by_channel_daily", "ltv_cac_by_channel_monthly", "ltv_cac_by_channel_weekly",
    "ltv_cac_by_channel_yearly", "cohort_value_by_state_monthly",
    "ltv_cac_cumulative_monthly", "ltv_cac_rolling_28d",
    "report_daily", "report_weekly", "report_monthly", "report_yearly",
    "yearly_digest", "monthly_preview", "overall_totals", "total_ad_spend",
    "unattributed_spend", "paid_signups_without_spend", "signups_by_day_channel",
    "channel_value_profile", "assumption_audit", "quarantine_bad_rows",
    "users_as_of", "listings_as_of", "active_listings_daily", "user_status_month_end",
    "user_state_moves", "listing_price_changes", "listing_status_spells",
    "host_portfolio", "top_hosts_by_ltv", "time_to_first_listing",
    "campaign_spend_summary", "channel_spend_monthly", "attribution_gap_daily",
    "campaign_signup_allocation", "cac_per_paid_user_monthly", "cohort_channel_mix_monthly",
    "spend_signup_response", "reservation_revenue_monthly", "reservation_amount_check",
    "realized_vs_predicted_ltv", "ltv_by_model_version_monthly", "repredicted_listings",
    "host_cohort_retention_monthly", "listing_occupancy_monthly", "cohort_payback_curve",
]


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return str(value.quantize(Decimal("0.01")))
    if isinstance(value, list):
        return tuple(value)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for table in INPUTS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, dataset, name):
    folder, con = dataset
    got = getattr(jobs, name)(spark, folder)
    expected = con.execute(getattr(sql, name.upper())).fetchall()
    assert len(got.columns) == len(con.description)
    assert got.columns == [d[0] for d in con.description]
    assert _sorted(got.collect()) == _sorted(expected)
