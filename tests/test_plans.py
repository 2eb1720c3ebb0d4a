"""Physical plans: no Python in the hot path, no Cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from cohortcraft.plans import jobs

CORE = ["ltv_cac_daily", "ltv_cac_monthly", "report_weekly", "overall_totals", "unattributed_spend",
        "active_listings_daily", "reservation_amount_check", "host_portfolio", "time_to_first_listing"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_and_no_cartesian_product(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans a {node}"


def test_scans_read_only_needed_columns(spark, sf001):
    from cohortcraft.operators import cohorts
    from cohortcraft.sources import load_ad_spend, load_listings, load_predictions, load_users

    daily = cohorts.ltv_cac(load_users(spark, sf001), load_listings(spark, sf001),
                            load_predictions(spark, sf001), load_ad_spend(spark, sf001), "daily")
    plan = _plan(daily)
    assert "campaign_name" not in plan and "attributed_signups" not in plan
    assert "monthly_price" not in plan and "status" not in plan
    assert "PushedFilters: [IsNotNull(snapshot_date), IsNotNull(join_date)]" in plan


def test_spend_join_reuses_the_aggregated_sides(spark, sf001):
    from cohortcraft.operators import cohorts
    from cohortcraft.sources import load_ad_spend, load_listings, load_predictions, load_users

    daily = cohorts.ltv_cac(load_users(spark, sf001), load_listings(spark, sf001),
                            load_predictions(spark, sf001), load_ad_spend(spark, sf001), "daily")
    daily.collect()
    final = daily._jdf.queryExecution().executedPlan().toString()
    # After adaptive re-planning the small spend cells are broadcast instead of shuffled.
    assert "BroadcastHashJoin" in final
