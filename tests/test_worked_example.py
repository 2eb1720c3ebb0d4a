from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from example import EXPECTED, write_tables

from cohortcraft.__main__ import main
from cohortcraft.operators import audits, cohorts, models, reports
from cohortcraft.plans import jobs, refresh
from cohortcraft.sources import load_ad_spend, load_listings, load_predictions, load_users


def _rows(df):
    out = []
    for r in df.collect():
        ratio = None if r.ltv_cac_ratio is None else round(r.ltv_cac_ratio, 4)
        out.append((r.cohort_period.isoformat(), r.user_count, r.host_count, r.listing_count,
                    f"{r.total_ltv:.2f}", f"{r.total_cac:.2f}", ratio))
    return sorted(out)


def _expected(grain):
    return sorted(row[1:] for row in EXPECTED if row[0] == grain)


@pytest.fixture()
def example_dir(scratch):
    return write_tables(scratch)


@pytest.mark.parametrize("grain", ["daily", "weekly", "monthly", "yearly"])
def test_each_grain_matches_the_worked_example(spark, example_dir, grain):
    inputs = (load_users(spark, example_dir), load_listings(spark, example_dir),
              load_predictions(spark, example_dir), load_ad_spend(spark, example_dir))
    assert _rows(cohorts.ltv_cac(*inputs, grain=grain)) == _expected(grain)


def test_model_tables_and_totals(spark, example_dir):
    users, listings = load_users(spark, example_dir), load_listings(spark, example_dir)
    preds, spend = load_predictions(spark, example_dir), load_ad_spend(spark, example_dir)
    dim = models.dim_users(users)
    rows = models.listing_ltv(models.first_listing(listings), preds)
    cells = models.channel_spend(spend)
    assert (dim.count(), rows.count(), cells.count()) == (6, 4, 4)

    channels = {r.user_id: r.acquisition_channel for r in dim.collect()}
    assert channels == {"U1": "facebook", "U2": "facebook", "U3": "tiktok", "U4": None,
                        "U5": None, "U7": "google_search"}

    overall = reports.overall_totals(dim, rows).first()
    assert (overall.total_users, overall.total_hosts, overall.total_ltv) == (6, 2, Decimal("1800.50"))
    assert reports.total_ad_spend(spend).first().total_spend == Decimal("275.00")
    unattributed = audits.unattributed_spend(dim, cells)
    assert sum(r.total_spend for r in unattributed.collect()) == Decimal("100.00")


def test_reports_round_and_rename(spark, example_dir):
    yearly = jobs.report_yearly(spark, example_dir).collect()
    assert [r.join_year for r in yearly] == [2021, 2022]
    assert yearly[0].ltv_cac_ratio == 10.0033
    preview = jobs.monthly_preview(spark, example_dir)
    assert preview.columns == ["month", "user_count", "host_count", "total_ltv", "total_cac",
                               "ltv_cac_ratio"]
    assert [r.month for r in preview.collect()] == ["2021-12-01", "2022-01-01", "2022-02-01"]
    weekly = jobs.report_weekly(spark, example_dir)
    assert weekly.columns[0] == "week_start"
    assert weekly.first().week_start == dt.date(2021, 12, 27)


def test_full_refresh_twice_gives_the_same_tables_and_files(spark, example_dir, scratch):
    out = f"{scratch}/out"
    first = refresh.full_refresh(spark, example_dir, out)
    second = refresh.full_refresh(spark, example_dir, out)
    key = ["grain", "cohort_period"]
    assert sorted(first.cohorts.collect()) == sorted(second.cohorts.collect())
    assert first.cohorts.count() == len(EXPECTED)
    back = refresh.read_export(spark, second.export_dir)
    assert sorted(back.collect()) == sorted(second.cohorts.collect())
    assert sorted(r[0] for r in second.cohorts.select(*key).collect()) == sorted(e[0] for e in EXPECTED)
    counts = {r.table_name: r.row_count for r in second.row_counts.collect()}
    assert counts == {"dim_users": 6, "fct_listing_ltv": 4, "fct_ad_spend_daily": 4,
                      "fct_ltv_cac_daily": 4, "fct_ltv_cac_weekly": 3, "fct_ltv_cac_monthly": 3,
                      "fct_ltv_cac_yearly": 2}


def test_exported_csv_text(spark, example_dir, scratch):
    result = refresh.full_refresh(spark, example_dir, f"{scratch}/out")
    with open(f"{result.export_dir}/ltv_cac_daily.csv", encoding="utf-8") as handle:
        lines = handle.read().splitlines()
    assert lines[0] == "cohort_period,user_count,host_count,listing_count,total_ltv,total_cac,ltv_cac_ratio"
    assert lines[1].startswith("2021-12-31,2,1,2,1500.50,150.00,10.003")
    assert lines[2] == "2022-01-02,1,0,0,0.00,25.00,0.0"
    assert lines[3] == "2022-01-03,2,1,1,300.00,0.00,"
    assert [line.split(",")[0] for line in lines[1:]] == sorted(line.split(",")[0] for line in lines[1:])
    visible = sorted(name for name in os.listdir(result.export_dir) if not name.startswith("."))
    assert visible == ["_SUCCESS", "ltv_cac_daily.csv", "ltv_cac_monthly.csv", "ltv_cac_weekly.csv",
                       "ltv_cac_yearly.csv"]


def test_command_line_refresh_prints_the_summaries(spark, example_dir, scratch, capsys):
    main([example_dir, f"{scratch}/cli"])
    printed = capsys.readouterr().out
    assert "Exports:" in printed and "total_users" in printed and "join_year" in printed
    assert "fct_ltv_cac_yearly" in printed
    assert spark.table("fct_ltv_cac_monthly").count() == 3
