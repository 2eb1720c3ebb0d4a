"""Queries against the same rules written out in plain Python, on the sample and odd tables."""

from __future__ import annotations

import calendar
import datetime as dt
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortcraft.operators import models, sketches
from cohortcraft.plans import jobs
from cohortcraft.sources import load_ad_spend, load_listings, load_reservations, load_users

START, END = dt.date(2021, 5, 25), dt.date(2026, 5, 25)


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def months_later(day, n):
    year, month = divmod(day.year * 12 + day.month - 1 + n, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def test_rental_periods(spark, tables):
    booked = {r.reservation_id: r for r in load_reservations(spark, tables).collect()}
    days = defaultdict(Counter)
    starts = defaultdict(list)
    for r in booked.values():
        if r.duration_months and r.duration_months > 0:
            starts[r.listing_id].append(r.reservation_date)
            for i in range((months_later(r.reservation_date, r.duration_months) - r.reservation_date).days):
                days[r.listing_id][r.reservation_date + dt.timedelta(i)] += 1
    want = set()
    for listing, load in days.items():
        for _, run in groupby(enumerate(sorted(load)), lambda x: x[1] - dt.timedelta(x[0])):
            run = [day for _, day in run]
            want.add((listing, run[0], run[-1] + dt.timedelta(1), sum(run[0] <= s <= run[-1] for s in starts[listing]),
                      sum(load[d] > 1 for d in run), max(load[d] for d in run)))
    got = jobs.listing_rental_periods(spark, tables).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want and any(w[4] for w in want)


def test_listing_survival(spark, tables):
    listings = load_listings(spark, tables)
    active = defaultdict(dict)
    for r in listings.collect():
        active[r.listing_id][r.snapshot_date] = active[r.listing_id].get(r.snapshot_date, False) or r.status == "active"
    hosts = {r.listing_id: r.host_user_id for r in models.first_listing(listings).collect()}
    channels = {r.user_id: r.acquisition_channel for r in models.paid_signups(load_users(spark, tables)).collect()}
    spells = defaultdict(list)
    for listing, states in active.items():
        began = None
        for day, on in [*sorted(states.items()), (END, None)]:
            if on and began is None:
                began = day
            elif not on and began is not None:
                if hosts[listing] in channels:
                    spells[channels[hosts[listing]]].append(((day - began).days, on is False))
                began = None
    want = {}
    for channel, found in spells.items():
        left = 1.0
        for length in sorted({n for n, ended in found if ended}):
            risk, ended = sum(n >= length for n, _ in found), found.count((length, True))
            left *= 1 - ended / risk
            want[channel, length] = (risk, ended, pytest.approx(left))
    got = {(r.acquisition_channel, r.days): (r.at_risk, r.ended, r.survival) for r in jobs.listing_survival_curve(spark, tables).collect()}
    assert got == want and want


def test_bookings_forecast(spark, tables):
    last = 2026 * 12 + 4
    number = lambda day: day.year * 12 + day.month
    booked = {(number(r.cohort_period), r.months_since): float(r.booked_amount) for r in jobs.cohort_payback_curve(spark, tables).collect()}
    costs = {number(r.cohort_period): r.total_cac for r in jobs.ltv_cac_monthly(spark, tables).collect() if number(r.cohort_period) <= last}

    def growth(k, now):
        older = [c for c in costs if now - c >= k + 1]
        below = sum(booked[c, k] for c in older)
        return None if not older else sum(booked[c, k + 1] for c in older) / below if below else 1.0

    def grown(amount, ks, now):
        for k in ks:
            if growth(k, now) is None:
                return None
            amount *= growth(k, now)
        return pytest.approx(amount)

    oldest = last - min(costs)
    got = {number(r.cohort_period): r for r in jobs.cohort_bookings_forecast(spark, tables).collect()}
    assert got.keys() == costs.keys()
    for c, r in got.items():
        age = last - c
        assert (r.age, float(r.booked_amount), r.total_cac) == (age, booked[c, age], costs[c])
        assert r.forecast_amount == grown(booked[c, age], range(age, oldest), last)
        assert r.forecast_ratio == (pytest.approx(r.forecast_amount / float(costs[c])) if costs[c] else None)
        assert r.backtest_amount == (grown(booked[c, age - 12], range(age - 12, age), last - 12) if age >= 12 else None)


def test_spend_carryover(spark, tables):
    days = [START + dt.timedelta(i) for i in range((END - START).days + 1)]
    spend = {(r.channel, r.date): float(r.total_spend or 0) for r in models.channel_spend(load_ad_spend(spark, tables)).collect()}
    signups = Counter((r.acquisition_channel, r.join_date) for r in models.paid_signups(load_users(spark, tables)).collect())
    got = {r.channel: r for r in jobs.spend_carryover_response(spark, tables).collect()}
    assert set(got) == {"google_search", "google_display", "facebook", "instagram", "tiktok"}
    for channel, r in got.items():
        y = np.array([signups[channel, d] for d in days], dtype=float)
        fits = []
        for decay in [i / 20 for i in range(20)]:
            carried, x = 0.0, []
            for d in days:
                carried = spend.get((channel, d), 0.0) + decay * carried
                x.append(carried)
            slope, intercept = np.polyfit(x, y, 1)
            rest = y - intercept - slope * np.array(x)
            fits.append((1 - (rest @ rest) / ((y - y.mean()) @ (y - y.mean())), -decay, intercept, slope))
        r2, decay, intercept, slope = max(fits)
        assert tuple(r)[1:] == pytest.approx((-decay, intercept, slope, r2, fits[0][0], 1000 * slope / (1 + decay)), rel=1e-6)


def test_carryover_without_spend_is_unknown(spark, sf001):
    spend = models.channel_spend(load_ad_spend(spark, sf001)).where("channel != 'tiktok'")
    from cohortcraft.operators import marketing
    got = {r.channel: tuple(r)[1:] for r in marketing.spend_carryover(models.paid_signups(load_users(spark, sf001)), spend).collect()}
    assert got["tiktok"] == (None,) * 6 and None not in got["facebook"]


def renters_of(spark, tables):
    found = defaultdict(set)
    for r in load_reservations(spark, tables).collect():
        found[r.reservation_date.replace(day=1)].add(r.user_id)
    return found


def test_renters_of_any_period(spark, tables, monkeypatch):
    found = renters_of(spark, tables)
    months = [dt.date(2021 + (4 + i) // 12, (4 + i) % 12 + 1, 1) for i in range(61)]
    for log in (sketches.RENTER_SKETCH_LOG, 12):  # the second is too small to hold every renter
        monkeypatch.setattr(sketches, "RENTER_SKETCH_LOG", log)
        got = {(r.first_month, r.last_month): r for r in jobs.approx_renters_any_period(spark, tables).collect()}
        assert len(got) == 1891
        for i, first in enumerate(months):
            span = set()
            for last in months[i:]:
                span |= found[last]
                either = len(found[first] | found[last])
                r = got[first, last]
                assert abs(r.approx_renters - len(span)) <= max(3, (0.03 if log > 12 else 0.08) * len(span))
                assert abs(r.approx_returning - len(found[first] & found[last])) <= max(3, (0.03 if log > 12 else 0.08) * either)


def test_row_counts_follow_changed_inputs(spark, data_root, scratch):
    names = ["users_daily_snapshot", "listings_daily_snapshot", "listing_predictions", "ad_spend_daily", "reservations"]
    for name in names:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    before = {r.table_name: r.row_count for r in jobs.row_count_audit(spark, scratch).collect()}
    again = jobs.row_count_audit(spark, scratch).inputFiles()
    assert jobs.row_count_audit(spark, scratch).inputFiles() == again  # the same inputs are not built twice
    more = spark.read.parquet(f"{data_root}/sf0.001/ad_spend_daily.parquet").withColumn("channel", F.lit("made up"))
    more.write.mode("append").parquet(f"{scratch}/ad_spend_daily.parquet")
    after = {r.table_name: r.row_count for r in jobs.row_count_audit(spark, scratch).collect()}
    assert after["fct_ad_spend_daily"] == before["fct_ad_spend_daily"] + more.select("date").distinct().count()


def test_value_intervals_cover_what_redraws_give(spark, tables):
    users = load_users(spark, tables)
    dim = {r.user_id: r.join_date.replace(day=1) for r in models.signup_days(users).collect()}
    value = Counter()
    for r in jobs.listing_ltv(spark, tables).collect():
        value[r.host_user_id] += int((r.host_ltv or 0) * 100)
    cohorts = defaultdict(list)
    for user, month in dim.items():
        cohorts[month].append(value[user])
    rng = np.random.default_rng(5)
    got = jobs.ltv_cac_interval_monthly(spark, tables).collect()
    assert {r.cohort_period for r in got} == set(cohorts)
    for r in got:
        cents = np.array(cohorts[r.cohort_period])
        total = cents[rng.integers(0, len(cents), (20000, len(cents)))].sum(axis=1)
        low, high = int(r.low_ltv * 100), int(r.high_ltv * 100)
        assert (total < low).mean() <= 0.04 and (total <= low).mean() >= 0.01
        assert (total < high).mean() <= 0.99 and (total <= high).mean() >= 0.96


def test_value_intervals_of_equal_users_and_many_classes(spark, monkeypatch):
    from cohortcraft.operators import intervals
    monkeypatch.setattr(intervals, "BLOCK_CLASSES", 50)
    months = [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    rows = [(months[0], 12) for _ in range(30)] + [(months[1], i) for i in range(400)]
    values = spark.createDataFrame(rows, "cohort_period date, value int")
    monthly = spark.createDataFrame([(months[0], 360, 0, None), (months[1], 79800, 100, 798.0)],
                                    "cohort_period date, total_ltv int, total_cac int, ltv_cac_ratio double")
    equal, spread = sorted(intervals.value_intervals(monthly, values).collect())
    assert equal.low_ltv == equal.high_ltv == 360 and equal.low_ratio is None
    error = 20 * np.std(range(400))  # of a sum of 400 draws
    assert float(spread.low_ltv) == pytest.approx(79800 - 1.96 * error, abs=0.2 * error)
    assert float(spread.high_ltv) == pytest.approx(79800 + 1.96 * error, abs=0.2 * error)


def plain_silences(rows):
    latest, days = max(date for _, date in rows), defaultdict(set)
    for campaign, date in rows:
        days[campaign].add(date)
    for campaign, dates in days.items():
        dates = sorted(dates)
        for date, resumed in zip(dates, [*dates[1:], None]):
            silent = ((resumed or latest + dt.timedelta(1)) - date).days - 1
            if silent >= 3:
                yield campaign, date + dt.timedelta(1), silent, resumed


def test_silent_campaigns_are_corrected_by_late_rows(spark, tables, scratch):
    from cohortcraft.streaming import jobs as stream_jobs
    raw = spark.read.parquet(f"{tables}/ad_spend_daily.parquet")
    for part in range(2):  # the second delivery goes through the same checkpoint and state
        raw.where(F.pmod(F.xxhash64("date", "campaign_id"), F.lit(2)) == part).repartition(2).write.mode("append").parquet(f"{scratch}/in/ad_spend_daily")
        got = stream_jobs.silent_campaigns(spark, f"{scratch}/in", f"{scratch}/out", max_files_per_trigger=1).collect()
        so_far = [tuple(r) for r in spark.read.parquet(f"{scratch}/in/ad_spend_daily").select("campaign_id", "date").collect()]
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain_silences(so_far))) and got


def test_refresh_history_keeps_the_newest_and_what_is_read(spark, data_root, scratch):
    from cohortcraft.plans import refresh
    folder, history = f"{data_root}/sf0.001", refresh.RefreshHistory(spark, f"{scratch}/out", kept=1)
    first = history.refresh(folder)
    with refresh.reading(spark, f"{scratch}/out") as held:
        second = history.refresh(folder)
        assert held.root.endswith(first.root) and held.cohorts.count() == second.cohorts.count()
    assert refresh.changed_cohorts(first, second).count() == 0
    third = history.refresh(folder)
    kept = refresh.storage.glob_paths(spark, f"{scratch}/out/v-*")
    assert [path.rpartition("/")[2] for path in kept] == [third.root.rpartition("/")[2]]
    assert refresh.latest_refresh(spark, f"{scratch}/out").root.endswith(third.root.rpartition("/")[2])
