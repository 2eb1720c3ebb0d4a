"""Random small marketplaces: the daily table against a brute-force version of the rules,
and laws that hold across grains and audits."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortcraft.operators import audits, cohorts, models, reports
from cohortcraft.schemas import AD_SPEND, LISTINGS, PREDICTIONS, USERS, staged_schema
from cohortcraft.sources import stage_ad_spend, stage_listings, stage_predictions, stage_users

DAYS = [dt.date(2021, 12, 30) + dt.timedelta(days=i) for i in range(6)]
# Raw channel values as they may arrive, padded, blank or unknown included.
CHANNELS = ["facebook", " facebook ", "tiktok", "Facebook", "referral", "organic", "", "   ",
            None, "podcast", "facebook\t"]
SPEND_CHANNELS = ["facebook", "tiktok", "Facebook", "podcast", "facebook "]
MONEY = st.one_of(st.none(), st.decimals(min_value=-50, max_value=900, places=2,
                                          allow_nan=False, allow_infinity=False))

user_rows = st.lists(st.tuples(
    st.sampled_from([f"U{i}" for i in range(6)]), st.sampled_from(DAYS),
    st.sampled_from(["CA", "TX", None]), st.sampled_from(CHANNELS),
    st.one_of(st.none(), st.sampled_from(DAYS)), st.booleans(),
), max_size=14)
listing_rows = st.lists(st.tuples(
    st.sampled_from([f"L{i}" for i in range(6)]), st.sampled_from([f"U{i}" for i in range(7)]),
    st.sampled_from(["Chico", "Provo"]), st.one_of(st.none(), st.sampled_from(DAYS)),
), max_size=10)
prediction_rows = st.lists(st.tuples(
    st.sampled_from([f"L{i}" for i in range(7)]), MONEY,
), max_size=10)
spend_rows = st.lists(st.tuples(
    st.sampled_from(DAYS), st.sampled_from(SPEND_CHANNELS), MONEY,
), max_size=10)


def _frames(spark, users, listings, predictions, spend):
    u = [(uid, join, state, "active", ch, join if on_signup else snap)
         for uid, join, state, ch, snap, on_signup in users]
    lst = [(lid, host, "active", city, "CA", Decimal("10.00"), DAYS[0], snap)
           for lid, host, city, snap in listings]
    p = [(f"P{i}", lid, value, "v1", dt.datetime(2022, 1, 1)) for i, (lid, value) in enumerate(predictions)]
    s = [(day, f"C{i}", ch, value, 10, 1) for i, (day, ch, value) in enumerate(spend)]
    return (
        stage_users(spark.createDataFrame(u, staged_schema(USERS))),
        stage_listings(spark.createDataFrame(lst, staged_schema(LISTINGS))),
        stage_predictions(spark.createDataFrame(p, staged_schema(PREDICTIONS))),
        stage_ad_spend(spark.createDataFrame(s, staged_schema(AD_SPEND))),
    )


def _nulls_first(value):
    return (value is not None, value if value is not None else "")


def brute_force_daily(users, listings, predictions, spend):
    """The daily table computed row by row in plain Python."""
    dim = {}
    for uid, join, state, ch, snap, on_signup in users:
        snap = join if on_signup else snap
        if snap != join:
            continue
        staged = None if ch is None or ch.strip(" ") == "" else ch.strip(" ")
        key = (snap, _nulls_first(staged), _nulls_first(state))
        if uid not in dim or key < dim[uid][0]:
            dim[uid] = (key, join, staged)
    first = {}
    for lid, host, city, snap in listings:
        key = (snap is None, snap or dt.date.min, host, DAYS[0], city, "CA")
        if lid not in first or key < first[lid][0]:
            first[lid] = (key, host)
    values = defaultdict(list)
    for lid, value in predictions:
        values[lid].append(value)
    per_host = defaultdict(lambda: [0, Decimal("0")])
    for lid, (_, host) in first.items():
        if lid in values:
            per_host[host][0] += 1
            per_host[host][1] += sum((v for v in values[lid] if v is not None), Decimal("0"))
    cells = defaultdict(lambda: None)
    for day, ch, value in spend:
        if value is not None:
            cells[(day, ch)] = (cells[(day, ch)] or Decimal("0")) + value
    daily = {}
    channels = defaultdict(set)
    for uid, (_, join, staged) in dim.items():
        row = daily.setdefault(join, [0, 0, 0, Decimal("0")])
        row[0] += 1
        if uid in per_host:
            row[1] += 1
            row[2] += per_host[uid][0]
            row[3] += per_host[uid][1]
        if staged is not None and staged not in ("referral", "organic"):
            channels[join].add(staged)
    out = {}
    for day, (n_users, n_hosts, n_listings, ltv) in daily.items():
        cac = sum((cells[(day, ch)] or Decimal("0") for ch in channels[day]), Decimal("0"))
        ratio = None if cac == 0 else float(ltv) / float(cac)
        out[day] = (n_users, n_hosts, n_listings, ltv, cac, ratio)
    return out


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(users=user_rows, listings=listing_rows, predictions=prediction_rows, spend=spend_rows)
def test_daily_table_equals_brute_force(spark, users, listings, predictions, spend):
    frames = _frames(spark, users, listings, predictions, spend)
    got = {
        r.cohort_period: (r.user_count, r.host_count, r.listing_count, r.total_ltv, r.total_cac,
                          r.ltv_cac_ratio)
        for r in cohorts.ltv_cac(*frames, grain="daily").collect()
    }
    expected = brute_force_daily(users, listings, predictions, spend)
    assert got.keys() == expected.keys()
    for day, row in expected.items():
        assert got[day][:5] == row[:5]
        if row[5] is None:
            assert got[day][5] is None
        else:
            assert abs(got[day][5] - row[5]) <= 1e-12 * max(1.0, abs(row[5]))


@SETTINGS
@given(users=user_rows, listings=listing_rows, predictions=prediction_rows, spend=spend_rows)
def test_laws_across_grains_and_audits(spark, users, listings, predictions, spend):
    frames = _frames(spark, users, listings, predictions, spend)
    daily = cohorts.ltv_cac(*frames, grain="daily")
    totals = []
    for grain in ("daily", "weekly", "monthly", "yearly"):
        table = cohorts.roll_up(daily, grain).collect()
        totals.append(tuple(sum(getattr(r, c) for r in table)
                            for c in ("user_count", "host_count", "listing_count", "total_ltv", "total_cac")))
        for r in table:
            assert r.host_count <= r.user_count and r.host_count <= r.listing_count
            assert (r.ltv_cac_ratio is None) == (r.total_cac == 0)
    assert len(set(totals)) == 1

    users_s, _, _, spend_s = frames
    cells = models.channel_spend(spend_s)
    unattributed = audits.unattributed_spend(models.dim_users(users_s), cells).collect()
    everything = reports.total_ad_spend(spend_s).first().total_spend or Decimal("0")
    charged = sum((r.total_cac for r in daily.collect()), Decimal("0"))
    assert everything == charged + sum((r.total_spend or Decimal("0") for r in unattributed), Decimal("0"))


@SETTINGS
@given(users=user_rows, listings=listing_rows, predictions=prediction_rows, spend=spend_rows)
def test_row_order_and_partitioning_change_nothing(spark, users, listings, predictions, spend):
    frames = _frames(spark, users, listings, predictions, spend)
    base = sorted(cohorts.ltv_cac(*frames, grain="monthly").collect())
    shuffled = [f.repartition(5).sortWithinPartitions(f.columns[-1]) for f in frames]
    assert sorted(cohorts.ltv_cac(*shuffled, grain="monthly").collect()) == base
    reversed_frames = _frames(spark, users[::-1], listings[::-1], predictions[::-1], spend[::-1])
    assert sorted(cohorts.ltv_cac(*reversed_frames, grain="monthly").collect()) == base
