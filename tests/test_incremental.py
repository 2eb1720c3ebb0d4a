"""Incremental upserts: after every arrival the stored table equals a rebuild from scratch."""

from __future__ import annotations

import os

from example import LISTINGS, PREDICTIONS, SPEND, USERS, write_tables

from cohortcraft.operators import cohorts, models
from cohortcraft.plans.incremental import DailyCohortUpserter, UserDimensionMerger
from cohortcraft.sources import load_ad_spend, load_listings, load_predictions, load_users


def _lines(text):
    header, *rows = text.strip().splitlines()
    return header, rows


def _subset(text, keep):
    header, rows = _lines(text)
    return "\n".join([header, *[r for i, r in enumerate(rows) if keep(i, r)]]) + "\n"


def _batch(spark, folder):
    return {
        "users": load_users(spark, folder),
        "listings": load_listings(spark, folder),
        "predictions": load_predictions(spark, folder),
        "spend": load_ad_spend(spark, folder),
    }


def _rebuild(spark, folder):
    b = _batch(spark, folder)
    return sorted(cohorts.ltv_cac(b["users"], b["listings"], b["predictions"], b["spend"], "daily").collect())


def test_each_arrival_matches_a_rebuild(spark, scratch):
    # Arrival 1: most users, two listings, one prediction, one spend row.
    # Arrival 2: a late prediction for a 2021 listing, a user's earlier signup row, more spend.
    # Arrival 3: the rest, including a listing row that changes an old listing's first host.
    arrivals = [
        dict(users=lambda i, r: i < 5, listings=lambda i, r: i < 2, predictions=lambda i, r: i == 2,
             spend=lambda i, r: i == 0),
        dict(users=lambda i, r: 5 <= i < 7 or i == 8, listings=lambda i, r: 2 <= i < 4,
             predictions=lambda i, r: i in (0, 1), spend=lambda i, r: i in (1, 2)),
        dict(users=lambda i, r: i in (7, 9), listings=lambda i, r: i >= 4,
             predictions=lambda i, r: i >= 3, spend=lambda i, r: i >= 3),
    ]
    users = USERS + "U9,2021-12-30,CA,active,tiktok,2021-12-30\nU9,2021-12-29,CA,active,facebook,2021-12-29\n"
    listings = LISTINGS + "L2,U9,active,Austin,TX,80.00,2023-01-10,2022-12-01\n"
    upserter = DailyCohortUpserter(spark, f"{scratch}/store")
    seen = {"users": [], "listings": [], "predictions": [], "spend": []}
    texts = {"users": users, "listings": listings, "predictions": PREDICTIONS, "spend": SPEND}
    for k, arrival in enumerate(arrivals):
        folder = f"{scratch}/arrival{k}"
        os.makedirs(folder)
        parts = {name: _subset(texts[name], keep) for name, keep in arrival.items()}
        write_tables(folder, users_daily_snapshot=parts["users"], listings_daily_snapshot=parts["listings"],
                     listing_predictions=parts["predictions"], ad_spend_daily=parts["spend"])
        for name in seen:
            seen[name].extend(_lines(parts[name])[1])
        so_far = f"{scratch}/sofar{k}"
        os.makedirs(so_far)
        write_tables(
            so_far,
            users_daily_snapshot="\n".join([_lines(users)[0], *seen["users"]]) + "\n",
            listings_daily_snapshot="\n".join([_lines(listings)[0], *seen["listings"]]) + "\n",
            listing_predictions="\n".join([_lines(PREDICTIONS)[0], *seen["predictions"]]) + "\n",
            ad_spend_daily="\n".join([_lines(SPEND)[0], *seen["spend"]]) + "\n",
        )
        got = upserter.arrive(f"a-{k:04d}", **_batch(spark, folder))
        assert sorted(got.collect()) == _rebuild(spark, so_far)
    # Running the last arrival again after a stop changes nothing.
    again = upserter.arrive(f"a-{len(arrivals) - 1:04d}", **_batch(spark, f"{scratch}/arrival2"))
    assert sorted(again.collect()) == _rebuild(spark, f"{scratch}/sofar2")


def test_user_dimension_merge_inserts_only(spark, scratch):
    first = write_tables(f"{scratch}", users_daily_snapshot=_subset(USERS, lambda i, r: i < 4))
    merger = UserDimensionMerger(spark, f"{scratch}/dim")
    merger.merge("b-0001", load_users(spark, first))
    later = f"{scratch}/later"
    os.makedirs(later)
    # A changed signup row for U1 arrives later; the stored row must not change.
    changed = USERS.replace("U1,2021-12-31,CA,active,facebook,2021-12-31", "U1,2021-12-31,AZ,active,tiktok,2021-12-31")
    write_tables(later, users_daily_snapshot=_subset(changed, lambda i, r: True))
    merged = merger.merge("b-0002", load_users(spark, later))
    rows = {r.user_id: r for r in merged.collect()}
    assert rows["U1"].state == "CA" and rows["U1"].acquisition_channel == "facebook"
    assert set(rows) == {r.user_id for r in models.dim_users(load_users(spark, later)).collect()}
    rerun = merger.merge("b-0002", load_users(spark, later))
    assert sorted(rerun.collect()) == sorted(merged.collect())


def test_an_earlier_signup_day_corrects_the_user_and_no_later_one(spark, scratch):
    header = "user_id,join_date,state,status,acquisition_channel,snapshot_date\n"
    merger = UserDimensionMerger(spark, f"{scratch}/dim")
    for k, (day, state) in enumerate([("2024-03-05", "CA"), ("2024-03-02", "TX"), ("2024-03-09", "NY"), ("2024-03-02", "WA")]):
        folder = f"{scratch}/{k}"
        os.makedirs(folder)
        write_tables(folder, users_daily_snapshot=f"{header}U1,{day},{state},active,tiktok,{day}\n")
        merged = merger.merge(f"b-{k}", load_users(spark, folder)).collect()
        assert [(str(r.join_date), r.state) for r in merged] == [("2024-03-05", "CA") if k == 0 else ("2024-03-02", "TX")]


def test_arrivals_read_the_state_and_not_earlier_rows(spark, data_root, scratch):
    """Each arrival's files are moved away once it is stored; the table still equals a rebuild over all rows."""
    names = {"users": "users_daily_snapshot", "listings": "listings_daily_snapshot", "predictions": "listing_predictions",
             "spend": "ad_spend_daily"}
    for name in names.values():
        spark.read.parquet(f"{data_root}/odd/{name}.parquet").repartition(3).write.parquet(f"{scratch}/all/{name}.parquet")
    upserter = DailyCohortUpserter(spark, f"{scratch}/store")
    for k in range(3):
        for name in names.values():
            part = sorted(p for p in os.listdir(f"{scratch}/all/{name}.parquet") if p.endswith(".parquet"))[k]
            spark.read.parquet(f"{scratch}/all/{name}.parquet/{part}").write.parquet(f"{scratch}/now/{name}.parquet")
        got = upserter.arrive(f"a-{k}", **_batch(spark, f"{scratch}/now"))
        os.rename(f"{scratch}/now", f"{scratch}/gone-{k}")
    everything = _batch(spark, f"{scratch}/all")
    assert sorted(got.collect()) == _rebuild(spark, f"{scratch}/all")
    assert upserter.state.table("listings").count() == everything["listings"].select("listing_id").union(
        everything["predictions"].select("listing_id")).distinct().count()
