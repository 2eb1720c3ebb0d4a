"""Cohorts and supply followed from month to month.

States over time are kept as changes at the reporting points (month ends, then the last day of the
data), summed before they are spread over the calendar, so entities are never multiplied by months
where a running sum will do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcraft.functions import as_money, ratio
from cohortcraft.operators.renters import distinct_reservations
from cohortcraft.operators.supply import WINDOW_END, WINDOW_START, month_end_points_index, point_date


def _last_point(first: dt.date, end: dt.date) -> int:
    return (end.year - first.year) * 12 + end.month - first.month


def _point(day: Column, first: dt.date, end: dt.date) -> Column:
    """Index of the first reporting point on or after ``day``; one past the last for none."""
    return F.coalesce(month_end_points_index(day, first, end), F.lit(_last_point(first, end) + 1))


def _active_spans(listings: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """(listing_id, state, opens, closes): points from ``opens`` up to ``closes`` see the listing active.

    Of rows that share a date, an active one wins, and the smallest state.
    """
    days = listings.where(F.col("snapshot_date").isNotNull()).groupBy("listing_id", "snapshot_date").agg(
        F.max(F.col("status") == "active").alias("active"), F.min("state").alias("state"))
    following = F.lead("snapshot_date").over(Window.partitionBy("listing_id").orderBy("snapshot_date"))
    closes = F.when(following.isNull(), F.lit(_last_point(first, end) + 1)).otherwise(_point(following, first, end))
    return days.select("listing_id", "state", "active", _point(F.col("snapshot_date"), first, end).alias("opens"),
                       closes.alias("closes")).where("active and opens < closes").drop("active")


def _cumulative(changes: DataFrame, grid: DataFrame, values: list[str]) -> DataFrame:
    """Running sums of ``values`` at every (cohort_period, at) of ``grid``; both are calendar-sized."""
    both = grid.withColumn("_shown", F.lit(True)).unionByName(changes, allowMissingColumns=True)
    per_point = both.groupBy("cohort_period", "at").agg(
        F.max("_shown").alias("_shown"), *[F.coalesce(F.sum(v), F.lit(0)).alias(v) for v in values])
    so_far = Window.partitionBy("cohort_period").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return per_point.select("cohort_period", "at", "_shown", *[F.sum(v).over(so_far).alias(v) for v in values]
                            ).where("_shown").drop("_shown")


def host_retention(dim: DataFrame, listings: DataFrame, first_listings: DataFrame,
                   first: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """Per signup month and month since: hosts of the cohort, and those with an active listing then."""
    owners = first_listings.select("listing_id", F.col("host_user_id").alias("user_id"))
    hosts = dim.join(owners.select("user_id").distinct(), "user_id").select(
        "user_id", F.trunc("join_date", "month").alias("cohort_period"))
    spans = _active_spans(listings, first, end).join(owners, "listing_id")
    changes = spans.select("user_id", F.inline(F.array(
        F.struct(F.col("opens").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("closes").alias("at"), F.lit(-1).alias("change")),
    ))).groupBy("user_id", "at").agg(F.sum("change").alias("change"))
    after = F.sum("change").over(Window.partitionBy("user_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    turns = changes.withColumn("after", after).select(
        "user_id", "at",
        ((F.col("after") > 0).cast("int") - (F.col("after") - F.col("change") > 0).cast("int")).alias("active_hosts"),
    ).where("active_hosts != 0")
    per_cohort = turns.join(hosts, "user_id").groupBy("cohort_period", "at").agg(F.sum("active_hosts").alias("active_hosts"))
    sizes = hosts.groupBy("cohort_period").agg(F.count(F.lit(1)).alias("host_count"))
    start = _point(F.col("cohort_period"), first, end)
    grid = sizes.select("cohort_period", F.explode(F.sequence(start, F.lit(_last_point(first, end)))).alias("at"))
    levels = _cumulative(per_cohort, grid, ["active_hosts"]).join(sizes, "cohort_period")
    return levels.select(
        "cohort_period", (F.col("at") - start).cast("int").alias("months_since"), "host_count",
        F.col("active_hosts").cast("long").alias("active_hosts"), ratio(F.col("active_hosts"), F.col("host_count")).alias("retention"))


def occupancy(listings: DataFrame, reservations: DataFrame,
              first: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """Per reporting point and state: active listings, those under rent, and their share.

    A listing counts once however many reservations overlap. Both sides hold at most one row per
    listing and month before they meet.
    """
    points = lambda opens, closes: F.explode(F.sequence(opens, closes - 1)).alias("at")
    active = _active_spans(listings, first, end).select("listing_id", "state", points(F.col("opens"), F.col("closes")))
    until = F.add_months("reservation_date", F.col("duration_months"))
    rented = reservations.where(F.col("duration_months") > 0).select(
        "listing_id", _point(F.col("reservation_date"), first, end).alias("opens"), _point(until, first, end).alias("closes"),
    ).where("opens < closes").distinct().select("listing_id", points(F.col("opens"), F.col("closes"))).distinct()
    both = active.join(rented.withColumn("rented", F.lit(1)), ["listing_id", "at"], "left")
    return both.groupBy("at", "state").agg(
        F.count(F.lit(1)).alias("active_listings"), F.count("rented").alias("rented_listings"),
    ).select(point_date(F.col("at"), first, end).alias("month_end"), "state", "active_listings", "rented_listings",
             ratio(F.col("rented_listings"), F.col("active_listings")).alias("occupancy"))


def payback(monthly: DataFrame, dim: DataFrame, first_listings: DataFrame, ltv_rows: DataFrame,
            reservations: DataFrame, end: dt.date = WINDOW_END) -> DataFrame:
    """Per signup month and month since: hosts, predicted value and bookings so far, against the cost."""
    users = dim.select(F.col("user_id").alias("host_user_id"), F.trunc("join_date", "month").alias("cohort_period"))
    month = lambda day: F.year(day) * 12 + F.month(day)
    last = end.year * 12 + end.month
    since = lambda day: F.greatest(month(day) - month(F.col("cohort_period")), F.lit(0)).alias("at")
    predicted = ltv_rows.groupBy("host_user_id", F.trunc("listed_date", "month").alias("month")).agg(F.sum("host_ltv").alias("ltv"))
    value = predicted.where(month(F.col("month")) <= last).join(users, "host_user_id").groupBy("cohort_period", since(F.col("month"))).agg(
        F.sum("ltv").alias("total_ltv"))
    started = predicted.groupBy("host_user_id").agg(F.min("month").alias("month")).where(month(F.col("month")) <= last).join(
        users, "host_user_id").groupBy("cohort_period", since(F.col("month"))).agg(F.count(F.lit(1)).alias("host_count"))
    per_listing = distinct_reservations(reservations).groupBy("listing_id", F.trunc("reservation_date", "month").alias("month")).agg(
        F.sum("amount").alias("amount"))
    booked = per_listing.where(month(F.col("month")) <= last).join(first_listings.select("listing_id", "host_user_id"), "listing_id").groupBy(
        "host_user_id", "month").agg(F.sum("amount").alias("amount")).join(users, "host_user_id").groupBy(
        "cohort_period", since(F.col("month"))).agg(F.sum("amount").alias("booked_amount"))
    changes = value.unionByName(started, allowMissingColumns=True).unionByName(booked, allowMissingColumns=True)
    grid = monthly.select("cohort_period", F.explode(F.sequence(F.lit(0), last - month(F.col("cohort_period")))).alias("at"))
    built = _cumulative(changes, grid, ["host_count", "total_ltv", "booked_amount"]).join(
        monthly.select("cohort_period", "total_cac"), "cohort_period")
    total, booked_so_far = as_money(F.col("total_ltv")), as_money(F.col("booked_amount"))
    return built.select(
        "cohort_period", F.col("at").cast("int").alias("months_since"), F.col("host_count").cast("long").alias("host_count"),
        total.alias("total_ltv"), booked_so_far.alias("booked_amount"), "total_cac",
        ratio(total, F.col("total_cac")).alias("ltv_cac_ratio"), (booked_so_far >= F.col("total_cac")).alias("paid_back"))
