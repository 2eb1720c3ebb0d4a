"""Listing supply and user state over time, from the sparse snapshots.

Counting entities on every day (or month end) would multiply entities by days. Instead each
entity's validity intervals become +1/-1 events, the events are summed per day (partial
aggregation before the shuffle), and a running sum over the bounded calendar gives the count
on every day. The calendar has one row per day of the data window, so those final windows
are small whatever the number of entities.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcraft.operators.snapshots import validity_intervals

WINDOW_START = dt.date(2021, 5, 25)
WINDOW_END = dt.date(2026, 5, 25)


def _date(value: dt.date | str) -> Column:
    return F.lit(str(value)).cast("date")


def _events(spans: DataFrame, start: dt.date, end: dt.date, *keys: str) -> DataFrame:
    """+1 on the first day of each span and -1 on the day it ends, clipped to the window."""
    first = F.greatest(F.col("valid_from"), _date(start))
    last = F.when(F.col("valid_to").isNotNull(), F.greatest(F.col("valid_to"), _date(start)))
    return spans.select(*keys, _both(first, last)).where(F.col("day") <= _date(end))


def _both(start: Column, end: Column) -> Column:
    """Two rows (day, delta) per span, so its intervals are computed once."""
    return F.inline(F.array(
        F.struct(start.alias("day"), F.lit(1).alias("delta")), F.struct(end.alias("day"), F.lit(-1).alias("delta"))
    ))


def _daily_levels(day_deltas: DataFrame, values: list[str], start: dt.date, end: dt.date) -> DataFrame:
    """Turn per-day changes of ``values`` into levels on every day of the window.

    ``day_deltas`` has a ``day`` column and one change column per value. Days before any
    change have level 0. The per-day table is bounded by the calendar, so one ordered window
    over it is small.
    """
    anchor = day_deltas.sparkSession.range(1).select(
        _date(start).alias("day"), *[F.lit(0).alias(v) for v in values]
    )
    per_day = day_deltas.unionByName(anchor).groupBy("day").agg(*[F.sum(v).alias(v) for v in values])
    ordered = Window.orderBy("day")
    running = ordered.rowsBetween(Window.unboundedPreceding, 0)
    levels = per_day.select(
        "day",
        *[F.sum(v).over(running).alias(v) for v in values],
        F.coalesce(F.lead("day").over(ordered), F.date_add(_date(end), 1)).alias("_next"),
    )
    return levels.select(
        F.explode(F.sequence(F.col("day"), F.date_sub(F.col("_next"), 1))).alias("day"),
        *[F.col(v).cast("long").alias(v) for v in values],
    )


def active_listings_daily(
    listings: DataFrame, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END
) -> DataFrame:
    """Per day of the window: active listings, and hosts with at least one active listing.

    A host's own changes are summed per (host, day) first, so even a host owning a large
    share of all listings has at most one row per day before the window over its days.
    """
    spans = validity_intervals(listings, "listing_id", ["status", "host_user_id"])
    events = _events(spans.where(F.col("status") == "active"), start, end, "host_user_id")
    per_host_day = events.groupBy("host_user_id", "day").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("host_user_id").orderBy("day")
    running = per_host_day.withColumn(
        "_after", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_before", F.col("_after") - F.col("delta"))
    deltas = running.select(
        "day",
        F.col("delta").alias("active_listings"),
        F.when(F.col("host_user_id").isNull(), F.lit(0))
        .when((F.col("_before") == 0) & (F.col("_after") > 0), F.lit(1))
        .when((F.col("_before") > 0) & (F.col("_after") == 0), F.lit(-1))
        .otherwise(F.lit(0)).alias("active_hosts"),
    )
    return _daily_levels(deltas, ["active_listings", "active_hosts"], start, end)


def month_end_points_index(day: Column, first_month: dt.date, end: dt.date) -> Column:
    """Index of the first reporting point on or after ``day``.

    Points are the last day of each month from ``first_month`` up to the month before
    ``end``, then ``end`` itself. NULL when ``day`` lies after ``end``.
    """
    months = (F.year(day) - first_month.year) * 12 + F.month(day) - first_month.month
    last_index = (end.year - first_month.year) * 12 + end.month - first_month.month
    return F.when(day <= _date(end), F.least(F.greatest(months, F.lit(0)), F.lit(last_index)))


def point_date(index: Column, first_month: dt.date, end: dt.date) -> Column:
    last_index = (end.year - first_month.year) * 12 + end.month - first_month.month
    month_start = F.add_months(_date(first_month.replace(day=1)), index)
    return F.when(index == last_index, _date(end)).otherwise(F.last_day(month_start))


def user_status_month_end(
    users: DataFrame, first_month: dt.date = WINDOW_START, end: dt.date = WINDOW_END
) -> DataFrame:
    """Users per status at each month end of the window and on its last day."""
    spans = validity_intervals(users, "user_id", ["status"])
    events = (
        spans.select("status", _both(F.col("valid_from"), F.col("valid_to")))
        .where(F.col("day").isNotNull())
        .withColumn("point", month_end_points_index(F.col("day"), first_month, end))
        .where(F.col("point").isNotNull())
    )
    per_point = events.groupBy("status", "point").agg(F.sum("delta").alias("delta"))
    last_index = (end.year - first_month.year) * 12 + end.month - first_month.month
    w = Window.partitionBy("status").orderBy("point")
    levels = per_point.select(
        "status",
        "point",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("user_count"),
        F.coalesce(F.lead("point").over(w), F.lit(last_index + 1)).alias("_next"),
    )
    filled = levels.select(
        "status",
        F.explode(F.sequence(F.col("point"), F.col("_next") - 1)).alias("point"),
        "user_count",
    )
    return filled.where(F.col("user_count") > 0).select(
        point_date(F.col("point"), first_month, end).alias("month_end"),
        "status",
        F.col("user_count").cast("long").alias("user_count"),
    )


def user_state_moves(users: DataFrame) -> DataFrame:
    """Users whose rows carry at least two states, after trimming spaces and upper-casing."""
    norm = F.upper(F.trim(F.col("state")))
    per_user = users.where(F.col("state").isNotNull()).groupBy("user_id").agg(
        F.array_sort(F.collect_set(norm)).alias("states")
    )
    return per_user.select(
        "user_id", F.size("states").cast("long").alias("state_count"), "states"
    ).where(F.col("state_count") >= 2)


def listing_price_changes(listings: DataFrame) -> DataFrame:
    """Listings whose rows carry at least two distinct prices, with the price range."""
    prices = listings.where(F.col("monthly_price").isNotNull()).select("listing_id", "monthly_price").distinct()
    return prices.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("distinct_prices"),
        F.min("monthly_price").alias("min_price"),
        F.max("monthly_price").alias("max_price"),
    ).where(F.col("distinct_prices") >= 2)


def host_portfolio(dim: DataFrame, ltv_rows: DataFrame) -> DataFrame:
    """Per host of a predicted listing: listings, value, first listing day and signup day.

    Listing rows are reduced per listing, then per host, before the join with users.
    """
    per_listing = ltv_rows.groupBy("listing_id", "host_user_id").agg(
        F.sum("host_ltv").alias("ltv"), F.min("listed_date").alias("listed_date")
    )
    per_host = per_listing.groupBy("host_user_id").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.coalesce(F.sum("ltv"), F.lit(0)).cast("decimal(38,2)").alias("total_ltv"),
        F.min("listed_date").alias("first_listed_date"),
    )
    joins = dim.select(F.col("user_id").alias("host_user_id"), "join_date")
    return per_host.join(joins, "host_user_id", "left").select(
        "host_user_id", "listing_count", "total_ltv", "first_listed_date", "join_date",
        F.col("join_date").isNotNull().alias("in_cohort"),
    )


def top_hosts(portfolio: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` hosts with the highest value; ties broken by host id ascending.

    Planned as an ordered top-k: each task keeps its best ``k`` rows, so the final ranking
    sees at most ``k`` rows per task.
    """
    best = portfolio.orderBy(F.col("total_ltv").desc(), F.col("host_user_id").asc()).limit(k)
    ranked = best.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("total_ltv").desc(), F.col("host_user_id").asc())),
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "host_user_id", "listing_count", "total_ltv", "join_date"
    )


def time_to_first_listing(dim: DataFrame, first: DataFrame) -> DataFrame:
    """Per signup month: hosts, their lower-median and mean days from signup to first listing.

    The median is exact: lags are whole days in a bounded range, so counting hosts per
    (month, lag) and walking the cumulative counts finds the ceil(n/2)-th smallest lag
    without holding any month's hosts in one task.
    """
    first_listed = first.groupBy("host_user_id").agg(F.min("listed_date").alias("first_listed"))
    hosts = dim.join(first_listed, dim["user_id"] == first_listed["host_user_id"], "inner").select(
        F.trunc("join_date", "month").alias("cohort_period"),
        F.datediff("first_listed", "join_date").alias("lag_days"),
    )
    per_lag = hosts.groupBy("cohort_period", "lag_days").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("cohort_period")
    ordered = w.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0)
    walked = per_lag.select(
        "cohort_period",
        "lag_days",
        "_n",
        F.sum("_n").over(ordered).alias("_cum"),
        F.sum("_n").over(w).alias("_total"),
        F.sum(F.col("_n") * F.col("lag_days")).over(w).alias("_lag_sum"),
    )
    median_rank = F.ceil(F.col("_total") / F.lit(2))
    return walked.groupBy("cohort_period").agg(
        F.first("_total").cast("long").alias("host_count"),
        F.min(F.when(F.col("_cum") >= median_rank, F.col("lag_days"))).cast("int").alias("median_lag_days"),
        (F.first("_lag_sum").cast("double") / F.first("_total").cast("double")).alias("mean_lag_days"),
    )
