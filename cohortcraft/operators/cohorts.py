"""Signup cohorts: value, cost and LTV:CAC at any grain.

The plan joins users to their hosts' listing values once, groups by signup day and channel,
and meets the spend there:

1. per listing, sum its predictions; join to the listing's first snapshot (co-partitioned on
   ``listing_id``);
2. per host, count listings and sum value (partial aggregation absorbs a very large host);
3. join users to their host totals (one to one, co-partitioned on the user id);
4. group by (signup day, paid channel), keeping the NULL-channel group of unpaid users;
5. join the spend cells on (day, channel) by plain equality: NULL channels match nothing and
   each (day, channel) pair is charged once, however many users signed up;
6. group by day. Every measure adds up over days, so weeks, months and years are sums of the
   daily rows, and the ratio is recomputed from the sums last.

Only steps 1 to 3 touch tables that grow with the business; from step 4 on the data is
bounded by days x channels, and adaptive execution turns the spend join into a broadcast
once it has measured both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcraft.functions import as_money, period_start, ratio
from cohortcraft.operators import models
from cohortcraft.schemas import ADDITIVE_MEASURES, COHORT_COLUMNS


def users_with_value(dim: DataFrame, first: DataFrame, predictions: DataFrame) -> DataFrame:
    """Each dim_users row with its host totals: ``listings`` and ``ltv`` (NULL if no listing)."""
    hosts = models.host_value(models.listing_value(first, predictions))
    keep = [c for c in dim.columns if c != "user_id"]
    return dim.join(hosts, dim["user_id"] == hosts["host_user_id"], "left").select(
        "user_id", *keep, "listings", "ltv",
        F.col("host_user_id").isNotNull().alias("is_host"),
    )


def value_by(users_valued: DataFrame, *keys: str) -> DataFrame:
    """Users, hosts, listings and value of each group of ``keys``."""
    return users_valued.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("user_count"),
        F.count(F.when(F.col("is_host"), F.lit(1))).alias("host_count"),
        F.coalesce(F.sum("listings"), F.lit(0)).cast("long").alias("listing_count"),
        as_money(F.coalesce(F.sum("ltv"), F.lit(0))).alias("total_ltv"),
    )


def day_channel_cells(users_valued: DataFrame, cells: DataFrame) -> DataFrame:
    """Value per (signup day, paid channel) and the spend of its matching cell.

    Columns: join_date, acquisition_channel, user_count, host_count, listing_count,
    total_ltv, total_cac.
    """
    return charged(value_by(users_valued, "join_date", "acquisition_channel"), cells)


def charged(value: DataFrame, cells: DataFrame) -> DataFrame:
    """``value`` per (signup day, paid channel) with the spend of its matching cell as total_cac."""
    spend = cells.select(
        F.col("date").alias("_date"), F.col("channel").alias("_channel"), "total_spend"
    )
    joined = value.join(
        spend,
        (value["join_date"] == spend["_date"]) & (value["acquisition_channel"] == spend["_channel"]),
        "left",
    )
    return joined.select(
        "join_date", "acquisition_channel", "user_count", "host_count", "listing_count",
        "total_ltv", as_money(F.coalesce(F.col("total_spend"), F.lit(0))).alias("total_cac"),
    )


def with_ratio(df: DataFrame) -> DataFrame:
    return df.withColumn("ltv_cac_ratio", ratio(F.col("total_ltv"), F.col("total_cac")))


def sum_measures(df: DataFrame, *keys) -> DataFrame:
    """Sum the five additive measures per ``keys``; money stays decimal(38,2)."""
    return df.groupBy(*keys).agg(
        F.sum("user_count").cast("long").alias("user_count"),
        F.sum("host_count").cast("long").alias("host_count"),
        F.sum("listing_count").cast("long").alias("listing_count"),
        as_money(F.sum("total_ltv")).alias("total_ltv"),
        as_money(F.sum("total_cac")).alias("total_cac"),
    )


def daily_from_cells(day_cells: DataFrame) -> DataFrame:
    """The daily cohort table from per-(day, channel) rows."""
    daily = sum_measures(day_cells, F.col("join_date").alias("cohort_period"))
    return with_ratio(daily).select(*COHORT_COLUMNS)


def roll_up(daily: DataFrame, grain: str) -> DataFrame:
    """A coarser cohort table from the daily one: sum each measure, then the ratio."""
    if grain == "daily":
        return daily.select(*COHORT_COLUMNS)
    summed = sum_measures(daily, period_start(F.col("cohort_period"), grain).alias("cohort_period"))
    return with_ratio(summed).select(*COHORT_COLUMNS)


def build_daily(users: DataFrame, listings: DataFrame, predictions: DataFrame, spend: DataFrame) -> DataFrame:
    """The daily LTV:CAC table from the four staged inputs."""
    return daily_from_cells(cohort_cells(users, listings, predictions, spend))


def cohort_cells(users: DataFrame, listings: DataFrame, predictions: DataFrame, spend: DataFrame) -> DataFrame:
    """Per (signup day, paid channel): value and charged spend, from the staged inputs."""
    dim = models.paid_signups(users)
    valued = users_with_value(dim, models.first_listing(listings), predictions)
    return day_channel_cells(valued, models.channel_spend(spend))


def ltv_cac(users: DataFrame, listings: DataFrame, predictions: DataFrame, spend: DataFrame,
            grain: str = "daily") -> DataFrame:
    """The LTV:CAC table at ``grain`` ('daily', 'weekly', 'monthly' or 'yearly')."""
    return roll_up(build_daily(users, listings, predictions, spend), grain)


def cohort_value_daily(users: DataFrame, listings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per signup day: users, hosts, predicted listings and their value."""
    dim = models.signup_days(users)
    valued = users_with_value(dim, models.first_listing(listings), predictions)
    return value_by(valued, "join_date")


def cohort_cost_daily(users: DataFrame, spend: DataFrame) -> DataFrame:
    """Per signup day with a paid user: the spend of each (day, channel) charged once."""
    dim = models.paid_signups(users).where(F.col("acquisition_channel").isNotNull())
    pairs = dim.groupBy("join_date", "acquisition_channel").agg(F.count(F.lit(1)).alias("_users"))
    cells = models.channel_spend(spend)
    joined = pairs.join(
        cells,
        (pairs["join_date"] == cells["date"]) & (pairs["acquisition_channel"] == cells["channel"]),
        "left",
    )
    return joined.groupBy("join_date").agg(
        as_money(F.coalesce(F.sum("total_spend"), F.lit(0))).alias("total_cac")
    )


def by_channel_daily(day_cells: DataFrame) -> DataFrame:
    """LTV:CAC per (signup day, paid channel), unpaid users in the NULL-channel row."""
    return with_ratio(day_cells).select(
        F.col("join_date").alias("cohort_period"), "acquisition_channel", "user_count",
        "host_count", "listing_count", "total_ltv", "total_cac", "ltv_cac_ratio",
    )


def by_channel(day_cells: DataFrame, grain: str) -> DataFrame:
    """LTV:CAC per (signup period, paid channel), summed from the daily cells."""
    summed = sum_measures(
        day_cells,
        period_start(F.col("join_date"), grain).alias("cohort_period"),
        "acquisition_channel",
    )
    return with_ratio(summed).select(
        "cohort_period", "acquisition_channel", "user_count", "host_count", "listing_count",
        "total_ltv", "total_cac", "ltv_cac_ratio",
    )


def value_by_state(users: DataFrame, listings: DataFrame, predictions: DataFrame,
                   grain: str = "monthly") -> DataFrame:
    """Cohort size and value per (signup period, state at signup); no cost."""
    dim = models.dim_users(users)
    valued = users_with_value(dim, models.first_listing(listings), predictions)
    per_day = value_by(valued, "join_date", "state")
    summed = per_day.groupBy(period_start(F.col("join_date"), grain).alias("cohort_period"), "state").agg(
        F.sum("user_count").cast("long").alias("user_count"),
        F.sum("host_count").cast("long").alias("host_count"),
        F.sum("listing_count").cast("long").alias("listing_count"),
        as_money(F.sum("total_ltv")).alias("total_ltv"),
    )
    return summed


def cumulative(table: DataFrame) -> DataFrame:
    """Running totals from the first period to each period, and their ratio.

    The input is a cohort table at a calendar grain, so it holds at most one row per period
    of the data window; a single ordered window over it stays small.
    """
    w = Window.orderBy("cohort_period").rowsBetween(Window.unboundedPreceding, 0)
    running = table.select(
        "cohort_period",
        *[F.sum(c).over(w).alias(c) for c in ADDITIVE_MEASURES],
    )
    return with_ratio(
        running.select(
            "cohort_period",
            F.col("user_count").cast("long").alias("user_count"),
            F.col("host_count").cast("long").alias("host_count"),
            F.col("listing_count").cast("long").alias("listing_count"),
            as_money(F.col("total_ltv")).alias("total_ltv"),
            as_money(F.col("total_cac")).alias("total_cac"),
        )
    ).select(*COHORT_COLUMNS)


def trailing(daily: DataFrame, days: int = 28) -> DataFrame:
    """For each signup day, the sums over the ``days`` calendar days ending on it.

    A range frame over the day number counts calendar days, so days without a row add
    nothing and the first windows are shorter. The daily table has one row per day of the
    window, so the single ordered window stays small.
    """
    w = (
        Window.orderBy(F.unix_date("cohort_period"))
        .rangeBetween(-(days - 1), 0)
    )
    summed = daily.select(
        "cohort_period",
        *[F.sum(c).over(w).alias(c) for c in ADDITIVE_MEASURES],
    )
    return with_ratio(
        summed.select(
            "cohort_period",
            F.col("user_count").cast("long").alias("user_count"),
            F.col("host_count").cast("long").alias("host_count"),
            F.col("listing_count").cast("long").alias("listing_count"),
            as_money(F.col("total_ltv")).alias("total_ltv"),
            as_money(F.col("total_cac")).alias("total_cac"),
        )
    ).select(*COHORT_COLUMNS)
