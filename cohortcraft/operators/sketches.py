"""Approximate answers from mergeable sketches, for tables too large to count exactly.

Each sketch is built per task and merged in the shuffle, so memory per group stays fixed
however many rows the group holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcraft.operators.supply import WINDOW_END, WINDOW_START


def approx_users_by_month(raw_users: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per month of join_date over all snapshot rows: estimated distinct users, exact rows.

    HyperLogLog++ with the given relative standard deviation.
    """
    return raw_users.groupBy(F.trunc("join_date", "month").alias("month_start")).agg(
        F.approx_count_distinct("user_id", relative_error).alias("approx_users"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def approx_value_quantiles(listing_values: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per signup month: listings, and approximate 50th, 90th and 99th percentile values.

    ``listing_values`` holds (cohort_period, value) per listing. Greenwald-Khanna summaries
    with rank error of about 1/``accuracy`` of the group size; every returned value is one of
    the group's values.
    """
    quantiles = listing_values.groupBy("cohort_period").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return quantiles.select(
        "cohort_period",
        "listing_count",
        *[F.col("_q")[i].cast("decimal(38,2)").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def normalized_city(col):
    """City without surrounding white space (Unicode rules), lower-cased."""
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def frequent_cities(first: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Cities holding at least ``min_share`` of all listings with a city.

    Counted per city with partial aggregation, so each task sends one row per city it saw;
    the number of cities is small next to the number of listings. The counts are exact,
    which meets any error bound asked of an approximation.
    """
    cities = first.select(normalized_city(F.col("city")).alias("city")).where(F.col("city").isNotNull())
    counts = cities.groupBy("city").agg(F.count(F.lit(1)).alias("approx_listings"))
    total = cities.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_listings") >= total * F.lit(min_share)).select(
        "city", "approx_listings"
    )


#: Each theta sketch keeps up to 2^15 hashes: exact up to there, and within about 0.6% beyond.
RENTER_SKETCH_LOG = 15


def monthly_renters(reservations: DataFrame) -> DataFrame:
    """(month, renters): a theta sketch of each month's renters, of bounded size."""
    return reservations.where("reservation_date is not null and user_id is not null").groupBy(
        F.trunc("reservation_date", "month").alias("month")).agg(F.theta_sketch_agg("user_id", RENTER_SKETCH_LOG).alias("renters"))


def renters_any_period(summaries: DataFrame, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """For every two months, the renters of the span between them and those who rented in both.

    ``summaries`` are the stored sketches of ``monthly_renters``; reservations are not read again. A span's union
    grows from the one that is a month shorter.
    """
    first = F.trunc(F.lit(start.isoformat()).cast("date"), "month")
    months = summaries.sparkSession.range(1).select(
        F.explode(F.sequence(first, F.lit(end.isoformat()).cast("date"), F.expr("interval 1 month"))).alias("month"))
    known = months.join(summaries, "month", "left").select(F.col("month").alias("last_month"), "renters")
    spans = known.select("*", F.explode(F.sequence(first, F.col("last_month"), F.expr("interval 1 month"))).alias("first_month"))
    so_far = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    starts = known.select(F.col("last_month").alias("first_month"), F.col("renters").alias("first_renters"))
    size = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")
    return spans.withColumn("all", F.theta_union_agg("renters", RENTER_SKETCH_LOG).over(so_far)).join(starts, "first_month").select(
        "first_month", "last_month", size(F.col("all")).alias("approx_renters"),
        size(F.theta_intersection("first_renters", "renters")).alias("approx_returning"))
