"""The renter side: reservations, their amounts, and the value hosts actually book.

Popular listings get many reservations, so reservations are reduced per listing (partial
aggregation) before they meet listing tables wherever the question allows it; where each
reservation must be checked on its own, prices are looked up per distinct listing and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcraft.functions import as_money, ratio


def distinct_reservations(reservations: DataFrame) -> DataFrame:
    """One row per reservation_id; rows repeating an id are copies."""
    return reservations.dropDuplicates(["reservation_id"])


def reservation_revenue(reservations: DataFrame) -> DataFrame:
    """Per month of reservation: reservations, amount, months, renters and listings."""
    unique = distinct_reservations(reservations)
    return unique.groupBy(F.trunc("reservation_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("reservation_count"),
        as_money(F.coalesce(F.sum("amount"), F.lit(0))).alias("total_amount"),
        F.coalesce(F.sum(F.col("duration_months").cast("long")), F.lit(0)).alias("total_months"),
        F.count_distinct("user_id").alias("renter_count"),
        F.count_distinct("listing_id").alias("listing_count"),
    )


def reservation_amount_check(reservations: DataFrame, listings: DataFrame) -> DataFrame:
    """Reservations whose amount differs from the listing's price that day times the months.

    The price is the one of the listing's latest snapshot on or before the reservation day. Each
    (listing, day) that has a reservation is priced once, in one ordered pass over the listing's
    days, and joined back by equality, so a listing with many snapshots and many reservations
    never pairs the one with the other.
    """
    unique = distinct_reservations(reservations).where(
        F.col("amount").isNotNull() & F.col("duration_months").isNotNull()
    )
    prices = listings.where(F.col("snapshot_date").isNotNull()).groupBy(
        "listing_id", F.col("snapshot_date").alias("day")
    ).agg(F.min(F.struct("monthly_price")).alias("_price"))
    asked = unique.select("listing_id", F.col("reservation_date").alias("day")).distinct()
    timeline = prices.withColumn("_asked", F.lit(False)).unionByName(
        asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True
    )
    so_far = Window.partitionBy("listing_id").orderBy("day", "_asked").rowsBetween(Window.unboundedPreceding, 0)
    priced = timeline.withColumn("_price", F.last("_price", ignorenulls=True).over(so_far)).where(
        F.col("_asked") & F.col("_price.monthly_price").isNotNull()
    ).select("listing_id", F.col("day").alias("reservation_date"), "_price.monthly_price")
    checked = unique.join(priced, ["listing_id", "reservation_date"]).select(
        "reservation_id", "listing_id", "amount",
        as_money(F.col("monthly_price") * F.col("duration_months")).alias("expected_amount"),
    )
    return checked.where(F.col("amount") != F.col("expected_amount")).withColumn(
        "difference", as_money(F.col("amount") - F.col("expected_amount"))
    )


def realized_vs_predicted(monthly: DataFrame, dim: DataFrame, first: DataFrame,
                          reservations: DataFrame) -> DataFrame:
    """Per signup month: predicted value against the amounts booked on its hosts' listings."""
    booked = distinct_reservations(reservations).groupBy("listing_id").agg(
        F.sum("amount").alias("_amount")
    )
    per_host = booked.join(first.select("listing_id", "host_user_id"), "listing_id").groupBy(
        "host_user_id"
    ).agg(F.sum("_amount").alias("_amount"))
    per_month = per_host.join(
        dim.select(F.col("user_id").alias("host_user_id"), "join_date"), "host_user_id"
    ).groupBy(F.trunc("join_date", "month").alias("cohort_period")).agg(
        F.sum("_amount").alias("_amount")
    )
    joined = monthly.select("cohort_period", "total_ltv").join(per_month, "cohort_period", "left")
    realized = as_money(F.coalesce(F.col("_amount"), F.lit(0)))
    return joined.select(
        "cohort_period", "total_ltv", realized.alias("realized_amount"),
        ratio(realized, F.col("total_ltv")).alias("realized_share"),
    )
