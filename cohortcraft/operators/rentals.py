"""Rented periods and listing lifetimes.

Reservations and snapshots become changes per listing and day, summed before the shuffle, so that a
listing with very many rows brings at most one row per day into its window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcraft.operators.renters import distinct_reservations
from cohortcraft.operators.supply import WINDOW_END


def rental_periods(reservations: DataFrame) -> DataFrame:
    """Each listing's unbroken rented periods, with the days on which it was booked more than once.

    A reservation runs from its day to the same day ``duration_months`` later (the month's last day if
    there is no such day), which is free again. Reservations without a positive duration are left out.
    Columns: listing_id, period_start, period_end (first free day), reservation_count, double_booked_days
    and peak (most reservations on one day).
    """
    booked = distinct_reservations(reservations).where("duration_months > 0 and reservation_date is not null")
    changes = booked.select("listing_id", F.inline(F.array(
        F.struct(F.col("reservation_date").alias("day"), F.lit(1).alias("change"), F.lit(1).alias("starts")),
        F.struct(F.add_months("reservation_date", F.col("duration_months")).alias("day"), F.lit(-1).alias("change"), F.lit(0).alias("starts")),
    ))).groupBy("listing_id", "day").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    by_day = Window.partitionBy("listing_id").orderBy("day")
    levels = changes.select("listing_id", "day", "change", "starts", F.sum("change").over(by_day).alias("level"),
                            F.lead("day").over(by_day).alias("until"))
    begins = (F.col("level") > 0) & (F.col("level") == F.col("change"))
    numbered = levels.withColumn("period", F.sum(begins.cast("int")).over(by_day)).where("level > 0")
    days = F.datediff("until", "day")
    return numbered.groupBy("listing_id", "period").agg(
        F.min("day").alias("period_start"), F.max("until").alias("period_end"), F.sum("starts").alias("reservation_count"),
        F.coalesce(F.sum(F.when(F.col("level") > 1, days)), F.lit(0)).cast("long").alias("double_booked_days"),
        F.max("level").alias("peak")).drop("period")


def active_spells(listings: DataFrame, end: dt.date = WINDOW_END) -> DataFrame:
    """(listing_id, days, ended): how long each stretch of activity lasted, or has lasted by ``end``.

    A listing is active on a date if any of its rows says so. A spell runs from the first active date to the
    next inactive one.
    """
    days = listings.where(F.col("snapshot_date").isNotNull()).groupBy("listing_id", "snapshot_date").agg(
        F.max(F.coalesce(F.col("status") == "active", F.lit(False))).alias("active"))
    by_day = Window.partitionBy("listing_id").orderBy("snapshot_date")
    turns = days.withColumn("before", F.lag("active", 1, False).over(by_day)).where("active != before")
    until = F.lead("snapshot_date").over(by_day)
    return turns.select("listing_id", "active", "snapshot_date", until.alias("until")).where("active").select(
        "listing_id", F.datediff(F.coalesce("until", F.lit(end.isoformat()).cast("date")), "snapshot_date").alias("days"),
        F.col("until").isNotNull().alias("ended"))


def survival_curve(spells: DataFrame, group: str) -> DataFrame:
    """Product-limit survival per ``group``: the share of spells that outlast each length at which one ended.

    ``spells`` has ``group``, days and ended. Spells that have not ended count as at risk up to their length so
    far. Columns: group, days, at_risk, ended, survival. Lengths are days, so a group's windows are small.
    """
    lengths = spells.groupBy(group, "days").agg(F.count(F.lit(1)).alias("spells"), F.sum(F.col("ended").cast("long")).alias("ended"))
    longer = Window.partitionBy(group).orderBy(F.desc("days"))
    so_far = Window.partitionBy(group).orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = lengths.withColumn("at_risk", F.sum("spells").over(longer)).where("ended > 0")
    return at_risk.select(group, "days", "at_risk", "ended",
                          F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far).alias("survival"))
