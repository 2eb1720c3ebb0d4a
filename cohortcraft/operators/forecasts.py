"""Forecasts from cohort triangles.

A triangle has one row per signup month and month since. Young cohorts are carried forward by the growth that
older cohorts showed at the same age. Triangles are bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcraft.functions import ratio

LAST_FULL_MONTH = dt.date(2026, 4, 30)


def _age(cohort: Column, end: dt.date) -> Column:
    return (F.lit(end.year * 12 + end.month) - F.year(cohort) * 12 - F.month(cohort)).cast("int")


def _growths(triangle: DataFrame, back: int) -> DataFrame:
    """(k, growth): how much older cohorts grew from age k to k + 1, known ``back`` months ago."""
    known = triangle.where(F.col("months_since") <= F.col("age") - back)
    # Each age with the next one: a cell is the end of one step and the start of another.
    steps = known.select(F.inline(F.array(
        F.struct(F.col("months_since").alias("k"), F.when(F.col("months_since") < F.col("age") - back, F.col("booked_amount")).alias("old"),
                 F.lit(None).cast("decimal(38,2)").alias("new")),
        F.struct((F.col("months_since") - 1).alias("k"), F.lit(None).cast("decimal(38,2)").alias("old"), F.col("booked_amount").alias("new")))))
    sums = steps.where("k >= 0").groupBy("k").agg(F.sum("old").alias("old"), F.sum("new").alias("new")).where("old is not null")
    return sums.select("k", F.coalesce(ratio(F.col("new"), F.col("old")), F.lit(1.0)).alias("growth"))


def _grown(cohorts: DataFrame, growths: DataFrame, first: Column, last: Column) -> DataFrame:
    """(cohort_period, factor): product of the growths from ``first`` to ``last``; NULL if one is unknown."""
    ages = cohorts.select("cohort_period", F.explode_outer(F.when(first <= last, F.sequence(first, last))).alias("k"))
    return ages.join(growths, "k", "left").groupBy("cohort_period").agg(
        F.when(F.count("k") == F.count("growth"), F.coalesce(F.product("growth"), F.lit(1.0))).alias("factor"))


def booking_forecast(payback: DataFrame, end: dt.date = LAST_FULL_MONTH, back: int = 12) -> DataFrame:
    """What each cohort will have booked at the age of the oldest one, against what it cost.

    ``payback`` has cohort_period, months_since, booked_amount and total_cac, up to the month of ``end``.
    ``backtest_amount`` is today's amount as forecast ``back`` months ago by the same rule; it is NULL for
    cohorts that are younger or needed an age no cohort had reached.
    """
    triangle = payback.withColumn("age", _age(F.col("cohort_period"), end)).where("months_since <= age").select(
        "cohort_period", "age", "months_since", "booked_amount", "total_cac").checkpoint()
    oldest = triangle.agg(F.max("age")).first()[0] or 0
    today = triangle.where("months_since = age").drop("months_since")
    before = triangle.where(F.col("months_since") == F.col("age") - back).select("cohort_period", F.col("booked_amount").alias("then"))
    ahead = _grown(today, _growths(triangle, 0), F.col("age"), F.lit(oldest - 1))
    since = _grown(today.where(F.col("age") >= back), _growths(triangle, back), F.col("age") - back, F.col("age") - 1)
    amount = F.col("booked_amount").cast("double")
    return today.join(ahead, "cohort_period").join(before, "cohort_period", "left").join(
        since.withColumnRenamed("factor", "since"), "cohort_period", "left").select(
        "cohort_period", "age", "booked_amount", (amount * F.col("factor")).alias("forecast_amount"), "total_cac",
        ratio(amount * F.col("factor"), F.col("total_cac")).alias("forecast_ratio"),
        (F.col("then").cast("double") * F.col("since")).alias("backtest_amount"))
