"""Readable reports over the cohort tables, and the one-row summaries of a refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcraft.functions import as_money, round_ratio

# Name of the period column in each grain's report.
REPORT_KEYS = {
    "daily": "cohort_period",
    "weekly": "week_start",
    "monthly": "month_start",
    "yearly": "join_year",
}


def report(table: DataFrame, grain: str) -> DataFrame:
    """Money to cents and the ratio to four places, ordered by period.

    The yearly report is keyed by the signup year as an integer.
    """
    key = REPORT_KEYS[grain]
    period = F.year("cohort_period") if grain == "yearly" else F.col("cohort_period")
    return table.select(
        period.alias(key),
        "user_count",
        "host_count",
        "listing_count",
        as_money(F.round("total_ltv", 2)).alias("total_ltv"),
        as_money(F.round("total_cac", 2)).alias("total_cac"),
        round_ratio(F.col("ltv_cac_ratio")).alias("ltv_cac_ratio"),
    ).orderBy(key)


def yearly_digest(yearly: DataFrame) -> DataFrame:
    """The yearly report without the listing count."""
    return report(yearly, "yearly").drop("listing_count")


def monthly_preview(monthly: DataFrame, months: int = 6) -> DataFrame:
    """The earliest ``months`` signup months, period as ISO text, without listing count.

    Ordered top-k: each task keeps its first rows and only those reach the driver's merge.
    """
    earliest = monthly.orderBy("cohort_period").limit(months)
    return earliest.select(
        F.date_format("cohort_period", "yyyy-MM-dd").alias("month"),
        "user_count",
        "host_count",
        as_money(F.round("total_ltv", 2)).alias("total_ltv"),
        as_money(F.round("total_cac", 2)).alias("total_cac"),
        round_ratio(F.col("ltv_cac_ratio")).alias("ltv_cac_ratio"),
    ).orderBy("month")


def overall_totals(dim: DataFrame, ltv_rows: DataFrame) -> DataFrame:
    """One row: cohort users, their hosts and the value of their listings.

    ``total_ltv`` is NULL, not zero, when no cohort user hosts a predicted listing. The
    listing rows are reduced per host before meeting the users, so the large host adds one row.
    """
    per_host = ltv_rows.groupBy("host_user_id").agg(F.sum("host_ltv").alias("_ltv"))
    users = dim.select("user_id").distinct()
    joined = users.join(per_host, users["user_id"] == per_host["host_user_id"], "left")
    return joined.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count("host_user_id").alias("total_hosts"),
        as_money(F.round(F.sum("_ltv"), 2)).alias("total_ltv"),
    )


def total_ad_spend(spend: DataFrame) -> DataFrame:
    """All spend, including spend no cohort is charged for; NULL when no amount exists."""
    return spend.agg(as_money(F.round(F.sum("spend_amount"), 2)).alias("total_spend"))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, computed in one pass per table."""
    counted = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = counted[0]
    for df in counted[1:]:
        out = out.unionByName(df)
    return out
