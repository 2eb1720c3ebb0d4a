"""Checks on the inputs and on what the cohort model leaves out.

Each audit is one distributed pass or a few anti-joins; none pulls rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcraft.functions import UNPAID_CHANNELS, staged_channel
from cohortcraft.operators import models


def unattributed_spend(dim: DataFrame, cells: DataFrame) -> DataFrame:
    """Spend cells (date, channel) that no cohort is charged for.

    A cell is charged when some user signed up that day through exactly that channel.
    """
    pairs = dim.where(F.col("acquisition_channel").isNotNull()).select(
        F.col("join_date").alias("date"), F.col("acquisition_channel").alias("channel")
    ).distinct()
    return cells.join(pairs, ["date", "channel"], "left_anti").select("date", "channel", "total_spend")


def paid_signups_without_spend(dim: DataFrame, cells: DataFrame) -> DataFrame:
    """Signup days and paid channels with no spend cell of exactly that date and channel."""
    pairs = dim.where(F.col("acquisition_channel").isNotNull()).groupBy(
        "join_date", "acquisition_channel"
    ).agg(F.count(F.lit(1)).alias("user_count"))
    keys = cells.select(F.col("date").alias("join_date"), F.col("channel").alias("acquisition_channel"))
    return pairs.join(keys, ["join_date", "acquisition_channel"], "left_anti")


def channel_value_profile(raw_users: DataFrame, spend: DataFrame,
                          unpaid: tuple[str, ...] = UNPAID_CHANNELS) -> DataFrame:
    """How each raw acquisition channel value is cleaned, and whether spend can match it.

    ``raw_users`` carries the channel as delivered (before staging).
    """
    profile = raw_users.groupBy(F.col("acquisition_channel").alias("raw_channel")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("user_id").alias("user_count"),
    )
    staged = profile.withColumn("staged_channel", staged_channel(F.col("raw_channel")))
    spend_channels = spend.select(F.col("channel").alias("_spend_channel")).distinct()
    matched = staged.join(
        spend_channels, staged["staged_channel"] == spend_channels["_spend_channel"], "left"
    )
    return matched.select(
        "raw_channel",
        "staged_channel",
        (F.col("staged_channel").isNotNull() & ~F.col("staged_channel").isin(*unpaid)).alias("is_paid"),
        F.col("_spend_channel").isNotNull().alias("spend_matched"),
        "row_count",
        "user_count",
    )


def assumption_audit(users: DataFrame, listings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Violations of the assumptions the cohort model rests on, one row per check.

    ``users`` carries the channel as delivered. Rows are grouped per (entity, day), then per entity,
    which answers all checks of a snapshot table in one scan; one more scan of users and listings
    finds hosts without a user row. Comparisons are exact, and a NULL value counts as a value of its own
    when distinct values are counted.
    """
    signup = F.coalesce(F.col("snapshot_date") == F.col("join_date"), F.lit(False))
    per_user = _per_entity(users.withColumn("_signup", signup), "user_id", ["join_date", "acquisition_channel"], "_signup")
    per_listing = _per_entity(listings, "listing_id", ["listed_date", "host_user_id"])
    per_prediction = predictions.groupBy("listing_id").agg(F.count(F.lit(1)).alias("_rows"))
    known = per_listing.withColumn("_known", F.lit(True)).join(per_prediction, "listing_id", "full_outer")
    hosts = listings.select(F.col("host_user_id").alias("user_id")).distinct()
    orphans = hosts.join(users.select("user_id").distinct(), "user_id", "left_anti")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long")
    answers = [
        per_user.agg(
            F.count_if("_changed_join_date").alias("join_date_changes"),
            F.count_if("_changed_acquisition_channel").alias("channel_changes"),
            F.count_if(~F.col("_signup")).alias("missing_signup_row"),
            total("_repeated").alias("repeated_user_keys"),
        ),
        known.agg(
            F.count_if("_changed_listed_date").alias("listed_date_changes"),
            F.count_if("_changed_host_user_id").alias("host_changes"),
            total("_repeated").alias("repeated_listing_keys"),
            F.count_if(F.col("_rows").isNull()).alias("unpredicted_listings"),
            F.count_if(F.col("_rows") > 1).alias("repredicted_listings"),
            F.count_if(F.col("_known").isNull()).alias("orphan_predictions"),
        ),
        orphans.agg(F.count(F.lit(1)).alias("orphan_hosts")),
    ]
    return reduce(DataFrame.unionByName, [a.unpivot([], a.columns, "check", "violations") for a in answers])


def _per_entity(rows: DataFrame, key: str, fixed: list[str], flag: str | None = None) -> DataFrame:
    """Per entity: whether each column in ``fixed`` ever changes, and how many of its days repeat.

    A column changes when its smallest and largest value differ, or NULL meets a value.
    """
    def bounds(suffix: str = ""):
        parts = []
        for c in fixed:
            low, high, null = (c, c, F.col(c).isNull()) if not suffix else (f"_low_{c}", f"_high_{c}", F.col(f"_null_{c}"))
            parts += [F.min(low).alias(f"_low_{c}"), F.max(high).alias(f"_high_{c}"), F.max(null).alias(f"_null_{c}")]
        return parts + ([F.max(flag).alias(flag)] if flag else [])

    per_day = rows.groupBy(key, "snapshot_date").agg(F.count(F.lit(1)).alias("_n"), *bounds())
    repeated = F.count_if(F.col("snapshot_date").isNotNull() & (F.col("_n") > 1)).alias("_repeated")
    per_key = per_day.groupBy(key).agg(repeated, *bounds("merged"))
    changed = lambda c: F.coalesce((F.col(f"_low_{c}") != F.col(f"_high_{c}")) | (F.col(f"_null_{c}") & F.col(f"_low_{c}").isNotNull()), F.lit(False))
    return per_key.select(key, "_repeated", *([flag] if flag else []), *[changed(c).alias(f"_changed_{c}") for c in fixed])


# Reasons a row is set aside: (table, column that must be present, reason).
QUARANTINE_RULES = (
    ("users_daily_snapshot", "snapshot_date", "null_snapshot_date"),
    ("listings_daily_snapshot", "snapshot_date", "null_snapshot_date"),
    ("listing_predictions", "host_ltv", "null_host_ltv"),
    ("ad_spend_daily", "spend_amount", "null_spend_amount"),
)


def quarantine(tables: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Split each input, as delivered, into quarantined rows, with a reason, and clean rows.

    Returns the quarantined rows (table_name, record_id, reason), where record_id is the row's
    first column as text, and the clean rows per table. Quarantined plus clean equals the
    input, row for row.
    """
    bad_parts = []
    clean: dict[str, DataFrame] = {}
    for table, column, reason in QUARANTINE_RULES:
        df = tables[table]
        first = df.columns[0]
        record = (
            F.date_format(first, "yyyy-MM-dd")
            if dict(df.dtypes)[first] == "date"
            else F.col(first).cast("string")
        )
        bad_parts.append(
            df.where(F.col(column).isNull()).select(
                F.lit(table).alias("table_name"), record.alias("record_id"), F.lit(reason).alias("reason")
            )
        )
        clean[table] = df.where(F.col(column).isNotNull())
    return reduce(DataFrame.unionByName, bad_parts), clean


def signup_channel_counts(users: DataFrame) -> DataFrame:
    """Signups per (day, staged channel), unpaid channels kept and NULL its own group."""
    return models.signup_rows(users).groupBy(
        "join_date", F.col("acquisition_channel").alias("channel")
    ).agg(F.count(F.lit(1)).alias("user_count"))
