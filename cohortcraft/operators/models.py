"""The dimension and fact tables every cohort report is built from.

``dim_users``        one row per user, from the snapshot row of their signup day
``first_listing``    one row per listing, from its earliest snapshot row
``listing_ltv``      each prediction attached to its listing's first snapshot
``channel_spend``    campaign spend collapsed to one row per day and channel
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcraft.functions import UNPAID_CHANNELS, as_money, paid_channel
from cohortcraft.operators.snapshots import first_per_key


DIM_ATTRIBUTES = ("acquisition_channel", "state")


def dim_users(
    users: DataFrame,
    unpaid: tuple[str, ...] = UNPAID_CHANNELS,
    attributes: tuple[str, ...] = DIM_ATTRIBUTES,
) -> DataFrame:
    """One row per user from a snapshot row dated on their signup day.

    ``users`` is staged (channel already trimmed). A user with no such row is absent. The
    earliest candidate wins; ties are broken on channel, then state. Unpaid channels become
    NULL. Columns: user_id, join_date, acquisition_channel, state.

    ``attributes`` may drop trailing columns a caller does not need: ``("acquisition_channel",)``
    picks the same channel (it breaks ties before the state does), and ``()`` keeps only the
    signup day, found by a plain minimum per user that needs no sort.
    """
    if tuple(attributes) != DIM_ATTRIBUTES[: len(attributes)]:
        raise ValueError(f"attributes must be a leading part of {DIM_ATTRIBUTES}")
    candidates = users.where(F.col("snapshot_date") == F.col("join_date")).select(
        "user_id", "snapshot_date", *attributes
    )
    first = first_per_key(candidates, "user_id", "snapshot_date", columns=list(attributes))
    channel = (
        [paid_channel(F.col("acquisition_channel"), unpaid).alias("acquisition_channel")]
        if attributes else []
    )
    return first.select(
        "user_id",
        F.col("snapshot_date").alias("join_date"),
        *channel,
        *attributes[1:],
    )


def signup_days(users: DataFrame) -> DataFrame:
    """Each dim_users user with their signup day only: columns user_id, join_date."""
    return dim_users(users, attributes=())


def paid_signups(users: DataFrame) -> DataFrame:
    """Each dim_users user with signup day and paid channel (NULL if unpaid), without state."""
    return dim_users(users, attributes=("acquisition_channel",))


def signup_rows(users: DataFrame) -> DataFrame:
    """Like ``dim_users`` but keeping the staged channel, unpaid names included."""
    candidates = users.where(F.col("snapshot_date") == F.col("join_date")).select(
        "user_id", "snapshot_date", "join_date", "acquisition_channel", "state"
    )
    return first_per_key(candidates, "user_id", "snapshot_date").select(
        "user_id", "join_date", "acquisition_channel", "state"
    )


def first_listing(listings: DataFrame) -> DataFrame:
    """One row per listing from its earliest snapshot; undated rows win only when alone.

    Columns: listing_id, host_user_id, listed_date, city, state.
    """
    first = first_per_key(
        listings.select("listing_id", "snapshot_date", "host_user_id", "listed_date", "city", "state"),
        "listing_id",
        "snapshot_date",
    )
    return first.select("listing_id", "host_user_id", "listed_date", "city", "state")


def listing_hosts(listings: DataFrame) -> DataFrame:
    """One row per listing with its host, the same as in ``first_listing``.

    The first day of each host of a listing is a plain minimum, so the many snapshots of a listing are
    reduced without sorting them. Columns: listing_id, host_user_id.
    """
    days = listings.groupBy("listing_id", "host_user_id").agg(F.min("snapshot_date").alias("snapshot_date"))
    return first_per_key(days, "listing_id", "snapshot_date").select("listing_id", "host_user_id")


def listing_ltv(first: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every prediction row joined to its listing's first snapshot; unpredicted listings drop.

    ``first`` is already one row per listing and partitioned by ``listing_id``, so only the
    predictions move to meet it.
    """
    preds = predictions.select("listing_id", "host_ltv", "model_version")
    return first.join(preds, "listing_id", "inner").select(
        "listing_id", "host_user_id", "listed_date", "city", "state", "host_ltv", "model_version"
    )


def listing_value(first: DataFrame, predictions: DataFrame) -> DataFrame:
    """One row per predicted listing with its host and the sum of its predictions.

    Predictions are summed per listing before the join (partial aggregation), so a listing
    with many predictions adds one row. ``ltv`` is NULL when every prediction is NULL.
    Columns: listing_id, host_user_id, ltv.
    """
    per_listing = predictions.groupBy("listing_id").agg(F.sum("host_ltv").alias("ltv"))
    return first.select("listing_id", "host_user_id").join(per_listing, "listing_id", "inner")


def host_value(values: DataFrame) -> DataFrame:
    """Per host: predicted listings and their summed value.

    Each listing is one row of ``values``, so a plain count is a distinct count; the
    aggregation is partial before the shuffle, which keeps a very large host from piling up
    in one task. Columns: host_user_id, listings, ltv.
    """
    return values.groupBy("host_user_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("ltv").alias("ltv"),
    )


def channel_spend(spend: DataFrame) -> DataFrame:
    """One row per (date, channel as delivered): exact spend and impressions.

    Columns: date, channel, total_spend decimal(38,2), total_impressions bigint.
    """
    return spend.groupBy("date", "channel").agg(
        as_money(F.sum("spend_amount")).alias("total_spend"),
        F.sum(F.col("impressions").cast("long")).alias("total_impressions"),
    )
