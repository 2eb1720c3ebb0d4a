"""Keep cohort tables current as new input rows arrive, from stored state.

``DailyCohortUpserter`` stores one row per listing (its first snapshot's host, its predictions and their sum),
one per user (signup day, channel, and what their listings add up to), and the cells of days and channels.
An arrival is first reduced to one row per listing and user it names. Each of these takes back what it had
added to its host, and then to its day, and adds what it adds now. So an arrival reads the state and itself,
never the rows of earlier arrivals.

``UserDimensionMerger`` keeps the user dimension in the same way: a user gains a row when their first signup-day
row arrives, and the row moves only if one of an earlier day arrives later.

The tables of an arrival become visible together, named after its key. An arrival that was stopped leaves nothing,
and one that is run again after it was stored changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcraft.functions import as_money, paid_channel
from cohortcraft.operators import cohorts, models
from cohortcraft.operators.snapshots import first_per_key
from cohortcraft.plans import store
from cohortcraft.plans.refresh import run_together
from cohortcraft.plans.store import TableStore

INPUTS = ("users", "listings", "predictions", "spend")


class LandedParts:
    """Raw rows landed batch by batch: ``<root>/<batch key>/v-...``, latest version wins."""

    def __init__(self, spark: SparkSession, root: str, schema):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.store = TableStore(spark, self.root)

    def land(self, key: str, df: DataFrame) -> None:
        self.store.replace(key, df.select(*[f.name for f in self.schema.fields]))

    def keys(self) -> list[str]:
        return list(self.store.current_all())

    def read(self, exclude: str | None = None) -> DataFrame:
        paths = [path for key, path in self.store.current_all().items() if key != exclude]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


class ArrivalState:
    """Tables that change together, one version per arrival.

    ``schemas`` has the columns of each table as SQL text. Of the versions written by this object the newest
    ``kept`` stay, so that a table just returned can still be read while the next arrival is stored.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, str], kept: int = 2):
        self.spark, self.root, self.schemas, self.kept = spark, root.rstrip("/"), schemas, kept
        self._written: list[str] = []

    def _newest(self) -> str | None:
        done = store.glob_paths(self.spark, f"{self.root}/v-*/{store.SUCCESS}")
        return max(done).rpartition("/")[0] if done else None

    def has(self, key: str) -> bool:
        """Whether the arrival ``key`` has been stored."""
        return store.exists(self.spark, f"{self.root}/stored/{key}") or bool(
            store.glob_paths(self.spark, f"{self._newest()}/arrival-{key}"))

    def table(self, name: str) -> DataFrame:
        newest, schema = self._newest(), self.schemas[name]
        if newest is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{newest}/{name}")

    def store(self, key: str, tables: dict[str, DataFrame]) -> None:
        """Store every table as it is after the arrival ``key``."""
        root = f"{self.root}/{store.new_version_name()}"
        run_together({name: (lambda name=name, df=df: df.write.parquet(f"{root}/{name}")) for name, df in tables.items()})
        store.touch(self.spark, f"{root}/arrival-{key}")
        store.touch(self.spark, f"{root}/{store.SUCCESS}")
        store.touch(self.spark, f"{self.root}/stored/{key}")
        self._written.append(root)
        while len(self._written) > self.kept:
            store.remove_own(self.spark, self._written.pop(0))


def _signed(*sides: tuple[int, Column, dict[str, Column]]) -> Column:
    """One row per side with its measures added (1) or taken back (-1)."""
    return F.inline(F.array(*[
        F.struct(key.alias("key"), *[(F.coalesce(value, F.lit(0)) * sign).alias(name) for name, value in values.items()])
        for sign, key, values in sides]))


class DailyCohortUpserter:
    """A stored daily LTV:CAC table kept current from one row per user, listing and cell."""

    SCHEMAS = {
        "listings": "listing_id string, first struct<undated: boolean, day: date, host: string>, predictions long, ltv decimal(38,2)",
        "users": "user_id string, signup struct<day: date, channel: string>, listings long, ltv decimal(38,2)",
        "cells": "join_date date, acquisition_channel string, user_count long, host_count long, listing_count long, total_ltv decimal(38,2)",
        "spend": "date date, channel string, total_spend decimal(38,2)",
        "daily": "cohort_period date, user_count long, host_count long, listing_count long, total_ltv decimal(38,2), "
                 "total_cac decimal(38,2), ltv_cac_ratio double",
    }

    def __init__(self, spark: SparkSession, root: str):
        self.state = ArrivalState(spark, f"{root.rstrip('/')}/state", self.SCHEMAS)

    def current(self) -> DataFrame:
        """The stored daily table."""
        return self.state.table("daily")

    def _listing_changes(self, batch: dict[str, DataFrame]) -> DataFrame | None:
        """Listings the batch names, as they were (old) and as they are now."""
        parts = []
        if "listings" in batch:
            place = F.struct(F.col("snapshot_date").isNull().alias("undated"), F.col("snapshot_date").alias("day"), F.col("host_user_id").alias("host"))
            parts.append(batch["listings"].select("listing_id", place.alias("first"), F.lit(0).cast("long").alias("predictions"),
                                                  F.lit(None).cast("decimal(38,2)").alias("ltv")))
        if "predictions" in batch:
            parts.append(batch["predictions"].select(
                "listing_id", F.lit(None).cast("struct<undated: boolean, day: date, host: string>").alias("first"),
                F.lit(1).cast("long").alias("predictions"), F.col("host_ltv").cast("decimal(38,2)").alias("ltv")))
        if not parts:
            return None
        new = reduce(DataFrame.unionByName, parts).groupBy("listing_id").agg(
            F.min("first").alias("first"), F.sum("predictions").alias("predictions"), as_money(F.sum("ltv")).alias("ltv"))
        old = self.state.table("listings").select("listing_id", F.struct("first", "predictions", "ltv").alias("old"))
        zero = lambda c: F.coalesce(c, F.lit(0))
        return new.join(old, "listing_id", "left").select(
            "listing_id", "old", F.least("first", "old.first").alias("first"),
            (F.col("predictions") + zero(F.col("old.predictions"))).alias("predictions"),
            as_money(zero(F.col("ltv")) + zero(F.col("old.ltv"))).alias("ltv"))

    def _user_changes(self, batch: dict[str, DataFrame], listings: DataFrame | None) -> DataFrame | None:
        """Users whose signup or listings the batch changes, as they were (old) and as they are now."""
        parts = []
        if "users" in batch:
            parts.append(batch["users"].where("snapshot_date = join_date").select(
                F.col("user_id"), F.struct(F.col("join_date").alias("day"), F.col("acquisition_channel").alias("channel")).alias("signup"),
                F.lit(0).cast("long").alias("listings"), F.lit(0).cast("decimal(38,2)").alias("ltv")))
        if listings is not None:
            counts = lambda side: {"listings": F.when(F.col(f"{side}predictions") > 0, 1), "ltv": F.col(f"{side}ltv")}
            hosts = listings.select(_signed((-1, F.col("old.first.host"), counts("old.")), (1, F.col("first.host"), counts("")))).where("key is not null")
            parts.append(hosts.select(F.col("key").alias("user_id"), F.lit(None).cast("struct<day: date, channel: string>").alias("signup"),
                                      F.col("listings").cast("long").alias("listings"), as_money(F.col("ltv")).alias("ltv")))
        if not parts:
            return None
        new = reduce(DataFrame.unionByName, parts).groupBy("user_id").agg(
            F.min("signup").alias("signup"), F.sum("listings").alias("listings"), as_money(F.sum("ltv")).alias("ltv"))
        old = self.state.table("users").select("user_id", F.struct("signup", "listings", "ltv").alias("old"))
        zero = lambda c: F.coalesce(F.col(c), F.lit(0))
        return new.join(old, "user_id", "left").select(
            "user_id", "old", F.least("signup", "old.signup").alias("signup"), (F.col("listings") + zero("old.listings")).alias("listings"),
            as_money(F.col("ltv") + zero("old.ltv")).alias("ltv"))

    def _cells(self, users: DataFrame | None) -> DataFrame:
        """Users, hosts, listings and value per signup day and paid channel after the changes."""
        cells = self.state.table("cells")
        if users is None:
            return cells
        counts = lambda side: {"user_count": F.lit(1), "host_count": F.when(F.col(f"{side}listings") > 0, 1),
                               "listing_count": F.col(f"{side}listings"), "total_ltv": F.col(f"{side}ltv")}
        changes = users.select(_signed((-1, F.col("old.signup"), counts("old.")), (1, F.col("signup"), counts("")))).where("key is not null").select(
            F.col("key.day").alias("join_date"), paid_channel(F.col("key.channel")).alias("acquisition_channel"),
            "user_count", "host_count", "listing_count", "total_ltv")
        return cells.unionByName(changes).groupBy("join_date", "acquisition_channel").agg(
            *[F.sum(c).cast("long").alias(c) for c in ("user_count", "host_count", "listing_count")],
            as_money(F.sum("total_ltv")).alias("total_ltv")).where("user_count > 0")

    def arrive(self, key: str, **batch: DataFrame) -> DataFrame:
        """Merge one arrival (any of users, listings, predictions, spend) into the stored tables.

        ``key`` names the arrival; one that is already stored is not merged again. Returns the daily table.
        """
        unknown = set(batch) - set(INPUTS)
        if unknown:
            raise ValueError(f"unknown inputs {sorted(unknown)}; expected {sorted(INPUTS)}")
        if self.state.has(key):
            return self.current()
        listings = self._listing_changes(batch)
        listings = listings and listings.checkpoint()
        users = self._user_changes(batch, listings)
        users = users and users.checkpoint()

        def merged(name: str, changes: DataFrame | None, entity: str) -> DataFrame:
            old = self.state.table(name)
            return old if changes is None else old.join(changes, entity, "left_anti").unionByName(changes.drop("old"))

        cells = self._cells(users).checkpoint()
        spend = self.state.table("spend")
        if "spend" in batch:
            spend = spend.unionByName(models.channel_spend(batch["spend"]).drop("total_impressions")).groupBy("date", "channel").agg(
                as_money(F.sum("total_spend")).alias("total_spend")).checkpoint()
        self.state.store(key, {
            "listings": merged("listings", listings, "listing_id"), "users": merged("users", users, "user_id"),
            "cells": cells, "spend": spend, "daily": cohorts.daily_from_cells(cohorts.charged(cells, spend)),
        })
        return self.current()


class UserDimensionMerger:
    """A user dimension merged batch by batch.

    A user gains a row with their first signup-day row. The row changes only when a signup-day row of an
    earlier day arrives, and then takes that row's day, channel and state.
    """

    SCHEMAS = {"dim_users": "user_id string, join_date date, acquisition_channel string, state string"}

    def __init__(self, spark: SparkSession, root: str):
        self.state = ArrivalState(spark, root, self.SCHEMAS)

    def current(self) -> DataFrame:
        return self.state.table("dim_users")

    def merge(self, key: str, users: DataFrame, order: str | None = None) -> DataFrame:
        """Merge the signup-day rows in ``users`` (staged rows); a batch that is already stored changes nothing.

        With ``order`` naming a delivery-order column, the first delivered of a user's tied
        signup-day rows wins; otherwise ties are broken on channel, then state.
        """
        if self.state.has(key):
            return self.current()
        candidates = users.where(F.col("snapshot_date") == F.col("join_date"))
        if order is not None:
            picked = first_per_key(
                candidates.select(
                    "user_id", F.struct("snapshot_date", order).alias("_rank"),
                    "join_date", "acquisition_channel", "state",
                ),
                "user_id", "_rank",
            )
            candidates = picked.select("user_id", "join_date", "acquisition_channel", "state",
                                       F.col("join_date").alias("snapshot_date"))
        row = F.struct("join_date", "acquisition_channel", "state")
        known = self.current().select("user_id", row.alias("old"))
        both = known.join(models.dim_users(candidates).select("user_id", row.alias("new")), "user_id", "full_outer")
        moved = F.col("old").isNull() | (F.col("new.join_date") < F.col("old.join_date"))
        self.state.store(key, {"dim_users": both.select("user_id", F.when(moved, F.col("new")).otherwise(F.col("old")).alias("row")).select("user_id", "row.*")})
        return self.current()
