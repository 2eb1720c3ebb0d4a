"""Structured Streaming jobs that keep cohort and spend tables current as rows arrive.

Each job reads its inputs with ``readStream``, keeps its progress in a checkpoint folder, and
writes through ``foreachBatch`` into a versioned table (see ``cohortcraft.plans.store``).
Every batch write is idempotent, so a restart that replays a batch from the checkpoint
never counts a row twice.

* ``channel_spend``: spend per (day, channel) as a streaming aggregation in update mode; each
  batch upserts the cells it changed. No watermark: a late row for an old day still updates
  its cell, and the state holds one entry per (day, channel), which the calendar bounds.
* ``signups``: signups per (day, staged channel). Each batch lands one signup-day row per user, so a
  user counts once, on their earliest signup day, however late that row comes; no state store grows.
* ``ltv_cac_daily``: the four inputs as four streams; each batch is handed to the incremental
  upserter, which lands it and recomputes only the signup days it can change.
* ``late_spend``: spend per (day, channel) with a lateness limit. The watermark is the latest
  day seen in earlier batches minus the limit; rows older than that are set aside, the rest
  are counted, and days before the watermark are closed.
* ``silent_campaigns``: days without a spend row per campaign, from the stored days on which it reported.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcraft.functions import as_money
from cohortcraft.operators import models
from cohortcraft.plans.incremental import ArrivalState, DailyCohortUpserter, LandedParts
from cohortcraft.plans.store import TableStore
from cohortcraft.schemas import AD_SPEND, LISTINGS, MONEY, PREDICTIONS, USERS, staged_schema
from cohortcraft.streaming.sources import read_stream


def _upsert(store: TableStore, name: str, keys: list[str], updates: DataFrame) -> None:
    """Replace the rows of ``updates``' keys in table ``name`` (insert new keys). NULL is a key like any other."""
    if store.has(name):
        new = updates.select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        kept = store.read(name).join(new, same, "left_anti")
        store.replace(name, kept.unionByName(updates))
    else:
        store.replace(name, updates)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def channel_spend(
    spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream ad spend into a table of spend per (day, channel as delivered)."""
    store = TableStore(spark, f"{out_dir.rstrip('/')}/tables")
    spend = read_stream(spark, data_dir, AD_SPEND, max_files_per_trigger)
    cells = spend.groupBy("date", "channel").agg(
        F.sum("spend_amount").alias("total_spend"),
        F.sum(F.col("impressions").cast("long")).alias("total_impressions"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(
            "date", "channel", as_money(F.col("total_spend")).alias("total_spend"), "total_impressions"
        )
        _upsert(store, "channel_spend_daily", ["date", "channel"], updates)

    _run(cells.writeStream.outputMode("update").foreachBatch(write), f"{out_dir}/checkpoints/spend")
    return store.read("channel_spend_daily")


def signups(
    spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream user snapshots into signups per (signup day, staged channel).

    Each micro-batch is reduced to one signup-day row per user before it is landed: the earliest
    day, and of tied rows the first to arrive. A user counts under the earliest landed row, of equal
    days the one from the earliest batch, so repeats and later rows change nothing while a late row
    for an earlier day moves the user there. A replayed batch lands the same rows again.
    """
    root = out_dir.rstrip("/")
    landed = LandedParts(spark, f"{root}/signups", T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("join_date", T.DateType()),
        T.StructField("batch", T.LongType()),
        T.StructField("channel", T.StringType()),
    ]))

    def write(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.withColumn("_place", F.monotonically_increasing_id()).where("snapshot_date = join_date")
        first = arrived.groupBy("user_id").agg(
            F.min(F.struct("join_date", "_place", F.col("acquisition_channel").alias("channel"))).alias("_first"))
        landed.land(f"b-{batch_id:012d}", first.select(
            "user_id", "_first.join_date", F.lit(batch_id).cast("long").alias("batch"), "_first.channel"))

    users = read_stream(spark, data_dir, USERS, max_files_per_trigger)
    _run(users.writeStream.foreachBatch(write), f"{root}/checkpoints/signups")
    per_user = landed.read().groupBy("user_id").agg(
        F.min(F.struct("join_date", "batch", "channel")).alias("_first")
    )
    return per_user.groupBy("_first.join_date", "_first.channel").agg(
        F.count(F.lit(1)).alias("user_count")
    )


def ltv_cac_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    order: tuple[str, ...] = (USERS, LISTINGS, PREDICTIONS, AD_SPEND),
) -> DataFrame:
    """Stream all four inputs into the daily LTV:CAC table, revising old days as rows arrive.

    The streams run one after another in ``order``; any order gives the same final table.
    """
    upserter = DailyCohortUpserter(spark, f"{out_dir.rstrip('/')}/cohorts")
    names = {USERS: "users", LISTINGS: "listings", PREDICTIONS: "predictions", AD_SPEND: "spend"}
    for table in order:
        name = names[table]

        def write(batch: DataFrame, batch_id: int, name: str = name) -> None:
            upserter.arrive(f"{name}-{batch_id:09d}", **{name: batch})

        stream = read_stream(spark, data_dir, table, max_files_per_trigger)
        _run(stream.writeStream.foreachBatch(write), f"{out_dir}/checkpoints/{name}")
    return upserter.current()


def late_spend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    lateness_days: int = 7,
    max_files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Stream spend per (day, channel) with a lateness limit.

    Returns the cells, each flagged ``closed`` once the watermark has passed its day, and
    the rows set aside because they arrived after their day was closed. Rows without a date are
    never late: their cells stay open.
    """
    root = out_dir.rstrip("/")
    accepted = LandedParts(spark, f"{root}/accepted", T.StructType([
        T.StructField("date", T.DateType()),
        T.StructField("channel", T.StringType()),
        T.StructField("total_spend", MONEY),
        T.StructField("total_impressions", T.LongType()),
    ]))
    late = LandedParts(spark, f"{root}/late", staged_schema(AD_SPEND))
    progress = LandedParts(spark, f"{root}/progress",
                           T.StructType([T.StructField("max_date", T.DateType())]))

    def watermark(before_key: str | None) -> dt.date | None:
        keys = [k for k in progress.keys() if before_key is None or k < before_key]
        if not keys:
            return None
        paths = [progress.store.current(k) for k in keys]
        latest = spark.read.parquet(*paths).agg(F.max("max_date")).first()[0]
        return None if latest is None else latest - dt.timedelta(days=lateness_days)

    def write(batch: DataFrame, batch_id: int) -> None:
        key = f"b-{batch_id:012d}"
        limit = watermark(key)
        if limit is None:
            on_time, too_late = batch, batch.limit(0)
        else:
            cutoff = F.lit(limit.isoformat()).cast("date")
            on_time, too_late = batch.where(F.col("date").isNull() | (F.col("date") >= cutoff)), batch.where(F.col("date") < cutoff)
        accepted.land(key, models.channel_spend(on_time))
        late.land(key, too_late)
        progress.land(key, batch.agg(F.max("date").alias("max_date")))

    stream = read_stream(spark, data_dir, AD_SPEND, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(write), f"{root}/checkpoints/late_spend")

    limit = watermark(None)
    cells = accepted.read().groupBy("date", "channel").agg(
        as_money(F.sum("total_spend")).alias("total_spend"),
        F.sum("total_impressions").alias("total_impressions"),
    )
    closed = F.lit(False) if limit is None else F.coalesce(F.col("date") < F.lit(limit.isoformat()).cast("date"), F.lit(False))
    return cells.withColumn("closed", closed), late.read()


def silences(days: DataFrame, least_days: int) -> DataFrame:
    """Runs of ``least_days`` or more without a report, from distinct (campaign_id, date) reports.

    A silence lasts until the campaign's next report (resumed_on) or, without one, through the latest date of all.
    """
    latest = days.agg(F.max("date")).scalar()
    following = F.lead("date").over(Window.partitionBy("campaign_id").orderBy("date"))
    length = F.datediff(F.coalesce("resumed_on", F.date_add(latest, 1)), "date") - 1
    return days.withColumn("resumed_on", following).select(
        "campaign_id", F.date_add("date", 1).alias("silent_from"), length.alias("silent_days"), "resumed_on",
    ).where(F.col("silent_days") >= least_days)


def silent_campaigns(
    spark: SparkSession, data_dir: str, out_dir: str, least_days: int = 3, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream ad spend into a table of campaigns that fell silent.

    The state is one row per campaign and day with a report, whatever the report says. Each micro-batch adds its new
    days and stores the silences as they are known then: a later date reveals them, and rows that arrive late
    shorten, split or withdraw them.
    """
    root = out_dir.rstrip("/")
    state = ArrivalState(spark, f"{root}/silences", {
        "days": "campaign_id string, date date", "silences": "campaign_id string, silent_from date, silent_days int, resumed_on date"})

    def write(batch: DataFrame, batch_id: int) -> None:
        key = f"b-{batch_id:012d}"
        if not state.has(key):
            arrived = batch.where(F.col("date").isNotNull()).select("campaign_id", "date")
            days = state.table("days").unionByName(arrived).distinct().checkpoint()
            state.store(key, {"days": days, "silences": silences(days, least_days)})

    _run(read_stream(spark, data_dir, AD_SPEND, max_files_per_trigger).writeStream.foreachBatch(write), f"{root}/checkpoints/silences")
    return state.table("silences")
