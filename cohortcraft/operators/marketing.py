"""Spend, campaigns and signups: what the ad platforms claim against what users show.

All spend-side tables are bounded by days x channels x campaigns, far smaller than the user
tables; the user side is reduced to counts per (day, channel) before it meets them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcraft.functions import as_money, per_mille, period_start
from cohortcraft.operators.supply import WINDOW_END, WINDOW_START

# The five paid acquisition channels of the data dictionary.
PAID_CHANNELS = ("google_search", "google_display", "facebook", "instagram", "tiktok")


def observed_signups(dim: DataFrame) -> DataFrame:
    """Users per (signup day, paid channel): columns date, channel, observed."""
    return dim.where(F.col("acquisition_channel").isNotNull()).groupBy(
        F.col("join_date").alias("date"), F.col("acquisition_channel").alias("channel")
    ).agg(F.count(F.lit(1)).alias("observed"))


def campaign_spend_summary(spend: DataFrame) -> DataFrame:
    """Per campaign: active days, spend, impressions, platform signups and cost per mille."""
    summary = spend.groupBy("campaign_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("active_days"),
        as_money(F.sum("spend_amount")).alias("total_spend"),
        F.sum(F.col("impressions").cast("long")).alias("total_impressions"),
        F.sum(F.col("attributed_signups").cast("long")).alias("total_attributed_signups"),
    )
    return summary.withColumn(
        "cost_per_mille", per_mille(F.col("total_spend"), F.col("total_impressions"))
    )


def channel_spend_monthly(spend: DataFrame) -> DataFrame:
    """Per (month, channel as delivered): spend, impressions, campaigns, cost per mille."""
    monthly = spend.groupBy(
        F.trunc("date", "month").alias("month_start"), "channel"
    ).agg(
        as_money(F.sum("spend_amount")).alias("total_spend"),
        F.sum(F.col("impressions").cast("long")).alias("total_impressions"),
        F.count_distinct("campaign_id").alias("campaign_count"),
    )
    return monthly.withColumn(
        "cost_per_mille", per_mille(F.col("total_spend"), F.col("total_impressions"))
    )


def attribution_gap_daily(dim: DataFrame, spend: DataFrame) -> DataFrame:
    """Per (date, channel): signups the platforms claim, signups observed, and the gap."""
    claimed = spend.groupBy("date", "channel").agg(
        F.sum(F.col("attributed_signups").cast("long")).alias("platform_signups")
    )
    seen = observed_signups(dim)
    both = claimed.join(seen, ["date", "channel"], "full_outer")
    platform = F.coalesce(F.col("platform_signups"), F.lit(0)).cast("long")
    observed = F.coalesce(F.col("observed"), F.lit(0)).cast("long")
    return both.select(
        "date", "channel",
        platform.alias("platform_signups"),
        observed.alias("observed_signups"),
        (platform - observed).alias("gap"),
    )


def campaign_signup_allocation(dim: DataFrame, spend: DataFrame) -> DataFrame:
    """Share each day's observed signups of a channel among its campaigns.

    In proportion to the signups each campaign's platform attributed; equally when the
    platforms attributed none. A day and channel holds a handful of campaigns, so the
    window per (date, channel) is small.
    """
    per_campaign = spend.groupBy("date", "campaign_id", "channel").agg(
        as_money(F.sum("spend_amount")).alias("spend"),
        F.sum(F.col("attributed_signups").cast("long")).alias("attributed_signups"),
    )
    seen = observed_signups(dim)
    joined = per_campaign.join(seen, ["date", "channel"], "left")
    cell = Window.partitionBy("date", "channel")
    attributed_total = F.sum("attributed_signups").over(cell)
    campaigns = F.count(F.lit(1)).over(cell)
    observed = F.coalesce(F.col("observed"), F.lit(0)).cast("double")
    allocated = F.when(
        attributed_total == 0, observed / campaigns.cast("double")
    ).otherwise(observed * F.col("attributed_signups").cast("double") / attributed_total.cast("double"))
    return joined.select(
        "date", "campaign_id", "channel", "spend", "attributed_signups",
        allocated.alias("allocated_signups"),
    )


def cac_per_paid_user(dim: DataFrame, cells: DataFrame, grain: str = "monthly") -> DataFrame:
    """Per signup period: paid users, the cohort's charged spend, and spend per paid user."""
    pairs = dim.groupBy("join_date", "acquisition_channel").agg(F.count(F.lit(1)).alias("_users"))
    charged = pairs.join(
        cells,
        (pairs["join_date"] == cells["date"]) & (pairs["acquisition_channel"] == cells["channel"]),
        "left",
    )
    per_period = charged.groupBy(period_start(F.col("join_date"), grain).alias("cohort_period")).agg(
        F.sum(F.when(F.col("acquisition_channel").isNotNull(), F.col("_users")).otherwise(0))
        .cast("long").alias("paid_user_count"),
        as_money(F.coalesce(F.sum("total_spend"), F.lit(0))).alias("total_cac"),
    )
    return per_period.withColumn(
        "cac_per_paid_user",
        F.when(
            F.col("paid_user_count") > 0,
            F.col("total_cac").cast("double") / F.col("paid_user_count").cast("double"),
        ),
    )


def channel_mix(signups: DataFrame, grain: str = "monthly") -> DataFrame:
    """Share of each period's signups by staged channel (unpaid kept, NULL its own group).

    ``signups`` holds (join_date, channel, user_count) per day and channel.
    """
    per_period = signups.groupBy(
        period_start(F.col("join_date"), grain).alias("cohort_period"), "channel"
    ).agg(F.sum("user_count").cast("long").alias("user_count"))
    total = F.sum("user_count").over(Window.partitionBy("cohort_period"))
    return per_period.withColumn("share", F.col("user_count").cast("double") / total.cast("double"))


def spend_signup_response(
    dim: DataFrame, cells: DataFrame, channels: tuple[str, ...] = PAID_CHANNELS
) -> DataFrame:
    """Per paid channel, the least-squares line of daily signups against that day's spend.

    Points are days with a non-NULL spend cell of exactly the channel; y counts that day's
    users of the channel. Fitted from population moments in one aggregation per channel.
    """
    seen = observed_signups(dim)
    points = cells.where(F.col("total_spend").isNotNull() & F.col("channel").isin(*channels)).join(
        seen, ["date", "channel"], "left"
    ).select(
        "channel",
        F.col("total_spend").cast("double").alias("x"),
        F.coalesce(F.col("observed"), F.lit(0)).cast("double").alias("y"),
    )
    fit = points.groupBy("channel").agg(
        F.count(F.lit(1)).alias("days"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
        F.covar_pop("x", "y").alias("_cxy"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
    )
    names = dim.sparkSession.createDataFrame([(c,) for c in channels], "channel string")
    fitted = names.join(fit, "channel", "left")
    usable = (F.coalesce(F.col("days"), F.lit(0)) >= 2) & (F.col("_vx") > 0)
    slope = F.when(usable, F.col("_cxy") / F.col("_vx"))
    return fitted.select(
        "channel",
        F.coalesce(F.col("days"), F.lit(0)).cast("long").alias("days"),
        F.when(usable, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        slope.alias("slope"),
        F.when(usable & (F.col("_vy") > 0),
               F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy"))).alias("r2"),
    )


DECAYS = tuple(i / 20 for i in range(20))


def spend_carryover(
    dim: DataFrame, cells: DataFrame, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END,
    channels: tuple[str, ...] = PAID_CHANNELS, decays: tuple[float, ...] = DECAYS,
) -> DataFrame:
    """Per paid channel, how much of a day's spend still works the day after.

    At a decay d, a day's carried spend is its spend plus d times the carried spend of the day before. The
    decay whose carried spend explains daily signups best by a straight line is chosen, the smallest of equal
    ones. A channel's series has one value per day, so it is folded in one pass per decay.
    """
    names = dim.sparkSession.createDataFrame([(c,) for c in channels], "channel string")
    day = F.explode(F.sequence(F.lit(start.isoformat()).cast("date"), F.lit(end.isoformat()).cast("date"))).alias("date")
    amount = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    series = names.select("channel", day).join(cells.select("date", "channel", "total_spend"), ["date", "channel"], "left").join(
        observed_signups(dim), ["date", "channel"], "left").groupBy("channel").agg(
        F.sort_array(F.collect_list(F.struct("date", amount("total_spend").alias("x"), amount("observed").alias("y")))).alias("days"))
    zero = F.struct(*[F.lit(0.0).alias(c) for c in ("c", "sc", "scc", "sy", "syy", "scy")])

    def carry(sums, now):
        c = now["x"] + F.col("decay") * sums["c"]
        return F.struct(c.alias("c"), (sums["sc"] + c).alias("sc"), (sums["scc"] + c * c).alias("scc"), (sums["sy"] + now["y"]).alias("sy"),
                        (sums["syy"] + now["y"] * now["y"]).alias("syy"), (sums["scy"] + c * now["y"]).alias("scy"))

    even = lambda c: F.array_min(f"days.{c}") == F.array_max(f"days.{c}")
    sums = series.select("channel", (even("x") | even("y")).alias("even"), F.size("days").alias("n"), "days",
                         F.explode(F.array(*[F.lit(d) for d in decays])).alias("decay")).select(
        "channel", "even", "n", "decay", F.aggregate("days", zero, carry).alias("s"))
    spread = lambda a, b, ab: F.col(f"s.{ab}") - F.col(f"s.{a}") * F.col(f"s.{b}") / F.col("n")
    lines = sums.select("channel", "even", "n", "decay", "s", spread("sc", "sc", "scc").alias("xx"), spread("sy", "sy", "syy").alias("yy"),
                        spread("sc", "sy", "scy").alias("xy")).select(
        "channel", "even", "decay", F.try_divide("xy", "xx").alias("slope"),
        F.try_divide(F.col("s.sy") - F.try_divide("xy", "xx") * F.col("s.sc"), F.col("n")).alias("intercept"),
        F.try_divide(F.col("xy") * F.col("xy"), F.col("xx") * F.col("yy")).alias("r2"))
    best = lines.groupBy("channel").agg(
        F.max("even").alias("even"), F.min(F.struct((-F.col("r2")).alias("worse"), "decay", "intercept", "slope", "r2")).alias("b"),
        F.max(F.when(F.col("decay") == 0, F.col("r2"))).alias("r2_same_day"))
    known = lambda c: F.when(~F.col("even"), c)
    return best.select(
        "channel", *[known(F.col(f"b.{c}")).alias(c) for c in ("decay", "intercept", "slope", "r2")],
        known(F.col("r2_same_day")).alias("r2_same_day"),
        known(1000 * F.col("b.slope") / (1 - F.col("b.decay"))).alias("signups_per_1000"))
