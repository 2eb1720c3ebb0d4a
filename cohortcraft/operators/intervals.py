"""How far a cohort's value could be chance, by drawing its users again.

A cohort of n users is redrawn ``REDRAWS`` times: n users at random, with replacement. What matters of a user is
only their value, so users of equal value are one class with a count. Classes are dealt into blocks of bounded
size. Each redraw first settles how many users fall into each block, by the same random numbers in every task,
and each block then draws its own; this has the same distribution as drawing all at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcraft.functions import ratio

REDRAWS = 4000
BLOCK_CLASSES = 4096
_AT_ONCE = 1 << 20  # numbers drawn at once


def _redrawn(group: pd.DataFrame) -> pd.DataFrame:
    """(cohort_period, redraw, cents) of one block of one cohort."""
    cohort, block, sizes = group["cohort_period"].iloc[0], int(group["block"].iloc[0]), np.array(group["sizes"].iloc[0])
    seed = cohort.toordinal()
    drawn = np.random.default_rng(seed).multinomial(sizes.sum(), sizes / sizes.sum(), size=REDRAWS)[:, block]
    rng = np.random.default_rng([seed, block + 1])
    group = group.sort_values("cents")
    share = group["users"].to_numpy() / group["users"].sum()
    step = max(1, _AT_ONCE // len(share))
    cents = [rng.multinomial(drawn[at : at + step], share) @ group["cents"].to_numpy() for at in range(0, REDRAWS, step)]
    return pd.DataFrame({"cohort_period": cohort, "redraw": np.arange(REDRAWS), "cents": np.concatenate(cents)})


def value_intervals(monthly: DataFrame, values: DataFrame) -> DataFrame:
    """``monthly`` with the 2.5% and 97.5% quantiles of each cohort's redrawn value, and their ratios to its cost.

    ``values`` has cohort_period and value (money of two places) for every user of a cohort, 0 for those without
    listings. Results are the same on every run.
    """
    classes = values.groupBy("cohort_period", (F.col("value") * 100).cast("long").alias("cents")).agg(F.count(F.lit(1)).alias("users"))
    blocks = classes.groupBy("cohort_period").agg(F.ceil(F.count(F.lit(1)) / BLOCK_CLASSES).alias("blocks"))
    dealt = classes.join(blocks, "cohort_period").withColumn("block", F.pmod(F.xxhash64("cents"), "blocks").cast("int"))
    sizes = dealt.groupBy("cohort_period", "blocks", "block").agg(F.sum("users").alias("n")).groupBy("cohort_period", "blocks").agg(
        F.map_from_entries(F.collect_list(F.struct("block", "n"))).alias("by_block")).select("cohort_period", F.transform(
            F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int")), lambda b: F.coalesce(F.element_at("by_block", b), F.lit(0))).alias("sizes"))
    redrawn = dealt.join(sizes, "cohort_period").groupBy("cohort_period", "block").applyInPandas(
        _redrawn, "cohort_period date, redraw int, cents long")
    quantile = lambda q: (F.expr(f"percentile_disc({q}) within group (order by cents)").cast("decimal(38,0)") / 100).cast("decimal(38,2)")
    limits = redrawn.groupBy("cohort_period", "redraw").agg(F.sum("cents").alias("cents")).groupBy("cohort_period").agg(
        quantile(0.025).alias("low_ltv"), quantile(0.975).alias("high_ltv"))
    return monthly.join(limits, "cohort_period").select(
        "cohort_period", "total_ltv", "total_cac", "ltv_cac_ratio", "low_ltv", "high_ltv",
        ratio(F.col("low_ltv"), F.col("total_cac")).alias("low_ratio"), ratio(F.col("high_ltv"), F.col("total_cac")).alias("high_ratio"))
