"""The model-output side: predictions per model version, and repeated predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcraft.functions import as_money


def ltv_by_model_version(predictions: DataFrame) -> DataFrame:
    """Per (month of prediction, model version): rows, listings, total and mean value."""
    monthly = predictions.groupBy(
        F.trunc(F.to_date("predicted_at"), "month").alias("month_start"), "model_version"
    ).agg(
        F.count(F.lit(1)).alias("prediction_count"),
        F.count_distinct("listing_id").alias("listing_count"),
        F.sum("host_ltv").alias("_sum"),
        F.count("host_ltv").alias("_valued"),
    )
    return monthly.select(
        "month_start", "model_version", "prediction_count", "listing_count",
        as_money(F.coalesce(F.col("_sum"), F.lit(0))).alias("total_ltv"),
        F.when(F.col("_valued") > 0, F.col("_sum").cast("double") / F.col("_valued").cast("double"))
        .alias("mean_ltv"),
    )


def repredicted_listings(predictions: DataFrame) -> DataFrame:
    """Listings with more than one prediction row, and what the cohorts add up for them."""
    per_listing = predictions.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("prediction_rows"),
        F.count_distinct("prediction_id").alias("distinct_predictions"),
        as_money(F.sum("host_ltv")).alias("summed_ltv"),
        F.min("host_ltv").alias("min_ltv"),
        F.max("host_ltv").alias("max_ltv"),
        F.min("predicted_at").alias("first_predicted_at"),
        F.max("predicted_at").alias("last_predicted_at"),
        F.array_sort(F.collect_set("model_version")).alias("model_versions"),
    )
    return per_listing.where(F.col("prediction_rows") > 1)
