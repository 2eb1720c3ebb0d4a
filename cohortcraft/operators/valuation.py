"""A listing value model: learn lifetime value from listing attributes, score every listing.

Labels are listings with exactly one prediction and a value. Features are the attributes of
the listing's first snapshot and the price on its earliest row, so equal listings get equal
scores. Gradient-boosted trees with absolute-error loss, trained and applied with Spark ML,
so both the fit and the scoring are distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcraft.operators.snapshots import first_per_key


def listing_features(listings: DataFrame, first: DataFrame) -> DataFrame:
    """Per listing: earliest price, state and listing day, as model inputs."""
    earliest = first_per_key(
        listings.select("listing_id", "snapshot_date", "monthly_price"), "listing_id", "snapshot_date"
    ).select("listing_id", "monthly_price")
    return first.join(earliest, "listing_id").select(
        "listing_id",
        F.coalesce(F.col("monthly_price").cast("double"), F.lit(-1.0)).alias("price"),
        F.coalesce(F.upper(F.trim("state")), F.lit("")).alias("state_key"),
        F.coalesce(F.unix_date("listed_date").cast("double"), F.lit(0.0)).alias("listed_day"),
    )


def training_labels(predictions: DataFrame) -> DataFrame:
    """Listings with exactly one prediction row and a non-NULL value."""
    per_listing = predictions.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.first("host_ltv").alias("_value")
    )
    return per_listing.where((F.col("_rows") == 1) & F.col("_value").isNotNull()).select(
        "listing_id", F.col("_value").cast("double").alias("label")
    )


def fit_and_score(features: DataFrame, labels: DataFrame, seed: int = 7) -> DataFrame:
    """Train on labelled listings and score every listing; scores are never negative.

    A state enters the model as the mean label of its listings, so any number of states will do;
    states without labels take the overall mean.
    """
    known = features.join(labels, "listing_id")
    by_state = known.groupBy("state_key").agg(F.avg("label").alias("state_value"))
    overall = labels.agg(F.avg("label")).first()[0] or 0.0
    valued = features.join(by_state, "state_key", "left").fillna(overall, ["state_value"])
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["price", "listed_day", "state_value"], outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", lossType="absolute",
                     maxIter=20, maxDepth=5, seed=seed),
    ])
    training = valued.join(labels, "listing_id").persist()
    try:
        model = pipeline.fit(training)
    finally:
        training.unpersist()
    scored = model.transform(valued)
    return scored.select(
        "listing_id", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_ltv")
    )
