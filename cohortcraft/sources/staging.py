"""Staging: bind raw columns by name and cast them to their declared types.

A value that does not parse or fit fails the job instead of becoming NULL. Only the user
side's acquisition channel is cleaned here; every other text column is kept as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcraft.functions import staged_channel, strict_cast
from cohortcraft.schemas import (
    AD_SPEND,
    LISTINGS,
    PREDICTIONS,
    RESERVATIONS,
    STAGED_TYPES,
    USERS,
    staged_schema,
)
from cohortcraft.sources.tables import find_table, read_table


def _typed(raw: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` by name and cast each strictly."""
    source_types = {f.name: f.dataType for f in raw.schema.fields}
    missing = [c for c, _ in STAGED_TYPES[name] if c not in source_types]
    if missing:
        raise ValueError(f"{name} lacks required columns: {', '.join(missing)}")
    return raw.select(*[
        strict_cast(F.col(c), source_types[c], t, f"{name}.{c}").alias(c)
        for c, t in STAGED_TYPES[name]
    ])


def stage_users(raw: DataFrame) -> DataFrame:
    """Typed user snapshots; the channel loses surrounding spaces and blanks become NULL."""
    typed = _typed(raw, USERS)
    return typed.withColumn("acquisition_channel", staged_channel(F.col("acquisition_channel")))


def stage_users_as_delivered(raw: DataFrame) -> DataFrame:
    """Typed user snapshots with the channel exactly as delivered, for profiling and audits."""
    return _typed(raw, USERS)


def stage_listings(raw: DataFrame) -> DataFrame:
    """Typed listing snapshots with an exact two-place price."""
    return _typed(raw, LISTINGS)


def stage_predictions(raw: DataFrame) -> DataFrame:
    """Typed predictions: exact value, and a timestamp without time zone."""
    return _typed(raw, PREDICTIONS)


def stage_ad_spend(raw: DataFrame) -> DataFrame:
    """Typed campaign-day spend; the campaign name is dropped and the channel kept as is."""
    return _typed(raw, AD_SPEND)


def stage_reservations(raw: DataFrame | None, spark: SparkSession | None = None) -> DataFrame:
    """Typed reservations; an absent input gives an empty table with the staged schema."""
    if raw is None:
        if spark is None:
            raise ValueError("a session is needed to build an empty reservations table")
        return spark.createDataFrame([], staged_schema(RESERVATIONS))
    return _typed(raw, RESERVATIONS)


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_users(read_table(spark, data_dir, USERS))


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_listings(read_table(spark, data_dir, LISTINGS))


def load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_predictions(read_table(spark, data_dir, PREDICTIONS))


def load_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_ad_spend(read_table(spark, data_dir, AD_SPEND))


def load_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_reservations(find_table(spark, data_dir, RESERVATIONS), spark)
