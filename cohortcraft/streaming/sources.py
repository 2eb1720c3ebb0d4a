"""Read an input table as a stream of staged rows.

The table is looked up as batch jobs look it up: a Parquet file or folder, or headered CSV. A folder
is streamed file by file as files arrive; a single file is streamed from its folder with a file-name
filter. The schema is taken from the table itself, never inferred per batch, so a table without any
file fails at once instead of giving an empty stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortcraft.plans.store import is_dir
from cohortcraft.sources import (
    stage_ad_spend,
    stage_listings,
    stage_predictions,
    stage_users,
)
from cohortcraft.schemas import AD_SPEND, LISTINGS, PREDICTIONS, USERS
from cohortcraft.sources.tables import CSV_OPTIONS, locate_table, read_table

STAGERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    USERS: stage_users,
    LISTINGS: stage_listings,
    PREDICTIONS: stage_predictions,
    AD_SPEND: stage_ad_spend,
}


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    staged: bool = True,
) -> DataFrame:
    """Stream the rows of input ``name`` under ``data_dir``, staged unless ``staged`` is False."""
    raw = read_table(spark, data_dir, name)
    path, kind = locate_table(spark, data_dir, name)
    reader = spark.readStream.schema(raw.schema)
    if kind == "csv":
        reader = reader.options(**CSV_OPTIONS, enforceSchema="false")  # a file with another header fails
    if not is_dir(spark, path):
        path, _, file = path.rpartition("/")
        reader = reader.option("pathGlobFilter", file)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.format(kind).load(path)
    return STAGERS[name](rows) if staged else rows
