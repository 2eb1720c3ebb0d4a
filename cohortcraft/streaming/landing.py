"""Land delivered CSV files as typed tables, and total them for reconciliation with their source.

Each input is a stream of files. Spark's file sink commits a batch once, so a restart from the
checkpoint never lands a file twice. Text is kept as delivered, except that empty text is NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcraft.functions import strict_cast
from cohortcraft.schemas import (
    AD_SPEND,
    INPUT_TABLES,
    LISTINGS,
    MONEY,
    PREDICTIONS,
    REQUIRED_COLUMNS,
    RESERVATIONS,
    STAGED_TYPES,
    USERS,
)
from cohortcraft.streaming.sources import read_stream

#: The column that dates a row of each input, and the one that holds its money.
DAY = {USERS: "snapshot_date", LISTINGS: "snapshot_date", PREDICTIONS: "predicted_at", AD_SPEND: "date",
       RESERVATIONS: "reservation_date"}
AMOUNT = {LISTINGS: "monthly_price", PREDICTIONS: "host_ltv", AD_SPEND: "spend_amount", RESERVATIONS: "amount"}


def _typed(rows: DataFrame, name: str) -> DataFrame:
    """All columns of input ``name``, bound by header name; a value that does not parse fails the job."""
    types = dict(STAGED_TYPES[name])
    text = T.StringType()
    return rows.select(*[
        strict_cast(F.nullif(F.col(c), F.lit("")), text, types.get(c, text), f"{name}.{c}").alias(c)
        for c in REQUIRED_COLUMNS[name]
    ])


def land_csv(
    spark: SparkSession, csv_dir: str, out_dir: str, max_files_per_trigger: int | None = None
) -> dict[str, DataFrame]:
    """Land the files that arrived in ``csv_dir/<input>.csv/`` since the last call; returns the landed tables."""
    started = [
        _typed(read_stream(spark, csv_dir, name, max_files_per_trigger, staged=False), name)
        .writeStream.format("parquet").option("path", f"{out_dir}/tables/{name}")
        .option("checkpointLocation", f"{out_dir}/checkpoints/{name}").trigger(availableNow=True).start()
        for name in INPUT_TABLES
    ]
    for query in started:
        query.awaitTermination()
    return {name: spark.read.parquet(f"{out_dir}/tables/{name}") for name in INPUT_TABLES}


def control_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, characters of text and money per table and day; a NULL day is a group of its own."""

    def totals(name: str, rows: DataFrame) -> DataFrame:
        texts = [F.coalesce(F.length(f.name), F.lit(0)) for f in rows.schema if isinstance(f.dataType, T.StringType)]
        money = F.col(AMOUNT[name]) if name in AMOUNT else F.lit(None)
        return rows.groupBy(F.col(DAY[name]).cast("date").alias("day")).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum(reduce(lambda a, b: a + b, texts).cast("long")).alias("text_length"),
            F.coalesce(F.sum(money.cast(MONEY)), F.lit(0)).cast(MONEY).alias("money_total"),
        ).select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, [totals(name, rows) for name, rows in tables.items()])
