"""Sparse snapshots: first row per key, state as of a date, and validity intervals.

A sparse snapshot table holds a row when an entity appears, when it changes and on the last
day; its value on day d is its latest row dated on or before d. When several rows share the
deciding date, ties are broken on the remaining columns so that every run picks the same row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    key: str,
    order: str,
    columns: list[str] | None = None,
    latest: bool = False,
) -> DataFrame:
    """One row per ``key``: the row with the smallest (or, if ``latest``, largest) ``order``.

    NULL ``order`` values lose to any dated row. Ties on ``order`` are broken on ``columns``
    in order, which makes the choice repeatable. Planned as a partial and a final aggregate of
    one struct per key, so a key's rows are reduced before they are shuffled.
    """
    keep = [c for c in (columns if columns is not None else df.columns) if c not in (key, order)]
    if not keep:
        # Nothing to break ties on: a plain minimum or maximum, which hashes without sorting.
        best_order = F.max(order) if latest else F.min(order)
        return df.groupBy(key).agg(best_order.alias(order))
    if latest:
        rank = F.struct(F.col(order).isNotNull().alias("_dated"), F.col(order).alias(order),
                        *[F.col(c) for c in keep])
        best = F.max(rank)
    else:
        rank = F.struct(F.col(order).isNull().alias("_undated"), F.col(order).alias(order),
                        *[F.col(c) for c in keep])
        best = F.min(rank)
    picked = df.groupBy(key).agg(best.alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in [order, *keep]])


def as_of(df: DataFrame, key: str, day: dt.date | str | Column, order: str = "snapshot_date") -> DataFrame:
    """Every entity's latest row dated on or before ``day``; undated rows are ignored."""
    limit = day if isinstance(day, Column) else F.lit(day).cast("date")
    dated = df.where(F.col(order).isNotNull() & (F.col(order) <= limit))
    return first_per_key(dated, key, order, columns=df.columns, latest=True).select(*df.columns)


def validity_intervals(
    df: DataFrame,
    key: str,
    value_columns: list[str],
    order: str = "snapshot_date",
) -> DataFrame:
    """The span each entity's state holds: ``[valid_from, valid_to)``.

    Rows with a NULL ``order`` are ignored. Rows sharing a date collapse into one, chosen as in
    ``first_per_key``; ``valid_to`` is the next dated row's date, NULL for the last row.

    The collapse is an aggregate per (key, date) whose partial step runs before the shuffle,
    so repeated rows of one entity, however many, shrink to one row per date first; the
    window per ``key`` then sees at most one row per day of the data window.
    """
    dated = df.where(F.col(order).isNotNull()).select(key, order, *value_columns)
    one_per_day = (
        dated.groupBy(key, order)
        .agg(F.min(F.struct(*[F.col(c) for c in value_columns])).alias("_v"))
        .select(key, order, *[F.col(f"_v.{c}").alias(c) for c in value_columns])
    )
    w = Window.partitionBy(key).orderBy(order)
    return one_per_day.select(
        key,
        *value_columns,
        F.col(order).alias("valid_from"),
        F.lead(order).over(w).alias("valid_to"),
    )


def status_spells(
    df: DataFrame,
    key: str,
    status: str = "status",
    order: str = "snapshot_date",
    window_end: dt.date | str = "2026-05-25",
) -> DataFrame:
    """Maximal runs of consecutive rows with the same ``status`` per entity.

    Columns: key, status, spell_start, spell_end. A spell ends the day before the next one
    starts, or on ``window_end`` for the last one. Computed with windows over the entity's
    rows only, so no second shuffle is needed.
    """
    spans = validity_intervals(df, key, [status], order)
    w = Window.partitionBy(key).orderBy("valid_from")
    starts = spans.withColumn("_before", F.lag(status).over(w)).withColumn(
        "_first", F.row_number().over(w) == 1
    ).where(F.col("_first") | ~F.col("_before").eqNullSafe(F.col(status)))
    last_day = F.lit(window_end).cast("date")
    return starts.select(
        key,
        status,
        F.col("valid_from").alias("spell_start"),
        F.coalesce(F.date_sub(F.lead("valid_from").over(w), 1), last_day).alias("spell_end"),
    )
