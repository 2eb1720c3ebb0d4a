"""The full refresh job and the CSV export of the cohort tables.

``full_refresh`` checks the inputs, rebuilds the three model tables and the four cohort
tables, exports the cohort CSV files and stores a report of totals and row counts, all as one unit. Each table is written
once and read back, which cuts the lineage: the cohort tables are computed from the stored
model tables, and the coarser grains from the stored daily table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcraft.functions import GRAINS
from cohortcraft.operators import cohorts, models, reports
from cohortcraft.plans import store as storage
from cohortcraft.plans.store import TableStore
from cohortcraft.schemas import (
    AD_SPEND,
    COHORT_COLUMNS,
    COHORT_SCHEMA,
    LISTINGS,
    PREDICTIONS,
    USERS,
)
from cohortcraft.sources import (
    require_inputs,
    stage_ad_spend,
    stage_listings,
    stage_predictions,
    stage_users,
)

MODEL_TABLES = ("dim_users", "fct_listing_ltv", "fct_ad_spend_daily")
COHORT_TABLES = {grain: f"fct_ltv_cac_{grain}" for grain in GRAINS}


@dataclass
class RefreshResult:
    """What a refresh built: where, the cohort rows by grain, and its summaries."""

    store: TableStore
    export_dir: str
    cohorts: DataFrame
    overall: DataFrame
    row_counts: DataFrame
    report_dir: str
    tables: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def root(self) -> str:
        """The folder that holds the whole refresh."""
        return self.report_dir.rpartition("/")[0]


def run_together(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark actions from threads so their jobs share the cluster.

    Each task is a function without arguments; results come back by name, and the first
    failure is raised after every task has finished.
    """
    if len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def host_totals_from_rows(ltv_rows: DataFrame) -> DataFrame:
    """Per host: predicted listings and summed value, from fct_listing_ltv rows."""
    per_listing = ltv_rows.groupBy("listing_id", "host_user_id").agg(F.sum("host_ltv").alias("ltv"))
    return models.host_value(per_listing)


def daily_from_models(dim: DataFrame, ltv_rows: DataFrame, cells: DataFrame) -> DataFrame:
    """The daily cohort table from the stored model tables."""
    hosts = host_totals_from_rows(ltv_rows)
    valued = dim.join(hosts, dim["user_id"] == hosts["host_user_id"], "left").select(
        "user_id", "join_date", "acquisition_channel", "state", "listings", "ltv",
        F.col("host_user_id").isNotNull().alias("is_host"),
    )
    return cohorts.daily_from_cells(cohorts.day_channel_cells(valued, cells))


def tagged(tables: dict[str, DataFrame]) -> DataFrame:
    """The cohort tables of every grain in one frame, tagged with ``grain``."""
    parts = [
        df.select(F.lit(grain).alias("grain"), *COHORT_COLUMNS) for grain, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def export_cohort_csv(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> str:
    """Write the cohort CSV files into a new version folder under ``folder``; returns that folder."""
    target = f"{folder.rstrip('/')}/{storage.new_version_name()}"
    write_cohort_csv(spark, tables, target)
    return target


def write_cohort_csv(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> None:
    """Write ``ltv_cac_<grain>.csv`` per grain into the new folder ``target``.

    Each file is one headered CSV text ordered by period, money with two places, the ratio
    unrounded and a NULL ratio as an empty field. A cohort table has at most one row per
    day of the data window, so writing it from one task is bounded. Files are written to a
    work folder made by this call, moved into place, and the export is marked complete with
    ``_SUCCESS`` last.
    """
    def write_one(grain: str, df: DataFrame) -> None:
        work = f"{target}/_work_{grain}"
        (
            df.select(*COHORT_COLUMNS)
            .repartition(1)
            .sortWithinPartitions("cohort_period")
            .write.mode("errorifexists")
            .option("header", True)
            .option("emptyValue", "")
            .csv(work)
        )
        parts = [p for p in storage.list_children(spark, work) if p.startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one CSV part for {grain}, found {len(parts)}")
        storage.rename(spark, f"{work}/{parts[0]}", f"{target}/ltv_cac_{grain}.csv")
        storage.remove_own(spark, work)

    run_together({
        grain: (lambda grain=grain, df=df: write_one(grain, df)) for grain, df in tables.items()
    })
    storage.touch(spark, f"{target}/{storage.SUCCESS}")


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """The exported files of one export folder, read back and tagged with ``grain``."""
    parts = [
        spark.read.option("header", True).schema(COHORT_SCHEMA).option("mode", "FAILFAST")
        .csv(f"{folder}/ltv_cac_{grain}.csv")
        .select(F.lit(grain).alias("grain"), *COHORT_COLUMNS)
        for grain in GRAINS
    ]
    return reduce(DataFrame.unionByName, parts)


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Make each table queryable by name in SQL on this session (replacing older views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def check_export(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per exported file next to rows per cohort table; raises when any differ."""
    exported = read_export(spark, folder).groupBy("grain").agg(F.count(F.lit(1)).alias("exported_rows"))
    built = tagged(tables).groupBy("grain").agg(F.count(F.lit(1)).alias("table_rows"))
    both = built.join(exported, "grain", "full_outer").fillna(0, ["exported_rows", "table_rows"])
    mismatched = both.where(F.col("exported_rows") != F.col("table_rows")).collect()
    if mismatched:
        raise RuntimeError(f"exported files differ from their tables: {mismatched}")
    return both


def _report(result: RefreshResult, spend: DataFrame) -> DataFrame:
    """(measure, value): overall totals, ad spend, and rows of every table and exported file."""
    value = lambda c: F.col(c).cast("decimal(38,2)").alias(c)
    totals = [result.overall.select(*map(value, result.overall.columns)),
              reports.total_ad_spend(spend).select(value("total_spend").alias("total_ad_spend"))]
    parts = [t.unpivot([], t.columns, "measure", "value") for t in totals]
    exported = read_export(spend.sparkSession, result.export_dir).groupBy("grain").agg(F.count(F.lit(1)).alias("n"))
    grains = spend.sparkSession.createDataFrame([(g,) for g in GRAINS], "grain string")
    exported = grains.join(exported, "grain", "left").fillna(0, ["n"])
    for rows, name, n in ((result.row_counts, F.concat(F.lit("rows_"), "table_name"), "row_count"),
                          (exported, F.concat(F.lit("exported_"), "grain"), "n")):
        parts.append(rows.select(name.alias("measure"), F.col(n).cast("decimal(38,2)").alias("value")))
    return reduce(DataFrame.unionByName, parts)


def _result(spark: SparkSession, root: str) -> RefreshResult:
    """The refresh stored in the folder ``root``."""
    store = TableStore(spark, f"{root}/tables")
    built = {name: store.read(name) for name in (*MODEL_TABLES, *COHORT_TABLES.values())}
    return RefreshResult(
        store=store,
        export_dir=f"{root}/exports",
        cohorts=tagged({grain: built[name] for grain, name in COHORT_TABLES.items()}),
        overall=reports.overall_totals(built["dim_users"], built["fct_listing_ltv"]),
        row_counts=reports.row_counts(built),
        report_dir=f"{root}/report",
        tables=built,
    )


def latest_refresh(spark: SparkSession, out_dir: str) -> RefreshResult | None:
    """The newest complete refresh under ``out_dir``, or None when there is none."""
    done = storage.glob_paths(spark, f"{out_dir.rstrip('/')}/v-*/{storage.SUCCESS}")
    return _result(spark, max(done).rpartition("/")[0]) if done else None


def refresh_of(spark: SparkSession, data_dir: str, out_dir: str) -> RefreshResult | None:
    """The newest complete refresh under ``out_dir`` if it was built from the inputs as they are now."""
    done = storage.glob_paths(spark, f"{out_dir.rstrip('/')}/v-*/{storage.SUCCESS}")
    if not done:
        return None
    root = max(done).rpartition("/")[0]
    now = storage.fingerprint(spark, list(require_inputs(spark, data_dir).values()))
    return _result(spark, root) if storage.exists(spark, f"{root}/inputs-{now}") else None


def full_refresh(spark: SparkSession, data_dir: str, out_dir: str, views: bool = False) -> RefreshResult:
    """Check inputs, rebuild every table, export the cohort files and report.

    Nothing is built when an input is missing or incomplete: the check raises first. Tables, files and
    report go into one new folder ``<out_dir>/v-...`` whose ``_SUCCESS`` marker is written last, so they
    become visible together; ``latest_refresh`` reads the newest complete one. With ``views``, the
    staged inputs and every built table are also registered as temporary views (``stg_users``,
    ``dim_users``, ``fct_ltv_cac_monthly``, ...) for SQL on this session.
    """
    raw = require_inputs(spark, data_dir)
    inputs = storage.fingerprint(spark, list(raw.values()))
    root = f"{out_dir.rstrip('/')}/{storage.new_version_name()}"
    store = TableStore(spark, f"{root}/tables")

    users = stage_users(raw[USERS])
    listings = stage_listings(raw[LISTINGS])
    predictions = stage_predictions(raw[PREDICTIONS])
    spend = stage_ad_spend(raw[AD_SPEND])

    built = run_together({
        "dim_users": lambda: store.replace("dim_users", models.dim_users(users)),
        "fct_listing_ltv": lambda: store.replace(
            "fct_listing_ltv", models.listing_ltv(models.first_listing(listings), predictions)
        ),
        "fct_ad_spend_daily": lambda: store.replace("fct_ad_spend_daily", models.channel_spend(spend)),
    })
    daily = spark.read.parquet(store.replace(
        COHORT_TABLES["daily"], daily_from_models(*[spark.read.parquet(built[name]) for name in MODEL_TABLES])))
    run_together({
        grain: (lambda grain=grain: store.replace(COHORT_TABLES[grain], cohorts.roll_up(daily, grain)))
        for grain in GRAINS[1:]
    })
    result = _result(spark, root)
    grain_tables = {grain: result.tables[name] for grain, name in COHORT_TABLES.items()}
    write_cohort_csv(spark, grain_tables, result.export_dir)
    check_export(spark, result.export_dir, grain_tables)
    _report(result, spend).coalesce(1).write.parquet(result.report_dir)
    storage.touch(spark, f"{root}/inputs-{inputs}")
    storage.touch(spark, f"{root}/{storage.SUCCESS}")
    if views:
        register_views(spark, {"stg_users": users, "stg_listings": listings,
                               "stg_predictions": predictions, "stg_ad_spend": spend, **result.tables})
    return result


def changed_cohorts(before: RefreshResult, after: RefreshResult) -> DataFrame:
    """Cohorts of any grain whose figures differ between two refreshes, with the differences.

    A cohort that only one of them has counts as 0 in the other.
    """
    old, new = (r.cohorts.select("grain", "cohort_period", F.struct(*COHORT_COLUMNS).alias(side)) for r, side in ((before, "old"), (after, "new")))
    both = old.join(new, ["grain", "cohort_period"], "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    less = lambda c: F.coalesce(F.col(f"new.{c}"), F.lit(0)) - F.coalesce(F.col(f"old.{c}"), F.lit(0))
    return both.select(
        "grain", "cohort_period", change.alias("change"), *[less(c).alias(f"{c}_change") for c in ("user_count", "host_count", "listing_count")],
        *[less(c).cast("decimal(38,2)").alias(f"{c}_change") for c in ("total_ltv", "total_cac")],
        F.col("old.ltv_cac_ratio").alias("old_ratio"), F.col("new.ltv_cac_ratio").alias("new_ratio"))


class RefreshHistory:
    """Refreshes made one after another, of which the newest ``kept`` stay.

    Only refreshes made by this object are removed, and never one that is being read (see ``reading``).
    """

    def __init__(self, spark: SparkSession, out_dir: str, kept: int = 2):
        self.spark, self.out_dir, self.kept = spark, out_dir.rstrip("/"), kept
        self._made: list[str] = []

    def refresh(self, data_dir: str) -> RefreshResult:
        """Run a full refresh over ``data_dir``, then remove those that are no longer kept."""
        result = full_refresh(self.spark, data_dir, self.out_dir)
        self._made.append(result.root)
        self._made = [root for root in self._made[:-self.kept] if not self._removed(root)] + self._made[-self.kept:]
        return result

    def _removed(self, root: str) -> bool:
        # Hidden first, so that no reader can find it between the look for readers and the removal.
        storage.remove_own(self.spark, f"{root}/{storage.SUCCESS}")
        if storage.glob_paths(self.spark, f"{root}/reading-*"):
            storage.touch(self.spark, f"{root}/{storage.SUCCESS}")
            return False
        storage.remove_own(self.spark, root)
        return True


@contextmanager
def reading(spark: SparkSession, out_dir: str) -> Iterator[RefreshResult]:
    """The newest refresh under ``out_dir``, which is not removed within this block."""
    while True:
        result = latest_refresh(spark, out_dir)
        if result is None:
            raise FileNotFoundError(f"no refresh under {out_dir}")
        mark = f"{result.root}/reading-{uuid.uuid4().hex}"
        storage.touch(spark, mark)
        if storage.exists(spark, f"{result.root}/{storage.SUCCESS}"):
            break
        storage.remove_own(spark, mark)
    try:
        yield result
    finally:
        storage.remove_own(spark, mark)
