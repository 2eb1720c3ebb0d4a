"""Locate and read the raw input tables, and check them before any work.

An input named ``users_daily_snapshot`` is looked up in the data folder as a Parquet file or
folder (``users_daily_snapshot.parquet`` or ``users_daily_snapshot``) or as a headered CSV
(``users_daily_snapshot.csv``). CSV columns are read as text and bound by header name, so the
column order of a file does not matter; staging casts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortcraft.plans.store import exists
from cohortcraft.schemas import INPUT_TABLES, REQUIRED_COLUMNS

CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "mode": "FAILFAST"}


def locate_table(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str] | None:
    """Path and format of input ``name`` in ``data_dir``, or None when no candidate exists."""
    base = f"{data_dir.rstrip('/')}/{name}"
    for path, kind in ((f"{base}.parquet", "parquet"), (base, "parquet"), (f"{base}.csv", "csv")):
        if exists(spark, path):
            return path, kind
    return None


def find_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """The raw table ``name`` in ``data_dir``, or None when no candidate exists.

    Only file metadata is touched here; no row is read.
    """
    found = locate_table(spark, data_dir, name)
    if found is None:
        return None
    path, kind = found
    return spark.read.options(**CSV_OPTIONS).csv(path) if kind == "csv" else spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The raw table ``name`` in ``data_dir``; raises FileNotFoundError when absent."""
    df = find_table(spark, data_dir, name)
    if df is None:
        raise FileNotFoundError(f"input table {name!r} not found in {data_dir}")
    return df


def _inspect(
    spark: SparkSession, data_dir: str, tables: tuple[str, ...]
) -> tuple[list[tuple[str, str | None, str]], dict[str, DataFrame]]:
    """Problems with the inputs, and the raw tables that were found."""
    rows: list[tuple[str, str | None, str]] = []
    found: dict[str, DataFrame] = {}
    for name in tables:
        df = find_table(spark, data_dir, name)
        if df is None:
            rows.append((name, None, "missing_table"))
            continue
        found[name] = df
        present = set(df.columns)
        rows.extend(
            (name, column, "missing_column")
            for column in REQUIRED_COLUMNS[name]
            if column not in present
        )
    return rows, found


def input_problems(
    spark: SparkSession,
    data_dir: str,
    tables: tuple[str, ...] = INPUT_TABLES,
) -> DataFrame:
    """One row per problem with the inputs: a missing table or a missing required column.

    Columns: table_name, column_name (NULL for a missing table), problem. Names match
    case-sensitively; extra columns and column order are not problems.
    """
    rows, _ = _inspect(spark, data_dir, tables)
    schema = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("problem", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema)


class InputError(RuntimeError):
    """Raised once, naming every problem found with the inputs."""


def require_inputs(
    spark: SparkSession,
    data_dir: str,
    tables: tuple[str, ...] = INPUT_TABLES,
) -> dict[str, DataFrame]:
    """Fail with one error naming every problem, before anything is built.

    Returns the raw tables, so the caller stages what was checked without opening it again.
    """
    problems, found = _inspect(spark, data_dir, tables)
    if problems:
        listed = "; ".join(
            f"{table}: {problem}" + (f" {column}" if column else "")
            for table, column, problem in problems
        )
        raise InputError(f"{len(problems)} input problem(s) in {data_dir}: {listed}")
    return found
