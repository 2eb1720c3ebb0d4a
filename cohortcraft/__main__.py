"""Run the full refresh from the command line.

    spark-submit --conf spark.checkpoint.dir=<shared folder> --py-files cohortcraft.zip \
        cohortcraft/__main__.py <data_dir> <out_dir>
    python -m cohortcraft <data_dir> <out_dir>

Checks the five inputs, rebuilds the model and cohort tables, exports the cohort CSV files, and
prints the overall totals, the yearly digest, the first six months and the row counts.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cohortcraft.operators import reports
from cohortcraft.plans.refresh import COHORT_TABLES, full_refresh


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cohortcraft", description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder holding the five input tables")
    parser.add_argument("out_dir", help="folder for the built tables and the CSV exports")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("cohortcraft-refresh").getOrCreate()
    result = full_refresh(spark, args.data_dir, args.out_dir, views=True)
    print(f"Tables: {result.store.root}")
    print(f"Exports: {result.export_dir}")
    result.overall.show(truncate=False)
    reports.total_ad_spend(spark.table("stg_ad_spend")).show(truncate=False)
    reports.yearly_digest(result.tables[COHORT_TABLES["yearly"]]).show(truncate=False)
    reports.monthly_preview(result.tables[COHORT_TABLES["monthly"]]).show(truncate=False)
    result.row_counts.show(truncate=False)


if __name__ == "__main__":
    main()
