"""Cohort unit economics on Spark.

From sparse user and listing snapshots, predicted listing lifetime values and daily
advertising spend, build clean dimension and fact tables, attribute value and
acquisition cost to signup cohorts, and report LTV:CAC by day, week, month and year.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark expressions,
so it composes with ``df.transform`` and leaves planning to Catalyst.
"""

__version__ = "0.1.0"
