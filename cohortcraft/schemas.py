"""Declared column types of the five raw inputs and of the cohort tables.

Inputs are bound by column name, never by position, and cast to these types when staged.
"""

from __future__ import annotations

from pyspark.sql import types as T

USERS = "users_daily_snapshot"
LISTINGS = "listings_daily_snapshot"
PREDICTIONS = "listing_predictions"
AD_SPEND = "ad_spend_daily"
RESERVATIONS = "reservations"

INPUT_TABLES = (USERS, LISTINGS, PREDICTIONS, AD_SPEND, RESERVATIONS)

# Staged column types per input, in output order.
STAGED_TYPES: dict[str, list[tuple[str, T.DataType]]] = {
    USERS: [
        ("user_id", T.StringType()),
        ("join_date", T.DateType()),
        ("state", T.StringType()),
        ("status", T.StringType()),
        ("acquisition_channel", T.StringType()),
        ("snapshot_date", T.DateType()),
    ],
    LISTINGS: [
        ("listing_id", T.StringType()),
        ("host_user_id", T.StringType()),
        ("status", T.StringType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
        ("monthly_price", T.DecimalType(12, 2)),
        ("listed_date", T.DateType()),
        ("snapshot_date", T.DateType()),
    ],
    PREDICTIONS: [
        ("prediction_id", T.StringType()),
        ("listing_id", T.StringType()),
        ("host_ltv", T.DecimalType(14, 2)),
        ("model_version", T.StringType()),
        ("predicted_at", T.TimestampNTZType()),
    ],
    AD_SPEND: [
        ("date", T.DateType()),
        ("campaign_id", T.StringType()),
        ("channel", T.StringType()),
        ("spend_amount", T.DecimalType(12, 2)),
        ("impressions", T.IntegerType()),
        ("attributed_signups", T.IntegerType()),
    ],
    RESERVATIONS: [
        ("reservation_id", T.StringType()),
        ("user_id", T.StringType()),
        ("listing_id", T.StringType()),
        ("reservation_date", T.DateType()),
        ("duration_months", T.IntegerType()),
        ("amount", T.DecimalType(14, 2)),
    ],
}

# Columns a raw input must carry: the staged ones, plus the campaign name that staging drops.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    name: [c for c, _ in cols] for name, cols in STAGED_TYPES.items()
}
REQUIRED_COLUMNS[AD_SPEND] = [
    "date", "campaign_id", "campaign_name", "channel", "spend_amount", "impressions",
    "attributed_signups",
]

MONEY = T.DecimalType(38, 2)

COHORT_SCHEMA = T.StructType([
    T.StructField("cohort_period", T.DateType()),
    T.StructField("user_count", T.LongType()),
    T.StructField("host_count", T.LongType()),
    T.StructField("listing_count", T.LongType()),
    T.StructField("total_ltv", MONEY),
    T.StructField("total_cac", MONEY),
    T.StructField("ltv_cac_ratio", T.DoubleType()),
])

COHORT_COLUMNS = [f.name for f in COHORT_SCHEMA.fields]

# The measures that add up over signup days, so every grain rolls up from the daily table.
ADDITIVE_MEASURES = ["user_count", "host_count", "listing_count", "total_ltv", "total_cac"]


def staged_schema(name: str) -> T.StructType:
    return T.StructType([T.StructField(c, t) for c, t in STAGED_TYPES[name]])
