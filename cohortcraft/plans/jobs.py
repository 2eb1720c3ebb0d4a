"""One callable per report or table: ``job(spark, data_dir) -> DataFrame``.

Each reads the raw inputs from ``data_dir``, stages them and runs the operators. Jobs whose
purpose is to write something (model tables, exports, the full refresh) write into a new
folder under the session's shared folder (``spark.checkpoint.dir``) and return what they
wrote, read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcraft.operators import (
    audits,
    cohorts,
    forecasts,
    graph,
    intervals,
    marketing,
    models,
    rentals,
    renters,
    reports,
    retention,
    sketches,
    snapshots,
    supply,
    valuation,
)
from cohortcraft.operators import predictions as predictions_ops
from cohortcraft.plans import refresh
from cohortcraft.plans.store import TableStore, shared_dir, new_version_name
from cohortcraft.schemas import USERS
from cohortcraft.sources import (
    input_problems,
    load_ad_spend,
    load_listings,
    load_predictions,
    load_reservations,
    load_users,
    read_table,
    require_inputs,
    stage_users_as_delivered,
)
from cohortcraft.streaming import jobs as stream_jobs


def _inputs(spark: SparkSession, data_dir: str):
    return (
        load_users(spark, data_dir),
        load_listings(spark, data_dir),
        load_predictions(spark, data_dir),
        load_ad_spend(spark, data_dir),
    )


def warehouse_dir(spark: SparkSession, data_dir: str) -> str:
    """The folder where jobs over ``data_dir`` keep their tables, under the shared folder.

    It is the same on every run for the same input location, so each write publishes a new
    version of the same table and replaces the one before.
    """
    base = data_dir.rstrip("/")
    tail = "-".join(part for part in base.split("/")[-2:] if part)
    slug = "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in tail)
    digest = hashlib.sha1(base.encode("utf-8")).hexdigest()[:10]
    return f"{shared_dir(spark)}/cohortcraft/warehouse/{slug}-{digest}"


def _published(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Publish ``df`` as the new version of table ``name`` and return it read back."""
    store = TableStore(spark, f"{warehouse_dir(spark, data_dir)}/tables")
    return spark.read.parquet(store.replace(name, df))


# Staging.

def ingest_users_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged user snapshots: typed, channel trimmed of spaces, blanks as NULL."""
    return load_users(spark, data_dir)


def ingest_listings_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged listing snapshots with an exact two-place price."""
    return load_listings(spark, data_dir)


def ingest_listing_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged predictions with exact values and zone-free timestamps."""
    return load_predictions(spark, data_dir)


def ingest_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged campaign-day spend without the campaign name."""
    return load_ad_spend(spark, data_dir)


def ingest_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged reservations; empty with the full schema when the input is absent."""
    return load_reservations(spark, data_dir)


def preflight_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail with one error naming every missing input or required column; no rows when all is well."""
    require_inputs(spark, data_dir)
    return input_problems(spark, data_dir)


# Model tables.

def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension, written as a table and read back."""
    return _published(spark, data_dir, "dim_users", models.dim_users(load_users(spark, data_dir)))


def first_listing_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's earliest snapshot: its host, listing day, city and state."""
    return models.first_listing(load_listings(spark, data_dir))


def listing_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction rows on their listing's first snapshot, written as a table and read back."""
    first = models.first_listing(load_listings(spark, data_dir))
    return _published(spark, data_dir, "fct_listing_ltv",
                      models.listing_ltv(first, load_predictions(spark, data_dir)))


def channel_spend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and impressions per day and channel, written as a table and read back."""
    return _published(spark, data_dir, "fct_ad_spend_daily", models.channel_spend(load_ad_spend(spark, data_dir)))


# Cohorts.

def cohort_value_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, hosts, predicted listings and value per signup day."""
    users, listings, predictions, _ = _inputs(spark, data_dir)
    return cohorts.cohort_value_daily(users, listings, predictions)


def cohort_cost_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend charged per signup day, once per (day, paid channel)."""
    return cohorts.cohort_cost_daily(load_users(spark, data_dir), load_ad_spend(spark, data_dir))


def _ltv_cac(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    return cohorts.ltv_cac(*_inputs(spark, data_dir), grain=grain)


def ltv_cac_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily LTV:CAC, written as a table and read back."""
    return _published(spark, data_dir, "fct_ltv_cac_daily", _ltv_cac(spark, data_dir, "daily"))


def ltv_cac_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly (Monday) LTV:CAC, written as a table and read back."""
    return _published(spark, data_dir, "fct_ltv_cac_weekly", _ltv_cac(spark, data_dir, "weekly"))


def ltv_cac_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly LTV:CAC, written as a table and read back."""
    return _published(spark, data_dir, "fct_ltv_cac_monthly", _ltv_cac(spark, data_dir, "monthly"))


def ltv_cac_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly LTV:CAC, written as a table and read back."""
    return _published(spark, data_dir, "fct_ltv_cac_yearly", _ltv_cac(spark, data_dir, "yearly"))


def ltv_cac_by_channel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """LTV:CAC per signup day and paid channel; unpaid users in the NULL row."""
    return cohorts.by_channel_daily(cohorts.cohort_cells(*_inputs(spark, data_dir)))


def ltv_cac_by_channel_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """LTV:CAC per signup month and paid channel."""
    return cohorts.by_channel(cohorts.cohort_cells(*_inputs(spark, data_dir)), "monthly")


def ltv_cac_by_channel_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """LTV:CAC per signup week (Monday) and paid channel, spend matched by exact day."""
    return cohorts.by_channel(cohorts.cohort_cells(*_inputs(spark, data_dir)), "weekly")


def ltv_cac_by_channel_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """LTV:CAC per signup year and paid channel, spend matched by exact day."""
    return cohorts.by_channel(cohorts.cohort_cells(*_inputs(spark, data_dir)), "yearly")


def cohort_value_by_state_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort size and value per signup month and state at signup."""
    users, listings, predictions, _ = _inputs(spark, data_dir)
    return cohorts.value_by_state(users, listings, predictions, "monthly")


def ltv_cac_cumulative_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running LTV:CAC from the first signup month to each month."""
    return cohorts.cumulative(_ltv_cac(spark, data_dir, "monthly"))


def ltv_cac_rolling_28d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 28-day LTV:CAC for each signup day."""
    return cohorts.trailing(_ltv_cac(spark, data_dir, "daily"), 28)


def ltv_cac_interval_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly LTV:CAC with the range that redrawing each cohort's users gives."""
    users, listings, predictions, spend = _inputs(spark, data_dir)
    valued = cohorts.users_with_value(models.signup_days(users), models.first_listing(listings), predictions)
    values = valued.select(F.trunc("join_date", "month").alias("cohort_period"), F.coalesce("ltv", F.lit(0)).alias("value"))
    return intervals.value_intervals(cohorts.ltv_cac(users, listings, predictions, spend, "monthly"), values)


# Reports.

def report_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily report: money to cents, ratio to four places, ordered by day."""
    return reports.report(_ltv_cac(spark, data_dir, "daily"), "daily")


def report_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly report keyed by the Monday that starts the week."""
    return reports.report(_ltv_cac(spark, data_dir, "weekly"), "weekly")


def report_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly report keyed by the first day of the month."""
    return reports.report(_ltv_cac(spark, data_dir, "monthly"), "monthly")


def report_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly report keyed by the signup year."""
    return reports.report(_ltv_cac(spark, data_dir, "yearly"), "yearly")


def yearly_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly report without the listing count."""
    return reports.yearly_digest(_ltv_cac(spark, data_dir, "yearly"))


def monthly_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six earliest signup months, period as text."""
    return reports.monthly_preview(_ltv_cac(spark, data_dir, "monthly"))


def overall_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: cohort users, hosts and their predicted value."""
    users, listings, predictions, _ = _inputs(spark, data_dir)
    rows = models.listing_ltv(models.first_listing(listings), predictions)
    return reports.overall_totals(models.signup_days(users), rows)


def total_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """All spend, including spend no cohort is charged for."""
    return reports.total_ad_spend(load_ad_spend(spark, data_dir))


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the seven tables of the latest full refresh; runs one if there is none of these inputs."""
    folder = f"{warehouse_dir(spark, data_dir)}/refresh"
    return (refresh.refresh_of(spark, data_dir, folder) or refresh.full_refresh(spark, data_dir, folder)).row_counts


# Audits.

def unattributed_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend cells that no signup cohort is charged for."""
    users, spend = load_users(spark, data_dir), load_ad_spend(spark, data_dir)
    return audits.unattributed_spend(models.paid_signups(users), models.channel_spend(spend))


def paid_signups_without_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signup days and paid channels with no matching spend cell."""
    users, spend = load_users(spark, data_dir), load_ad_spend(spark, data_dir)
    return audits.paid_signups_without_spend(models.paid_signups(users), models.channel_spend(spend))


def _raw_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """User snapshots typed but with the channel as delivered."""
    return stage_users_as_delivered(read_table(spark, data_dir, USERS))


def channel_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw channel value: how it is cleaned, whether it is paid and matched."""
    return audits.channel_value_profile(_raw_users(spark, data_dir), load_ad_spend(spark, data_dir))


def assumption_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the assumptions the cohort model rests on, one row per check."""
    return audits.assumption_audit(
        _raw_users(spark, data_dir), load_listings(spark, data_dir), load_predictions(spark, data_dir)
    )


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows missing a field the cohort jobs need, with a reason; clean rows kept apart."""
    bad, clean = audits.quarantine({name: read_table(spark, data_dir, name) for name, _, _ in audits.QUARANTINE_RULES})
    store = TableStore(spark, f"{warehouse_dir(spark, data_dir)}/quarantine")
    for name, df in clean.items():
        store.replace(f"clean_{name}", df)
    return spark.read.parquet(store.replace("quarantined", bad))


def signups_by_day_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signups per day and staged channel, unpaid channels kept."""
    return audits.signup_channel_counts(load_users(spark, data_dir))


# The whole job.

def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job; returns the four cohort tables tagged with their grain."""
    return refresh.full_refresh(spark, data_dir, f"{warehouse_dir(spark, data_dir)}/refresh").cohorts


def refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job; returns the report stored with it: totals, ad spend, rows built and exported."""
    result = refresh.full_refresh(spark, data_dir, f"{warehouse_dir(spark, data_dir)}/refresh")
    return spark.read.parquet(result.report_dir)


def export_cohort_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the four cohort CSV files and returns them read back, tagged."""
    stored = _published(spark, data_dir, "fct_ltv_cac_daily", _ltv_cac(spark, data_dir, "daily"))
    tables = {"daily": stored}
    tables.update({g: cohorts.roll_up(stored, g) for g in ("weekly", "monthly", "yearly")})
    folder = refresh.export_cohort_csv(spark, tables, f"{warehouse_dir(spark, data_dir)}/exports")
    return refresh.read_export(spark, folder)


# Supply and user state over time.

AS_OF_DAY = "2024-01-01"


def users_as_of(spark: SparkSession, data_dir: str, day: str = AS_OF_DAY) -> DataFrame:
    """Every user's row as of ``day`` (default the first day of 2024), as delivered."""
    return snapshots.as_of(_raw_users(spark, data_dir), "user_id", day)


def listings_as_of(spark: SparkSession, data_dir: str, day: str = AS_OF_DAY) -> DataFrame:
    """Every listing's row as of ``day`` (default the first day of 2024)."""
    return snapshots.as_of(load_listings(spark, data_dir), "listing_id", day)


def active_listings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active listings and hosts with one, on every day of the data window."""
    return supply.active_listings_daily(load_listings(spark, data_dir))


def user_status_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per status at each month end and on the last day."""
    return supply.user_status_month_end(_raw_users(spark, data_dir))


def user_state_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who lived in more than one state."""
    return supply.user_state_moves(_raw_users(spark, data_dir))


def listing_status_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals of constant status per listing."""
    return snapshots.status_spells(load_listings(spark, data_dir), "listing_id")


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose price changed, with the price range."""
    return supply.listing_price_changes(load_listings(spark, data_dir))


def _portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    users, listings, predictions, _ = _inputs(spark, data_dir)
    rows = models.listing_ltv(models.first_listing(listings), predictions)
    return supply.host_portfolio(models.signup_days(users), rows)


def host_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: predicted listings, value, first listing day and signup day."""
    return _portfolio(spark, data_dir)


def top_hosts_by_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 hosts with the highest predicted value."""
    return supply.top_hosts(_portfolio(spark, data_dir), 100)


def time_to_first_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from signup to first listing, per signup month."""
    dim = models.signup_days(load_users(spark, data_dir))
    return supply.time_to_first_listing(dim, models.first_listing(load_listings(spark, data_dir)))


def host_cohort_retention_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each signup month's hosts with an active listing, month by month after signup."""
    listings = load_listings(spark, data_dir)
    return retention.host_retention(
        models.signup_days(load_users(spark, data_dir)), listings, models.first_listing(listings))


def listing_occupancy_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of active listings under rent at each month end, per state."""
    return retention.occupancy(load_listings(spark, data_dir), load_reservations(spark, data_dir))


def cohort_payback_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each signup month's value and bookings build up against its acquisition cost."""
    users, listings, predictions, spend = _inputs(spark, data_dir)
    first = models.first_listing(listings)
    return retention.payback(
        cohorts.ltv_cac(users, listings, predictions, spend, "monthly"), models.signup_days(users),
        first, models.listing_ltv(first, predictions), load_reservations(spark, data_dir))


def cohort_bookings_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each signup month's hosts will have booked at the age of the oldest cohort, and whether it repays them."""
    users, listings, predictions, spend = _inputs(spark, data_dir)
    first, end = models.first_listing(listings), forecasts.LAST_FULL_MONTH
    monthly = cohorts.ltv_cac(users, listings, predictions, spend, "monthly").where(F.col("cohort_period") <= F.lit(end.isoformat()).cast("date"))
    return forecasts.booking_forecast(retention.payback(
        monthly, models.signup_days(users), first, models.listing_ltv(first, predictions), load_reservations(spark, data_dir), end), end)


# Spend and signups.

def campaign_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign: days, spend, impressions, platform signups, cost per mille."""
    return marketing.campaign_spend_summary(load_ad_spend(spark, data_dir))


def channel_spend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and channel: spend, impressions, campaigns, cost per mille."""
    return marketing.channel_spend_monthly(load_ad_spend(spark, data_dir))


def attribution_gap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signups the platforms claim against signups observed, per day and channel."""
    dim = models.paid_signups(load_users(spark, data_dir))
    return marketing.attribution_gap_daily(dim, load_ad_spend(spark, data_dir))


def campaign_signup_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's observed paid signups shared among the channel's campaigns."""
    dim = models.paid_signups(load_users(spark, data_dir))
    return marketing.campaign_signup_allocation(dim, load_ad_spend(spark, data_dir))


def cac_per_paid_user_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charged spend per paid signup, per signup month."""
    dim = models.paid_signups(load_users(spark, data_dir))
    return marketing.cac_per_paid_user(dim, models.channel_spend(load_ad_spend(spark, data_dir)))


def cohort_channel_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's signups by staged channel."""
    return marketing.channel_mix(audits.signup_channel_counts(load_users(spark, data_dir)))


def spend_signup_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of daily signups on daily spend, per paid channel."""
    dim = models.paid_signups(load_users(spark, data_dir))
    return marketing.spend_signup_response(dim, models.channel_spend(load_ad_spend(spark, data_dir)))


def spend_carryover_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each paid channel's spend keeps bringing signups."""
    dim = models.paid_signups(load_users(spark, data_dir))
    return marketing.spend_carryover(dim, models.channel_spend(load_ad_spend(spark, data_dir)))


# Renters.

def reservation_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservations, amounts, months, renters and listings per month."""
    return renters.reservation_revenue(load_reservations(spark, data_dir))


def reservation_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservations whose amount is not price on the day times the months."""
    return renters.reservation_amount_check(
        load_reservations(spark, data_dir), load_listings(spark, data_dir)
    )


def realized_vs_predicted_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked amounts against predicted value, per host signup month."""
    users, listings, predictions, spend = _inputs(spark, data_dir)
    monthly = cohorts.ltv_cac(users, listings, predictions, spend, "monthly")
    return renters.realized_vs_predicted(
        monthly, models.signup_days(users), models.first_listing(listings),
        load_reservations(spark, data_dir),
    )


def renter_host_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of renters and hosts linked by reservations."""
    hosts = models.listing_hosts(load_listings(spark, data_dir))
    return graph.renter_host_components(load_reservations(spark, data_dir), hosts)


def listing_rental_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's unbroken rented periods, and where it was booked twice."""
    return rentals.rental_periods(load_reservations(spark, data_dir))


def listing_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long listings stay active, by the channel that brought their host."""
    listings = load_listings(spark, data_dir)
    hosts = models.first_listing(listings).select("listing_id", "host_user_id")
    dim = models.paid_signups(load_users(spark, data_dir)).select("user_id", "acquisition_channel")
    spells = rentals.active_spells(listings).join(hosts, "listing_id").join(dim, F.col("host_user_id") == F.col("user_id"))
    return rentals.survival_curve(spells, "acquisition_channel")


# Predictions.

def ltv_by_model_version_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions, listings and value per prediction month and model version."""
    return predictions_ops.ltv_by_model_version(load_predictions(spark, data_dir))


def repredicted_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with more than one prediction row."""
    return predictions_ops.repredicted_listings(load_predictions(spark, data_dir))


def host_ltv_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned listing value for every listing, from its attributes."""
    listings = load_listings(spark, data_dir)
    first = models.first_listing(listings)
    features = valuation.listing_features(listings, first)
    labels = valuation.training_labels(load_predictions(spark, data_dir))
    return valuation.fit_and_score(features, labels)


# Approximate answers.

def approx_users_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per join month, with exact row counts."""
    return sketches.approx_users_by_month(_raw_users(spark, data_dir))


def approx_ltv_quantiles_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile listing value per signup month."""
    users, listings, predictions, _ = _inputs(spark, data_dir)
    values = models.listing_value(models.first_listing(listings), predictions).where(
        F.col("ltv").isNotNull()
    )
    dim = models.signup_days(users)
    per_listing = values.join(dim, values["host_user_id"] == dim["user_id"]).select(
        F.trunc("join_date", "month").alias("cohort_period"), F.col("ltv").alias("value")
    )
    return sketches.approx_value_quantiles(per_listing)


def approx_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities holding at least one percent of listings."""
    return sketches.frequent_cities(models.first_listing(load_listings(spark, data_dir)))


def approx_renters_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated renters of any span of months, and those who came back, from stored monthly summaries."""
    summaries = _published(spark, data_dir, "monthly_renters", sketches.monthly_renters(load_reservations(spark, data_dir)))
    return sketches.renters_any_period(summaries)


# Streams. Each reads the inputs of ``data_dir`` as streams and writes into a new folder under
# the shared folder; the result is the table once every row has been consumed.

def _stream_dir(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/cohortcraft/streams/{name}/{new_version_name()}"


def stream_channel_spend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per day and channel, kept current by a stream."""
    return stream_jobs.channel_spend(spark, data_dir, _stream_dir(spark, "channel_spend"))


def stream_signups_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signups per day and channel, kept current by a stream."""
    return stream_jobs.signups(spark, data_dir, _stream_dir(spark, "signups"))


def stream_ltv_cac_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily LTV:CAC table, kept current by four streams."""
    return stream_jobs.ltv_cac_daily(spark, data_dir, _stream_dir(spark, "ltv_cac_daily"))


def stream_spend_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily channel spend with a seven-day lateness limit, each cell flagged closed or open."""
    cells, _ = stream_jobs.late_spend(spark, data_dir, _stream_dir(spark, "late_spend"))
    return cells


def stream_silent_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns whose spend rows stopped arriving for three days or more."""
    return stream_jobs.silent_campaigns(spark, data_dir, _stream_dir(spark, "silent_campaigns"))
