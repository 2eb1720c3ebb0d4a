"""Reference SQL for DuckDB, stating what each cohort query returns.

The raw inputs are registered as views under their table names. These statements are an
independent check of the Spark operators: they group every grain directly with distinct
counts instead of rolling up a daily table, and they break ties the same way (earliest date,
then the remaining columns ascending with NULLs first).
"""

# Staged users, the user dimension, first listing snapshots, listing value rows and
# spend cells, shared by the statements below.
_BASE = """
WITH stg_users AS (
    SELECT user_id, join_date, state, status,
           NULLIF(TRIM(acquisition_channel, ' '), '') AS acquisition_channel, snapshot_date
    FROM users_daily_snapshot
),
signup AS (
    SELECT user_id, join_date, acquisition_channel, state
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id
            ORDER BY snapshot_date, acquisition_channel NULLS FIRST, state NULLS FIRST
        ) AS rn
        FROM stg_users
        WHERE snapshot_date = join_date
    )
    WHERE rn = 1
),
dim AS (
    SELECT user_id, join_date,
           CASE WHEN acquisition_channel IN ('referral', 'organic') THEN NULL
                ELSE acquisition_channel END AS acquisition_channel,
           state
    FROM signup
),
first_listing AS (
    SELECT listing_id, host_user_id, listed_date, city, state
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY listing_id
            ORDER BY snapshot_date NULLS LAST, host_user_id NULLS FIRST,
                     listed_date NULLS FIRST, city NULLS FIRST, state NULLS FIRST
        ) AS rn
        FROM listings_daily_snapshot
    )
    WHERE rn = 1
),
fll AS (
    SELECT f.listing_id, f.host_user_id, f.listed_date, f.city, f.state,
           p.host_ltv, p.model_version
    FROM first_listing f
    JOIN listing_predictions p ON p.listing_id = f.listing_id
),
cells AS (
    SELECT date, channel,
           CAST(SUM(spend_amount) AS DECIMAL(38, 2)) AS total_spend,
           CAST(SUM(impressions) AS BIGINT) AS total_impressions
    FROM ad_spend_daily
    GROUP BY date, channel
)
"""


def _cohort(period: str) -> str:
    """LTV:CAC grouped directly at one grain; ``period`` maps join_date to its period."""
    return _BASE + f""",
value AS (
    SELECT CAST({period} AS DATE) AS cohort_period,
           COUNT(DISTINCT d.user_id) AS user_count,
           COUNT(DISTINCT f.host_user_id) AS host_count,
           COUNT(DISTINCT f.listing_id) AS listing_count,
           COALESCE(SUM(f.host_ltv), 0) AS total_ltv
    FROM dim d
    LEFT JOIN fll f ON f.host_user_id = d.user_id
    GROUP BY 1
),
day_cost AS (
    SELECT p.join_date, COALESCE(SUM(c.total_spend), 0) AS cac
    FROM (SELECT DISTINCT join_date, acquisition_channel FROM dim
          WHERE acquisition_channel IS NOT NULL) p
    LEFT JOIN cells c ON c.date = p.join_date AND c.channel = p.acquisition_channel
    GROUP BY p.join_date
),
cost AS (
    SELECT CAST({period.replace('d.join_date', 'join_date')} AS DATE) AS cohort_period,
           SUM(cac) AS total_cac
    FROM day_cost
    GROUP BY 1
),
cohort AS (
    SELECT v.cohort_period,
           CAST(v.user_count AS BIGINT) AS user_count,
           CAST(v.host_count AS BIGINT) AS host_count,
           CAST(v.listing_count AS BIGINT) AS listing_count,
           CAST(v.total_ltv AS DECIMAL(38, 2)) AS total_ltv,
           CAST(COALESCE(c.total_cac, 0) AS DECIMAL(38, 2)) AS total_cac
    FROM value v
    LEFT JOIN cost c ON c.cohort_period = v.cohort_period
)
SELECT *,
       CASE WHEN total_cac = 0 THEN NULL
            ELSE CAST(total_ltv AS DOUBLE) / CAST(total_cac AS DOUBLE) END AS ltv_cac_ratio
FROM cohort
"""


_PERIODS = {
    "daily": "d.join_date",
    "weekly": "date_trunc('week', d.join_date)",
    "monthly": "date_trunc('month', d.join_date)",
    "yearly": "date_trunc('year', d.join_date)",
}

LTV_CAC_DAILY = _cohort(_PERIODS["daily"])
LTV_CAC_WEEKLY = _cohort(_PERIODS["weekly"])
LTV_CAC_MONTHLY = _cohort(_PERIODS["monthly"])
LTV_CAC_YEARLY = _cohort(_PERIODS["yearly"])


def _report(table_sql: str, key: str, key_expr: str = "cohort_period", listing: bool = True) -> str:
    listing_col = "listing_count, " if listing else ""
    return f"""
SELECT {key_expr} AS {key}, user_count, host_count, {listing_col}
       CAST(ROUND(total_ltv, 2) AS DECIMAL(38, 2)) AS total_ltv,
       CAST(ROUND(total_cac, 2) AS DECIMAL(38, 2)) AS total_cac,
       ROUND(ltv_cac_ratio, 4) AS ltv_cac_ratio
FROM ({table_sql})
ORDER BY 1
"""


REPORT_DAILY = _report(LTV_CAC_DAILY, "cohort_period")
REPORT_WEEKLY = _report(LTV_CAC_WEEKLY, "week_start")
REPORT_MONTHLY = _report(LTV_CAC_MONTHLY, "month_start")
REPORT_YEARLY = _report(LTV_CAC_YEARLY, "join_year", "CAST(year(cohort_period) AS INTEGER)")
YEARLY_DIGEST = _report(LTV_CAC_YEARLY, "join_year", "CAST(year(cohort_period) AS INTEGER)", listing=False)

MONTHLY_PREVIEW = f"""
SELECT strftime(cohort_period, '%Y-%m-%d') AS month, user_count, host_count,
       CAST(ROUND(total_ltv, 2) AS DECIMAL(38, 2)) AS total_ltv,
       CAST(ROUND(total_cac, 2) AS DECIMAL(38, 2)) AS total_cac,
       ROUND(ltv_cac_ratio, 4) AS ltv_cac_ratio
FROM ({LTV_CAC_MONTHLY})
ORDER BY cohort_period
LIMIT 6
"""

DIM_USERS = _BASE + "SELECT user_id, join_date, acquisition_channel, state FROM dim"

FIRST_LISTING_SNAPSHOT = _BASE + "SELECT * FROM first_listing"

LISTING_LTV = _BASE + "SELECT * FROM fll"

CHANNEL_SPEND_DAILY = _BASE + "SELECT * FROM cells"

COHORT_VALUE_DAILY = _BASE + """
SELECT d.join_date,
       CAST(COUNT(DISTINCT d.user_id) AS BIGINT) AS user_count,
       CAST(COUNT(DISTINCT f.host_user_id) AS BIGINT) AS host_count,
       CAST(COUNT(DISTINCT f.listing_id) AS BIGINT) AS listing_count,
       CAST(COALESCE(SUM(f.host_ltv), 0) AS DECIMAL(38, 2)) AS total_ltv
FROM dim d
LEFT JOIN fll f ON f.host_user_id = d.user_id
GROUP BY d.join_date
"""

COHORT_COST_DAILY = _BASE + """
SELECT p.join_date, CAST(COALESCE(SUM(c.total_spend), 0) AS DECIMAL(38, 2)) AS total_cac
FROM (SELECT DISTINCT join_date, acquisition_channel FROM dim
      WHERE acquisition_channel IS NOT NULL) p
LEFT JOIN cells c ON c.date = p.join_date AND c.channel = p.acquisition_channel
GROUP BY p.join_date
"""

OVERALL_TOTALS = _BASE + """
SELECT CAST(COUNT(DISTINCT d.user_id) AS BIGINT) AS total_users,
       CAST(COUNT(DISTINCT f.host_user_id) AS BIGINT) AS total_hosts,
       CAST(ROUND(SUM(f.host_ltv), 2) AS DECIMAL(38, 2)) AS total_ltv
FROM dim d
LEFT JOIN fll f ON f.host_user_id = d.user_id
"""

TOTAL_AD_SPEND = """
SELECT CAST(ROUND(SUM(spend_amount), 2) AS DECIMAL(38, 2)) AS total_spend FROM ad_spend_daily
"""

UNATTRIBUTED_SPEND = _BASE + """
SELECT c.date, c.channel, c.total_spend
FROM cells c
WHERE NOT EXISTS (
    SELECT 1 FROM dim d
    WHERE d.join_date = c.date AND d.acquisition_channel = c.channel
)
"""

PAID_SIGNUPS_WITHOUT_SPEND = _BASE + """
SELECT d.join_date, d.acquisition_channel, CAST(COUNT(*) AS BIGINT) AS user_count
FROM dim d
WHERE d.acquisition_channel IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM cells c WHERE c.date = d.join_date AND c.channel = d.acquisition_channel
  )
GROUP BY d.join_date, d.acquisition_channel
"""

SIGNUPS_BY_DAY_CHANNEL = _BASE + """
SELECT join_date, acquisition_channel AS channel, CAST(COUNT(*) AS BIGINT) AS user_count
FROM signup
GROUP BY 1, 2
"""

CHANNEL_VALUE_PROFILE = """
WITH raw AS (
    SELECT acquisition_channel AS raw_channel,
           CAST(COUNT(*) AS BIGINT) AS row_count,
           CAST(COUNT(DISTINCT user_id) AS BIGINT) AS user_count
    FROM users_daily_snapshot
    GROUP BY 1
),
staged AS (
    SELECT *, NULLIF(TRIM(raw_channel, ' '), '') AS staged_channel FROM raw
)
SELECT raw_channel, staged_channel,
       COALESCE(staged_channel IS NOT NULL AND staged_channel NOT IN ('referral', 'organic'), false) AS is_paid,
       EXISTS (SELECT 1 FROM ad_spend_daily a WHERE a.channel = staged.staged_channel) AS spend_matched,
       row_count, user_count
FROM staged
"""


def _channel_cells(period: str) -> str:
    """LTV:CAC per (period, paid channel), grouped directly."""
    return _BASE + f""",
value AS (
    SELECT CAST({period} AS DATE) AS cohort_period, d.acquisition_channel,
           COUNT(DISTINCT d.user_id) AS user_count,
           COUNT(DISTINCT f.host_user_id) AS host_count,
           COUNT(DISTINCT f.listing_id) AS listing_count,
           COALESCE(SUM(f.host_ltv), 0) AS total_ltv
    FROM dim d LEFT JOIN fll f ON f.host_user_id = d.user_id
    GROUP BY 1, 2
),
cost AS (
    SELECT CAST({period.replace('d.join_date', 'p.join_date')} AS DATE) AS cohort_period,
           p.acquisition_channel, SUM(c.total_spend) AS total_cac
    FROM (SELECT DISTINCT join_date, acquisition_channel FROM dim) p
    JOIN cells c ON c.date = p.join_date AND c.channel = p.acquisition_channel
    GROUP BY 1, 2
)
SELECT v.cohort_period, v.acquisition_channel,
       CAST(v.user_count AS BIGINT) AS user_count, CAST(v.host_count AS BIGINT) AS host_count,
       CAST(v.listing_count AS BIGINT) AS listing_count,
       CAST(v.total_ltv AS DECIMAL(38, 2)) AS total_ltv,
       CAST(COALESCE(c.total_cac, 0) AS DECIMAL(38, 2)) AS total_cac,
       CASE WHEN COALESCE(c.total_cac, 0) = 0 THEN NULL
            ELSE CAST(v.total_ltv AS DOUBLE) / CAST(c.total_cac AS DOUBLE) END AS ltv_cac_ratio
FROM value v
LEFT JOIN cost c ON c.cohort_period = v.cohort_period
                AND c.acquisition_channel IS NOT DISTINCT FROM v.acquisition_channel
"""


LTV_CAC_BY_CHANNEL_DAILY = _channel_cells(_PERIODS["daily"])
LTV_CAC_BY_CHANNEL_MONTHLY = _channel_cells(_PERIODS["monthly"])
LTV_CAC_BY_CHANNEL_WEEKLY = _channel_cells(_PERIODS["weekly"])
LTV_CAC_BY_CHANNEL_YEARLY = _channel_cells(_PERIODS["yearly"])

COHORT_VALUE_BY_STATE_MONTHLY = _BASE + """
SELECT CAST(date_trunc('month', d.join_date) AS DATE) AS cohort_period, d.state,
       CAST(COUNT(DISTINCT d.user_id) AS BIGINT) AS user_count,
       CAST(COUNT(DISTINCT f.host_user_id) AS BIGINT) AS host_count,
       CAST(COUNT(DISTINCT f.listing_id) AS BIGINT) AS listing_count,
       CAST(COALESCE(SUM(f.host_ltv), 0) AS DECIMAL(38, 2)) AS total_ltv
FROM dim d LEFT JOIN fll f ON f.host_user_id = d.user_id
GROUP BY 1, 2
"""

LTV_CAC_CUMULATIVE_MONTHLY = f"""
WITH m AS ({LTV_CAC_MONTHLY}),
r AS (
    SELECT cohort_period,
           CAST(SUM(user_count) OVER w AS BIGINT) AS user_count,
           CAST(SUM(host_count) OVER w AS BIGINT) AS host_count,
           CAST(SUM(listing_count) OVER w AS BIGINT) AS listing_count,
           CAST(SUM(total_ltv) OVER w AS DECIMAL(38, 2)) AS total_ltv,
           CAST(SUM(total_cac) OVER w AS DECIMAL(38, 2)) AS total_cac
    FROM m
    WINDOW w AS (ORDER BY cohort_period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT *, CASE WHEN total_cac = 0 THEN NULL
               ELSE CAST(total_ltv AS DOUBLE) / CAST(total_cac AS DOUBLE) END AS ltv_cac_ratio
FROM r
"""

LTV_CAC_ROLLING_28D = f"""
WITH d AS ({LTV_CAC_DAILY}),
r AS (
    SELECT a.cohort_period,
           CAST(SUM(b.user_count) AS BIGINT) AS user_count,
           CAST(SUM(b.host_count) AS BIGINT) AS host_count,
           CAST(SUM(b.listing_count) AS BIGINT) AS listing_count,
           CAST(SUM(b.total_ltv) AS DECIMAL(38, 2)) AS total_ltv,
           CAST(SUM(b.total_cac) AS DECIMAL(38, 2)) AS total_cac
    FROM d a JOIN d b ON b.cohort_period BETWEEN a.cohort_period - INTERVAL 27 DAY AND a.cohort_period
    GROUP BY a.cohort_period
)
SELECT *, CASE WHEN total_cac = 0 THEN NULL
               ELSE CAST(total_ltv AS DOUBLE) / CAST(total_cac AS DOUBLE) END AS ltv_cac_ratio
FROM r
"""

USERS_AS_OF = """
SELECT user_id, join_date, state, status, acquisition_channel, snapshot_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY user_id
        ORDER BY snapshot_date DESC, join_date DESC NULLS LAST, state DESC NULLS LAST,
                 status DESC NULLS LAST, acquisition_channel DESC NULLS LAST
    ) AS rn
    FROM users_daily_snapshot
    WHERE snapshot_date <= DATE '2024-01-01'
)
WHERE rn = 1
"""

LISTINGS_AS_OF = """
SELECT listing_id, host_user_id, status, city, state, monthly_price, listed_date, snapshot_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY listing_id
        ORDER BY snapshot_date DESC, host_user_id DESC NULLS LAST, status DESC NULLS LAST,
                 city DESC NULLS LAST, state DESC NULLS LAST, monthly_price DESC NULLS LAST,
                 listed_date DESC NULLS LAST
    ) AS rn
    FROM listings_daily_snapshot
    WHERE snapshot_date <= DATE '2024-01-01'
)
WHERE rn = 1
"""

# Listing state on each day: the latest dated row on or before it (same-day ties broken on
# status, then host, ascending with NULLs first).
ACTIVE_LISTINGS_DAILY = """
WITH days AS (
    SELECT CAST(d AS DATE) AS day
    FROM generate_series(DATE '2021-05-25', DATE '2026-05-25', INTERVAL 1 DAY) t(d)
),
one AS (
    SELECT listing_id, snapshot_date, status, host_user_id
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY listing_id, snapshot_date
            ORDER BY status NULLS FIRST, host_user_id NULLS FIRST) AS rn
        FROM listings_daily_snapshot WHERE snapshot_date IS NOT NULL
    ) WHERE rn = 1
),
spans AS (
    SELECT *, lead(snapshot_date) OVER (PARTITION BY listing_id ORDER BY snapshot_date) AS valid_to
    FROM one
),
active AS (
    SELECT d.day, s.listing_id, s.host_user_id
    FROM days d JOIN spans s
      ON s.snapshot_date <= d.day AND (s.valid_to IS NULL OR d.day < s.valid_to)
    WHERE s.status = 'active'
)
SELECT d.day,
       CAST(COUNT(a.listing_id) AS BIGINT) AS active_listings,
       CAST(COUNT(DISTINCT a.host_user_id) AS BIGINT) AS active_hosts
FROM days d LEFT JOIN active a ON a.day = d.day
GROUP BY d.day
"""

USER_STATUS_MONTH_END = """
WITH points AS (
    SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS p
    FROM generate_series(DATE '2021-05-01', DATE '2026-04-01', INTERVAL 1 MONTH) t(m)
    UNION ALL SELECT DATE '2026-05-25'
),
one AS (
    SELECT user_id, snapshot_date, status
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id, snapshot_date ORDER BY status NULLS FIRST) AS rn
        FROM users_daily_snapshot WHERE snapshot_date IS NOT NULL
    ) WHERE rn = 1
),
latest AS (
    SELECT p, user_id, status
    FROM (
        SELECT p.p, o.user_id, o.status,
               row_number() OVER (PARTITION BY p.p, o.user_id ORDER BY o.snapshot_date DESC) AS rn
        FROM points p JOIN one o ON o.snapshot_date <= p.p
    )
    WHERE rn = 1
)
SELECT p AS month_end, status, CAST(COUNT(*) AS BIGINT) AS user_count
FROM latest GROUP BY 1, 2
"""

USER_STATE_MOVES = """
SELECT user_id, CAST(COUNT(DISTINCT s) AS BIGINT) AS state_count, list_sort(list(DISTINCT s)) AS states
FROM (SELECT user_id, upper(trim(state, ' ')) AS s FROM users_daily_snapshot WHERE state IS NOT NULL)
GROUP BY user_id
HAVING COUNT(DISTINCT s) >= 2
"""

LISTING_PRICE_CHANGES = """
SELECT listing_id, CAST(COUNT(DISTINCT monthly_price) AS BIGINT) AS distinct_prices,
       MIN(monthly_price) AS min_price, MAX(monthly_price) AS max_price
FROM listings_daily_snapshot
WHERE monthly_price IS NOT NULL
GROUP BY listing_id
HAVING COUNT(DISTINCT monthly_price) >= 2
"""

LISTING_STATUS_SPELLS = """
WITH one AS (
    SELECT listing_id, snapshot_date, status
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY listing_id, snapshot_date ORDER BY status NULLS FIRST) AS rn
        FROM listings_daily_snapshot WHERE snapshot_date IS NOT NULL
    ) WHERE rn = 1
),
flagged AS (
    SELECT *, CASE WHEN lag(status) OVER w IS NOT DISTINCT FROM status THEN 0 ELSE 1 END AS new_spell
    FROM one WINDOW w AS (PARTITION BY listing_id ORDER BY snapshot_date)
),
numbered AS (
    SELECT *, SUM(new_spell) OVER (PARTITION BY listing_id ORDER BY snapshot_date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell
    FROM flagged
),
spells AS (
    SELECT listing_id, spell, MIN(status) AS status, MIN(snapshot_date) AS spell_start
    FROM numbered GROUP BY listing_id, spell
)
SELECT listing_id, status, spell_start,
       COALESCE(CAST(lead(spell_start) OVER (PARTITION BY listing_id ORDER BY spell_start)
                     - INTERVAL 1 DAY AS DATE), DATE '2026-05-25') AS spell_end
FROM spells
"""

HOST_PORTFOLIO = _BASE + """
SELECT f.host_user_id,
       CAST(COUNT(DISTINCT f.listing_id) AS BIGINT) AS listing_count,
       CAST(COALESCE(SUM(f.host_ltv), 0) AS DECIMAL(38, 2)) AS total_ltv,
       MIN(f.listed_date) AS first_listed_date,
       MIN(d.join_date) AS join_date,
       MIN(d.join_date) IS NOT NULL AS in_cohort
FROM fll f LEFT JOIN dim d ON d.user_id = f.host_user_id
GROUP BY f.host_user_id
"""

TOP_HOSTS_BY_LTV = f"""
SELECT CAST(row_number() OVER (ORDER BY total_ltv DESC, host_user_id) AS INTEGER) AS rank,
       host_user_id, listing_count, total_ltv, join_date
FROM ({HOST_PORTFOLIO})
ORDER BY total_ltv DESC, host_user_id
LIMIT 100
"""

TIME_TO_FIRST_LISTING = _BASE + """,
lags AS (
    SELECT CAST(date_trunc('month', d.join_date) AS DATE) AS cohort_period,
           CAST(MIN(f.listed_date) - d.join_date AS INTEGER) AS lag_days
    FROM dim d JOIN first_listing f ON f.host_user_id = d.user_id
    GROUP BY d.user_id, d.join_date
)
SELECT cohort_period, CAST(COUNT(*) AS BIGINT) AS host_count,
       CAST(quantile_disc(lag_days, 0.5) AS INTEGER) AS median_lag_days,
       AVG(lag_days) AS mean_lag_days
FROM lags GROUP BY cohort_period
"""

CAMPAIGN_SPEND_SUMMARY = """
SELECT campaign_id, MIN(date) AS first_date, MAX(date) AS last_date,
       CAST(COUNT(DISTINCT date) AS BIGINT) AS active_days,
       CAST(SUM(spend_amount) AS DECIMAL(38, 2)) AS total_spend,
       CAST(SUM(impressions) AS BIGINT) AS total_impressions,
       CAST(SUM(attributed_signups) AS BIGINT) AS total_attributed_signups,
       CASE WHEN SUM(impressions) = 0 OR SUM(spend_amount) IS NULL THEN NULL
            ELSE CAST(SUM(spend_amount) AS DOUBLE) * 1000 / CAST(SUM(impressions) AS DOUBLE) END
           AS cost_per_mille
FROM ad_spend_daily GROUP BY campaign_id
"""

CHANNEL_SPEND_MONTHLY = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, channel,
       CAST(SUM(spend_amount) AS DECIMAL(38, 2)) AS total_spend,
       CAST(SUM(impressions) AS BIGINT) AS total_impressions,
       CAST(COUNT(DISTINCT campaign_id) AS BIGINT) AS campaign_count,
       CASE WHEN SUM(impressions) = 0 OR SUM(spend_amount) IS NULL THEN NULL
            ELSE CAST(SUM(spend_amount) AS DOUBLE) * 1000 / CAST(SUM(impressions) AS DOUBLE) END
           AS cost_per_mille
FROM ad_spend_daily GROUP BY 1, 2
"""

ATTRIBUTION_GAP_DAILY = _BASE + """,
claimed AS (SELECT date, channel, SUM(attributed_signups) AS n FROM ad_spend_daily GROUP BY 1, 2),
seen AS (SELECT join_date AS date, acquisition_channel AS channel, COUNT(*) AS n
         FROM dim WHERE acquisition_channel IS NOT NULL GROUP BY 1, 2)
SELECT COALESCE(c.date, s.date) AS date, COALESCE(c.channel, s.channel) AS channel,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS platform_signups,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS observed_signups,
       CAST(COALESCE(c.n, 0) - COALESCE(s.n, 0) AS BIGINT) AS gap
FROM claimed c FULL OUTER JOIN seen s ON s.date = c.date AND s.channel = c.channel
"""

CAMPAIGN_SIGNUP_ALLOCATION = _BASE + """,
per_campaign AS (
    SELECT date, campaign_id, channel,
           CAST(SUM(spend_amount) AS DECIMAL(38, 2)) AS spend,
           CAST(SUM(attributed_signups) AS BIGINT) AS attributed_signups
    FROM ad_spend_daily GROUP BY 1, 2, 3
),
seen AS (SELECT join_date AS date, acquisition_channel AS channel, COUNT(*) AS observed
         FROM dim WHERE acquisition_channel IS NOT NULL GROUP BY 1, 2),
j AS (
    SELECT p.*, COALESCE(s.observed, 0) AS observed,
           SUM(p.attributed_signups) OVER (PARTITION BY p.date, p.channel) AS a,
           COUNT(*) OVER (PARTITION BY p.date, p.channel) AS k
    FROM per_campaign p LEFT JOIN seen s ON s.date = p.date AND s.channel = p.channel
)
SELECT date, campaign_id, channel, spend, attributed_signups,
       CASE WHEN a = 0 THEN CAST(observed AS DOUBLE) / k
            ELSE CAST(observed AS DOUBLE) * attributed_signups / a END AS allocated_signups
FROM j
"""

CAC_PER_PAID_USER_MONTHLY = _BASE + """,
day_cost AS (
    SELECT p.join_date, COALESCE(SUM(c.total_spend), 0) AS cac
    FROM (SELECT DISTINCT join_date, acquisition_channel FROM dim
          WHERE acquisition_channel IS NOT NULL) p
    LEFT JOIN cells c ON c.date = p.join_date AND c.channel = p.acquisition_channel
    GROUP BY p.join_date
),
cost AS (SELECT CAST(date_trunc('month', join_date) AS DATE) AS m, SUM(cac) AS cac
         FROM day_cost GROUP BY 1),
users AS (SELECT CAST(date_trunc('month', join_date) AS DATE) AS m,
                 COUNT(acquisition_channel) AS paid FROM dim GROUP BY 1)
SELECT u.m AS cohort_period, CAST(u.paid AS BIGINT) AS paid_user_count,
       CAST(COALESCE(c.cac, 0) AS DECIMAL(38, 2)) AS total_cac,
       CASE WHEN u.paid = 0 THEN NULL
            ELSE CAST(COALESCE(c.cac, 0) AS DOUBLE) / u.paid END AS cac_per_paid_user
FROM users u LEFT JOIN cost c ON c.m = u.m
"""

COHORT_CHANNEL_MIX_MONTHLY = _BASE + """
SELECT CAST(date_trunc('month', join_date) AS DATE) AS cohort_period,
       acquisition_channel AS channel,
       CAST(COUNT(*) AS BIGINT) AS user_count,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER (PARTITION BY CAST(date_trunc('month', join_date) AS DATE)) AS share
FROM signup GROUP BY 1, 2
"""

SPEND_SIGNUP_RESPONSE = _BASE + """,
names AS (SELECT * FROM (VALUES ('google_search'), ('google_display'), ('facebook'),
                                ('instagram'), ('tiktok')) t(channel)),
seen AS (SELECT join_date AS date, acquisition_channel AS channel, COUNT(*) AS n
         FROM dim WHERE acquisition_channel IS NOT NULL GROUP BY 1, 2),
pts AS (
    SELECT c.channel, CAST(c.total_spend AS DOUBLE) AS x, CAST(COALESCE(s.n, 0) AS DOUBLE) AS y
    FROM cells c LEFT JOIN seen s ON s.date = c.date AND s.channel = c.channel
    WHERE c.total_spend IS NOT NULL
),
fit AS (
    SELECT channel, COUNT(*) AS days, var_pop(x) AS vx, var_pop(y) AS vy,
           covar_pop(x, y) AS cxy, AVG(x) AS mx, AVG(y) AS my
    FROM pts GROUP BY channel
)
SELECT n.channel, CAST(COALESCE(f.days, 0) AS BIGINT) AS days,
       CASE WHEN f.days >= 2 AND f.vx > 0 THEN f.my - f.cxy / f.vx * f.mx END AS intercept,
       CASE WHEN f.days >= 2 AND f.vx > 0 THEN f.cxy / f.vx END AS slope,
       CASE WHEN f.days >= 2 AND f.vx > 0 AND f.vy > 0 THEN f.cxy * f.cxy / (f.vx * f.vy) END AS r2
FROM names n LEFT JOIN fit f ON f.channel = n.channel
"""

RESERVATION_REVENUE_MONTHLY = """
WITH r AS (SELECT DISTINCT * FROM reservations)
SELECT CAST(date_trunc('month', reservation_date) AS DATE) AS month_start,
       CAST(COUNT(DISTINCT reservation_id) AS BIGINT) AS reservation_count,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38, 2)) AS total_amount,
       CAST(COALESCE(SUM(duration_months), 0) AS BIGINT) AS total_months,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS renter_count,
       CAST(COUNT(DISTINCT listing_id) AS BIGINT) AS listing_count
FROM r GROUP BY 1
"""

RESERVATION_AMOUNT_CHECK = """
WITH r AS (SELECT DISTINCT * FROM reservations),
one AS (
    SELECT listing_id, snapshot_date, monthly_price
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY listing_id, snapshot_date ORDER BY monthly_price NULLS FIRST) AS rn
        FROM listings_daily_snapshot WHERE snapshot_date IS NOT NULL
    ) WHERE rn = 1
),
priced AS (
    SELECT reservation_id, listing_id, amount, duration_months, price
    FROM (
        SELECT r.reservation_id, r.listing_id, r.amount, r.duration_months,
               o.monthly_price AS price,
               row_number() OVER (PARTITION BY r.reservation_id ORDER BY o.snapshot_date DESC) AS rn
        FROM r JOIN one o ON o.listing_id = r.listing_id AND o.snapshot_date <= r.reservation_date
    )
    WHERE rn = 1
)
SELECT reservation_id, listing_id, amount,
       CAST(price * duration_months AS DECIMAL(38, 2)) AS expected_amount,
       CAST(amount - price * duration_months AS DECIMAL(38, 2)) AS difference
FROM priced
WHERE amount IS NOT NULL AND duration_months IS NOT NULL AND price IS NOT NULL
  AND amount <> price * duration_months
"""

REALIZED_VS_PREDICTED_LTV = f"""
WITH m AS ({LTV_CAC_MONTHLY}),
b AS (
    {_BASE}
    SELECT CAST(date_trunc('month', d.join_date) AS DATE) AS cohort_period, SUM(r.amount) AS amt
    FROM (SELECT DISTINCT reservation_id, listing_id, amount FROM reservations) r
    JOIN first_listing f ON f.listing_id = r.listing_id
    JOIN dim d ON d.user_id = f.host_user_id
    GROUP BY 1
)
SELECT m.cohort_period, m.total_ltv,
       CAST(COALESCE(b.amt, 0) AS DECIMAL(38, 2)) AS realized_amount,
       CASE WHEN m.total_ltv = 0 THEN NULL
            ELSE CAST(COALESCE(b.amt, 0) AS DOUBLE) / CAST(m.total_ltv AS DOUBLE) END AS realized_share
FROM m LEFT JOIN b ON b.cohort_period = m.cohort_period
"""

LTV_BY_MODEL_VERSION_MONTHLY = """
SELECT CAST(date_trunc('month', predicted_at) AS DATE) AS month_start, model_version,
       CAST(COUNT(*) AS BIGINT) AS prediction_count,
       CAST(COUNT(DISTINCT listing_id) AS BIGINT) AS listing_count,
       CAST(COALESCE(SUM(host_ltv), 0) AS DECIMAL(38, 2)) AS total_ltv,
       CASE WHEN COUNT(host_ltv) = 0 THEN NULL
            ELSE CAST(SUM(host_ltv) AS DOUBLE) / COUNT(host_ltv) END AS mean_ltv
FROM listing_predictions GROUP BY 1, 2
"""

REPREDICTED_LISTINGS = """
SELECT listing_id, CAST(COUNT(*) AS BIGINT) AS prediction_rows,
       CAST(COUNT(DISTINCT prediction_id) AS BIGINT) AS distinct_predictions,
       CAST(SUM(host_ltv) AS DECIMAL(38, 2)) AS summed_ltv,
       MIN(host_ltv) AS min_ltv, MAX(host_ltv) AS max_ltv,
       MIN(predicted_at) AS first_predicted_at, MAX(predicted_at) AS last_predicted_at,
       list_sort(list(DISTINCT model_version)) AS model_versions
FROM listing_predictions GROUP BY listing_id HAVING COUNT(*) > 1
"""

ASSUMPTION_AUDIT = """
WITH u AS (SELECT * FROM users_daily_snapshot),
l AS (SELECT * FROM listings_daily_snapshot),
p AS (SELECT listing_id, COUNT(*) AS n FROM listing_predictions GROUP BY 1)
SELECT 'join_date_changes' AS "check", CAST(COUNT(*) AS BIGINT) AS violations FROM (
    SELECT user_id FROM u GROUP BY 1 HAVING COUNT(DISTINCT join_date) > 1)
UNION ALL SELECT 'channel_changes', COUNT(*) FROM (
    SELECT user_id FROM (SELECT DISTINCT user_id, acquisition_channel FROM u) GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'missing_signup_row', COUNT(*) FROM (
    SELECT user_id FROM u GROUP BY 1 HAVING NOT bool_or(COALESCE(snapshot_date = join_date, false)))
UNION ALL SELECT 'repeated_user_keys', COUNT(*) FROM (
    SELECT 1 FROM u WHERE snapshot_date IS NOT NULL GROUP BY user_id, snapshot_date HAVING COUNT(*) > 1)
UNION ALL SELECT 'listed_date_changes', COUNT(*) FROM (
    SELECT listing_id FROM (SELECT DISTINCT listing_id, listed_date FROM l) GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'host_changes', COUNT(*) FROM (
    SELECT listing_id FROM (SELECT DISTINCT listing_id, host_user_id FROM l) GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'repeated_listing_keys', COUNT(*) FROM (
    SELECT 1 FROM l WHERE snapshot_date IS NOT NULL GROUP BY listing_id, snapshot_date HAVING COUNT(*) > 1)
UNION ALL SELECT 'unpredicted_listings', COUNT(*) FROM (
    SELECT DISTINCT listing_id FROM l WHERE listing_id NOT IN (SELECT listing_id FROM p))
UNION ALL SELECT 'repredicted_listings', COUNT(*) FROM p WHERE n > 1
UNION ALL SELECT 'orphan_predictions', COUNT(*) FROM (
    SELECT listing_id FROM p WHERE listing_id NOT IN (SELECT listing_id FROM l))
UNION ALL SELECT 'orphan_hosts', COUNT(*) FROM (
    SELECT DISTINCT host_user_id FROM l WHERE host_user_id NOT IN (SELECT user_id FROM u))
"""

QUARANTINE_BAD_ROWS = """
SELECT 'users_daily_snapshot' AS table_name, user_id AS record_id, 'null_snapshot_date' AS reason
FROM users_daily_snapshot WHERE snapshot_date IS NULL
UNION ALL
SELECT 'listings_daily_snapshot', listing_id, 'null_snapshot_date'
FROM listings_daily_snapshot WHERE snapshot_date IS NULL
UNION ALL
SELECT 'listing_predictions', prediction_id, 'null_host_ltv'
FROM listing_predictions WHERE host_ltv IS NULL
UNION ALL
SELECT 'ad_spend_daily', strftime(date, '%Y-%m-%d'), 'null_spend_amount'
FROM ad_spend_daily WHERE spend_amount IS NULL
"""

INGEST_USERS_SNAPSHOT = """
SELECT user_id, join_date, state, status,
       NULLIF(TRIM(acquisition_channel, ' '), '') AS acquisition_channel, snapshot_date
FROM users_daily_snapshot
"""

INGEST_LISTINGS_SNAPSHOT = """
SELECT listing_id, host_user_id, status, city, state, monthly_price, listed_date, snapshot_date
FROM listings_daily_snapshot
"""

INGEST_LISTING_PREDICTIONS = """
SELECT prediction_id, listing_id, host_ltv, model_version, predicted_at FROM listing_predictions
"""

INGEST_AD_SPEND = """
SELECT date, campaign_id, channel, spend_amount, impressions, attributed_signups FROM ad_spend_daily
"""

INGEST_RESERVATIONS = """
SELECT reservation_id, user_id, listing_id, reservation_date, duration_months, amount FROM reservations
"""

_POINTS = """
points AS (
  SELECT CASE WHEN m = DATE '2026-05-01' THEN DATE '2026-05-25' ELSE last_day(m) END AS p, CAST(m AS DATE) AS m
  FROM (SELECT unnest(generate_series(DATE '2021-05-01', DATE '2026-05-01', INTERVAL 1 MONTH)) AS m)
),
latest AS (
  SELECT p.p, p.m, l.listing_id, MAX(l.snapshot_date) AS d
  FROM points p JOIN listings_daily_snapshot l ON l.snapshot_date <= p.p GROUP BY ALL
),
active AS (
  SELECT t.p, t.m, t.listing_id, MIN(l.state) AS state
  FROM latest t JOIN listings_daily_snapshot l ON l.listing_id = t.listing_id AND l.snapshot_date = t.d
  GROUP BY ALL HAVING bool_or(l.status = 'active')
)
"""

HOST_COHORT_RETENTION_MONTHLY = f"""
WITH dim AS ({DIM_USERS}), first AS ({FIRST_LISTING_SNAPSHOT}), {_POINTS},
hosts AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', join_date) AS DATE) AS c
  FROM dim JOIN first ON host_user_id = user_id
),
sizes AS (SELECT c, COUNT(*) AS n FROM hosts GROUP BY c),
seen AS (
  SELECT h.c, a.m, COUNT(DISTINCT h.user_id) AS k
  FROM active a JOIN first f USING (listing_id) JOIN hosts h ON h.user_id = f.host_user_id GROUP BY ALL
)
SELECT s.c AS cohort_period, CAST(datediff('month', s.c, p.m) AS INTEGER) AS months_since, n AS host_count,
       COALESCE(k, 0) AS active_hosts, COALESCE(k, 0)::DOUBLE / n AS retention
FROM sizes s JOIN points p ON p.m >= s.c LEFT JOIN seen ON seen.c = s.c AND seen.m = p.m
"""

LISTING_OCCUPANCY_MONTHLY = f"""
WITH {_POINTS},
rented AS (
  SELECT DISTINCT p.p, r.listing_id FROM reservations r JOIN points p
  ON p.p >= r.reservation_date AND p.p < r.reservation_date + to_months(CAST(r.duration_months AS INTEGER))
)
SELECT a.p AS month_end, state, COUNT(*) AS active_listings, COUNT(r.listing_id) AS rented_listings,
       COUNT(r.listing_id)::DOUBLE / COUNT(*) AS occupancy
FROM active a LEFT JOIN rented r ON r.p = a.p AND r.listing_id = a.listing_id GROUP BY a.p, state
"""

COHORT_PAYBACK_CURVE = f"""
WITH monthly AS ({LTV_CAC_MONTHLY}), dim AS ({DIM_USERS}), first AS ({FIRST_LISTING_SNAPSHOT}), ltv AS ({LISTING_LTV}),
months AS (SELECT CAST(unnest(generate_series(DATE '2021-05-01', DATE '2026-05-01', INTERVAL 1 MONTH)) AS DATE) AS m),
grid AS (SELECT cohort_period AS c, m, total_cac FROM monthly JOIN months ON m >= cohort_period),
value AS (
  SELECT g.c, g.m, COUNT(DISTINCT l.host_user_id) AS hosts, SUM(l.host_ltv) AS ltv
  FROM grid g JOIN dim d ON date_trunc('month', d.join_date) = g.c
  JOIN ltv l ON l.host_user_id = d.user_id AND date_trunc('month', l.listed_date) <= g.m GROUP BY ALL
),
booked AS (
  SELECT g.c, g.m, SUM(r.amount) AS amount
  FROM grid g JOIN dim d ON date_trunc('month', d.join_date) = g.c JOIN first f ON f.host_user_id = d.user_id
  JOIN (SELECT DISTINCT * FROM reservations) r ON r.listing_id = f.listing_id AND date_trunc('month', r.reservation_date) <= g.m
  GROUP BY ALL
)
SELECT g.c AS cohort_period, CAST(datediff('month', g.c, g.m) AS INTEGER) AS months_since, COALESCE(hosts, 0) AS host_count,
       CAST(COALESCE(ltv, 0) AS DECIMAL(38,2)) AS total_ltv, CAST(COALESCE(amount, 0) AS DECIMAL(38,2)) AS booked_amount,
       total_cac, CASE WHEN total_cac != 0 THEN COALESCE(ltv, 0)::DOUBLE / total_cac::DOUBLE END AS ltv_cac_ratio,
       COALESCE(amount, 0) >= total_cac AS paid_back
FROM grid g LEFT JOIN value v ON v.c = g.c AND v.m = g.m LEFT JOIN booked b ON b.c = g.c AND b.m = g.m
"""
