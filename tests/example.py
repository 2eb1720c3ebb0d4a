"""A small marketplace made up for the tests, written as CSV files.

Eight users, six listings, four predictions and five spend rows exercise the cohort rules:
later snapshots change nothing, padded channels are trimmed, spend is charged once per day
and channel, value follows the host's signup day, and users without a signup-day row drop
out with their listings and spend.
"""

from __future__ import annotations

import os

USERS = """user_id,join_date,state,status,acquisition_channel,snapshot_date
U1,2021-12-31,CA,active,facebook,2021-12-31
U1,2021-12-31,TX,churned,facebook,2022-03-01
U2,2021-12-31,NY,active," facebook ",2021-12-31
U3,2022-01-02,WA,active,tiktok,2022-01-02
U4,2022-01-03,UT,active,organic,2022-01-03
U5,2022-01-03,UT,active,,2022-01-03
U6,2022-01-04,CA,active,instagram,2022-01-05
U7,2022-02-01,OR,active,google_search,2022-02-01
"""

LISTINGS = """listing_id,host_user_id,status,city,state,monthly_price,listed_date,snapshot_date
L1,U1,active,Fresno,CA,100.00,2022-06-01,2022-06-01
L1,U1,inactive,Fresno,CA,100.00,2022-06-01,2022-09-01
L2,U1,active,Austin,TX,80.00,2023-01-10,2023-01-10
L3,U4,active,Provo,UT,50.00,2022-01-10,2022-01-12
L4,U7,active,Salem,OR,60.00,2022-02-02,2022-02-02
L5,U6,active,Chico,CA,70.00,2022-01-20,2022-01-20
"""

PREDICTIONS = """prediction_id,listing_id,host_ltv,model_version,predicted_at
P1,L1,1000.00,v1,2022-06-01T09:00:00
P2,L2,500.50,v2,2023-01-10T09:00:00
P3,L3,300.00,v1,2022-01-10T09:00:00
P4,L5,999.00,v1,2022-01-20T09:00:00
"""

SPEND = """date,campaign_id,campaign_name,channel,spend_amount,impressions,attributed_signups
2021-12-31,C1,Winter A,facebook,100.00,1000,0
2021-12-31,C2,Winter B,facebook,50.00,500,7
2021-12-31,C3,Clips,tiktok,40.00,400,3
2022-01-02,C3,Clips,tiktok,25.00,250,1
2022-01-04,C4,Stories,instagram,60.00,600,1
"""

RESERVATIONS = """reservation_id,user_id,listing_id,reservation_date,duration_months,amount
R1,U3,L1,2022-07-01,2,200.00
"""

TABLES = {
    "users_daily_snapshot": USERS,
    "listings_daily_snapshot": LISTINGS,
    "listing_predictions": PREDICTIONS,
    "ad_spend_daily": SPEND,
    "reservations": RESERVATIONS,
}

# Expected cohort rows: grain, period, users, hosts, listings, ltv, cac, ratio to 4 places.
EXPECTED = [
    ("daily", "2021-12-31", 2, 1, 2, "1500.50", "150.00", 10.0033),
    ("daily", "2022-01-02", 1, 0, 0, "0.00", "25.00", 0.0),
    ("daily", "2022-01-03", 2, 1, 1, "300.00", "0.00", None),
    ("daily", "2022-02-01", 1, 0, 0, "0.00", "0.00", None),
    ("weekly", "2021-12-27", 3, 1, 2, "1500.50", "175.00", 8.5743),
    ("weekly", "2022-01-03", 2, 1, 1, "300.00", "0.00", None),
    ("weekly", "2022-01-31", 1, 0, 0, "0.00", "0.00", None),
    ("monthly", "2021-12-01", 2, 1, 2, "1500.50", "150.00", 10.0033),
    ("monthly", "2022-01-01", 3, 1, 1, "300.00", "25.00", 12.0),
    ("monthly", "2022-02-01", 1, 0, 0, "0.00", "0.00", None),
    ("yearly", "2021-01-01", 2, 1, 2, "1500.50", "150.00", 10.0033),
    ("yearly", "2022-01-01", 4, 1, 1, "300.00", "25.00", 12.0),
]


def write_tables(folder: str, **overrides: str | None) -> str:
    """Write the example as CSV files into ``folder``; an override of None leaves a table out."""
    tables = dict(TABLES)
    tables.update(overrides)
    for name, text in tables.items():
        if text is None:
            continue
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as handle:
            handle.write(text)
    return folder
