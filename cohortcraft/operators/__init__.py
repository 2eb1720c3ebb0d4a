"""DataFrame operators: snapshots, models, cohorts, reports, audits and analyses."""
