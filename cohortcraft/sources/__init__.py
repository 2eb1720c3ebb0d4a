"""Input tables: lookup, checks and typed staging."""

from cohortcraft.sources.staging import (
    load_ad_spend,
    load_listings,
    load_predictions,
    load_reservations,
    load_users,
    stage_ad_spend,
    stage_listings,
    stage_predictions,
    stage_reservations,
    stage_users,
    stage_users_as_delivered,
)
from cohortcraft.sources.tables import (
    InputError,
    find_table,
    input_problems,
    read_table,
    require_inputs,
)

__all__ = [
    "InputError",
    "find_table",
    "input_problems",
    "load_ad_spend",
    "load_listings",
    "load_predictions",
    "load_reservations",
    "load_users",
    "read_table",
    "require_inputs",
    "stage_ad_spend",
    "stage_listings",
    "stage_predictions",
    "stage_reservations",
    "stage_users",
    "stage_users_as_delivered",
]
