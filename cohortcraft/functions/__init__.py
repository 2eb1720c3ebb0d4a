"""Column expressions shared by the operators; all built-in Spark functions."""

from cohortcraft.functions.columns import (
    GRAINS,
    UNPAID_CHANNELS,
    as_money,
    paid_channel,
    per_mille,
    period_start,
    ratio,
    round_ratio,
    staged_channel,
    strict_cast,
)

__all__ = [
    "GRAINS",
    "UNPAID_CHANNELS",
    "as_money",
    "paid_channel",
    "per_mille",
    "period_start",
    "ratio",
    "round_ratio",
    "staged_channel",
    "strict_cast",
]
