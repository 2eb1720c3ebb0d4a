"""Scalar column expressions: casting, channel cleaning, periods and ratios.

Everything here is a built-in Spark expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcraft.schemas import MONEY

# Acquisition channels that bring users without paid spend, compared case-sensitively.
UNPAID_CHANNELS = ("referral", "organic")

GRAINS = ("daily", "weekly", "monthly", "yearly")

# Holds every amount as written, to tell whether a cast rounded it.
_FINEST = T.DecimalType(38, 18)


def strict_cast(col: Column, source: T.DataType, target: T.DataType, label: str) -> Column:
    """Cast ``col`` to ``target`` and fail the job on a value that does not fit or parse.

    A plain cast outside ANSI mode turns bad values into NULL without a word; this one
    raises, whatever the session's ANSI setting, and keeps NULL as NULL. A number must fit without
    rounding: ``10.230`` is 10.23, while ``10.239`` fails as an amount of two places. A date in text must
    be written in full, YYYY-MM-DD. An instant becomes its UTC wall time, whatever the session's zone.
    """
    if source == target:
        return col
    if isinstance(source, T.TimestampType) and isinstance(target, T.TimestampNTZType):
        return utc_wall_time(col)
    converted = col.try_cast(target)
    if isinstance(source, T.StringType) and isinstance(target, T.DateType):
        converted = F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}$"), converted)
    if isinstance(target, (T.DecimalType, T.IntegralType)) and not isinstance(source, T.IntegralType):
        converted = F.when(converted == col.try_cast(_FINEST), converted)
    return F.when(
        col.isNotNull() & converted.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot read {label} as {target.simpleString()}: "),
                               col.cast("string"))),
    ).otherwise(converted)


def utc_wall_time(instant: Column) -> Column:
    """The instant's date and time in UTC, as a timestamp without zone."""
    seconds = (F.unix_micros(instant).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    since = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since


def staged_channel(col: Column) -> Column:
    """Trim U+0020 spaces at both ends and turn empty text into NULL; tabs and case stay."""
    return F.nullif(F.trim(col), F.lit(""))


def paid_channel(staged: Column, unpaid: tuple[str, ...] = UNPAID_CHANNELS) -> Column:
    """The staged channel when it is paid, else NULL: unpaid names match exactly."""
    return F.when(staged.isin(*unpaid), F.lit(None).cast("string")).otherwise(staged)


def period_start(day: Column, grain: str) -> Column:
    """First day of the ``grain`` period holding ``day``; weeks start on Monday."""
    if grain == "daily":
        return day
    units = {"weekly": "week", "monthly": "month", "yearly": "year"}
    if grain not in units:
        raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")
    return F.trunc(day, units[grain])


def as_money(col: Column) -> Column:
    """Exact money total with two places."""
    return col.cast(MONEY)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as doubles; NULL when the denominator is zero or NULL.

    Both decimals are converted to double first, which is not the same as dividing the
    decimals exactly and converting the quotient.
    """
    return F.when(
        denominator != 0,
        F.try_divide(numerator.cast("double"), denominator.cast("double")),
    )


def round_ratio(col: Column, places: int = 4) -> Column:
    """Round half away from zero, as a report shows a ratio."""
    return F.round(col, places)


def per_mille(spend: Column, impressions: Column) -> Column:
    """Cost per thousand impressions as a double; NULL without impressions or spend."""
    return F.when(
        (impressions != 0) & spend.isNotNull(),
        F.try_divide(spend.cast("double") * F.lit(1000.0), impressions.cast("double")),
    )
