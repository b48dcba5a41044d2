"""Calendar period and timestamp helpers.

All timestamps are timezone-naive and are never converted to a timezone-aware type, so results do
not depend on the session time zone or its daylight-saving transitions.
"""

import datetime as dt
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.sql_text import literal, quoted

Period = Literal["day", "week", "month", "quarter"]

# Report column name for each period's start date.
PERIOD_COLUMNS = {
    "day": "calendar_day",
    "week": "calendar_week",
    "month": "month_of",
    "quarter": "quarter_of",
}

SECONDS_PER_DAY = 86_400

_TIME_OF_DAY_PATTERN = r"^(?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def period_start(column: str, period: Period) -> Column:
    """Truncate a date or timestamp to its period's start date, aliased to the report column name.

    Weeks start on Monday.
    """
    date_expr = f"cast({quoted(column)} AS date)"
    start_expr = date_expr if period == "day" else f"trunc({date_expr}, '{period}')"
    return F.expr(start_expr).alias(PERIOD_COLUMNS[period])


def first_day_of(period: Period, day: dt.date) -> dt.date:
    """Truncate a Python date to its period's start date, like ``period_start``."""
    return {
        "day": day,
        "week": day - dt.timedelta(days=day.weekday()),
        "month": day.replace(day=1),
        "quarter": day.replace(month=day.month - (day.month - 1) % 3, day=1),
    }[period]


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour."""
    timestamp = quoted(column)
    midnight = f"cast(cast({timestamp} AS date) AS timestamp_ntz)"
    return F.expr(f"{midnight} + make_dt_interval(0, hour({timestamp}))")


def clock_seconds(column: str) -> Column:
    """Convert a timestamp to whole seconds since 0001-01-01 00:00:00, rounded down."""
    return F.expr(
        f"cast({quoted(column)} - TIMESTAMP_NTZ '0001-01-01 00:00:00' AS bigint)"
    )


def air_time() -> Column:
    """Combine a spot's calendar date and H:MM:SS start time into a timestamp; null if invalid."""
    return F.expr(
        f"CASE WHEN spot_starttime RLIKE {literal(_TIME_OF_DAY_PATTERN)} THEN try_cast("
        "concat(cast(calendar_spotdate AS string), ' ', spot_starttime) AS timestamp_ntz) END"
    )
