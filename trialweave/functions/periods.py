"""UTC calendar periods, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer floor division without converting to floating point."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    epoch_day = floor_div(F.unix_micros(timestamp), MICROS_PER_DAY)
    return F.trunc(F.date_from_unix_date(epoch_day.cast("int")), "month")


def utc_week(timestamp: Column | str) -> Column:
    """Return the weekly tumbling window starting Monday 00:00 UTC, for use as a grouping key."""
    # Windows are aligned to the Unix epoch, a Thursday, so offset by 4 days to start on Monday.
    return F.window(timestamp, "7 days", startTime="4 days")
