"""Timestamp, date and calendar functions, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SHOP_ZONE = "Europe/Madrid"

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_DATE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d{2}:\d{2})"


def parse_event_time(text: Column) -> Column:
    """Parse an ISO timestamp, assuming ``SHOP_ZONE`` if it has no offset; return null if invalid."""
    zoned_text = F.when(
        text.rlike(rf"{_DATE_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text
    ).when(
        text.rlike(rf"{_DATE_TIME_PATTERN}\z"), F.concat(text, F.lit(f" {SHOP_ZONE}"))
    )
    return zoned_text.try_cast("timestamp")


def parse_local_date(text: Column, event_at: Column) -> Column:
    """Return the date part of a valid ISO timestamp string, ignoring its offset."""
    return F.when(event_at.isNotNull(), text.try_cast("date"))


def to_local_timestamp(timestamp: Column, zone: str) -> Column:
    """Convert ``timestamp`` to local time in ``zone``, as a TIMESTAMP_NTZ truncated to seconds."""
    seconds = F.unix_seconds(F.from_utc_timestamp(timestamp, zone))
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz"))


def format_iso_utc(timestamp: Column) -> Column:
    """Format a timestamp as an ISO string in UTC, with six fractional digits unless all are zero."""
    micros = F.pmod(F.unix_micros(timestamp), F.lit(MICROS_PER_SECOND))
    fraction = F.when(micros == 0, "").otherwise(
        F.concat(F.lit("."), F.lpad(micros, 6, "0"))
    )
    iso_seconds = F.translate(
        to_local_timestamp(timestamp, "UTC").cast("string"), " ", "T"
    )
    return F.concat(iso_seconds, fraction, F.lit("+00:00"))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer floor division, exact over the full 64-bit range."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of ``bucket_seconds`` containing ``timestamp``."""
    return floor_div(F.unix_seconds(timestamp), bucket_seconds)


def time_bucket_start(bucket: Column, bucket_seconds: int) -> Column:
    """Return the start timestamp for a bucket index from ``time_bucket``."""
    return F.timestamp_seconds(bucket * bucket_seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def month_name(timestamp: Column) -> Column:
    """Return the full English name of the month."""
    return F.get(F.lit(list(MONTHS)), F.month(timestamp) - 1)


def weekday_name(timestamp: Column) -> Column:
    """Return the full English name of the weekday."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(timestamp))


def has_lake_date() -> Column:
    """Check whether the year, month and day columns form a valid date."""
    year = F.col("year")
    month = F.col("month")
    day = F.col("day")
    is_leap_year = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    days_in_month = F.when(month == 2, 28 + is_leap_year.cast("int")).when(
        month.isin(4, 6, 9, 11), 30
    )
    return (
        year.between(1, 9999)
        & month.between(1, 12)
        & day.between(1, days_in_month.otherwise(31))
    )


def lake_date() -> Column:
    """Build a date from the year, month and day columns, or return null if it is invalid."""
    return F.when(has_lake_date(), F.make_date("year", "month", "day"))


def on_or_after(start_date: date) -> Column:
    """Build a (year, month, day) >= ``start_date`` filter that prunes partitions and row groups."""
    year = F.col("year")
    month = F.col("month")
    day = F.col("day")
    month_day_filter = (month > start_date.month) | (
        (month == start_date.month) & (day >= start_date.day)
    )
    return (year > start_date.year) | ((year == start_date.year) & month_day_filter)


def enclosing_periods(day: Column, grains: tuple[str, ...]) -> Column:
    """Return an array of (grain, period_start) for the periods containing ``day``; weeks start Monday."""
    return F.array(
        *(
            F.struct(
                F.lit(grain).alias("grain"), F.trunc(day, grain).alias("period_start")
            )
            for grain in grains
        )
    )
