"""Timestamp, time zone and calendar expressions.

Functions use an explicit time zone rather than the session time zone, so results are the same
on any cluster. Timestamps are truncated and compared in UTC, which disambiguates the repeated
hour at the end of daylight saving time (DST).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtide.functions import ColumnOrName, as_column

UTC = "UTC"
BERLIN = "Europe/Berlin"
MARKET_TIME = "+03:00"

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

# Fixed-offset zones can skip the time zone rule lookup.
_FIXED_OFFSETS = {UTC: 0, MARKET_TIME: 3 * HOUR_SECONDS}

# First and last hour of the weekday peak, inclusive.
PEAK_HOURS = (8, 20)

WEEKDAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
MONTH_NAMES = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]

# The months of each meteorological season.
SEASONS = {
    "winter": (12, 1, 2),
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "autumn": (9, 10, 11),
}


def is_valid_epoch_seconds(epoch_seconds: Column) -> Column:
    """Return whether epoch seconds are within the valid timestamp range (years 1 to 9999)."""
    return (epoch_seconds >= -62_135_596_800) & (epoch_seconds < 253_402_300_800)


def hour_start(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, HOUR_SECONDS))


def date_of(ts: ColumnOrName, zone: str = UTC) -> Column:
    """Return the calendar date of a timestamp in the given time zone."""
    return F.date_from_unix_date(
        F.floor(_local_epoch_seconds(ts, zone) / DAY_SECONDS).cast("int")
    )


def hour_of(ts: ColumnOrName, zone: str = UTC) -> Column:
    """Return the hour of day, 0 to 23."""
    return (F.pmod(_local_epoch_seconds(ts, zone), DAY_SECONDS) / HOUR_SECONDS).cast(
        "int"
    )


def month_of(ts: ColumnOrName, zone: str = UTC) -> Column:
    """Return the month, 1 to 12."""
    return F.month(date_of(ts, zone))


def year_of(ts: ColumnOrName, zone: str = UTC) -> Column:
    """Return the calendar year."""
    return F.year(date_of(ts, zone))


def quarter_of(ts: ColumnOrName, zone: str = UTC) -> Column:
    """Return the first day of the calendar quarter."""
    return F.trunc(date_of(ts, zone), "quarter")


def day_of_week(ts: ColumnOrName, zone: str = UTC) -> Column:
    """Return the day of the week, 0 (Monday) to 6 (Sunday)."""
    return F.weekday(date_of(ts, zone))


def weekday_name(ts: ColumnOrName, zone: str = UTC) -> Column:
    """Return the English weekday name."""
    return F.get(F.lit(WEEKDAY_NAMES), day_of_week(ts, zone))


def is_weekend(ts: ColumnOrName, zone: str = UTC) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday."""
    return day_of_week(ts, zone) >= 5


def is_peak(
    ts: ColumnOrName, zone: str = UTC, hours: tuple[int, int] = PEAK_HOURS
) -> Column:
    """Return whether the timestamp falls within peak hours, Monday to Friday."""
    return hour_of(ts, zone).between(*hours) & ~is_weekend(ts, zone)


_CALENDAR_PARTS = {
    "date": date_of,
    "hour": hour_of,
    "month": month_of,
    "year": year_of,
    "quarter_start": quarter_of,
    "dayofweek": day_of_week,
    "weekday": weekday_name,
    "is_weekend": is_weekend,
    "is_peak": is_peak,
}


def calendar_columns(
    *parts: str, ts: ColumnOrName = "ts", zone: str = UTC
) -> list[Column]:
    """Return the requested calendar columns, e.g. ``select("ts", *calendar_columns("date", "hour"))``."""
    return [_CALENDAR_PARTS[part](ts, zone).alias(part) for part in parts]


def month_name(month: ColumnOrName) -> Column:
    """Map a month number to its abbreviated name, 'Jan' to 'Dec'."""
    return F.get(F.lit(MONTH_NAMES), as_column(month) - 1)


def day_start(date: ColumnOrName, zone: str = UTC) -> Column:
    """Return the start-of-day timestamp for a date in the given time zone."""
    return F.to_utc_timestamp(
        F.timestamp_seconds(F.unix_date(date).cast("long") * DAY_SECONDS), zone
    )


def hours_in_day(date: ColumnOrName, zone: str) -> Column:
    """Return the number of hours in a local day: 24, or 23 or 25 on DST transitions."""
    seconds = F.unix_seconds(day_start(F.date_add(date, 1), zone)) - F.unix_seconds(
        day_start(date, zone)
    )
    return (seconds / HOUR_SECONDS).cast("int")


def format_timestamp(ts: ColumnOrName, fmt: str, zone: str) -> Column:
    """Format a timestamp as a string in the given time zone.

    Uses ``to_csv`` because it accepts a time zone option, whereas ``date_format`` always uses the session time zone.
    """
    return F.to_csv(
        F.struct(ts), {"timestampFormat": fmt, "timeZone": zone, "sep": "\t"}
    )


def parse_local_timestamp(
    text: ColumnOrName, regex: str, fmt: str, zone: str
) -> Column:
    """Parse a local time string to a timestamp; null unless it fully matches ``regex`` and is a valid time."""
    text = as_column(text)
    parsed_ts = F.try_to_timestamp(
        F.concat(text, F.lit(f" {zone}")), F.lit(f"{fmt} VV")
    )
    return F.when(text.rlike(rf"\A{regex}\z"), parsed_ts)


def _local_epoch_seconds(ts: ColumnOrName, zone: str) -> Column:
    if zone in _FIXED_OFFSETS:
        return F.unix_seconds(ts) + _FIXED_OFFSETS[zone]
    return F.unix_seconds(F.from_utc_timestamp(ts, zone))
