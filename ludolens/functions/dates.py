"""Release date parsing and UTC date arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludolens.functions.logic import ColumnOrName, first_match

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# The store's full-date formats, most common first, each mapped to the regex that detects it.
DATE_FORMATS = {
    "MMM d, yyyy": r"[A-Za-z]{3} \d{1,2}, \d{4}",
    "d MMM, yyyy": r"\d{1,2} [A-Za-z]{3}, \d{4}",
    "yyyy-MM-d": r"\d{4}-\d{2}-\d{1,2}",
    "M/d/yyyy": r"\d{1,2}/\d{1,2}/\d{4}",
}


def parse_release_date(text: ColumnOrName) -> Column:
    """Parse the entire string as a date; return null for partial, invalid or unsupported-locale dates."""
    text = F.trim(text)
    # Select the format by regex first, because each failed parse incurs the cost of an exception.
    parsed_date = first_match(
        (F.try_to_date(text, fmt), text.rlike(rf"\A{regex}\z"))
        for fmt, regex in DATE_FORMATS.items()
    )
    return F.when(~text.contains("0000"), parsed_date)


def timestamp_literal(timestamp: datetime | str) -> Column:
    """Build a timestamp literal from a datetime or ISO string, treating naive values as UTC."""
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    return F.lit(timestamp.replace(tzinfo=timestamp.tzinfo or UTC).isoformat()).cast(
        "timestamp"
    )


def floor_micros(timestamp: ColumnOrName, interval_micros: int) -> Column:
    """Return epoch microseconds rounded down to a multiple of ``interval_micros``."""
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, F.lit(interval_micros))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        (floor_micros(timestamp, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int")
    )


def truncate_to_minute(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the minute."""
    return F.timestamp_micros(floor_micros(timestamp, MICROS_PER_MINUTE))


def subtract_days(timestamp: ColumnOrName, days: int) -> Column:
    """Subtract ``days`` fixed 24-hour periods from a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) - days * MICROS_PER_DAY)


def subtract_one_month(timestamp: ColumnOrName) -> Column:
    """Subtract one calendar month, preserving the UTC time and clamping the day to the end of that month."""
    utc_date = to_utc_date(timestamp)
    offset_days = F.datediff(utc_date, F.add_months(utc_date, -1)).cast("bigint")
    return F.timestamp_micros(F.unix_micros(timestamp) - offset_days * MICROS_PER_DAY)
