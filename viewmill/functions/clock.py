"""Date and time arithmetic on timestamp columns.

These functions use epoch arithmetic instead of ``to_date``, ``date_trunc`` or ``date_format``,
whose results depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400

# Format of window start times in the report. It has no colons, so it is safe in directory names.
LABEL_FORMAT = "yyyy-MM-dd_HH-mm-ss"


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, rounded towards negative infinity."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the period containing the timestamp."""
    return floor_div(F.unix_seconds(timestamp), period_seconds)


def period_start(timestamp: Column | str, period_seconds: Column | int) -> Column:
    """Truncate the timestamp to the start of its epoch-aligned period."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, period_seconds))


def period_end(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the exclusive end of the period containing the timestamp, in epoch seconds."""
    return (period_index(timestamp, period_seconds) + 1) * period_seconds


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(period_index(timestamp, HOUR), 24).cast("int")


def to_local_timestamp(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    """Convert the timestamp to local time in ``time_zone``, as a ``timestamp_ntz``."""
    utc = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
    return (
        utc
        if time_zone == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc)
    )


def window_label(window_start: Column | str, time_zone: str = "UTC") -> Column:
    """Format a whole-second timestamp as ``LABEL_FORMAT`` in ``time_zone``."""
    text = to_local_timestamp(window_start, time_zone).cast("string")
    return F.replace(F.replace(text, F.lit(" "), F.lit("_")), F.lit(":"), F.lit("-"))


def parse_window_label(label: Column | str) -> Column:
    """Parse a UTC window label into a timestamp."""
    return F.to_timestamp(F.concat(label, F.lit("Z")), f"{LABEL_FORMAT}X")


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format the timestamp as ISO-8601 in UTC with no offset, adding six fractional digits if the fraction is nonzero."""
    micros = F.pmod(F.unix_micros(timestamp), 1_000_000)
    datetime_text = to_local_timestamp(period_start(timestamp, 1)).cast("string")
    fraction = F.when(micros == 0, "").otherwise(
        F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    )
    return F.concat(F.replace(datetime_text, F.lit(" "), F.lit("T")), fraction)
