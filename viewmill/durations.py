"""Parsing and conversion of duration strings such as ``10 seconds`` or ``1 hour 30 minutes``."""

import re
from datetime import timedelta

_TERM_PATTERN = r"([0-9]+(?:\.[0-9]+)?)\s+(millisecond|second|minute|hour|day|week)s?"
_DURATION_PATTERN = re.compile(
    rf"(?:interval\s+)?{_TERM_PATTERN}(?:\s+{_TERM_PATTERN})*"
)


def parse_duration(text: str) -> timedelta:
    """Parse ``text`` into a timedelta. Raise ValueError if it is not a valid non-negative duration."""
    normalized = text.strip().lower()
    if not _DURATION_PATTERN.fullmatch(normalized):
        raise ValueError(
            f"{text!r} is not a duration such as '10 seconds' or '7 minutes'"
        )
    terms = (
        timedelta(**{f"{unit}s": float(amount)})
        for amount, unit in re.findall(_TERM_PATTERN, normalized)
    )
    try:
        return sum(terms, timedelta())
    except OverflowError:
        raise ValueError(f"{text!r} is too long a duration") from None


def window_seconds(text: str) -> int:
    """Return a report window's duration in seconds. Labels have second precision, so it must be a positive integer."""
    seconds, remainder = divmod(parse_duration(text), timedelta(seconds=1))
    if seconds == 0 or remainder:
        raise ValueError(f"{text!r} is not a positive whole number of seconds")
    return seconds


def to_spark_interval(text: str) -> str:
    """Convert a duration to a millisecond interval string, which Spark watermarks and triggers always accept."""
    return f"{parse_duration(text) // timedelta(milliseconds=1)} milliseconds"
