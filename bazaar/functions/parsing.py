"""Strict, time-zone independent parsing of the feeds' text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TS_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
MONEY_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"
SIGNED_MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
DIGITS_PATTERN = r"^[0-9]+\z"
INT_PATTERN = r"^-?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches(c, pattern: str) -> Column:
    """True when the text matches the pattern, false for null."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def strict_timestamp(c) -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss`` naming a real time into timestamp_ntz, else null.

    Built from the parts, so the session time zone plays no part and there is no DST gap.
    """
    c = _col(c)

    def part(pos: int, length: int) -> Column:
        # Fixed offsets of the fields once the whole pattern has matched.
        return F.substring(c, pos, length).cast("int")

    sec = part(18, 2)
    return F.when(
        matches(c, TS_PATTERN) & (sec < 60),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), sec),
    )


def utc_date(ts) -> Column:
    """Calendar date in UTC of an instant (timestamp with zone), independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def quantity_ok(c) -> Column:
    """Digits only, value 1 to 32767."""
    c = _col(c)
    return matches(c, DIGITS_PATTERN) & (F.length(F.regexp_replace(c, "^0+", "")) <= 5) & (
        c.try_cast("int").between(1, 32767)
    )


def digits_age(c) -> Column:
    """Age text as smallint when it is digits only and fits, else -1."""
    c = _col(c)
    return F.coalesce(
        F.when(matches(c, DIGITS_PATTERN), c.try_cast("smallint")), F.lit(-1).cast("smallint")
    )
