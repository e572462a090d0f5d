"""UTC calendar features of timestamps, independent of the session time zone.

Spark's ``hour``/``to_date`` read the wall clock in the session time zone.  Log
reports are defined in UTC, so these helpers work on the instant itself
(microseconds since the epoch) with exact integer arithmetic.  They stay
inside whole-stage code generation and give the same answer whatever zone
the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Text time accepted by the basic profile: exactly yyyy-MM-dd HH:mm:ss, two-digit
# fields, one space, nothing before or after.
STRICT_TEXT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# ISO-like text accepted from JSON landing files: T or space separator, optional Z.
JSON_TEXT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unix_day(ts: Column | str) -> Column:
    """Whole days since 1970-01-01 UTC (floor, also before 1970)."""
    um = F.unix_micros(_col(ts))
    return ((um - F.pmod(um, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(unix_day(ts))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day 0-23 in UTC."""
    um = F.unix_micros(_col(ts))
    return F.floor(F.pmod(um, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_weekday(ts: Column | str) -> Column:
    """Day of week 1 (Sunday) to 7 (Saturday) in UTC; 1970-01-01 was a Thursday."""
    return (F.pmod(unix_day(ts) + F.lit(4), F.lit(7)) + F.lit(1)).cast("int")


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC clock hour holding ``ts``."""
    um = F.unix_micros(_col(ts))
    return F.timestamp_micros(um - F.pmod(um, F.lit(MICROS_PER_HOUR)))


def _fields_to_utc(text: Column, sep_at: int) -> Column:
    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    return F.try_make_timestamp(
        part(1, 4),
        part(6, 2),
        part(9, 2),
        part(sep_at + 1, 2),
        part(sep_at + 4, 2),
        F.substring(text, sep_at + 7, 2).cast("decimal(16,6)"),
        F.lit("UTC"),
    )


def parse_strict_utc(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC; any other shape or an impossible date gives NULL."""
    t = _col(text)
    return F.when(t.rlike(STRICT_TEXT_TIME), _fields_to_utc(t, 11))


def parse_iso_utc(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` (or a space for T), optional trailing Z, as UTC."""
    t = _col(text)
    return F.when(t.rlike(JSON_TEXT_TIME), _fields_to_utc(t, 11))
