"""Parsing of stored timestamp text and UTC formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD', optionally ' ' or 'T' then HH:MM[:SS[.fraction]], then an
# optional 'Z' or +HH:MM offset after the time.
_STAMP = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
          r"(?:[ T]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z")


def parse_stamp(c: Column) -> Column:
    """Instant of a stored date-time text, cut to seconds; NULL if unparsable.

    Text without an offset is read as UTC whatever the session time zone.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(c, _STAMP, i)

    hhmm, ss, tz = part(2), part(3), part(4)
    text = F.concat(part(1), F.lit("T"),
                    F.when(hhmm == "", F.lit("00:00")).otherwise(hhmm), F.lit(":"),
                    F.when(ss == "", F.lit("00")).otherwise(ss),
                    F.when(tz == "", F.lit("Z")).otherwise(tz))
    return F.when(c.rlike(_STAMP), text.try_cast("timestamp"))


def utc_wall(ts: Column) -> Column:
    """Shift an instant so that session-zone rendering shows its UTC wall time."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def format_utc(ts: Column, pattern: str) -> Column:
    """date_format of an instant in UTC, independent of the session zone."""
    return F.date_format(utc_wall(ts), pattern)
