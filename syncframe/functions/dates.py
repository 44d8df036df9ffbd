"""Date formats used by the extract, the fingerprint and the tracker payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_dmy(ts: Column) -> Column:
    """``dd/MM/yyyy`` text of a timestamp (NULL stays NULL); the time of day is dropped."""
    return F.date_format(ts, "dd/MM/yyyy")


def parse_dmy(text: Column) -> Column:
    """Day/month/year text to a date; padding optional; blank or invalid text gives NULL."""
    return F.try_to_date(text, "d/M/yyyy")


def format_iso(d: Column) -> Column:
    """``yyyy-MM-ddT00:00:00`` of a date, ``''`` when NULL."""
    return F.coalesce(F.date_format(d, "yyyy-MM-dd'T'HH:mm:ss"), F.lit(""))


def utc_wall_clock(text: Column) -> Column:
    """ISO-8601 text to the UTC wall-clock time as TIMESTAMP_NTZ, whatever the session zone.

    Text with a zone or offset is converted to UTC; text without one is taken as UTC.
    """
    zoned = F.when(text.rlike(r"(Z|[+-]\d\d:?\d\d)$"), text).otherwise(F.concat(text, F.lit("Z")))
    instant = F.try_to_timestamp(zoned)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)
