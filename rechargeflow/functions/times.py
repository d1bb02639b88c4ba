"""Compact time stamps (``yyyyMMddHHmmssSSS``) and minute labels.

Spark's pattern parser cannot read ``yyyyMMddHHmmssSSS`` directly (adjacent
fraction digits), so the digits are cut into fields and assembled with
``try_make_timestamp`` in UTC, which also rejects impossible dates and times.
The result is the wall-clock time as a UTC instant: differences between two
such values are exact and independent of the session time zone. Minute labels
are computed with integer arithmetic for the same reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from rechargeflow.config import LOCAL_UTC_OFFSET, micros


def compact_time(text: Column) -> Column:
    """Wall time of a 17-digit ``yyyyMMddHHmmssSSS`` text, or NULL when the text
    is not exactly 17 digits forming a real date and time (month 13, Feb 30 and
    hour 24 and second 60 are NULL)."""
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    seconds = F.concat(F.substring(text, 13, 2), F.lit("."), F.substring(text, 15, 3)).cast("decimal(16,6)")
    built = F.try_make_timestamp(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), seconds, F.lit("UTC")
    )
    return F.when(text.rlike(r"\A[0-9]{12}[0-5][0-9]{4}\z"), built)


def epoch_minute_label(epoch_minute: Column) -> Column:
    """``yyyyMMddHHmm`` of a wall-clock minute counted from 1970-01-01 00:00."""
    day = F.date_format(F.date_from_unix_date(F.floor(epoch_minute / 1440).cast("int")), "yyyyMMdd")
    of_day = F.pmod(epoch_minute, F.lit(1440))
    return F.concat(
        day,
        F.lpad(F.floor(of_day / 60).cast("string"), 2, "0"),
        F.lpad(F.pmod(of_day, F.lit(60)).cast("string"), 2, "0"),
    )


def local_epoch_minute(instant: Column, offset: dt.timedelta = LOCAL_UTC_OFFSET) -> Column:
    """Wall-clock minute number at ``offset`` of a timestamp instant."""
    return F.floor((F.unix_micros(instant) + F.lit(micros(offset))) / F.lit(60_000_000))


def local_minute_label(instant: Column, offset: dt.timedelta = LOCAL_UTC_OFFSET) -> Column:
    """``yyyyMMddHHmm`` of an instant seen on a clock at ``offset``."""
    return epoch_minute_label(local_epoch_minute(instant, offset))


def local_day(instant: Column, offset: dt.timedelta = LOCAL_UTC_OFFSET) -> Column:
    return F.substring(local_minute_label(instant, offset), 1, 8)


def minute_label_to_epoch_minute(label: Column) -> Column:
    """Inverse of :func:`epoch_minute_label`; NULL for an invalid label."""
    ts = F.try_to_timestamp(F.concat(label, F.lit("Z")), F.lit("yyyyMMddHHmmX"))
    return F.floor(F.unix_seconds(ts) / 60)
