"""Hour and day labels, calendar parts and epoch times, free of the session zone.

Labels are built from integer parts with ``format_string`` rather than
``date_format``, because ``date_format`` goes through the session time zone
and moves an hour that falls into a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# A timestamp written as text, the way collectors and alerts carry it.
TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TEXT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def digits_to_int(part: Column) -> Column:
    """A text part made only of decimal digits, as an int; otherwise null."""
    return F.when(part.rlike(r"^[0-9]+\z"), part.try_cast("int"))


def _valid_hour_start(y: Column, m: Column, d: Column, h: Column) -> Column:
    return F.try_make_timestamp_ntz(y, m, d, h, F.lit(0), F.lit(0))


def hour_label_from_parts(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """'yyyy-MM-dd HH:00:00' from text parts, or null when any part is invalid.

    A part is valid when it is decimal digits (leading zeros allowed) and the
    parts form a real date and an hour 0 to 23.
    """
    y, m, d, h = (digits_to_int(c) for c in (year, month, day, hour))
    ok = _valid_hour_start(y, m, d, h).isNotNull()
    return F.when(ok, F.format_string("%04d-%02d-%02d %02d:00:00", y, m, d, h))


def day_label_from_parts(year: Column, month: Column, day: Column) -> Column:
    """'yyyy-MM-dd' from text parts, or null when they form no real date."""
    y, m, d = (digits_to_int(c) for c in (year, month, day))
    ok = _valid_hour_start(y, m, d, F.lit(0)).isNotNull()
    return F.when(ok, F.format_string("%04d-%02d-%02d", y, m, d))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_hour(ts: Column) -> Column:
    """The UTC hour of day, 0 to 23, of a timestamp."""
    micros_of_day = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY))
    return F.floor(micros_of_day / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_parts(ts: Column) -> dict[str, Column]:
    """Year, month (1-12), day of month and hour (0-23) of ``ts`` in UTC."""
    date = utc_date(ts)
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "hour": utc_hour(ts),
    }


def utc_hour_label(ts: Column) -> Column:
    """'yyyy-MM-dd HH:00:00' of the UTC hour holding ``ts``."""
    parts = utc_parts(ts)
    return F.format_string("%04d-%02d-%02d %02d:00:00",
                           parts["year"], parts["month"], parts["day"], parts["hour"])


def text_time_micros(text: Column) -> Column:
    """UTC epoch microseconds of 'yyyy-MM-dd HH:mm:ss' text; null otherwise.

    The text is read as UTC by appending an explicit zone, so the session
    zone plays no part. Impossible dates and hours give null.
    """
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(TEXT_TIME_FORMAT + " X"))
    return F.when(text.rlike(_TEXT_TIME_SHAPE), F.unix_micros(parsed))


def text_time_hour_label(text: Column) -> Column:
    """'yyyy-MM-dd HH:00:00' for valid 'yyyy-MM-dd HH:mm:ss' text, else null."""
    return F.when(text_time_micros(text).isNotNull(),
                  F.concat(F.substring(text, 1, 13), F.lit(":00:00")))


def text_time_day_label(text: Column) -> Column:
    """'yyyy-MM-dd' for valid 'yyyy-MM-dd HH:mm:ss' text, else null."""
    return F.when(text_time_micros(text).isNotNull(), F.substring(text, 1, 10))
