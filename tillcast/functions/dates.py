"""Date parsing and calendar expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DD'; calendar validity is checked separately.
ORDER_DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})( ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9]))?\z"


def parse_order_date(c: Column) -> Column:
    """Strict order-date parse to TIMESTAMP_NTZ; any other text (or an impossible date) is null.

    One regular-expression test fixes the layout; the fields are then read at
    fixed offsets and ``try_make_timestamp_ntz`` rejects impossible calendar
    dates (a 30th of February, month 00), without any time-zone conversion.
    """
    def field(start: int, length: int) -> Column:
        return F.substring(c, start, length).try_cast("int")

    has_time = F.length(c) > 10
    ts = F.try_make_timestamp_ntz(
        field(1, 4), field(6, 2), field(9, 2),
        F.when(has_time, field(12, 2)).otherwise(F.lit(0)),
        F.when(has_time, field(15, 2)).otherwise(F.lit(0)),
        F.when(has_time, field(18, 2)).otherwise(F.lit(0)))
    return F.when(c.rlike(ORDER_DATE_PATTERN) & (field(1, 4) > 0), ts)


def month_end(ts: Column) -> Column:
    """Last day of the month of a timestamp or date, as DATE."""
    return F.last_day(ts)


def month_start(ts: Column) -> Column:
    """First day of the month of a timestamp or date, as DATE."""
    return F.trunc(ts.cast("date"), "MM")


def whole_days(start: Column, end: Column) -> Column:
    """Whole days elapsed from start to end (non-negative spans are floored)."""
    return F.timestamp_diff("DAY", start, end)


def month_sin(month_number: Column) -> Column:
    return F.sin(F.lit(2 * math.pi) * month_number / F.lit(12.0))


def month_cos(month_number: Column) -> Column:
    return F.cos(F.lit(2 * math.pi) * month_number / F.lit(12.0))


def year_month_text(d: Column) -> Column:
    """'YYYY-MM' label of a date."""
    return F.date_format(d, "yyyy-MM")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ, time-zone free (for ordering keys)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
