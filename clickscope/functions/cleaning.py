"""Parsing, sanitising and flag columns used by the cleaning and feature jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well-formed event time text: 'yyyy-MM-dd HH:mm:ss UTC', nothing before or after.
EVENT_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d UTC\z"


def _field(text: Column, pos: int, length: int) -> Column:
    """Integer at a fixed position; null (never an error) when the text is not a number."""
    return F.substring(text, pos, length).try_cast("int")


def parse_event_time(text: Column) -> Column:
    """UTC timestamp from strictly formatted text, else null.

    The text must match the pattern exactly and name a real calendar date
    and time (hour 0-23, second 0-59); day 31 of November, hour 24, other layouts and
    epoch numbers all give null. One regular-expression test guards the
    layout; the fields are then fixed-position substrings. The result does
    not depend on the session time zone.
    """
    stamp = F.try_make_timestamp(
        _field(text, 1, 4), _field(text, 6, 2), _field(text, 9, 2),
        _field(text, 12, 2), _field(text, 15, 2), F.substring(text, 18, 2).try_cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(text.rlike(EVENT_TIME_PATTERN), stamp)


def utc_month(ts: Column) -> Column:
    """Calendar month (1-12) of a timestamp in UTC, whatever the session zone."""
    return F.month(F.to_utc_timestamp(ts, F.current_timezone()))


def utc_day(ts: Column) -> Column:
    """Day of the month (1-31) of a timestamp in UTC, whatever the session zone."""
    return F.dayofmonth(F.to_utc_timestamp(ts, F.current_timezone()))


def utc_week(ts: Column) -> Column:
    """The Monday on or before the UTC date of a timestamp, whatever the session zone."""
    return F.date_trunc("week", F.to_utc_timestamp(ts, F.current_timezone())).cast("date")


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    return (F.pmod(F.unix_seconds(ts), F.lit(86400)) / 3600).cast("int")


def hour_bucket(ts: Column, width: int = 4) -> Column:
    """Hour of day in UTC, floor-divided by ``width`` (0-5 for the default)."""
    return (utc_hour(ts) / width).cast("int")


def is_purchase(event_type: Column) -> Column:
    """1 when the type is exactly 'purchase' (case and spaces matter), else 0, null included."""
    return F.when(event_type == "purchase", 1).otherwise(0).cast("int")


def fill_placeholder(text: Column, placeholder: str) -> Column:
    """Null text becomes the placeholder; any other text is kept exactly."""
    return F.coalesce(text.cast("string"), F.lit(placeholder))


def finite_or_zero(x: Column) -> Column:
    """Null, NaN, +inf and -inf become 0.0; other values pass as doubles."""
    d = x.cast("double")
    bad = d.isNull() | F.isnan(d) | d.isin(float("inf"), float("-inf"))
    return F.when(bad, F.lit(0.0)).otherwise(d)


def nan_to_null(x: Column) -> Column:
    """NaN becomes null so that averages skip it, as missing values."""
    d = x.cast("double")
    return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)


def chunk_of(line_no: str, size: int) -> Column:
    """floor(line_no / size) for the named BIGINT column, exact for any value."""
    return F.expr(f"CAST((`{line_no}` - pmod(`{line_no}`, {int(size)})) DIV {int(size)} AS BIGINT)")


def text_month(text: Column) -> Column:
    """Month field of well-formed event time text (already UTC)."""
    return _field(text, 6, 2)
