"""Column expressions shared by the jobs; all are Spark built-ins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seller name used when an order record has no seller or names an unknown one.
UNKNOWN_SELLER = "UNKNOWN_SELLER"

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"

_FIRST_DAY = dt.date(1, 1, 1)


def today_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def as_date(value: dt.date | str | None) -> dt.date:
    """A reference date from a ``date``, an ISO string, or None for today (UTC)."""
    if value is None:
        return today_utc()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def cutoff_literal(cutoff: dt.datetime) -> Column:
    """A cutoff as a ``timestamp_ntz`` literal (folded to a constant by Catalyst)."""
    return F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")


def trailing_cutoff(as_of: dt.date | str | None, days: int) -> dt.datetime:
    """Midnight at the start of ``as_of`` minus ``days`` days.

    The whole cutoff day is inside the window and there is no upper bound.
    Negative ``days`` is rejected before any data is read.
    """
    if days is None or int(days) < 0:
        raise ValueError(f"days must be a non-negative integer, got {days!r}")
    day = as_date(as_of)
    span = (day - _FIRST_DAY).days
    start = _FIRST_DAY if int(days) > span else day - dt.timedelta(days=int(days))
    return dt.datetime.combine(start, dt.time())


def cutoff_column(as_of: Column, days: Column) -> Column:
    """Per-row cutoff timestamp; null when ``days`` is null or negative.

    Windows longer than the calendar clamp to 0001-01-01, which keeps every
    row, instead of overflowing the date arithmetic.
    """
    first_day = F.lit(_FIRST_DAY.isoformat()).cast("date")
    span = F.datediff(as_of, first_day)
    start = (
        F.when(days.isNull() | (days < 0), F.lit(None).cast("date"))
        .when(days > span, first_day)
        .otherwise(F.date_sub(as_of, days.cast("int")))
    )
    return start.cast("timestamp_ntz")


def percent(count: Column, base: Column) -> Column:
    """``count / base * 100``, or 0 when the base is not positive."""
    return F.when(base > 0, count / base * 100).otherwise(F.lit(0.0))


def percent_label(value: Column) -> Column:
    """One decimal place, ties to even on the exact binary value, then ``%``.

    ``format_number`` with the ``0.0`` pattern rounds half-even without
    grouping separators; a null value gives a null label.
    """
    return F.concat(F.call_function("format_number", value, F.lit("0.0")), F.lit("%"))


def iso_seconds(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ss``."""
    return F.date_format(ts, ISO_SECONDS)


def csv_field(value: Column) -> Column:
    """One CSV field: empty for null, quoted only when it has to be.

    A field is quoted when it holds a comma, a double quote, a carriage
    return or a line feed, or starts or ends with a space; inner quotes are
    doubled. Other text is written unchanged.
    """
    text = value.cast("string")
    needs_quotes = text.rlike(r'[,"\r\n]') | text.startswith(" ") | text.endswith(" ")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(text)


def csv_line(*fields: Column) -> Column:
    """Join already formatted fields with commas."""
    return F.concat_ws(",", *fields)
