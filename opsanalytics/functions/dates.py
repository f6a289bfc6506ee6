"""Date parsing and calendar expressions for raw ERP and spreadsheet extracts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, functions as F

# Spreadsheet serial day numbers count days from this epoch (serial 1 = 1899-12-31).
SERIAL_EPOCH = "1899-12-30"
# Serial 2 is 1900-01-01 and serial 2958466 would be 10000-01-01: the accepted range.
FIRST_SERIAL = 2
END_SERIAL = 2958466
# Serial of 0001-01-01, the earliest date there is.
EARLIEST_SERIAL = -693593
MICROS_PER_DAY = 86_400_000_000

# English weekday names that may prefix a long-form date ("Monday, March 4, 2024").
WEEKDAY_PREFIX = r"(?i)^(monday|tuesday|wednesday|thursday|friday|saturday|sunday),\s*"
DECIMAL_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"

# Lead time in days from order to availability, per receiving plant.
DEFAULT_LEAD_DAYS = {"VN49": 28, "VNT0": 35}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def serial_to_timestamp(c: Column | str, first: int = FIRST_SERIAL) -> Column:
    """Spreadsheet serial day number (text or number) to ``timestamp_ntz``.

    The epoch is 1899-12-30 and the fraction is the time of day, rounded to the
    microsecond.  Text that is not a plain decimal number, serials below ``first``
    and results after 9999-12-31 give NULL.
    """
    text = F.trim(_col(c).cast("string"))
    number = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("decimal(38,12)"))
    in_range = (number >= F.lit(first)) & (number < F.lit(END_SERIAL))
    micros = F.round(number * F.lit(MICROS_PER_DAY), 0).cast("bigint")
    epoch = F.expr(f"TIMESTAMP_NTZ '{SERIAL_EPOCH} 00:00:00'")
    return F.when(in_range, F.timestamp_add("MICROSECOND", micros, epoch))


def _date_as_ntz(text: Column, fmt: str) -> Column:
    return F.try_to_date(text, fmt).cast("timestamp_ntz")


def parse_mixed_date(c: Column | str) -> Column:
    """Purchase-extract date text to ``timestamp_ntz``.

    After trimming: a decimal number is a spreadsheet serial; otherwise ISO
    ``yyyy-MM-dd``; then day-first ``d/M/yyyy``; then month-first ``M/d/yyyy``
    when day-first is impossible; then ``[Weekday, ]Month d, yyyy`` in any case.
    Anything else gives NULL.
    """
    text = F.trim(_col(c))
    long_form = F.regexp_replace(text, WEEKDAY_PREFIX, "")
    return F.coalesce(
        serial_to_timestamp(text),
        _date_as_ntz(text, "yyyy-MM-dd"),
        _date_as_ntz(text, "d/M/yyyy"),
        _date_as_ntz(text, "M/d/yyyy"),
        _date_as_ntz(long_form, "MMMM d, yyyy"),
    )


def parse_day_month_name(c: Column | str) -> Column:
    """``Weekday, Month d, yyyy`` (weekday ignored) or ``Month d, yyyy`` to a date."""
    text = F.regexp_replace(F.trim(_col(c)), WEEKDAY_PREFIX, "")
    return F.try_to_date(text, "MMMM d, yyyy")


def parse_iso_or_month_name(c: Column | str) -> Column:
    """``Month d, yyyy`` (any case) or ISO ``yyyy-MM-dd`` to a date, else NULL."""
    text = F.trim(_col(c))
    return F.coalesce(F.try_to_date(text, "MMMM d, yyyy"), F.try_to_date(text, "yyyy-MM-dd"))


def add_lead_time(date: Column | str, plant: Column | str,
                  lead_days: Mapping[str, int] | None = None) -> Column:
    """Shift a date by the receiving plant's lead time; unknown plants add 0 days."""
    lead_days = DEFAULT_LEAD_DAYS if lead_days is None else lead_days
    days = F.lit(0)
    for code, n in lead_days.items():
        days = F.when(_col(plant) == F.lit(code), F.lit(n)).otherwise(days)
    return F.date_add(_col(date), days)


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Calendar attributes of a date: day, weekday and month names, quarter, weekend."""
    d = _col(date)
    return {
        "day_of_month": F.dayofmonth(d),
        "day_name": F.date_format(d, "EEEE"),
        "month_number": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "year": F.year(d),
        "quarter": F.concat(F.lit("Q"), F.quarter(d).cast("string")),
        "is_weekend": F.dayofweek(d).isin(1, 7),
    }
