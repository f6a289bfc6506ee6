"""Text-to-value expressions for exported numbers, addresses and free text."""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_separators(c: Column | str) -> Column:
    """Exported quantity text to a whole number by deleting every ',' and '.'.

    Meant for grouped whole numbers: '1,234' and '1.234' give 1234, and '12.0'
    gives 120.  NULL, empty text, any other character or overflow gives NULL.
    """
    digits = F.translate(_col(c), ",.", "")
    return F.when(digits.rlike(r"^[0-9]+$"), digits.try_cast("bigint"))


def to_whole_number(c: Column | str) -> Column:
    """Text holding a whole number to bigint; anything else gives NULL."""
    return _col(c).try_cast("bigint")


def to_number(c: Column | str) -> Column:
    """Text holding a number to double; anything else gives NULL."""
    return _col(c).try_cast("double")


def price_number(c: Column | str) -> Column:
    """Price text such as '$72,900' or '553000' to double, '$' and ',' removed."""
    return F.translate(_col(c), "$,", "").try_cast("double")


def _trimmed(c: Column) -> Column:
    """Without white space of any kind at either end."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _split_at(c: Column | str, sep: str, limit: int) -> Column:
    return F.split(_col(c), F.lit(re.escape(sep)), limit)


def split_first(c: Column | str, sep: str = ",") -> tuple[Column, Column]:
    """Trimmed text before and after the first separator; no separator gives NULL after."""
    parts = _split_at(c, sep, 2)
    return _trimmed(F.try_element_at(parts, F.lit(1))), _trimmed(F.try_element_at(parts, F.lit(2)))


def part_from_right(c: Column | str, n: int, sep: str = ",") -> Column:
    """The trimmed n-th part counted from the right (1 = last); missing gives NULL."""
    parts = _split_at(c, sep, -1)
    return _trimmed(F.try_element_at(parts, F.lit(-n)))


def release_year(c: Column | str) -> Column:
    """Second space-separated token after the last comma of a release string.

    'May 2, 1999 (Peru)' gives '1999'.  Without a comma the whole text is the
    tail, so '1999 (Peru)' gives '(Peru)' and '1999' gives NULL.
    """
    tail = F.substring_index(_col(c), ",", -1)
    return F.try_element_at(F.split(tail, " "), F.lit(2))


def question_stem(c: Column | str, sep: str = "-") -> Column:
    """Text before the first separator, untrimmed; all of it when there is none."""
    return F.substring_index(_col(c), sep, 1)


def percent_of(num: Column | str, den: Column | str, digits: int | None = None) -> Column:
    """num / den x 100, NULL for a zero or NULL divisor, optionally rounded half up."""
    value = F.try_divide(_col(num).cast("double"), _col(den).cast("double")) * F.lit(100.0)
    value = F.when(_col(den) != 0, value)
    return F.round(value, digits) if digits is not None else value
