"""Column functions: every one is a native Spark expression."""

from opsanalytics.functions.dates import (
    add_lead_time, calendar_parts, parse_day_month_name, parse_iso_or_month_name,
    parse_mixed_date, serial_to_timestamp,
)
from opsanalytics.functions.text import (
    part_from_right, percent_of, price_number, question_stem, release_year,
    split_first, strip_separators, to_number, to_whole_number,
)

__all__ = [
    "add_lead_time", "calendar_parts", "parse_day_month_name", "parse_iso_or_month_name",
    "parse_mixed_date", "serial_to_timestamp", "part_from_right", "percent_of",
    "price_number", "question_stem", "release_year", "split_first", "strip_separators",
    "to_number", "to_whole_number",
]
