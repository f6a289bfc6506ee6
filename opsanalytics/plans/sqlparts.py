"""DuckDB SQL fragments shared by the reference queries in the ``*_sql`` modules.

Each fragment states one parsing rule of the library in SQL so that reference
queries can be checked against the Spark jobs over the same tables.
"""

# English weekday prefix of long-form dates, matched case-insensitively.
WEEKDAY_PREFIX = r"^(monday|tuesday|wednesday|thursday|friday|saturday|sunday),\s*"


def digits(x: str) -> str:
    """Exported quantity text to BIGINT by deleting ',' and '.'."""
    d = f"replace(replace({x}, ',', ''), '.', '')"
    return f"(CASE WHEN regexp_full_match({d}, '[0-9]+') THEN TRY_CAST({d} AS BIGINT) END)"


def serial(x: str) -> str:
    """Spreadsheet serial day number to TIMESTAMP; outside 1900-01-01..9999-12-31 is NULL."""
    t = f"trim({x})"
    v = f"TRY_CAST({t} AS DECIMAL(20,9))"
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]+(\\.[0-9]+)?') AND {v} >= 2 AND {v} < 2958466 "
            f"THEN TIMESTAMP '1899-12-30' + to_microseconds(CAST(round({v} * 86400000000) AS BIGINT)) END)")


def long_date(x: str) -> str:
    """'[Weekday, ]Month d, yyyy' to TIMESTAMP."""
    return f"try_strptime(regexp_replace(trim({x}), '{WEEKDAY_PREFIX}', '', 'i'), '%B %d, %Y')"


def mixed_date(x: str) -> str:
    """Purchase-extract date text: serial, ISO, day-first, month-first, then long form."""
    t = f"trim({x})"
    return (f"coalesce({serial(x)}, try_strptime({t}, '%Y-%m-%d'), try_strptime({t}, '%d/%m/%Y'), "
            f"try_strptime({t}, '%m/%d/%Y'), {long_date(x)})")


def lead(d: str, plant: str) -> str:
    """Shift a date by the receiving plant's lead time (VN49 28 days, VNT0 35, others 0)."""
    return f"({d} + CAST(CASE {plant} WHEN 'VN49' THEN 28 WHEN 'VNT0' THEN 35 ELSE 0 END AS INTEGER))"


def not_cancelled(status: str = "status") -> str:
    return f"upper(trim({status})) <> 'CANCELLED'"


def percent(num: str, den: str) -> str:
    return f"(CAST({num} AS DOUBLE) / CAST(nullif({den}, 0) AS DOUBLE) * 100)"


def days(start: str, end: str) -> str:
    return f"(SELECT CAST(d AS DATE) AS date_key FROM range(DATE '{start}', DATE '{end}' + 1, INTERVAL 1 DAY) t(d))"
