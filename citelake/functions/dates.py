"""Per-value parsing of mixed-format dates, independent of the session time zone."""

from __future__ import annotations

from citelake.functions.sql import let, regex_full_match

_YEAR_SUFFIX_PATTERNS = (
    "",  # 2031
    r" [A-Za-z]{3}(?: \d\d?)?",  # 2031 Mar and 2031 Mar 3
    r"/\d\d?/\d\d?(?: \d\d:\d\d)?",  # 2031/03/13 and 2031/03/13 23:22
    r"-\d\d?-\d\d?(?: \d\d:\d\d:\d\d)?",  # 2031-03-13 and 2031-03-13 23:22:05
)
_DATE_PATTERN = rf"\d{{4}}(?:{'|'.join(_YEAR_SUFFIX_PATTERNS)})"
_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"

# The date range supported by both a relational datetime column and a nanosecond timestamp.
_IN_TIMESTAMP_RANGE = "BETWEEN TIMESTAMP_NTZ '1753-01-01 00:00:00' AND TIMESTAMP_NTZ '2262-04-11 23:59:59'"


def readable_date(text: str) -> str:
    """Parse a date string as timestamp_ntz; null for seasons, ranges and invalid dates.

    The string is normalized to ISO format and cast once. Trying each format in turn would raise
    and catch an exception for every format that does not match.
    """
    month_no = f"string(find_in_set(lower(substr(given, 6, 3)), '{_MONTHS}'))"
    iso_text = f"""IF(substr(given, 5, 1) = ' ',
        replace(overlay(given PLACING {month_no} FROM 6 FOR 3), ' ', '-'),
        replace(given, '/', '-'))"""
    cast_expr = f"IF({regex_full_match('given', _DATE_PATTERN)}, try_cast({iso_text} AS TIMESTAMP_NTZ), NULL)"
    timestamp = let("given", f"trim({text})", cast_expr)
    return let("moment", timestamp, f"IF(moment {_IN_TIMESTAMP_RANGE}, moment, NULL)")


def parse_day(text: str) -> str:
    """Parse a date string as a DATE."""
    return f"CAST({readable_date(text)} AS DATE)"


def format_search_date(day: str) -> str:
    """Format a date as the search service expects it, e.g. 2031/03/09."""
    return f"replace(string({day}), '-', '/')"
