"""String expressions for id parsing, null normalization and tokenization."""

from __future__ import annotations

import string

from citelake.functions.sql import sql_literals, regex_full_match

# Strings that CSV tools conventionally read as null when they make up the entire value.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Any number of up to 18 digits fits in a bigint.
NUMBER_PATTERN = "[0-9]{1,18}"


def number(text: str) -> str:
    """Parse 1 to 18 ASCII digits as a bigint; null for any other input."""
    return f"CASE WHEN {regex_full_match(text, NUMBER_PATTERN)} THEN try_cast({text} AS BIGINT) END"


def uid_number(text: str) -> str:
    """Parse a uid as a bigint, ignoring surrounding spaces and leading zeros; null if invalid."""
    return number(f"trim({text})")


def is_null_marker(text: str) -> str:
    """Check whether the untrimmed string exactly matches one of the ``NULL_MARKERS``."""
    max_length = max(map(len, NULL_MARKERS))
    return f"(octet_length({text}) <= {max_length} AND {text} IN ({sql_literals(NULL_MARKERS)}))"


def without_missing_mark(text: str) -> str:
    """Replace a null marker with null, leaving other values unchanged."""
    return f"IF({is_null_marker(text)}, NULL, {text})"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def distinct_words(text: str) -> str:
    """Extract the distinct, lowercased ASCII alphanumeric tokens from a string."""
    tokens = f"regexp_extract_all({text}, '[A-Za-z0-9]+', 0)"
    return f"array_distinct(transform({tokens}, run -> lower(run)))"
