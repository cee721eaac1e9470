"""Parsing of the list literals that Python tools write for list columns in CSV files.

A list literal is JSON, except that strings may use single quotes, ``\\'`` and ``\\xhh`` are
valid escapes, and null may be written as ``None``.
"""

from __future__ import annotations

from pyspark.sql.types import ArrayType, StringType, StructType

from citelake.functions.json_text import parse_json_strict
from citelake.functions.sql import let, literal

# Escape sequences and their JSON equivalents. Escaped backslashes are replaced first, so that every
# remaining backslash starts an escape; afterwards no string contains its own quote character.
_ESCAPES = (
    ("\\\\", "\\u005c"),
    ("\\'", "\\u0027"),
    ('\\"', "\\u0022"),
    ("\\x", "\\u00"),
)
_UP_TO_UNQUOTED_NONE = r"""\G((?:'[^']*+'|"[^"]*+"|[^'"N]++)*+)None"""


def parse_list_literal(text: str, list_type: ArrayType) -> str:
    """Parse exactly one complete list literal of ``list_type``; null for any other input."""
    for escape, json_escape in _ESCAPES:
        text = f"replace({text}, {literal(escape)}, {literal(json_escape)})"
    text = f"regexp_replace({text}, {literal(_UP_TO_UNQUOTED_NONE)}, '$1null')"

    # A string field coerces any JSON value to text, so parse as variant to keep the original type.
    target_type = list_type.simpleString()
    parsed = parse_json_strict(
        text, target_type.replace("string", "variant"), single_quotes=True
    )
    types_match = " AND ".join(
        map(_is_string_or_null, _get_string_paths("item", list_type))
    )
    return let(
        "items",
        parsed,
        f"IF(forall(items, item -> {types_match}), CAST(items AS {target_type}), NULL)",
    )


def _get_string_paths(item: str, list_type: ArrayType) -> list[str]:
    if not isinstance(list_type.elementType, StructType):
        return [item]
    fields = list_type.elementType.fields
    return [
        f"{item}.{field.name}" for field in fields if field.dataType == StringType()
    ]


def _is_string_or_null(variant: str) -> str:
    return f"({variant} IS NULL OR schema_of_variant({variant}) IN ('STRING', 'VOID'))"
