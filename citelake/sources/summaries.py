"""Parse summary response bodies: ``{"result": {"uids": ["17", "12"], "17": {...}, "12": {...}}}``.

A body is readable if it is a single well-formed JSON object whose ``result`` is an object. Each
object-valued entry of ``result``, excluding the ``uids`` index, is a record copy. The SQL
expressions in this module expect a column named ``body``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.types import VariantType

from citelake.functions.json_text import (
    JSON_WHITESPACE,
    may_contain_float,
    parse_json_strict,
    quote_floats,
)
from citelake.functions.sql import let, literal
from citelake.schema import LIST_TYPES, RAW_TYPES, RECORD_FIELDS, wire_name

# Callers can request ``error`` in addition to the record fields. As a variant it is non-null
# whenever the key is present, which identifies copies that hold an error instead of a record.
_FIELD_TYPES = RAW_TYPES | {"error": VariantType()}

# Matches any JSON object and discards its contents, which is the cheapest way to parse a body.
_ANY_OBJECT = "struct<_:string>"

# Captures the text before the first ``uids`` value, then matches that value as a list of plain ids.
_PLAIN_ID_PATTERN = rf'"[^"\\\x00-\x1f]*+"{JSON_WHITESPACE}'
_UID_INDEX_PATTERN = rf'(?s)\A((?>.*?"uids"){JSON_WHITESPACE}:){JSON_WHITESPACE}\[{JSON_WHITESPACE}(?:{_PLAIN_ID_PATTERN}(?:,{JSON_WHITESPACE}{_PLAIN_ID_PATTERN})*+)?\]'

IS_READABLE = (
    f"({parse_json_strict('body', f'struct<result:{_ANY_OBJECT}>')}.result IS NOT NULL)"
)

UNREADABLE_REASON = f"""CASE WHEN body IS NULL OR body = '' THEN 'empty'
    WHEN {parse_json_strict("body", _ANY_OBJECT)} IS NULL THEN 'not_json' ELSE 'no_result' END"""


def read_copies(
    responses: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Return one row per copy, replacing ``body`` with ``entry_no``, ``entry_name`` and raw fields."""
    passthrough_cols = [name for name in responses.columns if name != "body"]
    return explode_copies(responses, parse_copies(fields), passthrough_cols)


def explode_copies(
    responses: DataFrame, copies_expr: str, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Explode a ``parse_copies`` array into one row per copy, keeping ``passthrough_cols``."""
    return (
        responses.selectExpr(
            *passthrough_cols, f"posexplode({copies_expr}) AS (entry_no, copy)"
        )
        .selectExpr(
            *passthrough_cols, "entry_no", "copy.key AS entry_name", "copy.value.*"
        )
        .withColumnRenamed(wire_name("refs"), "refs")
    )


def parse_copies(fields: Sequence[str] = RECORD_FIELDS) -> str:
    """Build SQL that parses a body's copies, in order, into name (``key``) and raw fields (``value``).

    Unreadable bodies yield null, and duplicate names yield separate copies. Unknown keys are ignored;
    missing keys and arrays that do not match their schema are null. Numbers keep their original text.
    """
    array_fields = [name for name in fields if name in LIST_TYPES]
    nested_fields = (
        getattr(LIST_TYPES[name].elementType, "names", []) for name in array_fields
    )
    body_expr = quote_floats(
        "body", chain(fields, *nested_fields), map(wire_name, array_fields)
    )
    return _parse_copies_as(
        body_expr, _struct_ddl(fields), _parse_field_by_field("copy.value", fields)
    )


def extract_copy_keys() -> str:
    """Build SQL that lists the raw JSON keys of each copy. Unreadable bodies yield null."""
    map_type = "map<string,string>"
    copies_expr = _parse_copies_as(
        "body", map_type, f"from_json(copy.value, '{map_type}')"
    )
    return f"transform({copies_expr}, copy -> map_keys(copy.value))"


def _extract_copy_texts(body_expr: str) -> str:
    """Build SQL like ``parse_copies``, but with each ``value`` as a compact JSON string."""
    # Parsed as strings, an object and a string containing one are indistinguishable. Parse again
    # with the leading brace of every string masked to tell them apart.
    opening_brace_pattern = literal(r'"(?:\{|\\u007[bB])')
    entries, masked_entries = (
        f"map_entries({parse_json_strict(json_expr, 'struct<result:map<string,string>>')}.result)"
        for json_expr in (
            body_expr,
            f"""regexp_replace(body, {opening_brace_pattern}, '"_')""",
        )
    )
    copy_expr = (
        "IF(member.key <> 'uids' AND startswith(other.value, '{'), member, NULL)"
    )
    return f"array_compact(zip_with({entries}, {masked_entries}, (member, other) -> {copy_expr}))"


def _parse_copies_as(body_expr: str, record_type: str, parse_copy_expr: str) -> str:
    """Build SQL that parses copies as ``record_type``, in a single pass where possible.

    The fast path nulls out ``uids`` and parses ``result`` as a map of records. On a type mismatch
    or a float, the fallback splits ``body_expr`` and applies ``parse_copy_expr`` to each ``copy``.
    """
    float_free_body = f"IF({may_contain_float('body')}, NULL, body)"
    body_without_index = (
        f"regexp_replace({float_free_body}, {literal(_UID_INDEX_PATTERN)}, '$1null')"
    )
    fast_path = let(
        "members",
        parse_json_strict(
            body_without_index, f"struct<result:map<string,{record_type}>>"
        )
        + ".result",
        "IF(array_contains(map_keys(members), 'uids'), map_entries(members), NULL)",
    )
    fallback = f"transform({_extract_copy_texts(body_expr)}, copy -> (copy.key AS key, {parse_copy_expr} AS value))"
    is_copy = "copy.key <> 'uids' AND copy.value IS NOT NULL"
    return f"filter(coalesce({fast_path}, {fallback}), copy -> {is_copy})"


def _parse_field_by_field(json_expr: str, fields: Sequence[str]) -> str:
    """Build SQL that parses each array field separately, so a mismatch cannot affect other fields."""

    def build_field_expr(name: str) -> str:
        source = (
            parse_json_strict(json_expr, _struct_ddl([name]))
            if name in LIST_TYPES
            else "scalars"
        )
        return f"{source}.`{wire_name(name)}` AS `{wire_name(name)}`"

    scalar_fields = [
        name for name in dict.fromkeys(("uid", *fields)) if name not in LIST_TYPES
    ]
    record_expr = f"struct({', '.join(map(build_field_expr, fields))})"
    return let(
        "scalars",
        f"from_json({json_expr}, '{_struct_ddl(scalar_fields)}')",
        record_expr,
    )


def _struct_ddl(fields: Sequence[str]) -> str:
    field_ddls = (
        f"`{wire_name(name)}`:{_FIELD_TYPES[name].simpleString()}" for name in fields
    )
    return f"struct<{','.join(field_ddls)}>"
