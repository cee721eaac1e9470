"""Strict JSON parsing and lossless serialization."""

from __future__ import annotations

from collections.abc import Iterable

from citelake.functions.sql import let, literal

# Patterns for whitespace between tokens, and for a floating-point literal that ends a value.
JSON_WHITESPACE = r"[ \t\r\n]*+"
_EXPONENT = r"[eE][+-]?\d++"
_FLOAT_PATTERN = rf"(?:-?(?:0|[1-9]\d*+)(?:\.\d++(?:{_EXPONENT})?|{_EXPONENT})|-0)(?={JSON_WHITESPACE}[,}}\]])"
_ANY_FLOAT_PATTERN = rf"[:,\[]{JSON_WHITESPACE}(?=[-0-9]){_FLOAT_PATTERN}"


def parse_json_strict(text: str, data_type: str, *, single_quotes: bool = False) -> str:
    """Parse exactly one well-formed JSON value of ``data_type``; null for any other input.

    ``from_json`` alone ignores trailing content and returns partial results on error, so the text
    is wrapped in an envelope, between two sentinel keys derived from its hash. Input that is
    truncated, has trailing content or closes the envelope early cannot yield exactly those keys.
    """
    sentinel = "hex(xxhash64(given))"
    envelope = f"""concat('{{"inside":{{"', {sentinel}, '":[', given, '],"', {sentinel}, '.":null}}}}')"""
    expected_keys = f"array({sentinel}, {sentinel} || '.')"
    schema = literal(f"struct<inside:map<string,array<{data_type}>>,misfit:string>")
    options = f"""map('allowSingleQuotes', '{str(single_quotes).lower()}',
        'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'misfit')"""
    items = "map_values(envelope.inside)[0]"
    is_valid = f"envelope.misfit IS NULL AND map_keys(envelope.inside) = {expected_keys} AND size({items}) = 1"
    parsed = f"from_json({envelope}, {schema}, {options})"
    return let(
        "given", text, let("envelope", parsed, f"IF({is_valid}, {items}[0], NULL)")
    )


def may_contain_float(text: str) -> str:
    """Check whether JSON text may contain a number that is not a plain integer."""
    return f"({text} RLIKE {literal(_ANY_FLOAT_PATTERN)})"


def quote_floats(
    text: str, string_keys: Iterable[str], list_keys: Iterable[str]
) -> str:
    """Quote JSON float literals under ``string_keys`` and in the arrays under ``list_keys``.

    The parser would otherwise reformat them when reading them as strings: ``1.50`` as ``1.5``.
    """
    non_float_item = rf'(?:"(?:[^"\\]++|\\.)*+"|(?!{_FLOAT_PATTERN})[\w-]++){JSON_WHITESPACE},{JSON_WHITESPACE}'
    value_prefix = f'"(?:{"|".join(string_keys)})"{JSON_WHITESPACE}:{JSON_WHITESPACE}'
    list_start = rf'"(?:{"|".join(list_keys)})"{JSON_WHITESPACE}:{JSON_WHITESPACE}\['
    item_prefix = rf"(?:{list_start}|\G(?!\A){JSON_WHITESPACE},){JSON_WHITESPACE}(?:{non_float_item})*+"
    quoted = text
    for prefix in (value_prefix, item_prefix):
        quoted = f"""regexp_replace({quoted}, {literal(f"({prefix})({_FLOAT_PATTERN})")}, '$1"$2"')"""
    return f"IF({may_contain_float(text)}, {quoted}, {text})"


def compact_json(value: str) -> str:
    """Serialize an array or struct as JSON without whitespace, keeping null fields."""
    return f"to_json({value}, map('ignoreNullFields', 'false'))"
