"""Convert records to and from flat rows for sinks that do not support array columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from citelake.functions.json_text import compact_json
from citelake.functions.list_literals import parse_list_literal
from citelake.schema import LIST_TYPES, wire_name


def lists_to_json(records_df: DataFrame) -> DataFrame:
    """Serialize list columns as compact JSON. Nulls stay null and empty lists become ``[]``."""
    return _convert_lists(records_df, compact_json)


def lists_from_json(flat_df: DataFrame) -> DataFrame:
    """Parse list columns from JSON; the inverse of ``lists_to_json``."""
    return _convert_lists(
        flat_df, lambda name: f"from_json({name}, '{LIST_TYPES[name].simpleString()}')"
    )


def lists_from_literals(flat_df: DataFrame) -> DataFrame:
    """Parse list columns from JSON or list literals. Malformed values become null."""
    return _convert_lists(
        flat_df, lambda name: parse_list_literal(name, LIST_TYPES[name])
    )


def write_jdbc(
    flat_df: DataFrame,
    url: str,
    table: str,
    *,
    mode: str = "overwrite",
    connections: int = 16,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Write flat rows to a JDBC table, overwriting it unless another ``mode`` is given.

    Overwriting truncates the table instead of dropping it, preserving its keys and grants. Each
    connection commits independently and task retries may insert duplicates, so use this to load a
    staging table, then validate and merge it in the database.
    """
    options = {
        "truncate": "true",
        "numPartitions": str(connections),
        "batchsize": "5000",
    }
    flat_df.toDF(*map(wire_name, flat_df.columns)).write.jdbc(
        url, table, mode, {**options, **(properties or {})}
    )


def _convert_lists(df: DataFrame, convert: Callable[[str], str]) -> DataFrame:
    return df.selectExpr(
        *(
            f"{convert(name)} AS {name}" if name in LIST_TYPES else name
            for name in df.columns
        )
    )
