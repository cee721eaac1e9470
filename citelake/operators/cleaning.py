"""Clean raw records and convert them to typed records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from citelake.functions.dates import readable_date
from citelake.functions.records import IS_DATED
from citelake.functions.text import uid_number, without_missing_mark
from citelake.schema import DATE_FIELDS, LIST_TYPES, TEXT_FIELDS

_CLEANING_RULES = {
    "uid": uid_number,
    **dict.fromkeys(DATE_FIELDS, readable_date),
    **dict.fromkeys((*TEXT_FIELDS, *LIST_TYPES), without_missing_mark),
}


def clean_records(raw_records: DataFrame) -> DataFrame:
    """Parse the uid and dates, and replace missing-value placeholders in text fields with null.

    Unparseable values become null without raising an error. The rules apply only to record fields
    that are present and still strings; typed lists and other columns pass through unchanged.
    """
    return raw_records.selectExpr(
        *(
            (
                f"{_CLEANING_RULES[name](name)} AS {name}"
                if name in _CLEANING_RULES and dtype == "string"
                else name
            )
            for name, dtype in raw_records.dtypes
        )
    )


def clean_and_drop_undated(raw_records: DataFrame) -> DataFrame:
    """Clean the records and keep those that have all three required dates.

    Call this after deduplication: a record whose latest copy is undated must be dropped for that
    day rather than fall back to an earlier copy.
    """
    return clean_records(raw_records).filter(IS_DATED)


def filter_valid_uids(raw_records: DataFrame) -> DataFrame:
    """Parse the uid as a number and drop the raw records where it is invalid."""
    exprs = [
        f"{uid_number(name)} AS uid" if name == "uid" else name
        for name in raw_records.columns
    ]
    return raw_records.selectExpr(*exprs).filter("uid IS NOT NULL")


def conform_to_schema(
    df: DataFrame, schema: StructType, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Align columns to a schema by name: cast, reorder, drop extras and add missing as nulls."""
    source_cols = {
        (column_mapping or {}).get(name, name): f"`{name}`" for name in df.columns
    }
    return df.selectExpr(
        *(
            f"CAST({source_cols.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) "
            f"AS `{field.name}`"
            for field in schema
        )
    )
