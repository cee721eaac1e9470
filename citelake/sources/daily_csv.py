"""Read and write daily CSV files of transformed records, and parse tables of CSV lines."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from citelake.functions.sql import literal, sql_literals, regex_full_match
from citelake.schema import DATE, FLAT_TYPES, RECORD_FIELDS, TEXT, struct_of, wire_name
from citelake.sources.day_folders import DAY_IN_PATH, write_days
from citelake.sources.relational import lists_from_json, lists_to_json

# Quotes are escaped by doubling and backslashes are literal. Without the second option, the parser
# treats NUL characters as escapes and drops them.
_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
# Preserve leading and trailing whitespace in values.
_DIALECT = {
    **_QUOTING,
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXPORT_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
# Multiline CSV files are not splittable, so keep them small.
_ROWS_PER_FILE = 100_000

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_RECORD_PATTERN = f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(RECORD_FIELDS) - 1}}}+"

# True if ``line`` is exactly one CSV record with 43 fields. Spark's CSV parser tolerates stray and
# unclosed quotes, so it cannot be used for this validation.
IS_WELL_FORMED = regex_full_match("line", _RECORD_PATTERN)


def write_daily_csv(records_df: DataFrame, folder: str, days: Sequence[date]) -> None:
    """Write typed records to ``<folder>/ds=<day>`` with a header, ISO dates and JSON lists."""
    flat_df = lists_to_json(records_df).selectExpr(
        "ds", *(f"{name} AS `{wire_name(name)}`" for name in RECORD_FIELDS)
    )
    write_days(
        flat_df,
        folder,
        days,
        "csv",
        maxRecordsPerFile=_ROWS_PER_FILE,
        **_EXPORT_OPTIONS,
    )


def read_daily_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``write_daily_csv`` output as typed records. Filters on ``ds`` prune partitions."""
    schema = struct_of(
        **{wire_name(name): data_type for name, data_type in FLAT_TYPES.items()},
        ds=DATE,
    )
    flat_df = spark.read.options(
        multiLine=True, mode="FAILFAST", **_EXPORT_OPTIONS
    ).csv(folder, schema)
    return lists_from_json(flat_df.selectExpr("ds", *_column_aliases()))


def read_csv_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV files written by any tool as 43 string columns plus ``ds``.

    Each day is either a partition written by ``write_daily_csv`` or one file like 2031-03-11.csv.
    Filters on ``ds`` prune files, and a header mismatch fails the read.
    """
    schema = struct_of(**{wire_name(name): TEXT for name in RECORD_FIELDS})
    reader = spark.read.options(
        multiLine=True, mode="FAILFAST", enforceSchema=False, **_DIALECT
    )
    df = reader.csv(folder, schema, pathGlobFilter="*.csv", recursiveFileLookup=True)
    return df.selectExpr(f"{DAY_IN_PATH} AS ds", *_column_aliases())


def split_lines(
    lines_df: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Replace each well-formed ``line`` with ``fields`` as strings. Empty fields become null."""
    # Prepend a dummy field so the parser does not treat the start of the line as a byte order mark.
    schema = ", ".join(f"{name} string" for name in ("_start", *RECORD_FIELDS))
    options = sql_literals(chain(*_QUOTING.items()))
    parse_expr = f"from_csv(concat(',', line), {literal(schema)}, map({options}))"
    passthrough_cols = [name for name in lines_df.columns if name != "line"]
    return lines_df.selectExpr(
        *passthrough_cols, f"inline(array({parse_expr}))"
    ).selectExpr(*passthrough_cols, *fields)


def parse_well_formed_lines(
    lines_df: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Drop malformed lines and parse ``fields`` from the rest as strings."""
    return split_lines(lines_df.filter(IS_WELL_FORMED), fields)


def _column_aliases() -> list[str]:
    return [f"`{wire_name(name)}` AS {name}" for name in RECORD_FIELDS]
