"""Helpers for building input rows and comparing results. All names and titles are synthetic."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from citelake.schema import RECORD_FIELDS, REQUIRED_DATES, TABLE_SCHEMAS


def day(number: int) -> date:
    """Return the run date for a day of March 2031; out-of-range days roll into other months."""
    return date(2031, 3, 1) + timedelta(number - 1)


def copy(uid, **fields) -> dict:
    """Build a record as the API returns it, with the required dates set."""
    return {"uid": uid, **dict.fromkeys(REQUIRED_DATES, "2031 Jan 5"), **fields}


def make_raw_record(copy_id: int, day_no: int, uid, **fields) -> dict:
    """Build a raw_records row."""
    fetched_at = datetime.combine(day(day_no), time(6))
    return copy(uid, copy_id=copy_id, ds=day(day_no), fetched_at=fetched_at, **fields)


def make_citation(uid, **fields) -> dict:
    """Build a record with the store's column types and the required dates set."""
    return {"uid": uid, **dict.fromkeys(REQUIRED_DATES, datetime(2030, 6, 1)), **fields}


def make_authors(*names: str) -> list[dict]:
    """Build an author list with one ``Person`` entry per name."""
    return [{"name": name, "authtype": "Person", "clusterid": ""} for name in names]


def make_summary_body(*records: dict) -> str:
    """Build a parseable JSON response body. Records that share a uid produce duplicate keys."""
    members = [f'"{record["uid"]}": {json.dumps(record)}' for record in records]
    return '{"result": {' + ", ".join(['"uids": []', *members]) + "}}"


def make_summary_response(
    response_id: int, day_no: int, *records: dict, **columns
) -> dict:
    """Build a summary_responses row containing the given records."""
    return {
        "response_id": response_id,
        "search_id": 1,
        "ds": day(day_no),
        "chunk_no": 0,
        "fetched_at": datetime.combine(day(day_no), time(6)),
        "body": make_summary_body(*records),
        **columns,
    }


def make_search_response(
    search_id: int, day_no: int, ids, count=None, **columns
) -> dict:
    """Build a search_responses row listing the given ids."""
    id_list = [str(uid) for uid in ids]
    search_result = {
        "count": str(len(id_list) if count is None else count),
        "idlist": id_list,
    }
    return {
        "search_id": search_id,
        "feed_id": 1,
        "ds": day(day_no),
        "fetched_at": datetime.combine(day(day_no), time(6)),
        "http_status": 200,
        "body": json.dumps({"esearchresult": search_result}),
        **columns,
    }


def feed(feed_id: int, term: str = "fever", **columns) -> dict:
    """Build a feeds row that is active from the first run date."""
    defaults = {"db": "biblio", "datetype": "mdat", "start_date": day(1)}
    return {"feed_id": feed_id, "term": term, **defaults, **columns}


def csv_line(record: dict) -> str:
    """Serialize a record as a CSV line, with lists formatted as Python literals."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(record.get(name) for name in RECORD_FIELDS)
    return buffer.getvalue().removesuffix("\r\n")


def write_tables(
    data_dir: Path, by_day: bool = False, **tables: list[dict] | None
) -> str:
    """Write tables as Parquet. Omitted tables are written empty; those set to None are skipped."""
    for name, schema in TABLE_SCHEMAS.items():
        if (rows := tables.get(name, [])) is not None:
            table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
            if by_day and "ds" in schema.names:
                pq.write_to_dataset(
                    table, data_dir / f"{name}.parquet", partition_cols=["ds"]
                )
            else:
                pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def create_df(spark, rows: list, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def fail_first_task_attempts(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted them."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    return df.mapInArrow(yield_then_fail, df.schema)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples. Nulls sort first."""
    table = df.selectExpr(*columns or ["*"]).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = TABLE_SCHEMAS) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as conn:
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "**/*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and rounding in doubles."""
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.dtypes == [
        (f.name, f.dataType.simpleString()) for f in expected_schema
    ]

    double_columns = [name for name, dtype in actual.dtypes if dtype == "double"]

    def to_sorted_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: repr(
                [v for k, v in row.items() if k not in double_columns]
            ),
        )

    actual_rows = to_sorted_rows(actual.toArrow())
    expected_rows = to_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        for name in double_columns:
            expected_row[name] = expected_row[name] and pytest.approx(
                expected_row[name], rel=1e-9
            )
        differences = {
            k: (v, expected_row[k]) for k, v in row.items() if v != expected_row[k]
        }
        assert (
            not differences
        ), f"(got, expected) in {list(row.values())[:3]}: {differences}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
