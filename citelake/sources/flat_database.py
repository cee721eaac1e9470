"""A relational sink that loads a ``summary`` table through a ``staging`` table."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from citelake.schema import wire_name
from citelake.sources.keyed_table import KeyedTable
from citelake.sources.relational import write_jdbc
from citelake.sources.snapshots import SnapshotTable


class FlatDatabase(Protocol):
    """Summary and staging tables of flat records with the same schema."""

    def create(self, df: DataFrame) -> None:
        """Create any missing tables, seeding summary with ``df`` and leaving staging empty."""

    def read(self, table: str) -> DataFrame:
        """Read the ``summary`` or ``staging`` table."""

    def refill_staging(self, df: DataFrame) -> None:
        """Overwrite the staging table with ``df``."""

    def merge(self) -> None:
        """Atomically upsert staging into summary by uid."""


class ParquetDatabase:
    """A ``FlatDatabase`` backed by Parquet files."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._staging = SnapshotTable(spark, f"{root}/staging")
        self._summary = KeyedTable(SnapshotTable(spark, f"{root}/summary"), ["uid"])

    def create(self, df: DataFrame) -> None:
        KeyedTable(self._summary.snapshots, self._summary.keys, seed=df).compact()
        if not self._staging.current():
            self._staging.publish(None, df.schema, [])

    def read(self, table: str) -> DataFrame:
        return {"summary": self._summary, "staging": self._staging}[table].read()

    def refill_staging(self, df: DataFrame) -> None:
        self._staging.replace(df)

    def merge(self) -> None:
        self._summary.upsert(self._staging.read(), check_keys=False)


@dataclass(frozen=True)
class JdbcDatabase:
    """A ``FlatDatabase`` backed by a JDBC database that supports standard SQL ``MERGE``.

    Staging is loaded over multiple connections, so validate its row count before merging.
    """

    spark: SparkSession
    url: str

    def create(self, df: DataFrame) -> None:
        write_jdbc(df, self.url, "summary", mode="ignore")
        write_jdbc(df.limit(0), self.url, "staging", mode="ignore")

    def read(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, table).withColumnRenamed(
            wire_name("refs"), "refs"
        )

    def refill_staging(self, df: DataFrame) -> None:
        write_jdbc(df, self.url, "staging")

    def merge(self) -> None:
        self.execute(build_merge_statement(self.read("staging").columns))

    def execute(self, statement: str) -> None:
        """Execute a single statement in its own transaction."""
        connect = getattr(self.spark._jvm, "java.sql.DriverManager").getConnection
        with closing(connect(self.url)) as connection:
            connection.createStatement().executeUpdate(statement)


def build_merge_statement(columns: Sequence[str]) -> str:
    """Build the ``MERGE`` statement that upserts full rows from staging into summary."""
    quoted_cols = [f'"{wire_name(column)}"' for column in columns]
    assignments = ", ".join(
        f"{name} = staging.{name}" for name in quoted_cols if name != '"uid"'
    )
    insert_values = ", ".join(f"staging.{name}" for name in quoted_cols)
    return f"""MERGE INTO summary USING staging ON summary."uid" = staging."uid"
        WHEN MATCHED THEN UPDATE SET {assignments}
        WHEN NOT MATCHED THEN INSERT ({", ".join(quoted_cols)}) VALUES ({insert_values});"""
