"""A merge-on-read table with one current row per key, maintained by upserts.

Each version consists of a base directory plus directories for later upsert batches, with newer
batches taking precedence. An upsert writes only its own rows; batches are compacted into the base
once they grow large relative to it. A large base is bucketed by key, so reads never shuffle it:
only the batch keys are exchanged for the join.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from citelake.functions.sql import literal
from citelake.operators.dedupe import keep_last
from citelake.operators.joins import build_key_range_filter
from citelake.operators.quality import require_unique_key
from citelake.operators.upsert import upsert
from citelake.runtime import run_concurrently
from citelake.sources.snapshots import Part, SnapshotTable, Version

COMPACTION_RATIO = 0.5
MAX_BATCH_FOLDERS = 16
ROWS_PER_BUCKET = 1_000_000
# A smaller base is cheap to shuffle, and a low bucket count would only limit parallelism.
MIN_BUCKETED_ROWS = 16_000_000
MAX_BUCKETS = 65_536


class KeyedTable:
    """A keyed table backed by ``snapshots``. Reads return ``seed`` until a version is published.

    With ``in_key_order``, files are sorted by key so that key filters benefit from data skipping.
    """

    def __init__(
        self,
        snapshots: SnapshotTable,
        keys: Sequence[str],
        seed: DataFrame | None = None,
        in_key_order: bool = False,
    ) -> None:
        self.spark = snapshots.spark
        self.snapshots = snapshots
        self.keys = list(keys)
        self._seed = seed
        self._in_key_order = in_key_order

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read one row per key as of ``version_number``, defaulting to the current version."""
        return self._rows(
            self.snapshots.version(version_number)
            if version_number
            else self.snapshots.current()
        )

    def read_near(self, batch_df: DataFrame, n_rows: int) -> DataFrame:
        """Read current rows, range-filtered on the batch's values of the first key column.

        The result is a superset of the rows that match the batch.
        """
        return self.read().filter(
            build_key_range_filter(batch_df, self.keys[0], n_rows)
        )

    def columns(self) -> StructType:
        """Return the table's schema."""
        return (self.snapshots.current() or self.read()).schema

    def notes(self) -> dict[str, Any]:
        """Return the commit metadata accumulated by previous upserts."""
        version = self.snapshots.current()
        return version.notes if version else {}

    def upsert(
        self,
        df: DataFrame,
        *,
        check_keys: bool = True,
        notes: dict[str, Any] | None = None,
    ) -> None:
        """Upsert ``df`` by key and save the ``notes`` metadata in the same atomic commit.

        Null or duplicate keys raise ``KeyViolation``, and the batch is not published. Pass
        ``check_keys=False`` if the keys have already been validated.
        """
        df = df.sortWithinPartitions(self.keys) if self._in_key_order else df
        previous, batch = run_concurrently(
            self.spark, self.compact, lambda: self.snapshots.write(df)
        )
        expected_dtypes = {
            (field.name, field.dataType.simpleString()) for field in previous.schema
        }
        if schema_diff := expected_dtypes.symmetric_difference(df.dtypes):
            raise ValueError(
                f"the rows and the table differ in the columns {sorted(schema_diff)}"
            )
        if check_keys:
            require_unique_key(self.snapshots.read_parts([batch], df.schema), self.keys)
        if batch.n_rows or notes:
            parts = [*previous.parts, batch] if batch.n_rows else previous.parts
            self.snapshots.publish(
                previous, previous.schema, parts, previous.notes | (notes or {})
            )

    def replace(
        self, df: DataFrame, at_most: int, notes: dict[str, Any] | None = None
    ) -> None:
        """Overwrite the table with ``df``, validating the written keys before publishing."""
        previous = self.snapshots.current()
        base = self._write_base(df, at_most)
        require_unique_key(self._read_base(base, df.schema), self.keys)
        self.snapshots.publish(previous, df.schema, [base], notes)

    def compact(self, fold_share: float = COMPACTION_RATIO) -> Version:
        """Compact the table if needed to keep reads fast, and return the resulting version.

        The first call writes the seed. Later calls merge the batches into the base if their row
        count exceeds ``fold_share`` of the base's, or into a single batch if there are too many.
        Most calls are no-ops, and the table's contents never change.
        """
        version = self.snapshots.current()
        if version is None:
            seed = self.read()
            return self.snapshots.publish(
                None, seed.schema, [self._write_base(seed, seed.count())]
            )

        base, *batches = version.parts
        if version.n_rows - base.n_rows > fold_share * base.n_rows:
            parts = [self._write_base(self._rows(version), version.n_rows)]
        elif len(batches) >= MAX_BATCH_FOLDERS:
            latest_df = self._laid_out(self._newest(batches, version.schema))
            parts = [base, self.snapshots.write(latest_df)]
        else:
            return version
        return self.snapshots.publish(version, version.schema, parts, version.notes)

    def _rows(self, version: Version | None) -> DataFrame:
        if version is None:
            return self.snapshots.read() if self._seed is None else self._seed
        base, *batches = version.parts
        base_df = self._read_base(base, version.schema)
        if not batches:
            return base_df
        updates_df = self._newest(batches, version.schema)
        return upsert(base_df, updates_df, self.keys, version.n_rows - base.n_rows)

    def _newest(self, batches: list[Part], schema: StructType) -> DataFrame:
        """Return the latest row for each key across ``batches``."""
        batch_dfs = [self.snapshots.read_parts([batch], schema) for batch in batches]
        if len(batch_dfs) == 1:
            return batch_dfs[0]
        indexed_dfs = (
            df.selectExpr("*", f"{i} AS _batch") for i, df in enumerate(batch_dfs)
        )
        return keep_last(
            reduce(DataFrame.union, indexed_dfs), self.keys, ["_batch"]
        ).drop("_batch")

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.orderBy(self.keys) if self._in_key_order else df

    def _write_base(self, df: DataFrame, at_most: int) -> Part:
        if at_most < MIN_BUCKETED_ROWS:
            return self.snapshots.write(self._laid_out(df))
        n_buckets = min(MAX_BUCKETS, 1 << (at_most // ROWS_PER_BUCKET).bit_length())
        folder = self.snapshots.new_folder()
        with self._external_table() as table:
            writer = df.repartition(n_buckets, *self.keys).write
            writer.bucketBy(n_buckets, *self.keys).sortBy(*self.keys).saveAsTable(
                table, format="parquet", path=self.snapshots.location(folder)
            )
        written_df = self.snapshots.read_parts([Part(folder, at_most)], df.schema)
        return Part(folder, written_df.count(), n_buckets)

    def _read_base(self, base: Part, schema: StructType) -> DataFrame:
        if not base.n_buckets:
            return self.snapshots.read_parts([base], schema)
        with self._external_table() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({', '.join(self.keys)}) INTO {base.n_buckets} BUCKETS "
                f"LOCATION {literal(self.snapshots.location(base.folder))}"
            )
            return self.spark.table(table)

    @contextmanager
    def _external_table(self) -> Iterator[str]:
        """Yield a temporary catalog table name, which bucketing requires.

        The table is external, so dropping it on exit preserves its files.
        """
        name = f"citelake_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
