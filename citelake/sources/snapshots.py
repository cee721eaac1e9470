"""Versioned Parquet tables with atomic commits.

A write goes to a new directory and is committed by creating a numbered manifest that references
it. Readers use the highest-numbered manifest, so they never see a partial write, and a failed job
leaves the previous version readable. Files are never overwritten or deleted. Each table supports
one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field
from functools import partial
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citelake.folders import Folder
from citelake.runtime import observe_count, run_concurrently


@dataclass(frozen=True)
class Part:
    """A data directory of a table. ``folder`` is relative to the table root."""

    folder: str
    n_rows: int
    n_buckets: int = 0


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. ``notes`` holds the metadata saved in the same commit."""

    number: int
    schema: StructType
    parts: list[Part]
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def n_rows(self) -> int:
        """Total row count across all parts."""
        return sum(part.n_rows for part in self.parts)


class SnapshotTable:
    """A versioned table at ``root`` whose contents are replaced atomically."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._versions = Folder(spark, f"{root}/_versions")

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there is none yet."""

        def is_missing(version_number: int) -> bool:
            return not self._versions.exists(_file_name(version_number))

        # Streams commit too many versions to list. Numbers are contiguous, so use binary search.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = bisect_left(range(1, upper_bound), True, key=is_missing)
        return self.version(latest) if latest else None

    def version(self, version_number: int) -> Version:
        """Load a version from its manifest. Version numbers start at 1."""
        manifest = json.loads(self._versions.read_text(_file_name(version_number)))
        parts = [Part(**part) for part in manifest["parts"]]
        return Version(
            version_number,
            StructType.fromJson(manifest["schema"]),
            parts,
            manifest["notes"],
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the table at the given version, defaulting to the current one."""
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(f"no table has been published at {self.root}")
        return self.read_parts(version.parts, version.schema)

    def replace(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Replace the table contents with ``df`` and return the new snapshot."""
        previous = self.current()
        return self.read(
            self.publish(previous, df.schema, [self.write(df, *partition_by)])
        )

    def append(self, *batches: DataFrame) -> None:
        """Append batches that match the table schema, without rewriting existing data."""
        version = self.current()
        new_parts = run_concurrently(
            self.spark, *(partial(self.write, df) for df in batches)
        )
        for df, part in zip(batches, new_parts):
            existing_parts = version.parts if version else []
            version = self.publish(version, df.schema, [*existing_parts, part])

    def restore(self, version_number: int) -> None:
        """Roll back to an earlier version, including its metadata. No data is copied."""
        target = self.version(version_number)
        if not all(
            Folder(self.spark, self.root).exists(part.folder) for part in target.parts
        ):
            raise FileNotFoundError(
                f"the files of version {version_number} of {self.root} have expired"
            )
        self.publish(self.current(), target.schema, target.parts, target.notes)

    def history(self) -> Iterator[Version]:
        """Iterate over all versions, newest first."""
        current = self.current()
        return map(self.version, range(current.number if current else 0, 0, -1))

    def expired_folders(self, versions_to_keep: int) -> list[str]:
        """List directories that no retained version references, for a retention job to delete.

        Only call this when no write is in progress, as the result includes uncommitted directories.
        """
        retained = islice(self.history(), max(versions_to_keep, 1))
        referenced = {
            part.folder.split("/")[1] for version in retained for part in version.parts
        }
        existing = Folder(self.spark, f"{self.root}/data").names()
        return [
            f"{self.root}/data/{name}" for name in existing if name not in referenced
        ]

    def write(self, df: DataFrame, *partition_by: str) -> Part:
        """Write ``df`` as a new part, which is not visible to readers until it is committed."""
        folder = self.new_folder()
        observed_df, get_row_count = observe_count(df)
        observed_df.write.parquet(
            f"{self.root}/{folder}", partitionBy=list(partition_by)
        )
        return Part(folder, get_row_count())

    def publish(
        self,
        previous: Version | None,
        schema: StructType,
        parts: list[Part],
        metadata: dict[str, Any] | None = None,
    ) -> Version:
        """Commit the version after ``previous``. Raise ``FileExistsError`` if it already exists."""
        version = Version(
            previous.number + 1 if previous else 1, schema, parts, metadata or {}
        )
        manifest = {
            "parts": [asdict(part) for part in parts],
            "notes": version.notes,
            "schema": schema.jsonValue(),
        }
        self._versions.create_text(_file_name(version.number), json.dumps(manifest))
        return version

    def read_parts(self, parts: list[Part], schema: StructType) -> DataFrame:
        """Read the given parts, whether or not they are committed."""
        paths = [f"{self.root}/{part.folder}" for part in parts]
        return self.spark.read.schema(schema).parquet(*paths).selectExpr(*schema.names)

    def location(self, folder: str) -> str:
        """Return the fully qualified URI of a part's directory."""
        return Folder(self.spark, f"{self.root}/{folder}").uri()

    @staticmethod
    def new_folder() -> str:
        """Generate a unique relative path for a new part."""
        return f"data/{uuid.uuid4().hex}"


def _file_name(version_number: int) -> str:
    return f"{version_number:010d}.json"
