"""Folder layout for job output."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from citelake.runtime import get_shared_dir
from citelake.sources.snapshots import SnapshotTable

RAW_FOLDER = "raw-data"
CSV_FOLDER = "transformed-data"


@dataclass(frozen=True)
class OutputLayout:
    """The folders under one output root, which may be any path or URI that Spark can write to."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, out_dir: str | None) -> OutputLayout:
        """Create a layout rooted at ``out_dir``, defaulting to a new path in the shared folder."""
        root = out_dir or f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex[:12]}"
        return cls(spark, root.rstrip("/"))

    @property
    def raw(self) -> str:
        """Path to the raw response bodies, partitioned by run date."""
        return self.folder(RAW_FOLDER)

    @property
    def csv(self) -> str:
        """Path to the CSV files of deduplicated records with all required dates, by run date."""
        return self.folder(CSV_FOLDER)

    def quarantine(self, kind: str) -> str:
        """Return the path where rejected input of this kind is kept unchanged for inspection."""
        return self.folder(f"quarantine/{kind}")

    def table(self, name: str) -> SnapshotTable:
        """Return the named snapshot table, whose content is replaced atomically."""
        return SnapshotTable(self.spark, self.folder(name))

    def folder(self, name: str) -> str:
        """Return the path to the named folder under the root."""
        return f"{self.root}/{name}"
