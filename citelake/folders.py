"""Small-file and folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_CONCURRENT_RENAMES = 16


class Folder:
    """Hadoop FileSystem wrapper around a path or URI, for operations too small for a Spark job."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the folder's fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self, name: str = ".") -> bool:
        """Check whether the folder, or the named entry in it, exists."""
        return self._system.exists(self._inside(name))

    def names(self, subfolder: str = ".") -> list[str]:
        """List the sorted entry names in the folder or a subfolder; empty if it does not exist."""
        if not self.exists(subfolder):
            return []
        entries = self._system.listStatus(self._inside(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._inside(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._inside(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, raising ``FileExistsError`` if the target exists."""
        target = self._inside(new_name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._inside(name), target
        ):
            raise FileExistsError(target.toString())

    def rename_all(self, new_names: dict[str, str]) -> None:
        """Rename files concurrently, since each rename is a separate file system call."""
        with ThreadPoolExecutor(_CONCURRENT_RENAMES) as pool:
            list(pool.map(self.rename, new_names, new_names.values()))

    def write_files(
        self, files: DataFrame, make_room: Callable[[], None] = lambda: None
    ) -> None:
        """Write each row's ``content``, plus a newline, to a file at the relative path ``name``.

        Executors write through Spark's output committer, so a failed task leaves no file behind.
        ``make_room`` is called after all files are staged, before they move to their final paths.
        """
        staging_dir = self.temporary_path("_draft")
        writer = files.selectExpr("name", "string(content)").write
        writer.partitionBy("name").mode("append").text(staging_dir)
        part_files = self._system.globStatus(
            self._path_class(f"{staging_dir}/name=*/part-*")
        )
        paths = [entry.getPath().toString() for entry in part_files]
        make_room()
        self.rename_all(
            {path: unquote(path.split("/")[-2].removeprefix("name=")) for path in paths}
        )
        Folder(files.sparkSession, staging_dir).remove_temporary()

    def temporary_path(self, prefix: str) -> str:
        """Create a unique subfolder that is deleted on application exit, and return its path."""
        path = self._inside(f"{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(path)
        self._system.deleteOnExit(path)
        return path.toString()

    def remove_temporary(self) -> None:
        """Delete this folder now, but only if ``temporary_path`` created it in this application."""
        if self._system.cancelDeleteOnExit(self._path):
            self._system.delete(self._path, True)

    def _inside(self, name: str) -> JavaObject:
        return self._path_class(self._path, name)
