"""Spark runtime utilities for shared scratch storage, checkpointing and concurrent actions."""

from __future__ import annotations

import sys
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from citelake.folders import Folder

SHARED_DIR_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_BYTES_PER_PARTITION = 8 << 20


def get_shared_dir(spark: SparkSession) -> str:
    """Return the durable directory shared by all executors, setting the checkpoint dir if unset.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="citelake-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring their original state on exit."""
    original_values = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def observe_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, Callable[[], int]]:
    """Attach an observation that counts rows matching ``condition`` without a second pass.

    Returns the observed DataFrame and a callable that gets the count after it has been written.
    """
    observation = Observation()
    observed_df = rows.observe(observation, F.expr(f"count_if({condition}) AS n"))
    return observed_df, lambda: observation.get["n"]


def checkpoint_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and return them with the number of rows matching ``condition``."""
    observed_df, get_count = observe_count(rows, condition)
    return checkpoint(observed_df), get_count()


def write_scratch_table(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory and read them back.

    The files last for the lifetime of the application. Unlike a checkpoint, the table provides
    accurate size statistics for join planning and supports column pruning.
    """
    spark = rows.sparkSession
    path = Folder(spark, get_shared_dir(spark)).temporary_path(label)
    rows.write.parquet(path, mode="append")
    return spark.read.schema(rows.schema).parquet(path)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` (the total file size for a table)."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether ``rows`` fit within the session's auto-broadcast join threshold."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def choose_partition_count(spark: SparkSession, n_bytes: int) -> int:
    """Choose a partition count from the data size, for cases adaptive execution cannot handle.

    Targets at least one partition per core, capped at the session's shuffle partition count.
    """
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_bytes // _BYTES_PER_PARTITION
    )
    return min(n_partitions, int(spark.conf.get(PARTITIONS_SETTING)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions before raising the first failure, so no background writes are left running.
    """
    get_shared_dir(spark)
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
