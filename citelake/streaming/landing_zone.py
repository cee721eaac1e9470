"""Read landing directories as streams, and replay stored tables through them."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from citelake.folders import Folder
from citelake.layout import OutputLayout
from citelake.runtime import (
    PARTITIONS_SETTING,
    estimated_bytes,
    choose_partition_count,
    run_concurrently,
    settings,
)
from citelake.schema import TABLE_SCHEMAS
from citelake.sources.tables import table_path

NUM_REPLAY_DELIVERIES = 3
MAX_FILES_PER_BATCH = 10_000

# A job takes one streaming DataFrame per input table.
Job = Callable[..., DataStreamWriter]


def read_landing(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Stream the Parquet files in a landing directory using the table's declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", MAX_FILES_PER_BATCH).parquet(landing_dir)


def run_stream(
    name: str, job: Job, layout: OutputLayout, live_dir: str | None, **tables: DataFrame
) -> None:
    """Run a job on new files in ``live_dir`` if it is set, otherwise on a replay of ``tables``.

    Progress and state are checkpointed under ``streams/<name>``, where the next run resumes.
    """
    stream_dir = layout.folder(f"streams/{name}")
    if live_dir:
        streams = (
            read_landing(layout.spark, table_path(live_dir, table), table)
            for table in tables
        )
        _start_query(job(*streams), stream_dir).awaitTermination()
    else:
        _replay(layout.spark, job, stream_dir, tables)


def _replay(
    spark: SparkSession, job: Job, stream_dir: str, tables: dict[str, DataFrame]
) -> None:
    """Replay the tables in several deliveries, restarting the query for each one.

    Rows are hash-partitioned by id, so they arrive out of order. An interrupted replay resumes
    where it stopped, and later replays deliver only rows with new ids.
    """
    folder = Folder(spark, stream_dir)

    def stage_deliveries(table: str, df: DataFrame) -> None:
        id_col = TABLE_SCHEMAS[table].names[0]
        for subdir in (f"waiting/{table}", f"landing/{table}"):
            if folder.exists(subdir):
                reader = spark.read.schema(f"{id_col} bigint").option(
                    "recursiveFileLookup", True
                )
                df = df.join(
                    reader.parquet(f"{stream_dir}/{subdir}"), id_col, "left_anti"
                )
        staged_df = df.selectExpr(
            "*", f"pmod(xxhash64({id_col}), {NUM_REPLAY_DELIVERIES}) AS delivery"
        )
        staged_df.write.parquet(
            f"{stream_dir}/waiting/{table}", mode="append", partitionBy="delivery"
        )

    run_concurrently(
        spark, *(partial(stage_deliveries, *item) for item in tables.items())
    )
    writer = job(
        *(
            read_landing(spark, f"{stream_dir}/landing/{table}/*", table)
            for table in tables
        )
    )
    n_partitions = choose_partition_count(
        spark, sum(map(estimated_bytes, tables.values()))
    )
    for delivery_no in range(NUM_REPLAY_DELIVERIES):
        for table in tables:
            if folder.exists(staging_dir := f"waiting/{table}/delivery={delivery_no}"):
                n_landed = len(folder.names(f"landing/{table}"))
                folder.rename(staging_dir, f"landing/{table}/delivery-{n_landed}")
        # A streaming query reads its state partition count from the session config at startup.
        with settings(spark, {PARTITIONS_SETTING: str(n_partitions)}):
            query = _start_query(writer, stream_dir)
        query.awaitTermination()


def _start_query(writer: DataStreamWriter, stream_dir: str) -> StreamingQuery:
    """Start a streaming query that processes all available data and then stops."""
    return writer.trigger(availableNow=True).start(
        checkpointLocation=f"{stream_dir}/progress"
    )
