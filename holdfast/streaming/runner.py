"""Helpers to read a table as a stream and write its micro-batches to a sink."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdfast.sources import files
from holdfast.sources.readers import read_table, table_path
from holdfast.sources.schemas import Table

BACKFILL_BATCHES = 3
FILES_PER_BATCH = 10_000


def read_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path`` using the table's declared schema."""
    stream_df = (
        spark.readStream.schema(table.ddl)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
    return stream_df.select(*table.columns)


def read_backfill_stream(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    num_batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream a stored table in about ``num_batches`` micro-batches, or more if they would exceed ``FILES_PER_BATCH``.

    The table is read in place, so a later run picks up newly added files. Files are never split across batches,
    so a single-file table produces one batch.
    """
    path = table_path(data_dir, table.name)
    file_count = len(read_table(spark, data_dir, table).inputFiles())
    if files.is_file(spark, path):
        # The streaming file source only accepts directories and globs, so use a glob that matches just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return read_stream(
        spark,
        path,
        table,
        min(math.ceil(max(file_count, 1) / num_batches), FILES_PER_BATCH),
    )


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch until available input is consumed, or indefinitely every ``interval``.

    Checkpoints are stored under ``checkpoint_dir``. The last batch may be replayed after a restart, so
    ``process_batch`` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{checkpoint_dir}/progress").start()
