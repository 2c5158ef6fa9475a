"""Repartitioning helpers that scale the partition count with input size to keep per-task memory bounded.

Spark sizes tasks by compressed bytes. An event takes a few bytes compressed, but a few hundred in a hash table or sort.
"""

from __future__ import annotations

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import month_number_of
from holdfast.sources import files
from holdfast.timeline import Period

# About a million events.
STORED_BYTES_PER_TASK = 8 * 2**20


def estimate_task_count(*tables: DataFrame) -> int | None:
    """Estimate the task count from the size of the tables' input files, or return None if one task per core is enough."""
    spark = tables[0].sparkSession
    paths = {path for table in tables for path in table.inputFiles()}
    num_tasks = math.ceil(
        sum(files.size(spark, unquote(path)) for path in paths) / STORED_BYTES_PER_TASK
    )
    return num_tasks if num_tasks > spark.sparkContext.defaultParallelism else None


def spread(rows: DataFrame, num_partitions: int | None, *keys: str) -> DataFrame:
    """Repartition by the keys of a downstream aggregation, replacing its shuffle. No-op if ``num_partitions`` is None."""
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def repartition_by_month(
    rows: DataFrame, calendar: Period, min_partitions: int | None
) -> DataFrame:
    """Repartition the calendar's snapshots by month and customer hash bucket, into at least ``min_partitions``.

    The latest months tend to be the largest, so they are scheduled first. A write partitioned by month needs no extra sort.
    """
    num_months = max(len(calendar.months), 1)
    buckets_per_month = math.ceil(
        (min_partitions or rows.sparkSession.sparkContext.defaultParallelism)
        / num_months
    )
    months_back = f"{calendar.months.stop - 1} - {month_number_of('snapshot_date')}"
    partition_id = F.expr(
        f"int(({months_back}) * {buckets_per_month} + pmod(xxhash64(customer_id), {buckets_per_month}))"
    )
    return rows.repartitionById(
        num_months * buckets_per_month, partition_id
    ).sortWithinPartitions("snapshot_date")
