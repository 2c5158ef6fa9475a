"""Table and report writers that let interrupted jobs be rerun safely."""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.functions.sql import is_in
from holdfast.sources import files
from holdfast.sources.workspace import materialize


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a table of any size as CSV files with a header."""
    rows.write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_report(report_df: DataFrame, path: str, order: Sequence[str]) -> DataFrame:
    """Write a summary (one row per model, month or feature) as a single sorted CSV file.

    Returns the materialized report, which can be reused without recomputation.
    """
    sorted_df = materialize(report_df.repartition(1).sortWithinPartitions(*order))
    write_csv(sorted_df, path)
    return sorted_df


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write an unpartitioned Parquet table and read it back."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitioned(
    rows: DataFrame, path: str, partition: str, keep_others: bool = False
) -> DataFrame:
    """Overwrite a partitioned table and read it back. ``keep_others`` overwrites only the partitions in ``rows``."""
    table = PartitionedTable(rows.sparkSession, path, rows.schema, partition)
    if keep_others:
        table.replace_partitions(rows)
    else:
        table.replace_all(rows)
    return table.read()


def write_prepartitioned(rows: DataFrame, path: str, partition: str) -> DataFrame:
    """Like :func:`write_partitioned`, but skip the shuffle for rows already distributed by the partition column."""
    rows.write.partitionBy(partition).option(
        "partitionOverwriteMode", "static"
    ).parquet(path, mode="overwrite")
    return PartitionedTable(rows.sparkSession, path, rows.schema, partition).read()


def collect_partition_values(rows: DataFrame, partition: str) -> list:
    """Collect the sorted distinct values of a partition column. The result is small: one value per month."""
    return sorted(row[0] for row in rows.select(partition).distinct().collect())


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by one non-null column and updated in place by a single writer."""

    spark: SparkSession
    path: str
    schema: StructType
    partition: str

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, schema: StructType, partition: str
    ) -> PartitionedTable:
        """Open the table for writing, creating it if needed and completing any interrupted upsert."""
        table = cls(spark, path, schema, partition)
        files.make_dirs(spark, path)
        table._publish()
        return table

    @classmethod
    def seeded(cls, rows: DataFrame, path: str, partition: str) -> PartitionedTable:
        """Open the table and seed it with ``rows``, unless an earlier run completed the initial load."""
        table = cls.open(rows.sparkSession, path, rows.schema, partition)
        if not files.exists(table.spark, table._journal):
            table.replace_partitions(rows)
            files.write_json(table.spark, table._journal, {})
        return table

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read the table's current rows, optionally restricted to the given partitions."""
        df = (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )
        return (
            df if partitions is None else df.filter(is_in(self.partition, partitions))
        )

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the entire table, dropping partitions that are absent from ``rows``."""
        self._writer(rows).option("partitionOverwriteMode", "static").parquet(
            self.path, mode="overwrite"
        )

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._writer(rows).option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows without modifying existing files."""
        # A unique attempt ID prevents this append from committing files left behind by a killed one.
        writer = self._writer(rows).option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.parquet(self.path, mode="append")

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Update or insert one row per key, rewriting only the affected partitions.

        The new partition contents are staged and recorded in a journal before any partition is overwritten.
        An interruption at any point therefore leaves either the old table or enough state to complete the upsert.
        """
        updates_df = materialize(updates_df)
        partitions_df = updates_df.select(self.partition)
        if self.partition not in keys:
            partitions_df = partitions_df.union(
                self.read()
                .join(updates_df, list(keys), "left_semi")
                .select(self.partition)
            )
        affected_partitions = collect_partition_values(partitions_df, self.partition)
        if not affected_partitions:
            return
        unchanged_df = self.read(affected_partitions).join(
            updates_df, list(keys), "left_anti"
        )
        staged_df = write_table(unchanged_df.unionByName(updates_df), self._staging)
        nonempty_partitions = (
            affected_partitions
            if self.partition in keys
            else collect_partition_values(staged_df, self.partition)
        )
        files.write_json(
            self.spark,
            self._journal,
            {"emptied": sorted(set(affected_partitions) - set(nonempty_partitions))},
        )
        self._publish()

    @property
    def _staging(self) -> str:
        return f"{self.path}/_upsert/rows"

    @property
    def _journal(self) -> str:
        return f"{self.path}/_upsert/journal.json"

    def _writer(self, rows: DataFrame):
        """Build a writer that rebalances rows, so small partitions get one file and large ones are split across tasks."""
        return (
            rows.select(*self.schema.names)
            .hint("rebalance", self.partition)
            .write.partitionBy(self.partition)
        )

    def _publish(self) -> None:
        pending_upsert = files.read_json(self.spark, self._journal)
        if not pending_upsert:
            return
        staged_df = self.spark.read.schema(self.schema).parquet(self._staging)
        self.replace_partitions(staged_df)
        for value in pending_upsert["emptied"]:
            empty_df = staged_df.drop(self.partition).filter("false")
            empty_df.write.parquet(
                f"{self.path}/{self.partition}={value}", mode="overwrite"
            )
        files.write_json(self.spark, self._journal, {})
