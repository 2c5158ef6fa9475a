"""Input table readers. A table named ``t`` is the Parquet file or directory ``t.parquet`` in the data directory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.functions.sql import with_columns
from holdfast.sources import files
from holdfast.sources.schemas import (
    CUSTOMERS,
    FEATURE_TABLE,
    SNAPSHOT_KEY,
    Source,
    Table,
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table within a data directory."""
    return f"{data_dir}/{name}.parquet"


def require_path(spark: SparkSession, path: str) -> str:
    """Return the path, or raise ``FileNotFoundError`` if it doesn't exist."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"missing table: {path}")
    return path


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise ``ValueError`` if any required column is missing. Names are case-sensitive."""
    actual_columns = set(df.columns)
    missing = [name for name in columns if name not in actual_columns]
    if missing:
        raise ValueError(f"{dataset_name} lacks the columns {', '.join(missing)}")


def read_table(
    spark: SparkSession, data_dir: str, table: Table, verify: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    The Parquet reader fills missing columns with nulls. With ``verify``, the stored schema is checked first and
    missing columns raise an error instead. Jobs that ingest data into the warehouse enable this check.
    """
    path = require_path(spark, table_path(data_dir, table.name))
    if verify:
        require_columns(spark.read.parquet(path), table.columns, table.name)
    return spark.read.schema(table.ddl).parquet(path).selectExpr(*table.columns)


def read_feature_table(
    spark: SparkSession, data_dir: str, name: str = FEATURE_TABLE
) -> DataFrame:
    """Read a precomputed feature table with its stored schema, casting ``snapshot_date`` to a date."""
    df = spark.read.parquet(require_path(spark, table_path(data_dir, name)))
    require_columns(df, SNAPSHOT_KEY, name)
    if dict(df.dtypes)["snapshot_date"] == "date":
        return df
    return with_columns(df, snapshot_date="date(snapshot_date)")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with a header, failing on malformed records or a header that doesn't match the schema."""
    return spark.read.csv(
        require_path(spark, path),
        schema=schema,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        escape='"',
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from small driver-side data, such as coefficients or settings, without a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True)
class Silver:
    """Lazy accessor for the seven business tables, e.g. ``silver[USAGE]``.

    Unlike indexing, ``load`` retains the ``month`` partition column if the table has one.
    """

    load: Callable[[Source], DataFrame]

    def __getitem__(self, source: Source) -> DataFrame:
        return self.load(source).drop("month")

    def map_events(self, transform: Callable[[Source, DataFrame], DataFrame]) -> Silver:
        """Apply ``transform`` to every event table, leaving the customer table unchanged."""
        return Silver(
            lambda source: (
                self.load(source)
                if source == CUSTOMERS
                else transform(source, self.load(source))
            )
        )

    def skipping_months(self, unless: str) -> Silver:
        """Prune event partitions whose ``month`` does not satisfy the SQL predicate ``unless``.

        Unpartitioned tables are not filtered, so callers must still filter on event time.
        """
        return self.map_events(
            lambda _, events: (
                events.where(unless) if "month" in events.columns else events
            )
        )


def read_silver(spark: SparkSession, data_dir: str) -> Silver:
    """Lazily read the business tables in a data directory, whether unpartitioned or partitioned by month."""

    def load(source: Source) -> DataFrame:
        df = spark.read.schema(source.ddl).parquet(
            require_path(spark, table_path(data_dir, source.name))
        )
        return df.selectExpr(
            *source.columns, *(["month"] if ("month", "date") in df.dtypes else [])
        )

    return Silver(cache(load))
