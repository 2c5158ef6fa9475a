"""Shared test helpers for sample and synthetic data, DuckDB queries and table comparison."""

from __future__ import annotations

import itertools
import os
from collections.abc import Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from holdfast.sources import schemas
from holdfast.sources.schemas import Source, Table

day = date.fromisoformat

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def get_sample_folder(name: str) -> str:
    """Return the path of a sample data folder under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_arrow_table(table: Table, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema. Dates and decimals may be strings; missing fields become null."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    return pa.table(
        {name: [row.get(name) for row in rows] for name in table.columns}
    ).cast(schema)


class BusinessDataBuilder:
    """Collect synthetic customers, events, landing records and scores, and write them to a data folder."""

    def __init__(self) -> None:
        self.rows = {
            table: []
            for table in (*schemas.SOURCES, schemas.LANDING, schemas.SCORE_LOG)
        }
        self._ids = itertools.count(1)

    def customer(
        self, customer_id: int, signup_date: str = "2024-01-10", **fields
    ) -> None:
        self.rows[schemas.CUSTOMERS].append(
            {"customer_id": customer_id, "signup_date": signup_date, **fields}
        )

    def event(
        self, source: Source, customer_id: int, when: str, copies: int = 1, **fields
    ) -> None:
        row = {
            source.key: str(next(self._ids)),
            "customer_id": customer_id,
            source.time: when,
            "loaded_at": when,
        }
        self.rows[source] += [row | fields] * copies

    def plan(
        self,
        customer_id: int,
        when: str,
        plan_tier: str | None,
        change_type: str = "New",
        **fields,
    ) -> None:
        self.event(
            schemas.SUBSCRIPTIONS,
            customer_id,
            when,
            plan_tier=plan_tier,
            change_type=change_type,
            **fields,
        )

    def deliver(
        self,
        source_table: str | None,
        payload: str | None,
        received_at: str = "2026-10-01",
    ) -> int:
        row = {
            "source_table": source_table,
            "payload": payload,
            "received_at": received_at,
        }
        self.rows[schemas.LANDING].append(row | {"landing_id": next(self._ids)})
        return self.rows[schemas.LANDING][-1]["landing_id"]

    def score(
        self, model: str, snapshot_date: str, p: float | None, y: int | None
    ) -> None:
        row = {
            "customer_id": next(self._ids),
            "snapshot_date": snapshot_date,
            "model": model,
            "p": p,
            "y": y,
        }
        self.rows[schemas.SCORE_LOG].append(row)

    def write(self, output_dir: Path, on_top_of: str | None = None) -> str:
        """Write each table as Parquet, prepending the rows from the ``on_top_of`` data folder if given."""
        output_dir.mkdir(parents=True, exist_ok=True)
        for table, rows in self.rows.items():
            arrow_table = create_arrow_table(table, rows)
            if on_top_of:
                arrow_table = pa.concat_tables(
                    [
                        pq.read_table(f"{on_top_of}/{table.name}.parquet").cast(
                            arrow_table.schema
                        ),
                        arrow_table,
                    ]
                )
            pq.write_table(arrow_table, output_dir / f"{table.name}.parquet")
        return str(output_dir)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def read_report(report_dir: Path) -> pd.DataFrame:
    """Read a report from a folder that must contain exactly one CSV file."""
    (path,) = report_dir.glob("*.csv")
    return pd.read_csv(path)


def list_data_files(table_dir: Path) -> set[str]:
    """Return the relative paths of the Parquet files in a table's partitions."""
    return {
        str(path.relative_to(table_dir)) for path in table_dir.glob("*=*/*.parquet")
    }


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
            )
        return pa.table(connection.sql(statement))


def _normalize_column_type(column: pa.ChunkedArray) -> pa.ChunkedArray | pa.Array:
    if pa.types.is_list(column.type):
        return pa.array([str(values) for values in column.to_pylist()], pa.string())
    return column.cast(pa.string()) if pa.types.is_large_string(column.type) else column


def _to_sorted_table(table: pa.Table, column_names: list[str]) -> pa.Table:
    normalized = pa.table(
        {name: _normalize_column_type(table[name]) for name in column_names}
    )
    sort_columns = sorted(
        column_names, key=lambda name: pa.types.is_floating(normalized[name].type)
    )
    return normalized.sort_by([(name, "ascending") for name in sort_columns])


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring order. Floats are compared within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    column_names = actual.column_names
    assert sorted(column_names) == sorted(expected.column_names), set(
        column_names
    ) ^ set(expected.column_names)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual, expected = _to_sorted_table(actual, column_names), _to_sorted_table(
        expected, column_names
    )
    for name in column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, expected {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i
                for i, (a, b) in enumerate(zip(actual_col, expected_col, strict=True))
                if a != b
            )
            raise AssertionError(
                f"{name}: {actual.slice(mismatch_index, 1).to_pylist()} != {expected.slice(mismatch_index, 1).to_pylist()}"
            )
