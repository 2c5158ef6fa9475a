"""Daily aggregates of all event tables, stored as one row per customer and day and bucketed by customer.

Building a panel from raw events takes three shuffles: to deduplicate, to aggregate by customer and day, and to
partition by customer. They run once here. Any panel over the stored facts, for any calendar and spans, and all window
functions over it, then run within the buckets without an exchange.

Daily sums, minima and maxima are mergeable, so new events can be merged incrementally, however late they arrive.
Rows before signup and for unknown customers are excluded from panels but retained, as customer data may be corrected.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import aggregate, literal
from holdfast.operators.grid import get_customer_lifespans
from holdfast.operators.panel import (
    Measure,
    aggregate_daily_facts,
    get_scan_date_range,
    build_panel_from_days,
    with_snapshot_range,
)
from holdfast.operators.partitioning import estimate_task_count
from holdfast.sources import files
from holdfast.sources.readers import Silver
from holdfast.sources.schemas import CUSTOMERS
from holdfast.timeline import Period, shift_month

_CUSTOMER_COLUMNS = ("customer_id", "signup_date", "closed_date")
_MERGEABLE_AGGREGATES = ("sum", "min", "max")


def _get_measure_column(measure: Measure) -> str:
    """Derive a column name from the measure's definition. Measures differing only in name or span share a column."""
    definition_hash = hashlib.sha256(
        f"{measure.per_day}({measure.value})".encode()
    ).hexdigest()
    return f"{measure.source.name}_{definition_hash[:10]}"


def _estimate_initial_buckets(silver: Silver, measures: Iterable[Measure]) -> int:
    """Estimate the buckets needed to merge and sort each in memory, with the shuffle partition count as the minimum."""
    tables = [
        silver[source]
        for source in dict.fromkeys(
            [CUSTOMERS, *(measure.source for measure in measures)]
        )
    ]
    return max(
        estimate_task_count(*tables) or 1,
        int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def merge_customer_days(
    silver: Silver,
    measures: Iterable[Measure],
    buckets: int,
    existing_df: DataFrame | None,
) -> DataFrame:
    """Aggregate events by day, merge with ``existing_df`` and join the current customer dates, partitioned by bucket.

    Only the new daily rows and the customers are shuffled. Duplicates of an event must arrive in the same batch.
    """
    customers_df = silver[CUSTOMERS].select(*_CUSTOMER_COLUMNS)
    measure_columns = {measure: _get_measure_column(measure) for measure in measures}
    df = customers_df.select("customer_id")
    for source in dict.fromkeys(measure.source for measure in measure_columns):
        source_columns = {
            measure: column
            for measure, column in measure_columns.items()
            if measure.source == source
        }
        df = df.unionByName(
            aggregate_daily_facts(silver[source], source_columns),
            allowMissingColumns=True,
        )
    df, column_types = df.repartition(buckets, "customer_id"), dict(df.dtypes)
    if existing_df is not None:
        if set(existing_df.columns) != {*_CUSTOMER_COLUMNS, *column_types}:
            raise ValueError("the stored customer-days were built for other measures")
        if any(
            measure.per_day not in _MERGEABLE_AGGREGATES for measure in measure_columns
        ):
            raise ValueError("only sums and extremes can be merged into stored days")
        df = existing_df.filter("isnotnull(day)").select(*column_types).union(df)

    fact_exprs = {
        column: f"CAST({measure.per_day if existing_df is not None else 'max'}({column}) AS {column_types[column]})"
        for measure, column in measure_columns.items()
    }
    customer_dates_df = customers_df.repartition(buckets, "customer_id").distinct()
    daily_df = aggregate(df, ["customer_id", "day"], **fact_exprs).join(
        customer_dates_df, "customer_id", "left"
    )
    return daily_df.select(*_CUSTOMER_COLUMNS, "day", *fact_exprs)


@dataclass(frozen=True)
class CustomerDaysTable:
    """One version of the table. Each row has its customer's dates, and each customer has one row with a null day."""

    rows: DataFrame
    folder: str
    layout: dict[str, Any]

    @classmethod
    def store(
        cls,
        silver: Silver,
        measures: Iterable[Measure],
        folder: str,
        buckets: int | None = None,
    ) -> CustomerDaysTable:
        """Write the measures' daily facts as a new version in ``folder`` and commit it."""
        return cls.draft(silver, measures, folder, buckets).commit()

    @classmethod
    def draft(
        cls,
        silver: Silver,
        measures: Iterable[Measure],
        folder: str,
        buckets: int | None = None,
        onto: CustomerDaysTable | None = None,
    ) -> CustomerDaysTable:
        """Write a new version, merging the events with ``onto`` if given. It is not current until :meth:`commit`.

        Each bucket is read by one task and holds at most one row per customer and day, regardless of event volume.
        ``buckets`` defaults to the bucket count of ``onto``, or to an estimate from the input size on an initial load.
        """
        spark = silver[CUSTOMERS].sparkSession
        table_name = f"customer_days_{uuid.uuid4().hex}"
        measures = list(measures)
        buckets = buckets or (
            onto.layout["buckets"]
            if onto
            else _estimate_initial_buckets(silver, measures)
        )
        daily_df = merge_customer_days(
            silver, measures, buckets, onto.rows if onto else None
        )
        writer = daily_df.write.bucketBy(buckets, "customer_id").sortBy(
            "customer_id", "day"
        )
        writer.saveAsTable(
            table_name,
            format="parquet",
            path=files.qualify_path(spark, f"{folder}/{table_name}"),
        )
        layout = {
            "table": table_name,
            "buckets": buckets,
            "ddl": daily_df.schema.toNullable().toDDL(),
        }
        return cls._version(spark, folder, layout)

    def commit(self, notes: Any = None) -> CustomerDaysTable:
        """Mark this version as current and save ``notes`` with it, such as the ingestion watermark."""
        layout = self.layout | {"notes": notes}
        files.write_json(self.rows.sparkSession, f"{self.folder}/current.json", layout)
        return CustomerDaysTable(self.rows, self.folder, layout)

    @classmethod
    def current(cls, spark: SparkSession, folder: str) -> CustomerDaysTable | None:
        """Return the latest committed version in ``folder``, or None if there is none."""
        layout = files.read_json(spark, f"{folder}/current.json")
        return cls._version(spark, folder, layout) if layout else None

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> CustomerDaysTable:
        """Return the :meth:`current` version, or raise ``FileNotFoundError`` if there is none."""
        table = cls.current(spark, folder)
        if table is None:
            raise FileNotFoundError(f"no customer-days in {folder}")
        return table

    @classmethod
    def _version(
        cls, spark: SparkSession, folder: str, layout: dict[str, Any]
    ) -> CustomerDaysTable:
        """Load a version, registering it as a bucketed table in the session catalog if needed."""
        location = files.qualify_path(spark, f"{folder}/{layout['table']}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {layout['table']} ({layout['ddl']}) USING parquet "
            f"CLUSTERED BY (customer_id) SORTED BY (customer_id, day) INTO {layout['buckets']} BUCKETS "
            f"LOCATION {literal(location)}"
        )
        return cls(spark.table(layout["table"]), folder, layout)

    def panel(
        self, measures: Iterable[Measure], calendar: Period, lookback: int = 0
    ) -> DataFrame:
        """Build the same panel as ``build_snapshot_panel`` from the stored facts. Raise if any are missing."""
        measure_columns = {
            measure: _get_measure_column(measure) for measure in measures
        }
        if missing := [
            measure.name
            for measure, column in measure_columns.items()
            if column not in self.rows.columns
        ]:
            raise ValueError(
                f"the stored customer-days lack the facts for {', '.join(missing)}"
            )
        period = Period(shift_month(calendar.first, -lookback), calendar.last)
        spans = list(dict.fromkeys(m.span for m in measure_columns))
        fact_columns = list(dict.fromkeys(measure_columns.values()))

        start, end = get_scan_date_range(spans, period)
        date_filters = [
            f"day {op} {literal(bound)}"
            for op, bound in ((">=", start), ("<", end))
            if bound
        ]
        has_any_fact = " OR ".join(f"isnotnull({column})" for column in fact_columns)
        predicate = " AND ".join(
            [f"({has_any_fact})", "day >= signup_date", *date_filters]
        )
        daily_df = self.rows.select(*_CUSTOMER_COLUMNS, "day", *fact_columns).filter(
            f"day IS NULL OR {predicate}"
        )
        return build_panel_from_days(
            with_snapshot_range(get_customer_lifespans(daily_df, period), spans),
            measure_columns,
        )
