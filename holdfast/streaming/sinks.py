"""Streaming sinks that merge micro-batches into stored tables.

Duplicates and late rows can arrive after any delay, so no watermark could safely evict their ids from a state
store. The stored tables hold the state instead. Every merge is idempotent and order-independent, so the result
is unaffected by arrival order, batch size or restarts. Writes are proportional to the batch size, and
deduplication scans only the files that a key index cannot prune.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.functions.sql import aggregate, with_columns, literal
from holdfast.models.bundle import ModelBundle
from holdfast.operators.activity import ACTIVITIES
from holdfast.operators.cleaning import latest_versions, with_month
from holdfast.operators.landing import (
    VERSION_COLUMNS,
    split_valid_and_invalid,
    with_null_version,
)
from holdfast.operators.monitoring import (
    PRODUCTION_THRESHOLD,
    compute_score_health,
    aggregate_score_stats,
)
from holdfast.sources.key_index import KeyIndex
from holdfast.sources.schemas import CUSTOMERS, SCORE_LOG, SNAPSHOT_KEY, USAGE, Source
from holdfast.sources.workspace import materialize
from holdfast.sources.writers import PartitionedTable, write_partitioned
from holdfast.streaming.layers import INITIAL_BATCH_ID, LayeredTable

INACTIVITY_DAYS = 30

_LAST_DATE_COLUMNS = {
    f"last_{activity.kind}_date": activity.kind for activity in ACTIVITIES
}


def _open(
    spark: SparkSession, path: str, ddl: str, partition_col: str
) -> PartitionedTable:
    return PartitionedTable.open(spark, path, StructType.fromDDL(ddl), partition_col)


class Sink(ABC):
    """Base class for sinks that merge micro-batches into a stored result."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch idempotently."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current stored result."""


class SilverEvents(Sink):
    """Appends deduplicated events to a Silver table partitioned by event month."""

    def __init__(self, spark: SparkSession, source: Source, path: str):
        self._source = source
        self._table = _open(spark, path, f"{source.ddl}, month date", "month")
        self._index = KeyIndex(self._table, [source.key])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.append(self._index.unseen(with_month(batch_df, self._source)))

    def read(self) -> DataFrame:
        return self._table.read()


class _MonthlySummarySink(Sink):
    """Tracks seen keys by month and incrementally aggregates each batch's new rows."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        ddl: str,
        keys: list[str],
        month: str,
    ):
        self._seen = _open(spark, f"{output_dir}/seen", ddl, month)
        self._index = KeyIndex(self._seen, keys)
        self._tallies = LayeredTable(
            spark,
            f"{output_dir}/tallies",
            self._tally(self._seen.read([])).schema,
            self._add_up,
        )

    @abstractmethod
    def _tally(self, df: DataFrame) -> DataFrame:
        """Compute partial aggregates from deduplicated rows."""

    @abstractmethod
    def _add_up(self, partials_df: DataFrame) -> DataFrame:
        """Merge per-batch partial aggregates into totals."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Write aggregates before keys: once a key is stored, a retry would drop its row as a duplicate.
        new_df = materialize(
            self._index.unseen(batch_df.select(*self._seen.schema.names))
        )
        self._tallies.add(self._tally(new_df), batch_id)
        self._seen.append(new_df)


class MonthlyUsage(_MonthlySummarySink):
    """Tracks event count, active days (stored as a bitmask) and last event date per customer and month."""

    def __init__(self, spark: SparkSession, output_dir: str):
        ddl = "usage_id string, customer_id bigint, event_date date, month date"
        super().__init__(spark, output_dir, ddl, [USAGE.key], "month")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(with_month(batch_df, USAGE), batch_id)

    def _tally(self, df: DataFrame) -> DataFrame:
        return self._add_up(
            with_columns(
                df, usage="1L", days="shiftleft(1L, day(event_date))", last="event_date"
            )
        )

    def _add_up(self, partials_df: DataFrame) -> DataFrame:
        return aggregate(
            partials_df,
            ["customer_id", "month"],
            usage="sum(usage)",
            days="bit_or(days)",
            last="max(last)",
        )

    def read(self) -> DataFrame:
        count_exprs = ("usage", "bit_count(days) AS active_days")
        return self._tallies.read().selectExpr(
            "customer_id", "month", *count_exprs, "last AS last_event_date"
        )


class ScoreMonitor(_MonthlySummarySink):
    """Tracks the score log's volume, histogram and running quality metrics per model and month."""

    _BY = ("model", "snapshot_date")

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        threshold: float = PRODUCTION_THRESHOLD,
    ):
        self._threshold = threshold
        super().__init__(
            spark, output_dir, SCORE_LOG.ddl, [*SNAPSHOT_KEY, "model"], "snapshot_date"
        )

    def _tally(self, df: DataFrame) -> DataFrame:
        return aggregate_score_stats(df, self._BY, self._threshold)

    def _add_up(self, partials_df: DataFrame) -> DataFrame:
        return aggregate(
            partials_df,
            self._BY,
            **{name: f"sum({name})" for name in partials_df.drop(*self._BY).columns},
        )

    def read(self) -> DataFrame:
        return compute_score_health(self._tallies.read(), self._BY)


class CustomerTable(Sink):
    """Upserts raw landing records into the customer table. Invalid records are written to ``quarantine``."""

    def __init__(self, customers: DataFrame, output_dir: str):
        initial_df = with_null_version(customers, CUSTOMERS)
        deduplicate = partial(
            latest_versions, keys=[CUSTOMERS.key], order=VERSION_COLUMNS
        )
        self._quarantine = f"{output_dir}/quarantine"
        self._table = LayeredTable(
            customers.sparkSession,
            f"{output_dir}/customers",
            initial_df.schema,
            deduplicate,
        )
        self._table.add(initial_df, INITIAL_BATCH_ID)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df, invalid_df = split_valid_and_invalid(batch_df, CUSTOMERS)
        self._table.add(valid_df, batch_id)
        write_partitioned(
            with_columns(invalid_df, batch_id=literal(batch_id)),
            self._quarantine,
            "batch_id",
            keep_others=True,
        )

    def read(self) -> DataFrame:
        return self._table.read().select(*CUSTOMERS.columns, "landing_id")


def _create_customer_state_table(
    spark: SparkSession, path: str, ddl: str, agg_exprs: dict[str, str]
) -> LayeredTable:
    """Create a table with one row per customer, merged by idempotent, order-independent aggregates."""
    schema = StructType.fromDDL(f"customer_id bigint, {ddl}")
    return LayeredTable(
        spark, path, schema, lambda df: aggregate(df, ["customer_id"], **agg_exprs)
    )


class LastActivity(Sink):
    """Tracks each customer's latest activity date by kind, from batches of ``activity.activity_events``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        ddl = ", ".join(f"{column} date" for column in _LAST_DATE_COLUMNS)
        agg_exprs = {column: f"max({column})" for column in _LAST_DATE_COLUMNS}
        self._table = _create_customer_state_table(
            spark, f"{output_dir}/last_activity", ddl, agg_exprs
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = {
            name: f"max(if(kind = {literal(kind)}, activity_date, NULL))"
            for name, kind in _LAST_DATE_COLUMNS.items()
        }
        self._table.add(aggregate(batch_df, ["customer_id"], **agg_exprs), batch_id)

    def read(self) -> DataFrame:
        """Compute idle days at read time, because they depend on the latest activity across all customers."""
        df = with_columns(
            self._table.read(),
            last_activity_date=f"greatest({', '.join(_LAST_DATE_COLUMNS)})",
        )
        as_of_date = df.selectExpr("max(last_activity_date)").first()[0]
        idle_days = f"datediff({literal(as_of_date)}, last_activity_date)"
        return with_columns(
            df,
            idle_days=idle_days,
            **{f"inactive_{INACTIVITY_DAYS}d": f"{idle_days} >= {INACTIVITY_DAYS}"},
        )


class CurrentRisk(Sink):
    """Tracks each customer's latest score. Scored and flagged months are stored as sets to avoid double counting."""

    def __init__(self, spark: SparkSession, output_dir: str, bundle: ModelBundle):
        self._bundle = bundle
        ddl = "latest struct<snapshot_date: date, p: double, prediction: int>, scored array<date>, flagged array<date>"
        month_aggs = {
            name: f"array_distinct(flatten(collect_list({name})))"
            for name in ("scored", "flagged")
        }
        self._table = _create_customer_state_table(
            spark,
            f"{output_dir}/current_risk",
            ddl,
            {"latest": "max(latest)", **month_aggs},
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = aggregate(
            self._bundle.score(batch_df),
            ["customer_id"],
            latest="max(struct(snapshot_date, p, prediction))",
            scored="collect_set(snapshot_date)",
            flagged="collect_set(if(prediction = 1, snapshot_date, NULL))",
        )
        self._table.add(updates_df, batch_id)

    def read(self) -> DataFrame:
        count_exprs = (
            "bigint(size(scored)) AS snapshots_scored",
            "bigint(size(flagged)) AS times_flagged",
        )
        return self._table.read().selectExpr("customer_id", "latest.*", *count_exprs)
