"""Streaming jobs that incrementally update a persisted result after each micro-batch.

Each job processes all available input and returns the persisted result. Rerunning with the same ``out_dir``
resumes from the last checkpoint. Source tables are streamed from ``inbox_dir`` if set, otherwise from ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.bundle import CALIBRATED
from holdfast.operators.activity import activity_events
from holdfast.plans.scoring import open_bundle
from holdfast.sources.readers import (
    Silver,
    read_feature_table,
    read_table,
    require_columns,
    table_path,
)
from holdfast.sources.schemas import (
    CUSTOMERS,
    FEATURE_TABLE,
    LANDING,
    SCORE_LOG,
    SNAPSHOT_KEY,
    USAGE,
    Table,
)
from holdfast.sources.workspace import resolve_output_dir
from holdfast.streaming import sinks
from holdfast.streaming.runner import BACKFILL_BATCHES, read_backfill_stream, start


def _run_stream_to_completion(
    stream: DataFrame, sink: sinks.Sink, job_dir: str
) -> DataFrame:
    start(stream, sink.apply, job_dir).awaitTermination()
    return sink.read()


def stream_usage_to_silver(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Ingest usage events into the month-partitioned Silver table exactly once, including late-arriving events."""
    job_dir = resolve_output_dir(spark, "stream_usage_to_silver", out_dir)
    sink = sinks.SilverEvents(spark, USAGE, table_path(job_dir, USAGE.name))
    return _run_stream_to_completion(
        read_backfill_stream(spark, inbox_dir or data_dir, USAGE, batches),
        sink,
        job_dir,
    )


def stream_customer_upserts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Upsert a stream of raw signups, relocations and closures into the customer table."""
    job_dir = resolve_output_dir(spark, "stream_customer_upserts", out_dir)
    sink = sinks.CustomerTable(read_table(spark, data_dir, CUSTOMERS), job_dir)
    return _run_stream_to_completion(
        read_backfill_stream(spark, inbox_dir or data_dir, LANDING, batches),
        sink,
        job_dir,
    )


def stream_monthly_usage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Maintain every customer's monthly usage count and active days as events arrive."""
    job_dir = resolve_output_dir(spark, "stream_monthly_usage", out_dir)
    return _run_stream_to_completion(
        read_backfill_stream(spark, inbox_dir or data_dir, USAGE, batches),
        sinks.MonthlyUsage(spark, job_dir),
        job_dir,
    )


def stream_last_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Track each customer's last activity across three event streams and flag those inactive for 30 days."""
    job_dir = resolve_output_dir(spark, "stream_last_activity", out_dir)
    events = activity_events(
        Silver(
            lambda source: read_backfill_stream(
                spark, inbox_dir or data_dir, source, batches
            )
        )
    )
    return _run_stream_to_completion(
        events, sinks.LastActivity(spark, job_dir), job_dir
    )


def stream_current_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
    inbox_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Score incoming feature rows with the calibrated bundle and maintain each customer's current risk."""
    job_dir = resolve_output_dir(spark, "stream_current_risk", out_dir)
    bundle = open_bundle(spark, data_dir, CALIBRATED, bundle_dir)
    features_df = read_feature_table(spark, data_dir)
    require_columns(features_df, bundle.features, FEATURE_TABLE)
    dtypes = dict(features_df.dtypes)
    table = Table(
        FEATURE_TABLE,
        {name: dtypes[name] for name in (*SNAPSHOT_KEY, *bundle.features)},
    )
    stream = read_backfill_stream(spark, inbox_dir or data_dir, table, batches)
    return _run_stream_to_completion(
        stream, sinks.CurrentRisk(spark, job_dir, bundle), job_dir
    )


def stream_score_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Monitor the score log stream: volume, invalid scores, histogram and running quality per model and month."""
    job_dir = resolve_output_dir(spark, "stream_score_monitor", out_dir)
    stream = read_backfill_stream(spark, inbox_dir or data_dir, SCORE_LOG, batches)
    return _run_stream_to_completion(
        stream, sinks.ScoreMonitor(spark, job_dir), job_dir
    )
