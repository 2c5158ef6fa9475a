"""Jobs that compute point-in-time features for every customer snapshot, using only events strictly before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import literal, alias_expressions
from holdfast.operators import datasets, temporal, trailing
from holdfast.operators.cleaning import normalize_city_names
from holdfast.operators.grid import STATIC_FEATURES, build_customer_grid
from holdfast.operators.profiling import compare_cells
from holdfast.operators.temporal import compute_temporal_features
from holdfast.operators.trailing import compute_trailing_features
from holdfast.sources.readers import read_csv, read_silver, read_table, table_path
from holdfast.sources.schemas import CUSTOMERS, FEATURE_TABLE, SNAPSHOT_KEY
from holdfast.sources.workspace import resolve_output_dir
from holdfast.sources.writers import (
    write_prepartitioned,
    write_csv,
    write_partitioned,
    write_table,
)
from holdfast.timeline import DEFAULT_TIMELINE, Timeline

# Relative tolerance for comparing feature values between two builds.
AUDIT_TOLERANCE = 1e-6


def engagement_features(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute lag, rolling and trend features of monthly usage and active days, the strongest churn signals."""
    return compute_temporal_features(
        read_silver(spark, data_dir), timeline.calendar, temporal.ENGAGEMENT_FEATURES
    )


def spend_order_features(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute lag, rolling and trend features of monthly spend, orders and completed orders."""
    return compute_temporal_features(
        read_silver(spark, data_dir), timeline.calendar, temporal.SPEND_ORDER_FEATURES
    )


def payment_features(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute lag, rolling and trend features of monthly payment counts, failures and success rate."""
    return compute_temporal_features(
        read_silver(spark, data_dir), timeline.calendar, temporal.PAYMENT_FEATURES
    )


def support_features(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute lag and rolling features of monthly support tickets and CSAT, weighting all months equally."""
    return compute_temporal_features(
        read_silver(spark, data_dir), timeline.calendar, temporal.SUPPORT_FEATURES
    )


def plan_change_features(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Count recent downgrades, upgrades and plan changes."""
    return compute_temporal_features(
        read_silver(spark, data_dir), timeline.calendar, temporal.PLAN_CHANGE_FEATURES
    )


def marketing_features(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute lag, rolling and trend features of monthly marketing contacts and click rate."""
    return compute_temporal_features(
        read_silver(spark, data_dir), timeline.calendar, temporal.MARKETING_FEATURES
    )


def recency_features(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute days since the last usage, order, payment, ticket and downgrade of any status; 999 means never."""
    return compute_temporal_features(
        read_silver(spark, data_dir), timeline.calendar, list(temporal.RECENCY_FEATURES)
    )


def static_features(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute age, tenure and cleaned demographics at every snapshot."""
    customers_df = normalize_city_names(read_table(spark, data_dir, CUSTOMERS))
    return build_customer_grid(customers_df, timeline.calendar).selectExpr(
        *SNAPSHOT_KEY, *alias_expressions(STATIC_FEATURES)
    )


def activity_recency(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute days since the last activity, login and usage event; 999 means never."""
    return compute_trailing_features(
        read_silver(spark, data_dir), timeline.calendar, trailing.ACTIVITY_RECENCY
    )


def active_day_windows(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Count active days in the last 30, 60 and 90 days, and flag declining engagement and reactivation."""
    return compute_trailing_features(
        read_silver(spark, data_dir), timeline.calendar, trailing.ACTIVE_DAYS
    )


def usage_session_windows(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute trailing usage volume, session duration, their trends and event type diversity."""
    silver = read_silver(spark, data_dir)
    return trailing.with_event_type_diversity(
        compute_trailing_features(silver, timeline.calendar, trailing.USAGE_SESSIONS),
        silver,
    )


def order_windows(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute trailing order counts and average monthly spend to date."""
    return compute_trailing_features(
        read_silver(spark, data_dir), timeline.calendar, trailing.ORDER_WINDOWS
    )


def payment_reliability(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute each customer's payment success rate to date."""
    return compute_trailing_features(
        read_silver(spark, data_dir), timeline.calendar, trailing.PAYMENT_RELIABILITY
    )


def support_state(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute the recent ticket count, an unresolved ticket flag and average CSAT to date."""
    return compute_trailing_features(
        read_silver(spark, data_dir), timeline.calendar, trailing.SUPPORT_STATE
    )


def marketing_windows(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute the open rate and click flag for marketing messages in the last 30 days."""
    return compute_trailing_features(
        read_silver(spark, data_dir), timeline.calendar, trailing.MARKETING_WINDOWS
    )


def temporal_dataset_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Build the full training table (label, rule flags and all 379 features) and write it partitioned by month.

    ``out_dir`` can then be used as ``data_dir`` for jobs that read a feature table.
    """
    path = table_path(
        resolve_output_dir(spark, "temporal_dataset_build", out_dir), FEATURE_TABLE
    )
    dataset_df = datasets.build_temporal_dataset(
        read_silver(spark, data_dir), timeline, by_month=True
    )
    return write_prepartitioned(dataset_df, path, "snapshot_date")


def reduced_dataset_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Build the reduced training table (label and 76 hand-picked features) and write it partitioned by month."""
    path = table_path(
        resolve_output_dir(spark, "reduced_dataset_build", out_dir), FEATURE_TABLE
    )
    return write_partitioned(
        datasets.build_reduced_dataset(read_silver(spark, data_dir), timeline),
        path,
        "snapshot_date",
    )


def processed_dataset_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Build the all-numeric table of 40 trailing-window features and the label, and export it as CSV.

    Also writes the category codes for gender, city, region and tier. Returns the data read back from the CSV.
    """
    run_dir = resolve_output_dir(spark, "processed_dataset_build", out_dir)
    silver = read_silver(spark, data_dir)
    codes_df = write_table(
        datasets.build_category_codes(silver), f"{run_dir}/category_codes"
    )
    dataset_df = datasets.build_processed_dataset(silver, timeline, codes_df)
    write_csv(dataset_df, f"{run_dir}/processed_features")
    return read_csv(spark, f"{run_dir}/processed_features", dataset_df.schema)


def lookahead_audit(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Check the temporal features for look-ahead leakage.

    All features are rebuilt using only events before the first test snapshot. Up to and including that
    snapshot, every value must match the one computed from the full history.
    """
    silver = read_silver(spark, data_dir)
    cutoff = literal(timeline.test.first)
    truncated_silver = silver.map_events(
        lambda source, events_df: events_df.filter(
            f"{source.time} < cast({cutoff} AS {source.columns[source.time]})"
        )
    )
    original_df = compute_temporal_features(silver, timeline.calendar).filter(
        f"snapshot_date <= {cutoff}"
    )
    rebuilt_df = compute_temporal_features(truncated_silver, timeline.calendar).filter(
        f"snapshot_date <= {cutoff}"
    )
    return compare_cells(
        original_df, rebuilt_df, temporal.FULL_FEATURES, AUDIT_TOLERANCE
    )
