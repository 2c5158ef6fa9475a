"""Churn labelling jobs. The rules are described in ``holdfast.operators.labels``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import labels
from holdfast.operators.activity import activity_by_day, estimate_active_customers
from holdfast.sources.readers import read_silver
from holdfast.timeline import DEFAULT_TIMELINE, Timeline


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usage events, completed orders and successful payments per customer and day."""
    return activity_by_day(read_silver(spark, data_dir))


def approximate_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each month, how many distinct customers were active in the last one, three and six months."""
    return estimate_active_customers(read_silver(spark, data_dir))


def inactive_snapshots(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """List the customer snapshots with no activity in the label horizon, and when activity resumes."""
    return labels.find_inactive_snapshots(read_silver(spark, data_dir), timeline)


def churn_labels(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Label churn for every customer snapshot: account closure, downgrade to Free with inactivity, or inactivity on Free."""
    return labels.label_snapshots(read_silver(spark, data_dir), timeline)


def legacy_churn_labels(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Label every customer snapshot using the legacy rule, which ignores customers already inactive on Free."""
    return labels.label_snapshots_legacy(read_silver(spark, data_dir), timeline)


def monthly_churn_by_rule(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Count customers who churn within the label horizon, by month and churn rule."""
    return labels.summarize_churn_by_rule(
        churn_labels(spark, data_dir, timeline), by=("snapshot_date",)
    )


def late_label_revisions(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Find labels that appeared mature at the end of their horizon but were changed by late-arriving events."""
    return labels.find_revised_labels(read_silver(spark, data_dir), timeline)
