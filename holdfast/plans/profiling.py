"""Jobs that profile and validate a stored feature table before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import with_columns
from holdfast.operators import profiling
from holdfast.operators.diagnostics import compute_univariate_auc
from holdfast.operators.screening import get_candidate_columns, get_feature_columns
from holdfast.operators.splits import select_labelled_rows, split_name_sql
from holdfast.sources.readers import read_feature_table
from holdfast.sources.workspace import resolve_output_dir
from holdfast.sources.writers import write_report
from holdfast.timeline import DEFAULT_TIMELINE, Timeline


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feature table's size, time range, customers and label distribution."""
    return profiling.table_profile(read_feature_table(spark, data_dir))


def feature_column_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen columns by name to separate usable features from potential label leakage."""
    return profiling.column_screen(read_feature_table(spark, data_dir))


def split_summary(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Split the feature table by time and report each split's size, churn rate and class weight."""
    return profiling.summarize_splits(read_feature_table(spark, data_dir), timeline)


def snapshot_distribution(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Report row counts, label counts and churn rate per snapshot month, and write the report as CSV."""
    report_df = profiling.summarize_snapshots(
        read_feature_table(spark, data_dir), timeline
    )
    return write_report(
        report_df,
        f"{resolve_output_dir(spark, 'snapshot_distribution', out_dir)}/report",
        ["snapshot_date"],
    )


def missing_value_counts(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Count null, NaN and infinite values per feature and split; months outside all splits are reported as ``none``."""
    features_df = read_feature_table(spark, data_dir)
    with_split_df = with_columns(
        features_df, split=split_name_sql(timeline, otherwise="none")
    )
    return profiling.missing_counts(
        with_split_df, get_feature_columns(features_df.columns), by=["split"]
    )


def feature_quality_report(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Check the feature table for duplicate or null keys, month gaps, invalid labels and infinite values."""
    features_df = read_feature_table(spark, data_dir)
    return profiling.quality_checks(
        features_df, get_feature_columns(features_df.columns), timeline.maturity_cutoff
    )


def single_feature_leak_scan(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Check each candidate column for label leakage using its univariate AUC on the training split."""
    train_df = read_feature_table(spark, data_dir).filter(timeline.covers("train"))
    candidate_columns = get_candidate_columns(train_df.columns)
    return compute_univariate_auc(
        select_labelled_rows(train_df, candidate_columns), candidate_columns
    )
