"""Jobs that monitor features and model scores in production."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import union_by_model, is_in
from holdfast.models.bundle import CALIBRATED, STACKED
from holdfast.operators import monitoring
from holdfast.operators.cleaning import deduplicate_by_key
from holdfast.operators.screening import get_feature_columns
from holdfast.operators.sketches import MonthlySketches
from holdfast.operators.splits import select_labelled_rows
from holdfast.plans import scoring
from holdfast.session import run_concurrently
from holdfast.sources.readers import read_feature_table, read_table
from holdfast.sources.schemas import SCORE_LOG, SNAPSHOT_KEY
from holdfast.sources.workspace import resolve_output_dir
from holdfast.sources.writers import collect_partition_values, write_partitioned
from holdfast.timeline import DEFAULT_TIMELINE, Timeline


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    timeline: Timeline = DEFAULT_TIMELINE,
    out_dir: str | None = None,
) -> DataFrame:
    """Measure data drift as each feature's population stability index (PSI) for every month after training.

    If ``out_dir`` is set, sketches of the training months are stored there for reuse across runs.
    """
    features_df = read_feature_table(spark, data_dir)
    features = get_feature_columns(features_df.columns)
    sketches = None
    if out_dir:
        sketches = MonthlySketches(
            spark,
            f"{resolve_output_dir(spark, 'feature_drift', out_dir)}/sketches",
            features,
        )
    deduplicated_df = deduplicate_by_key(features_df, SNAPSHOT_KEY, features)
    return monitoring.compute_feature_psi(
        deduplicated_df, features, timeline.train, sketches
    )


def prediction_drift(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Measure prediction drift as the PSI of each month's scores against the training period."""
    return monitoring.compute_score_psi(
        read_table(spark, data_dir, SCORE_LOG).distinct(), ["model"], timeline.train
    )


def risk_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    medium: float = monitoring.PRODUCTION_THRESHOLD,
    high: float = monitoring.HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Write each scored customer's risk band, partitioned by month, and compare predicted with observed churn per band."""
    risk_bands_df = monitoring.with_risk_band(
        read_table(spark, data_dir, SCORE_LOG).distinct(), medium, high
    )
    path = f"{resolve_output_dir(spark, 'risk_segments', out_dir)}/customer_bands"
    return monitoring.summarize_bands(
        write_partitioned(risk_bands_df, path, "snapshot_date"),
        ["model", "snapshot_date"],
    )


def production_score_monitoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
    medium: float = monitoring.PRODUCTION_THRESHOLD,
    high: float = monitoring.HIGH_RISK_THRESHOLD,
    calibrated_dir: str | None = None,
    stacked_dir: str | None = None,
) -> DataFrame:
    """Report monthly drift, risk bands and observed churn for the stored predictions of both model bundles.

    ``calibrated_dir`` and ``stacked_dir`` are the output directories of the two scoring jobs, by default under
    ``out_dir``. Only months missing from them are scored. Each customer's risk band is written to ``out_dir``.
    """
    run_dir = resolve_output_dir(spark, "production_score_monitoring", out_dir)
    features_df = read_feature_table(spark, data_dir)
    months = collect_partition_values(features_df, "snapshot_date")

    def backfill_predictions(
        scoring_job: Callable[..., DataFrame], scores_dir: str
    ) -> DataFrame:
        scored_months = collect_partition_values(
            scoring.stored_predictions(spark, scores_dir), "snapshot_date"
        )
        if missing_months := sorted(set(months) - set(scored_months)):
            scoring_job(spark, data_dir, scores_dir, missing_months)
        return scoring.stored_predictions(spark, scores_dir).filter(
            is_in("snapshot_date", months)
        )

    calibrated_df, stacked_df = run_concurrently(
        spark,
        partial(
            backfill_predictions,
            scoring.monthly_scoring,
            calibrated_dir or f"{run_dir}/{CALIBRATED}",
        ),
        partial(
            backfill_predictions,
            scoring.ensemble_scoring,
            stacked_dir or f"{run_dir}/{STACKED}",
        ),
    )
    predictions_df = union_by_model(
        {CALIBRATED: calibrated_df, STACKED: stacked_df}
    ).withColumnRenamed("model", "bundle")
    risk_bands_df = monitoring.with_risk_band(predictions_df, medium, high)
    risk_bands_df = write_partitioned(
        risk_bands_df, f"{run_dir}/customer_bands", "snapshot_date"
    )
    return monitoring.summarize_predictions(
        risk_bands_df, select_labelled_rows(features_df), ["bundle"], timeline.train
    )
