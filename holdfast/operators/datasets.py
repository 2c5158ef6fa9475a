"""Builders for the three labelled training datasets: full (379 features), reduced (76) and processed (40).

Each derives its features and label from a single panel, so the events are aggregated only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.sql import with_columns, alias_expressions
from holdfast.operators import trailing
from holdfast.operators.categories import encode, encode_categories
from holdfast.operators.cleaning import normalize_city_names
from holdfast.operators.grid import DEMOGRAPHICS, STATIC_FEATURES
from holdfast.operators.labels import (
    LABEL_COLUMNS,
    build_horizon_measures,
    legacy_label_columns,
    with_labels,
)
from holdfast.operators.panel import Measure, build_snapshot_panel
from holdfast.operators.partitioning import repartition_by_month, estimate_task_count
from holdfast.operators.temporal import REDUCED_FEATURES, TemporalFeatures
from holdfast.sources.readers import Silver
from holdfast.sources.schemas import (
    CUSTOMERS,
    LABEL,
    SNAPSHOT_KEY,
    SOURCES,
    SUBSCRIPTIONS,
)
from holdfast.timeline import Timeline

# The 40 features of the processed dataset, in column order.
PROCESSED_FEATURES = (
    *trailing.ACTIVITY_RECENCY.columns,
    *trailing.ACTIVE_DAYS.columns,
    *trailing.USAGE_SESSIONS.columns,
    "event_type_diversity_30d",
    *trailing.ORDER_WINDOWS.columns,
    *trailing.PAYMENT_RELIABILITY.columns,
    "age",
    *DEMOGRAPHICS,
    "tenure_days",
    *trailing.PLAN_FEATURES,
    *trailing.SUPPORT_STATE.columns,
    *trailing.MARKETING_WINDOWS.columns,
)

ALL_TRAILING_FEATURES = trailing.combine(
    [
        trailing.ACTIVITY_RECENCY,
        trailing.ACTIVE_DAYS,
        trailing.USAGE_SESSIONS,
        trailing.ORDER_WINDOWS,
        trailing.PAYMENT_RELIABILITY,
        trailing.SUPPORT_STATE,
        trailing.MARKETING_WINDOWS,
    ]
)


def _build_labelled_panel(
    silver: Silver, timeline: Timeline, measures: Sequence[Measure], lookback: int
) -> DataFrame:
    horizon_days = timeline.horizon_days
    panel_df = build_snapshot_panel(
        silver,
        [*measures, *build_horizon_measures(horizon_days)],
        timeline.calendar,
        lookback,
    )
    return with_columns(
        with_labels(panel_df, silver, horizon_days),
        **legacy_label_columns(horizon_days),
    )


def _get_demographics(silver: Silver) -> DataFrame:
    return normalize_city_names(
        silver[CUSTOMERS].select("customer_id", "birth_date", *DEMOGRAPHICS)
    )


def build_temporal_dataset(
    silver: Silver,
    timeline: Timeline,
    label_columns: Sequence[str] = LABEL_COLUMNS,
    by_month: bool = False,
) -> DataFrame:
    """Build a dataset with the snapshot key, ``label_columns`` (v1 or v2) and all 379 temporal features.

    ``by_month`` repartitions the rows for a write partitioned by month. The shuffle and sort run before the features
    are computed, while the rows are less than a third of their final width.
    """
    features = TemporalFeatures()
    panel_df = _build_labelled_panel(
        silver, timeline, features.measures, features.lookback
    )
    df = features.with_histories(panel_df, timeline.calendar)
    if by_month:
        df = repartition_by_month(
            df,
            timeline.calendar,
            estimate_task_count(*(silver[source] for source in SOURCES)),
        )
    return features.from_histories(df, keep=(*SNAPSHOT_KEY, *label_columns))


def build_reduced_dataset(silver: Silver, timeline: Timeline) -> DataFrame:
    """Build a dataset with the snapshot key, the label, and 66 window, five recency and five static features."""
    features = TemporalFeatures(REDUCED_FEATURES)
    panel_df = _build_labelled_panel(
        silver, timeline, features.measures, features.lookback
    )
    passthrough_exprs = (*SNAPSHOT_KEY, LABEL, *alias_expressions(STATIC_FEATURES))
    df = features.select(
        panel_df.join(_get_demographics(silver), "customer_id"),
        timeline.calendar,
        passthrough_exprs,
    )
    return df.selectExpr(*SNAPSHOT_KEY, LABEL, *REDUCED_FEATURES, *STATIC_FEATURES)


def build_category_codes(silver: Silver) -> DataFrame:
    """Build integer codes for the processed dataset's four categorical columns. Nulls are not encoded."""
    tiers_df = silver[SUBSCRIPTIONS].selectExpr("plan_tier AS subscription_tier")
    column_sources = dict.fromkeys(DEMOGRAPHICS, _get_demographics(silver)) | {
        "subscription_tier": tiers_df
    }
    return encode_categories(column_sources).filter("category IS NOT NULL")


def build_processed_dataset(
    silver: Silver, timeline: Timeline, codes_df: DataFrame
) -> DataFrame:
    """Build a dataset with the snapshot key, label and 40 numeric features, encoding categories with ``codes_df``."""
    customers_df = _get_demographics(silver)
    for column in DEMOGRAPHICS:
        customers_df = encode(customers_df, codes_df, column)
    panel_df = _build_labelled_panel(
        silver, timeline, ALL_TRAILING_FEATURES.measures, trailing.LOOKBACK_MONTHS
    ).join(customers_df, "customer_id")
    feature_exprs = {
        **ALL_TRAILING_FEATURES.columns,
        **trailing.PLAN_FEATURES,
        **STATIC_FEATURES,
    }
    df = panel_df.selectExpr(
        *SNAPSHOT_KEY, LABEL, *alias_expressions(feature_exprs)
    ).filter(timeline.calendar.holds())
    df = encode(
        trailing.with_event_type_diversity(df, silver), codes_df, "subscription_tier"
    )
    df = df.withColumnRenamed("customer_tenure", "tenure_days")
    return df.selectExpr(*SNAPSHOT_KEY, LABEL, *PROCESSED_FEATURES)
