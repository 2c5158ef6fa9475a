"""Tests for feature values against hand-computed results and for point-in-time correctness."""

import pytest

from holdfast.operators import datasets, temporal, trailing
from holdfast.operators.grid import STATIC_FEATURES, derive_snapshot_calendar
from holdfast.operators.labels import LABEL_COLUMNS
from holdfast.operators.screening import column_role, get_feature_columns
from holdfast.plans import snapshots
from holdfast.sources.readers import read_silver
from holdfast.sources.schemas import USAGE
from holdfast.timeline import DEFAULT_TIMELINE, Period, Timeline
from tests.support import assert_same_rows, day


def test_feature_set_sizes():
    assert len(set(temporal.FULL_FEATURES)) == 379
    assert len({*temporal.REDUCED_FEATURES, *STATIC_FEATURES}) == 76
    assert len(set(datasets.PROCESSED_FEATURES)) == 40
    assert get_feature_columns(temporal.FULL_FEATURES) == list(temporal.FULL_FEATURES)


def test_features_map_to_their_base_variables():
    names = (
        "payment_success_rate_lag_1",
        "payment_success_lag_1",
        "payment_count",
        "days_since_last_order",
    )
    variables = ["payment_success_rate", "payment_success", "payment_count", "recency"]
    assert list(map(temporal.variable_of, names)) == variables
    with pytest.raises(ValueError, match="usage_lag_9"):
        temporal.TemporalFeatures(["usage_lag_9"])


def test_column_roles_are_inferred_from_names():
    names = (
        "usage_lag_1",
        "future_spend",
        "spend_future",
        "Future_spend",
        "Tickets_Closed",
        "closed_date",
    )
    assert list(map(column_role, names)) == [
        "feature",
        "future",
        "future",
        "suspect",
        "suspect",
        "meta",
    ]
    assert set(map(column_role, LABEL_COLUMNS)) == {"meta"}


def test_temporal_transforms_match_expected_values(spark, business, tmp_path):
    business.customer(1, "2025-01-02")
    for month, event_count in (("01", 4), ("03", 6), ("04", 2), ("05", 9)):
        for _ in range(event_count):
            business.event(USAGE, 1, f"2025-{month}-02", copies=2)
    names = [f"usage{suffix}" for suffix in temporal.TRANSFORMS] + [
        "days_since_last_usage",
        "days_since_last_order",
    ]
    features_df = temporal.compute_temporal_features(
        read_silver(spark, business.write(tmp_path)), DEFAULT_TIMELINE.calendar, names
    )
    rows = {str(row.snapshot_date): row for row in features_df.collect()}

    expected = {
        "usage": 2,
        "usage_lag_1": 6,
        "usage_lag_2": 0,
        "usage_lag_3": 4,
        "usage_rolling_sum_3m": 8,
        "usage_rolling_mean_3m": 8 / 3,
        "usage_rolling_std_3m": 3.055050,
        "usage_rolling_min_3m": 0,
        "usage_rolling_max_3m": 6,
        "usage_rolling_std_1m": 0,
        "usage_rolling_mean_6m": 12 / 5,
        "usage_change_1m": -4,
        "usage_pct_change_1m": -2 / 3,
        "usage_slope_3m": 1,
        "days_since_last_usage": 29,
        "days_since_last_order": 999,
    }
    assert {name: rows["2025-05-01"][name] for name in expected} == pytest.approx(
        expected
    )
    assert rows["2025-04-01"].usage_pct_change_1m == pytest.approx(6_000_000)
    assert (
        rows["2025-01-01"].usage_lag_1,
        rows["2025-01-01"].usage_rolling_std_6m,
    ) == (None, 0.0)


def test_snapshot_is_independent_of_future_events_and_calendar_range(spark, awkward):
    silver = read_silver(spark, awkward)
    snapshot = day("2025-03-01")
    history = silver.map_events(
        lambda source, events_df: events_df.filter(
            f"date({source.time}) < '{snapshot}'"
        )
    )
    feature_group = trailing.combine(
        [trailing.ACTIVITY_RECENCY, trailing.ACTIVE_DAYS, trailing.ORDER_WINDOWS]
    )
    expected_df = trailing.compute_trailing_features(
        silver, DEFAULT_TIMELINE.calendar, feature_group
    ).filter(f"snapshot_date = '{snapshot}'")
    assert_same_rows(
        trailing.compute_trailing_features(
            history, Period(snapshot, snapshot), feature_group
        ),
        expected_df,
    )


def test_snapshot_calendar_requires_history_and_full_label_horizon(
    spark, business, tmp_path
):
    assert (
        derive_snapshot_calendar(day("2023-07-01"), day("2026-08-31"), 30)
        == DEFAULT_TIMELINE.calendar
    )
    assert derive_snapshot_calendar(day("2023-07-02"), day("2026-08-30"), 30) == Period(
        day("2023-09-01"), day("2026-07-01")
    )
    assert snapshots.snapshot_calendar(
        spark, business.write(tmp_path / "empty")
    ).isEmpty()
    business.customer(1)
    assert snapshots.snapshot_calendar(
        spark, business.write(tmp_path / "one_day")
    ).isEmpty()


def test_splits_must_be_month_aligned_and_non_overlapping():
    with pytest.raises(ValueError, match="first day"):
        Timeline(test=Period(day("2026-03-01"), day("2026-06-30")))
    with pytest.raises(ValueError, match="overlap"):
        Timeline(validation=DEFAULT_TIMELINE.train)
