"""Tests that incremental state, bucketed customer-days and monthly sketches match a full build without recomputing it."""

import re
from datetime import datetime

import numpy as np
import pytest

from holdfast.operators import state as state_module
from holdfast.operators import trailing
from holdfast.operators.customer_days import CustomerDaysTable, merge_customer_days
from holdfast.operators.datasets import ALL_TRAILING_FEATURES
from holdfast.operators.labels import build_horizon_measures
from holdfast.operators.panel import build_snapshot_panel
from holdfast.operators.state import CustomerState
from holdfast.plans.incremental import (
    bucketed_features,
    bucketed_features_refresh,
    customer_state_rollforward,
)
from holdfast.sources.arrivals import INITIAL_BOOKMARK, newly_loaded
from holdfast.sources.readers import create_local_dataframe, read_silver
from holdfast.sources.schemas import CUSTOMERS, ORDERS, PAYMENTS, TICKETS, USAGE
from holdfast.timeline import Period
from tests.support import assert_same_rows, day, get_executed_plan

JUNE, JULY, AUGUST, SEPTEMBER = (day(f"2026-0{month}-01") for month in range(6, 10))


def test_state_processes_late_and_early_events_exactly_once_after_failure(
    spark, business, tmp_path, monkeypatch
):
    business.customer(1, "2026-03-10")
    business.event(USAGE, 1, "2026-03-09")
    business.event(USAGE, 2, "2026-05-31")
    business.event(USAGE, 1, "2026-05-22", loaded_at="2026-07-01T23:59:59")
    business.event(ORDERS, 1, "2026-04-02", copies=2, amount="30", status="completed")
    business.event(
        ORDERS, 1, "2026-07-01", amount="70", status="completed", loaded_at="2026-05-05"
    )
    business.event(PAYMENTS, 1, "2026-04-02", status="success", loaded_at="2026-08-20")
    business.event(TICKETS, 1, "2026-05-20", csat_score=4, resolved_at="2026-07-01")
    data_dir = business.write(tmp_path / "data")
    output_dir = str(tmp_path / "out")

    def write_then_fail_in_july(features_df, *args, **kwargs):
        original_write(features_df, *args, **kwargs)
        if features_df.first().snapshot_date == JULY:
            raise InterruptedError

    original_write = state_module.write_partitioned
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(state_module, "write_partitioned", write_then_fail_in_july)
        customer_state_rollforward(spark, data_dir, output_dir)
    assert [
        row.snapshot_date
        for row in CustomerState(spark, output_dir).features().collect()
    ] == [JUNE]
    expected = [
        (1, JUNE, 999, 60, 999, 12, 999, 10.0, None, 1, 4.0),
        (1, JULY, 40, 90, 999, 42, 999, 7.5, None, 1, 4.0),
        (1, AUGUST, 71, 31, 121, 73, 999, 20.0, 1.0, 0, 4.0),
    ]
    assert (
        sorted(
            map(
                tuple, customer_state_rollforward(spark, data_dir, output_dir).collect()
            )
        )
        == expected
    )

    # The next run must not depend on processed events (the orders are deleted) or double-count the first payment.
    business.rows[ORDERS].clear()
    business.event(PAYMENTS, 1, "2026-03-15", status="failed", loaded_at="2026-08-21")
    customer_state_rollforward(
        spark, business.write(tmp_path / "data"), output_dir, months=[SEPTEMBER]
    )
    state = CustomerState(spark, output_dir)
    expected.append((1, SEPTEMBER, 102, 62, 152, 104, 999, 100 / 6, 0.5, 0, 4.0))
    assert sorted(map(tuple, state.features().collect())) == expected
    with pytest.raises(ValueError, match="after those of the finished runs"):
        state.advance(day("2026-05-01"), None, {})


def test_state_rejects_trailing_window_features(spark, tmp_path):
    with pytest.raises(ValueError, match="whole history"):
        CustomerState(spark, str(tmp_path), trailing.ORDER_WINDOWS)


def test_incremental_read_scans_only_new_and_late_partitions(spark, tmp_path):
    def append_and_read(*rows):
        rows = [
            (event_id, datetime.fromisoformat(loaded_at), day(month))
            for event_id, loaded_at, month in rows
        ]
        create_local_dataframe(spark, rows, ddl).write.partitionBy("month").parquet(
            str(tmp_path), mode="append"
        )
        return spark.read.schema(ddl).parquet(str(tmp_path))

    ddl = "id int, loaded_at timestamp_ntz, month date"
    initial_rows = [
        (1, "2026-03-05", "2026-03-01"),
        (2, "2026-04-05", "2026-04-01"),
        (3, "2026-05-05", "2026-05-01"),
    ]
    batch_df, bookmark = newly_loaded(
        append_and_read(*initial_rows, (4, "2026-06-09", "2026-05-01")),
        INITIAL_BOOKMARK,
        datetime(2026, 6, 1),
    )
    assert sorted(row.id for row in batch_df.collect()) == [1, 2, 3]

    for path in tmp_path.glob("month=2026-03-01/*.parquet"):
        path.write_bytes(b"deliberately corrupted for the test")
    events_df = append_and_read(
        (5, "2026-06-20", "2026-04-01"), (6, "2026-06-21", "2026-06-01")
    )
    batch_df, bookmark = newly_loaded(events_df, bookmark)
    assert sorted(row.id for row in batch_df.collect()) == [4, 5, 6]
    assert len(bookmark.finished) == 4
    empty_df, next_bookmark = newly_loaded(events_df, bookmark)
    assert empty_df.collect() == [] and next_bookmark == bookmark


def test_bucketed_features_avoid_shuffle_even_in_new_catalog(
    spark, awkward, tmp_path, as_on_a_cluster
):
    bucketed_features(spark, awkward, str(tmp_path), features=["usage"])
    (table_dir,) = tmp_path.glob("customer_days_*")
    assert len(list(table_dir.glob("*.parquet"))) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    spark.sql(f"DROP TABLE {table_dir.name}")

    plan = get_executed_plan(
        bucketed_features(spark, "no events here", days_dir=str(tmp_path))
    )
    assert "Bucketed: true" in plan and not re.search("Exchange|Join", plan)

    days_table = CustomerDaysTable.open(spark, str(tmp_path))
    period = Period(day("2025-03-01"), day("2025-05-01"))
    expected_df = build_snapshot_panel(
        read_silver(spark, awkward), ALL_TRAILING_FEATURES.measures, period, 2
    )
    assert_same_rows(
        days_table.panel(ALL_TRAILING_FEATURES.measures, period, 2),
        expected_df,
        tolerance=0,
    )
    with pytest.raises(ValueError, match="lack the facts"):
        days_table.panel(build_horizon_measures(30), period)


def test_new_events_are_merged_without_shuffling_stored_customer_days(
    spark, tiny, tmp_path, as_on_a_cluster
):
    silver = read_silver(spark, tiny)
    measures = trailing.ORDER_WINDOWS.measures
    days_table = CustomerDaysTable.store(silver, measures, str(tmp_path), buckets=3)
    baseline_plan, merge_plan = (
        get_executed_plan(merge_customer_days(silver, measures, 3, stored_df))
        for stored_df in (None, days_table.rows)
    )
    assert "Bucketed: true" in merge_plan and merge_plan.count(
        "Exchange"
    ) == baseline_plan.count("Exchange")
    with pytest.raises(ValueError, match="other measures"):
        CustomerDaysTable.draft(
            silver, ALL_TRAILING_FEATURES.measures, str(tmp_path), onto=days_table
        )


def test_refresh_processes_late_events_and_customers_exactly_once_after_failure(
    spark, business, tmp_path, monkeypatch
):
    def run_refresh(*months):
        data_dir = business.write(tmp_path / "data")
        features = ["usage", "usage_lag_1", "active_days_lag_1"]
        features_df = bucketed_features_refresh(
            spark, data_dir, str(tmp_path / "out"), features=features, months=months
        )
        return sorted(map(tuple, features_df.collect()))

    def fail_commit(*_):
        raise InterruptedError

    business.customer(1)
    business.customer(3)
    business.event(USAGE, 1, "2026-06-10", copies=2)
    business.event(USAGE, 2, "2026-06-11")
    expected_july = [(1, JULY, 1, 0, 0), (3, JULY, 0, 0, 0)]
    assert run_refresh(JULY) == expected_july

    # Delete the processed events, close customer 3, add customer 2 and add a late event for an already stored day.
    business.rows[USAGE].clear()
    business.rows[CUSTOMERS][1]["closed_date"] = "2026-07-15"
    business.customer(2)
    business.event(USAGE, 1, "2026-06-10", loaded_at="2026-07-20")
    business.event(USAGE, 1, "2026-07-21")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CustomerDaysTable, "commit", fail_commit)
        run_refresh(AUGUST)
    assert run_refresh(JULY, AUGUST) == sorted(
        [*expected_july, (1, AUGUST, 1, 2, 1), (2, AUGUST, 0, 1, 1)]
    )
    with pytest.raises(ValueError, match="after those of the finished runs"):
        run_refresh(JUNE)
