"""Tests that large event tables are aggregated over more partitions, with the same results and no extra shuffle."""

import re
from dataclasses import replace

import pytest

from holdfast.operators import partitioning
from holdfast.operators.customer_days import CustomerDaysTable
from holdfast.operators.datasets import build_temporal_dataset
from holdfast.operators.monthly import get_required_measures
from holdfast.plans.catalog import jobs
from holdfast.sources import files
from holdfast.sources.readers import read_silver
from holdfast.sources.schemas import EVENT_SOURCES, USAGE
from holdfast.timeline import DEFAULT_TIMELINE, Period
from tests.support import assert_same_rows, list_data_files, day, get_executed_plan


@pytest.mark.parametrize("name", ["daily_activity", "monthly_base_panel"])
def test_shuffle_partition_counts_scale_with_input_size(
    spark, business, tmp_path, monkeypatch, as_on_a_cluster, name
):
    for customer_id in (1, 2):
        business.customer(customer_id)
        for source in EVENT_SOURCES:
            for event_date in ("2025-01-31", "2025-01-31", "2025-02-01"):
                business.event(source, customer_id, event_date)
    data_dir = business.write(tmp_path / "with a space")
    baseline_df = jobs()[name](spark, data_dir)
    shuffle_count = get_executed_plan(baseline_df).count("Exchange")

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    monkeypatch.setattr(partitioning, "STORED_BYTES_PER_TASK", 1000)
    repartitioned_df = jobs()[name](spark, data_dir)
    plan = get_executed_plan(repartitioned_df)
    assert plan.count("Exchange") == shuffle_count
    assert_same_rows(repartitioned_df, baseline_df, tolerance=0)

    monkeypatch.setattr(partitioning, "STORED_BYTES_PER_TASK", 1)
    plan = get_executed_plan(jobs()[name](spark, data_dir))
    partition_counts = [
        int(count)
        for count in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)
    ]
    assert len(partition_counts) == shuffle_count and min(partition_counts) > 1000


def test_customer_days_bucket_count_scales_with_input_size(
    spark, business, tmp_path, monkeypatch
):
    business.customer(1)
    business.event(USAGE, 1, "2025-01-31")
    silver = read_silver(spark, business.write(tmp_path / "data"))
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    monkeypatch.setattr(
        files, "size", lambda *_: 5 * partitioning.STORED_BYTES_PER_TASK
    )
    days_table = CustomerDaysTable.store(
        silver, get_required_measures(["usage"]), str(tmp_path / "days")
    )
    assert days_table.layout["buckets"] == 10 and days_table.rows.count() == 2


def test_dataset_is_repartitioned_within_months_before_adding_feature_columns(
    spark, business, tmp_path, monkeypatch
):
    for customer_id in range(30):
        business.customer(customer_id)
        business.event(USAGE, customer_id, f"2024-{customer_id % 3 + 10}-05")
    data_dir = business.write(tmp_path)
    timeline = replace(
        DEFAULT_TIMELINE, calendar=Period(day("2024-12-01"), day("2025-01-01"))
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 5)
    stored_df = jobs()["temporal_dataset_build"](
        spark, data_dir, str(tmp_path / "out"), timeline
    )
    assert len(list_data_files(tmp_path / "out/feature_snapshots.parquet")) == 2 * 3

    silver = read_silver(spark, data_dir)
    assert_same_rows(stored_df, build_temporal_dataset(silver, timeline), tolerance=0)
    post_sort_plan, _, pre_sort_plan = get_executed_plan(
        build_temporal_dataset(silver, timeline, by_month=True)
    ).partition("Sort [snapshot_date")
    assert (
        "_rolling_" in post_sort_plan
        and "Exchange" not in post_sort_plan
        and "_rolling_" not in pre_sort_plan
    )
