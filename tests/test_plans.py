"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from holdfast.operators.datasets import build_temporal_dataset
from holdfast.operators.running import running_totals
from holdfast.operators.temporal import compute_temporal_features
from holdfast.plans.catalog import jobs
from holdfast.sources.readers import read_silver
from holdfast.sources.schemas import EVENT_SOURCES
from holdfast.sources.writers import PartitionedTable
from holdfast.timeline import DEFAULT_TIMELINE, Period
from tests.support import BusinessDataBuilder, assert_same_rows, day

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

# Operators that cross join, shuffle to a single partition, broadcast a join side or run Python UDFs.
UNSCALABLE_PLAN_PATTERNS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "SinglePartition",
    "BroadcastExchange",
    "EvalPython",
)


def _get_formatted_plan(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
            "formatted"
        )
    )


def _count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        *(
            "churn_labels",
            "late_label_revisions",
            "inactive_snapshots",
            "usage_plan_asof",
            "usage_session_windows",
        ),
    ],
)
def test_plan_has_no_unscalable_operators(spark, tiny, name):
    plan = _get_formatted_plan(jobs()[name](spark, tiny))
    assert not [operator for operator in UNSCALABLE_PLAN_PATTERNS if operator in plan]


def test_temporal_dataset_scans_usage_once_and_does_not_shuffle_wide_rows(spark, tiny):
    plan = _get_formatted_plan(
        build_temporal_dataset(read_silver(spark, tiny), DEFAULT_TIMELINE)
    )
    assert plan.count("churn_product_usage.parquet") == 1
    assert not re.search(r"hashpartitioning\([^)]*snapshot_date", plan)
    assert not [operator for operator in UNSCALABLE_PLAN_PATTERNS if operator in plan]


def test_scan_pushes_down_date_filters_and_prunes_columns(spark, tiny):
    plan = _get_formatted_plan(jobs()["support_features"](spark, tiny))
    assert "GreaterThanOrEqual(created_at" in plan and "LessThan(created_at" in plan
    assert "description" not in plan and "city" not in plan


def test_only_count_features_require_deduplication(spark, tiny):
    assert "usage_id" not in _get_formatted_plan(
        jobs()["activity_recency"](spark, tiny)
    )
    assert (
        _count_operators(
            _get_formatted_plan(jobs()["engagement_features"](spark, tiny)), "Exchange"
        )
        == 4
    )


def test_running_totals_shuffle_input_once(spark):
    df = spark.range(1000).selectExpr(
        "id % 3 AS name", "id", "1 AS amount", "id AS passenger"
    )
    exchanges = re.findall(
        r"\) Exchange\nInput .*",
        _get_formatted_plan(running_totals(df, ["name"], ["id"], ["amount"])),
    )
    assert sum("passenger" in exchange for exchange in exchanges) == 1


@pytest.fixture(scope="module")
def plain_and_by_month(spark, tmp_path_factory) -> tuple[str, str]:
    business = BusinessDataBuilder()
    base_dir = tmp_path_factory.mktemp("by_month")
    business.customer(1)
    for source in EVENT_SOURCES:
        for event_date in (
            "2024-02-01",
            "2025-12-31",
            "2026-01-01",
            "2026-06-30",
            "2026-07-01",
        ):
            business.event(source, 1, event_date)
    unpartitioned_dir = business.write(base_dir / "plain")
    jobs()["silver_build"](spark, unpartitioned_dir, str(base_dir / "silver"))
    return unpartitioned_dir, str(base_dir / "silver")


def _assert_event_partition_pruning(df) -> None:
    scans = [
        node
        for node in _get_formatted_plan(df).split("\n\n")
        if any(f"/{s.name}.parquet" in node for s in EVENT_SOURCES)
    ]
    assert len(scans) >= len(EVENT_SOURCES)
    assert all(re.search(r"PartitionFilters: \[.*month", scan) for scan in scans)


def test_single_snapshot_features_prune_month_partitions(spark, plain_and_by_month):
    july = Period(day("2026-07-01"), day("2026-07-01"))
    unpartitioned_df, partitioned_df = (
        compute_temporal_features(read_silver(spark, data_dir), july)
        for data_dir in plain_and_by_month
    )
    _assert_event_partition_pruning(partitioned_df)
    assert_same_rows(partitioned_df, unpartitioned_df)


def test_panel_refresh_prunes_month_partitions(spark, plain_and_by_month, monkeypatch):
    upserted_dfs = []
    monkeypatch.setattr(
        PartitionedTable,
        "upsert",
        lambda _, changes, keys: upserted_dfs.append(changes),
    )
    jobs()["base_panel_refresh"](spark, plain_and_by_month[1])
    _assert_event_partition_pruning(*upserted_dfs)
