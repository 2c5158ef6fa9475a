"""Test ``pyspark.ml`` stages: standalone use, use with built-in stages, persistence and resuming interrupted fits."""

import threading

import numpy as np
import pandas as pd
import pytest
from holdfast.models.fit_store import FitStore
from holdfast.models.task_sizes import MAX_VALUES_PER_TASK, task_count
from holdfast.sources.readers import create_local_dataframe
from tests.support import day

KEY_COLUMNS = ["customer_id", "snapshot_date"]


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 2))
    y = x[:, 0] + rng.normal(scale=0.5, size=600) > 0.5
    rows = [
        (i, day("2025-01-01"), *x[i].tolist(), int(y[i]), i >= 400) for i in range(600)
    ]
    schema = "customer_id bigint, snapshot_date date, a double, b double, label int, later boolean"
    return create_local_dataframe(spark, rows, schema)


def test_fit_store_caches_by_data_and_settings(spark, tmp_path):
    store = FitStore(str(tmp_path))
    df = spark.range(6)
    fit_ids = iter(range(1, 9))
    cases = [
        (df, "a"),
        (df.repartition(4), "a"),
        (df, "b"),
        (df.union(df.where("id = 1")), "a"),
        (df, "b"),
    ]
    assert [
        store.once(case_df, (settings,), lambda: next(fit_ids))
        for case_df, settings in cases
    ] == [1, 1, 2, 3, 2]
    for cache_file in tmp_path.glob("*.json"):
        cache_file.write_text("")
    assert store.once(df, ("a",), lambda: next(fit_ids)) == 4


def test_task_count_is_capped_per_core_unless_memory_limit_requires_more():
    assert [
        task_count(row_count, 379, 8000, 25_000)
        for row_count in (0, 30_000, 10**6, 10**9)
    ] == [1, 1, 40, 16_000]
    assert 10**9 * 379 / task_count(10**9, 379, 8, 25_000) <= MAX_VALUES_PER_TASK
