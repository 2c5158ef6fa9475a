"""Tests that concurrent booster fits size their task counts by their share of the cores, not the total."""

import pytest

from holdfast.models import boosting
from holdfast.models.settings import BoosterSettings
from holdfast.models.task_sizes import MAX_BINS_PER_TASK, booster_task_count
from holdfast.models.training import TrainingSet

SHORT = BoosterSettings(1, 2, 0.1)
LONG = BoosterSettings(2, 3, 0.1)


@pytest.fixture(scope="module")
def data(spark) -> TrainingSet:
    df = spark.range(200, numPartitions=1).selectExpr(
        "id AS customer_id",
        "DATE '2025-01-01' AS snapshot_date",
        "if(id < 150, 'train', 'validation') AS split",
        "int(id % 7 > 3) AS y",
        "array(double(id % 5)) AS x",
    )
    return TrainingSet.from_vectors(df, ["a"])


@pytest.fixture
def shares(monkeypatch) -> list[float]:
    """Stub `fit_model` to record each fit's core share and raise before training."""
    core_shares = []

    def fake_fit_model(task):
        core_shares.append(task.core_share)
        raise InterruptedError

    monkeypatch.setattr(boosting, "fit_model", fake_fit_model)
    return core_shares


def test_booster_task_count_scales_with_core_share_and_row_count():
    row_counts = (0, 30_000, 300_000, 10**6, 10**7)
    assert [
        booster_task_count(row_count, 40, 12, 0.25) for row_count in row_counts
    ] == [1, 1, 3, 5, 12]
    assert [booster_task_count(row_count, 40, 12) for row_count in row_counts] == [
        1,
        1,
        12,
        12,
        12,
    ]


@pytest.mark.parametrize("rows", [3 * 10**6, 10**9])
def test_large_booster_task_count_is_multiple_of_cores_and_respects_memory_limit(rows):
    task_count = booster_task_count(rows, 379, 12, 0.25)
    assert task_count % 12 == 0 and rows * 379 / task_count <= MAX_BINS_PER_TASK


def test_concurrent_boosters_share_cores(data, shares):
    with pytest.raises(InterruptedError):
        boosting.fit_boosters(
            {"short": data.boosting_task(SHORT), "long": data.boosting_task(LONG)}
        )
    assert sorted(shares) == [0.25, 0.75]
