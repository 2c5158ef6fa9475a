"""Tests that boosters are fitted sequentially when memory is limited and learn the same trees as concurrent fits."""

import threading
from dataclasses import replace

import pytest

from holdfast.models import boosting
from holdfast.models.settings import BoosterSettings
from holdfast.models.training import TrainingSet
from holdfast.models.trees import Forest

SETTINGS = {
    "first": BoosterSettings(2, 2, 0.1, feature_share=0.7),
    "second": BoosterSettings(2, 2, 0.3, feature_share=0.7, row_share=0.8),
}
STUMP = [
    (1, 1, False, "a", 2.0, 1.0, 0.0),
    (1, 2, True, "", 0.0, 0.0, -0.5),
    (1, 3, True, "", 0.0, 0.0, 0.5),
]


@pytest.fixture(scope="module")
def data(spark) -> TrainingSet:
    df = spark.range(600, numPartitions=1).selectExpr(
        "id AS customer_id",
        "DATE '2025-01-01' AS snapshot_date",
        "if(id < 500, 'train', 'validation') AS split",
        "int(id % 5 + id % 7 > 5) AS y",
        "array(double(id % 5), double(id % 7), double(id % 11), double(id % 13)) AS x",
    )
    return TrainingSet.from_vectors(df, ["a", "b", "c", "d"])


@pytest.fixture
def met(monkeypatch) -> list[bool]:
    """Stub `fit_booster` to record whether each of two fits ran concurrently. Both return the same fixed forest."""
    ran_concurrently = []
    barrier = threading.Barrier(2)

    def fake_fit_booster(_):
        try:
            barrier.wait(2)
        except threading.BrokenBarrierError:
            ran_concurrently.append(False)
        else:
            ran_concurrently.append(True)
        return Forest.from_nodes(STUMP)

    monkeypatch.setattr(boosting, "fit_booster", fake_fit_booster)
    return ran_concurrently


def _create_boosting_tasks(
    data: TrainingSet, rows_per_core: int, **overrides
) -> dict[str, boosting.BoostingTask]:
    row_count = rows_per_core * data.rows.sparkSession.sparkContext.defaultParallelism
    return {
        name: replace(data.boosting_task(settings), row_count=row_count, **overrides)
        for name, settings in SETTINGS.items()
    }


@pytest.mark.parametrize(
    ("rows_per_core", "width", "together"),
    [
        (100, 40, True),
        (250_000, 40, True),
        (1_000_000, 40, False),
        (250_000, 379, False),
    ],
)
def test_boosters_run_concurrently_only_if_data_fits_in_memory(
    data, met, rows_per_core, width, together
):
    boosting.fit_boosters(
        _create_boosting_tasks(
            data, rows_per_core, features=[f"f{i}" for i in range(width)]
        )
    )
    assert met == [together] * 2


def test_boosters_run_concurrently_if_sequential_fits_would_leave_cores_idle(
    data, met, monkeypatch
):
    monkeypatch.setattr(
        type(data.rows.sparkSession.sparkContext), "defaultParallelism", 12
    )
    boosting.fit_boosters(
        _create_boosting_tasks(data, 100_000, features=[f"f{i}" for i in range(379)])
    )
    assert met == [True, True]


def test_sequential_and_concurrent_fits_produce_identical_trees(data):
    def fit_trees(rows_per_core: int) -> dict[str, list]:
        return {
            name: list(model.nodes())
            for name, model in boosting.fit_boosters(
                _create_boosting_tasks(data, rows_per_core)
            ).items()
        }

    assert fit_trees(10**7) == fit_trees(200_000)
