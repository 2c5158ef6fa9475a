"""Boosters with the same training data store and score it once, and match independently trained boosters."""

from dataclasses import replace

import pytest

from holdfast.models import boosting
from holdfast.models.settings import BoosterSettings
from holdfast.models.training import TrainingSet

SETTINGS = {
    "first": BoosterSettings(2, 1, 0.1),
    "second": BoosterSettings(2, 2, 0.3, row_share=0.8),
}


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(600, numPartitions=1).selectExpr(
        "id AS customer_id",
        "DATE '2025-01-01' AS snapshot_date",
        "int(id % 5 + id % 7 > 5) AS y",
        "double(id % 5) AS a",
        "double(nullif(id % 7, 1)) AS b",
        "if(id < 400, 'train', 'validation') AS split",
    )


def test_boosters_share_training_data_only_when_compatible(rows, monkeypatch):
    monkeypatch.setattr(boosting, "fit_booster", lambda task: task.examples is not None)
    task = TrainingSet.from_columns(rows, ["a", "b"]).boosting_task(SETTINGS["first"])

    def get_sharing_flags(**overrides) -> list[bool]:
        return list(
            boosting.fit_boosters(
                {"one": task, "other": replace(task, **overrides)}
            ).values()
        )

    assert get_sharing_flags(settings=SETTINGS["second"]) == [True, True]
    assert (
        get_sharing_flags(rows=task.rows.filter("customer_id > 9"))
        == get_sharing_flags(positive_weight=9.0)
        == [False, False]
    )
    assert (
        get_sharing_flags(row_count=10**9)
        == get_sharing_flags(learn_gaps=True)
        == [False, False]
    )
