"""Tests for model bundle validation, persistence and scoring by feature name."""

import json
from dataclasses import replace

import pytest

from holdfast.models.bundle import ModelBundle
from holdfast.models.preprocessing import MedianImputer
from holdfast.models.trees import Forest
from holdfast.sources.readers import read_feature_table
from tests.support import assert_same_rows, day

RESULT_COLUMNS = ["customer_id", "snapshot_date", "p", "prediction"]


@pytest.fixture(scope="module")
def stacked(spark, tiny) -> ModelBundle:
    return ModelBundle.from_registry(spark, tiny, "stacked")


@pytest.mark.parametrize(
    "damage",
    [
        {"meta": None},
        {"scaler": None},
        {"forests": {}},
        {"thresholds": {}},
        {"imputer": MedianImputer({"age": 1.0})},
    ],
)
def test_rejects_incomplete_bundles(stacked, damage):
    with pytest.raises(ValueError, match="incomplete bundle"):
        replace(stacked, **damage)


def test_rejects_unknown_bundle_incomplete_tree_and_truncated_manifest(
    spark, tiny, tmp_path
):
    with pytest.raises(ValueError, match="incomplete bundle"):
        ModelBundle.from_registry(spark, tiny, "absent")
    with pytest.raises(ValueError, match="tree 1 is incomplete"):
        Forest.from_nodes(
            [(1, 1, False, "age", 30.0, 1.0, 0.0), (1, 2, True, "", 0.0, 0.0, 0.5)]
        )
    (tmp_path / "manifest.json").write_text('{"final_model": "sta')
    assert not ModelBundle.is_saved(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        ModelBundle.load(spark, str(tmp_path))


def test_scoring_selects_features_by_name(spark, tiny, stacked, tmp_path):
    features_df = read_feature_table(spark, tiny)
    stacked.save(spark, str(tmp_path))
    reordered_df = features_df.drop("churn_next_30d").select(
        *sorted(set(features_df.columns) - {"churn_next_30d"}, reverse=True)
    )
    reloaded = ModelBundle.load(spark, str(tmp_path))
    assert_same_rows(
        reloaded.score(reordered_df).select(RESULT_COLUMNS),
        stacked.score(features_df).select(RESULT_COLUMNS),
        tolerance=0,
    )
    assert (
        json.loads((tmp_path / "manifest.json").read_text())["features"]
        == stacked.features
    )
    with pytest.raises(ValueError, match="lacks the columns age"):
        stacked.score(features_df.drop("age"))
