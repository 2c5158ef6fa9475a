"""Test gradient boosting on synthetic data, including parity with a reference implementation and MLlib scoring."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array

from holdfast.models.boosting import fit_boosters, fit_model, to_forest
from holdfast.models.settings import BoosterSettings
from holdfast.models.training import TrainingSet
from holdfast.models.trees import Forest, get_leaves
from holdfast.sources.readers import create_local_dataframe
from tests import brute_force
from tests.support import day

FEATURE_NAMES = ["a", "b", "noise", "constant"]
SCHEMA_DDL = (
    "customer_id bigint, snapshot_date date, split string, y int, x array<double>"
)


def _generate_interaction_data(
    num_rows: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate data whose label depends on the interaction of ``a`` and ``b``, and only weakly on either alone."""
    rng = np.random.default_rng(seed)
    x = np.column_stack(
        [
            rng.normal(size=num_rows),
            rng.integers(-3, 5, num_rows),
            rng.normal(size=num_rows),
            np.ones(num_rows),
        ]
    )
    return x, (x[:, 0] * x[:, 1] + rng.normal(scale=0.3, size=num_rows) > 1).astype(int)


def _create_training_df(spark, x: np.ndarray, y: np.ndarray):
    return create_local_dataframe(
        spark,
        [
            (i, day("2025-01-01"), "train", int(y[i]), x[i].tolist())
            for i in range(len(y))
        ],
        SCHEMA_DDL,
    )


def _create_training_set(spark, x: np.ndarray, y: np.ndarray) -> TrainingSet:
    return TrainingSet.from_vectors(_create_training_df(spark, x, y), FEATURE_NAMES)


def _log_odds(forest: Forest, x: np.ndarray) -> np.ndarray:
    return forest.log_odds(dict(zip(FEATURE_NAMES, x.T, strict=True)))


def _fit_reference_booster(
    x: np.ndarray, y: np.ndarray, settings: BoosterSettings
) -> np.ndarray:
    """Fit least-squares trees, the first to -1/+1 labels and the rest to pseudo-residuals, and return the log-odds."""
    weight = np.where(y == 1, (y == 0).sum() / y.sum(), 1.0)
    sign = 2.0 * y - 1
    margin = np.zeros(len(y))

    def score_node(mask: np.ndarray) -> float:
        return (weight * target)[mask].sum() ** 2 / weight[mask].sum()

    def grow_tree(mask: np.ndarray, depth: int) -> None:
        splits = [
            (mask & (column <= threshold), mask & (column > threshold))
            for column in x.T
            for threshold in np.unique(column)
        ]
        splits = [
            split
            for split in splits
            if min(child_mask.sum() for child_mask in split) >= settings.min_leaf_rows
        ]
        if depth < settings.max_depth and splits:
            for child_mask in max(
                splits, key=lambda split: sum(map(score_node, split))
            ):
                grow_tree(child_mask, depth + 1)
        else:
            margin[mask] += learning_rate * np.average(
                target[mask], weights=weight[mask]
            )

    target, learning_rate = sign, 1.0
    for _ in range(settings.trees):
        grow_tree(np.ones(len(y), bool), 0)
        target, learning_rate = (
            4 * sign / (1 + np.exp(2 * sign * margin)),
            settings.learning_rate,
        )
    return 2 * margin


def test_log_odds_match_reference_booster(spark):
    x, y = _generate_interaction_data(400, 7)
    x = x.round(1)
    x[:20, 0], x[20:25, 2] = np.nan, np.inf
    training_set = _create_training_set(spark, x, y)
    settings = BoosterSettings(5, 3, 0.3)
    x_imputed = training_set.imputer.fill(x)
    actual = _log_odds(
        fit_boosters({"classic": training_set.boosting_task(settings)})["classic"],
        x_imputed,
    )
    np.testing.assert_allclose(
        actual, _fit_reference_booster(x_imputed, y, settings), atol=1e-9
    )


@pytest.fixture(scope="module")
def planted(spark) -> TrainingSet:
    return _create_training_set(spark, *_generate_interaction_data(2000, 8))


SETTINGS = BoosterSettings(30, 4, 0.1, feature_share=0.7, row_share=0.8)


@pytest.fixture(scope="module")
def forests(planted) -> dict[str, Forest]:
    variants = {
        "usual": SETTINGS,
        "other seed": replace(SETTINGS, seed=1),
        "two bins": replace(SETTINGS, max_bins=2),
        "never splits": replace(SETTINGS, min_leaf_rows=10**6),
    }
    return fit_boosters(
        {name: planted.boosting_task(settings) for name, settings in variants.items()}
    )


def test_learns_feature_interaction(forests):
    x, y = _generate_interaction_data(1000, 9)
    assert brute_force.roc_auc(y, _log_odds(forests["usual"], x)) > 0.97


def test_forest_matches_mllib_probabilities_regardless_of_row_order(
    spark, planted, forests
):
    reordered_df = planted.rows.repartition(5).sortWithinPartitions("x")
    model, (x, y) = fit_model(
        planted.boosting_task(SETTINGS, reordered_df)
    ), _generate_interaction_data(1000, 9)
    assert list(to_forest(spark, model, FEATURE_NAMES).nodes()) == list(
        forests["usual"].nodes()
    )
    scored_df = model.transform(
        _create_training_df(spark, x, y).withColumn("features", array_to_vector("x"))
    ).orderBy("customer_id")
    expected = (
        scored_df.select(vector_to_array("probability")[1].alias("p")).toPandas().p
    )
    np.testing.assert_allclose(
        brute_force.sigmoid(_log_odds(forests["usual"], x)), expected, atol=1e-12
    )


def test_settings_control_tree_structure(forests):
    assert all(len(forest.trees) == 30 for forest in forests.values())
    assert max(tree["number"].max() for tree in forests["usual"].trees) in range(16, 32)
    assert len({node[3:5] for node in forests["two bins"].nodes() if not node[2]}) <= 3
    assert list(forests["usual"].nodes()) != list(forests["other seed"].nodes())
    assert {len(get_leaves(tree)) for tree in forests["never splits"].trees} == {1}
    assert (
        len(
            set(
                _log_odds(forests["never splits"], _generate_interaction_data(10, 9)[0])
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "change", [{"trees": 0}, {"max_bins": 1}, {"feature_share": 0}, {"row_share": 1.5}]
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        replace(SETTINGS, **change)
