"""Hyperparameters for the gradient-boosted tree models."""

from __future__ import annotations

from dataclasses import dataclass

from holdfast.operators.splits import SEED


@dataclass(frozen=True)
class BoosterSettings:
    """Size and regularization hyperparameters for a booster.

    ``row_share`` is the fraction of rows sampled per tree, and ``feature_share`` the fraction of features sampled per
    split. Each split considers up to ``max_bins - 1`` quantiles per feature and requires at least ``min_leaf_rows``
    rows in each child.
    """

    trees: int
    max_depth: int
    learning_rate: float
    feature_share: float = 1.0
    row_share: float = 1.0
    max_bins: int = 255
    min_leaf_rows: int = 20
    seed: int = SEED

    def __post_init__(self) -> None:
        if min(self.trees, self.max_depth, self.max_bins - 1, self.min_leaf_rows) < 1:
            raise ValueError(
                "a booster needs at least one tree with room for one split"
            )
        if not all(
            0 < rate <= 1
            for rate in (self.learning_rate, self.feature_share, self.row_share)
        ):
            raise ValueError(
                "learning rate, feature share and row share must lie above 0 and at most at 1"
            )

    @property
    def levels(self) -> int:
        """The maximum number of levels across all trees. Each level requires one pass over the data."""
        return self.trees * self.max_depth


# The primary (production) and secondary ensemble boosters. Positional arguments are trees, depth and learning rate.
BOOSTERS = {
    "boost_primary": BoosterSettings(400, 4, 0.01, feature_share=0.7),
    "boost_secondary": BoosterSettings(450, 5, 0.03, feature_share=0.8, row_share=0.8),
}
PRODUCTION = BOOSTERS["boost_primary"]
# With no feature subsampling or minimum leaf size, every split evaluates both directions for missing values.
MISSING_AWARE = BoosterSettings(400, 4, 0.01, min_leaf_rows=1)

# Hyperparameter search grid for the ensemble's primary booster, keyed by candidate ID.
SEARCH_GRID = {
    1: BoosterSettings(400, 5, 0.05, feature_share=0.8),
    2: BoosterSettings(500, 6, 0.03, feature_share=0.8),
    3: BoosterSettings(500, 4, 0.03, feature_share=0.7),
    4: BoosterSettings(450, 5, 0.05, feature_share=0.85),
}
