"""Labelled datasets and the training-split statistics shared by all models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame

from holdfast.functions.sql import aggregate, union_by_model, with_columns, literal
from holdfast.functions.vectors import map_vectors, vectorize
from holdfast.models.boosting import BoostingTask
from holdfast.models.fit_store import FitStore
from holdfast.models.logistic import LogisticModel, fit_logistic_models
from holdfast.models.preprocessing import MedianImputer, Standardizer
from holdfast.models.scoring import with_probabilities
from holdfast.models.settings import BoosterSettings
from holdfast.models.trees import MISSING_SENTINEL, Forest
from holdfast.operators.quantiles import QuantileSketch, landmarks
from holdfast.session import run_concurrently
from holdfast.sources.workspace import materialize

TRAIN_FILTER = "split = 'train'"


@dataclass(frozen=True)
class TrainingSet:
    """A labelled dataset with per-feature statistics.

    ``rows`` contains the key, ``split``, the label ``y`` and the feature vector ``x``. ``marks`` maps each feature to
    its quantile sketch on the training split.
    """

    rows: DataFrame
    marks: dict[str, QuantileSketch]
    keeps_gaps: bool = False

    @classmethod
    def from_columns(cls, rows: DataFrame, features: Sequence[str]) -> TrainingSet:
        """Build a training set from feature columns, materializing them as vectors because they are read often."""
        return cls.from_vectors(materialize(vectorize(rows, features)), features)

    @classmethod
    def from_splits(
        cls, splits: Mapping[str, DataFrame], features: Sequence[str]
    ) -> TrainingSet:
        """Like :meth:`from_columns`, but materialize each split separately so that it can be scanned on its own."""
        spark = splits["train"].sparkSession
        vector_dfs = run_concurrently(
            spark,
            *(partial(materialize, vectorize(df, features)) for df in splits.values()),
        )
        split_dfs = (
            with_columns(df, split=literal(name))
            for name, df in zip(splits, vector_dfs, strict=True)
        )
        return cls.from_vectors(reduce(DataFrame.union, split_dfs), features)

    @classmethod
    def from_vectors(cls, rows: DataFrame, features: Sequence[str]) -> TrainingSet:
        """Build a training set from an existing ``x`` column, computing medians and moments on the training split."""
        return cls(rows, landmarks(rows.filter(TRAIN_FILTER), features))

    @classmethod
    def keeping_gaps(cls, rows: DataFrame, features: Sequence[str]) -> TrainingSet:
        """Build a tree-only training set from ``x`` without imputation. Tree splits learn where missing values go."""
        return cls(
            materialize(rows),
            dict.fromkeys(
                features, QuantileSketch(count=1, values=[MISSING_SENTINEL], ranks=[1])
            ),
            True,
        )

    @property
    def features(self) -> list[str]:
        """The feature names, in the order of ``x``."""
        return list(self.marks)

    def with_features(self, features: Sequence[str]) -> TrainingSet:
        """Return a copy restricted to the given features."""
        elements = ", ".join(f"x[{self.features.index(name)}]" for name in features)
        sketches = {name: self.marks[name] for name in features}
        return replace(
            self, rows=with_columns(self.rows, x=f"array({elements})"), marks=sketches
        )

    def with_label(self, label_col: str) -> TrainingSet:
        """Return a copy that uses ``label_col`` as the label ``y``."""
        return replace(self, rows=with_columns(self.rows, y=label_col))

    @cached_property
    def _counts(self) -> dict[tuple[str | None, int], int]:
        return {
            (split, y): n
            for split, y, n in aggregate(
                self.rows, ["split", "y"], n="count(*)"
            ).collect()
        }

    def count(self, split: str | None = None, y: int | None = None) -> int:
        """Return the row count, optionally filtered by split and label."""
        return sum(
            n
            for (name, label), n in self._counts.items()
            if split in (None, name) and y in (None, label)
        )

    def has_both_classes(self, *splits: str) -> bool:
        """Return whether every given split contains both classes."""
        return all(self.count(split, y) for split in splits for y in (0, 1))

    @cached_property
    def imputer(self) -> MedianImputer:
        """The median imputer fitted on the training split."""
        return MedianImputer.from_landmarks(self.marks)

    @cached_property
    def scaler(self) -> Standardizer:
        """The scaler fitted on the imputed training split."""
        return Standardizer.from_landmarks(self.marks)

    def fit_logistic_models(self, rows: DataFrame) -> dict[str, LogisticModel]:
        """Impute and standardize ``rows``, then fit an unweighted L2 logistic regression per ``model`` group."""
        return fit_logistic_models(self._standardized(rows), self.features)

    def _standardized(self, rows: DataFrame) -> DataFrame:
        imputer, scaler = self.imputer, self.scaler
        return map_vectors(rows, lambda x: scaler.scale(imputer.fill(x)))

    def fit_logistic(
        self, rows: DataFrame | None = None, store: FitStore | None = None
    ) -> LogisticModel:
        """Fit the logistic baseline on the training split or its subset ``rows``, unless cached in ``store``."""
        rows = self.rows.filter(TRAIN_FILTER) if rows is None else rows
        if store:
            train_df = self._standardized(rows).select("y", "x")
            weights, intercept, _ = store.once(
                train_df, (self.features,), lambda: astuple(self.fit_logistic(rows))
            )
            return LogisticModel(weights, intercept)
        models = self.fit_logistic_models(union_by_model({"baseline": rows}))
        if not models:
            raise ValueError("the train rows must have both classes")
        return models["baseline"]

    @cached_property
    def _filled_train(self) -> DataFrame:
        """The imputed training split, shared as one DataFrame so boosters can detect that they have the same input."""
        return map_vectors(self.rows.filter(TRAIN_FILTER), self.imputer.fill)

    def boosting_task(
        self, settings: BoosterSettings, rows: DataFrame | None = None
    ) -> BoostingTask:
        """Create a boosting task with balanced class weights for the training split or its subset ``rows``."""
        if not self.has_both_classes("train"):
            raise ValueError("the train rows must have both classes")
        num_negatives = self.count("train", 0)
        num_positives = self.count("train", 1)
        rows = (
            self._filled_train if rows is None else map_vectors(rows, self.imputer.fill)
        )
        pos_weight = num_negatives / num_positives
        return BoostingTask(
            rows,
            num_negatives + num_positives,
            self.features,
            pos_weight,
            settings,
            self.keeps_gaps,
        )

    def score(
        self, rows: DataFrame, models: Mapping[str, Forest | LogisticModel]
    ) -> DataFrame:
        """Add predicted probabilities to a subset of this dataset, using models that were fitted on it."""
        return with_probabilities(rows, models, self.imputer, self.scaler)
