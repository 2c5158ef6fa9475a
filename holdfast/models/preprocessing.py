"""Preprocessing steps that are fitted on the training split only and can then be applied to any split."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.numeric import finite_or
from holdfast.functions.sql import with_columns, literal, literal_array, quoted
from holdfast.functions.vectors import vectorize
from holdfast.operators.categories import encode, encode_categories
from holdfast.operators.cleaning import CITY_SPELLINGS, canonicalize
from holdfast.operators.quantiles import QuantileSketch, landmarks
from holdfast.sources import files
from holdfast.sources.workspace import materialize
from holdfast.sources.writers import write_table

# A lookup table with this many categories takes a few MB.
MAX_BROADCAST_CATEGORIES = 50_000


@dataclass(frozen=True)
class MedianImputer:
    """Replaces null, NaN and infinite values with the feature's exact median, or 0 if it had no finite values."""

    medians: dict[str, float]

    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str]) -> MedianImputer:
        """Compute each feature's median over its finite training values."""
        return cls.from_landmarks(landmarks(vectorize(train, features), features))

    @classmethod
    def from_landmarks(cls, train: Mapping[str, QuantileSketch]) -> MedianImputer:
        """Build an imputer from precomputed quantile sketches of the training data."""
        return cls({name: sketch.median for name, sketch in train.items()})

    def fill(self, x: np.ndarray) -> np.ndarray:
        """Impute a NumPy feature matrix, as :meth:`transform` does for a DataFrame."""
        return np.where(np.isfinite(x), x, list(self.medians.values()))

    def filled(self, x: str = "x") -> str:
        """Return SQL that imputes the feature array ``x``, as :meth:`transform` does for columns."""
        return f"zip_with({x}, {literal_array(self.medians.values())}, (value, fill) -> {finite_or('value', 'fill')})"

    def transform(self, rows: DataFrame) -> DataFrame:
        """Impute the feature columns so that every value is a finite double."""
        return with_columns(
            rows,
            **{
                name: finite_or(quoted(name), literal(median))
                for name, median in self.medians.items()
            },
        )


@dataclass(frozen=True)
class Standardizer:
    """Centres each feature and divides it by its population standard deviation, or by 1 if it is constant."""

    means: dict[str, float]
    scales: dict[str, float]

    @classmethod
    def from_landmarks(cls, train: Mapping[str, QuantileSketch]) -> Standardizer:
        """Build a scaler for the median-imputed training data from its sketches, avoiding another scan."""
        moments = {name: sketch.filled_moments() for name, sketch in train.items()}
        means = {name: mean for name, (mean, _) in moments.items()}
        return cls(
            means, {name: stddev or 1.0 for name, (_, stddev) in moments.items()}
        )

    def scale(self, x: np.ndarray) -> np.ndarray:
        """Standardize an imputed NumPy feature matrix, as :meth:`transform` does for a DataFrame."""
        return (x - list(self.means.values())) / list(self.scales.values())

    def standardized(self, x: str) -> str:
        """Return SQL that standardizes the imputed feature array ``x``, as :meth:`transform` does for columns."""
        means = literal_array(self.means.values())
        scales = literal_array(self.scales.values())
        return f"transform({x}, (value, place) -> (value - {means}[place]) / {scales}[place])"

    def transform(self, rows: DataFrame) -> DataFrame:
        """Standardize the feature columns, which must already be imputed."""
        centred = {
            name: f"({quoted(name)} - {literal(mean)})"
            for name, mean in self.means.items()
        }
        return with_columns(
            rows,
            **{
                name: f"{centred[name]} / {literal(scale)}"
                for name, scale in self.scales.items()
            },
        )


@dataclass(frozen=True)
class OneHotEncoder:
    """Creates one indicator per category seen in training, including null. Unseen values encode as all zeros."""

    columns: tuple[str, ...]
    categories: DataFrame
    width: int

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str]) -> OneHotEncoder:
        """Assign an index to each category, ordered by column and then by code point."""
        categories_df = materialize(
            encode_categories(dict.fromkeys(columns, train), across_columns=True)
        )
        return cls(tuple(columns), categories_df, categories_df.count())

    @property
    def indicators(self) -> list[str]:
        """The feature names of the one-hot indicators."""
        return [f"indicator_{index}" for index in range(self.width)]

    def append_to_vectors(self, rows: DataFrame) -> DataFrame:
        """Append the indicators to ``x`` after :meth:`transform`, for estimators that require dense vectors."""
        dense_expr = f"transform(array_repeat(0, {self.width}), (_, number) -> double(array_contains(ones, number)))"
        return with_columns(rows, x=f"concat(x, {dense_expr})")

    def transform(self, rows: DataFrame) -> DataFrame:
        """Replace the categorical columns with ``ones``, a sorted array of the active indicator indices.

        Small lookup tables are broadcast, since shuffling on a low-cardinality key would skew rows into a few tasks.
        """
        categories_df = (
            F.broadcast(self.categories)
            if self.width <= MAX_BROADCAST_CATEGORIES
            else self.categories
        )
        for column in self.columns:
            rows = encode(rows, categories_df, column)
        return with_columns(
            rows, ones=f"array_compact(array({', '.join(map(quoted, self.columns))}))"
        ).drop(*self.columns)


def log_transform(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply a signed ``log1p`` to long-tailed columns, supporting negative values such as net refunds."""
    return with_columns(
        rows,
        **{
            name: f"signum({quoted(name)}) * log1p(abs({quoted(name)}))"
            for name in columns
        },
    )


@dataclass(frozen=True)
class Preprocessor:
    """A fitted preprocessing pipeline. Steps run in order, and any step set to None is skipped."""

    logged: tuple[str, ...] = ()
    imputer: MedianImputer | None = None
    scaler: Standardizer | None = None
    encoder: OneHotEncoder | None = None
    city_spellings: dict[str, str] = field(default_factory=CITY_SPELLINGS.copy)

    @classmethod
    def for_trees(
        cls, train: DataFrame, categorical_cols: Sequence[str]
    ) -> Preprocessor:
        """Fit city name normalization and one-hot encoding for trees. Numeric columns are not imputed or scaled."""
        return cls(
            encoder=OneHotEncoder.fit(
                cls()._with_clean_text(train, categorical_cols), categorical_cols
            )
        )

    @classmethod
    def generic(
        cls,
        train: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str] = (),
        logged: Sequence[str] = (),
    ) -> Preprocessor:
        """Fit the :meth:`for_trees` steps, log-transform ``logged``, then impute and standardize numeric columns."""
        sketches = landmarks(
            vectorize(log_transform(train, logged), numeric_cols), numeric_cols
        )
        imputer = MedianImputer.from_landmarks(sketches)
        scaler = Standardizer.from_landmarks(sketches)
        return cls(
            tuple(logged),
            imputer,
            scaler,
            (
                cls.for_trees(train, categorical_cols).encoder
                if categorical_cols
                else None
            ),
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Apply the fitted steps."""
        rows = log_transform(rows, self.logged)
        for step in filter(None, (self.imputer, self.scaler)):
            rows = step.transform(rows)
        return (
            self.encoder.transform(self._with_clean_text(rows, self.encoder.columns))
            if self.encoder
            else rows
        )

    def _with_clean_text(
        self, rows: DataFrame, categorical_cols: Sequence[str]
    ) -> DataFrame:
        return (
            canonicalize(rows, "city", self.city_spellings)
            if "city" in categorical_cols
            else rows
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the fitted state to ``folder`` so it can be applied to new data."""
        if self.encoder:
            write_table(self.encoder.categories, f"{folder}/categories")
        state = {
            "logged": self.logged,
            "imputer": self.imputer and asdict(self.imputer),
            "scaler": self.scaler and asdict(self.scaler),
            "encoder": self.encoder
            and {"columns": self.encoder.columns, "width": self.encoder.width},
            "city_spellings": self.city_spellings,
        }
        files.write_json(spark, f"{folder}/preprocessor.json", state)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Preprocessor:
        """Load a saved preprocessor from ``folder``."""
        state = files.read_json(spark, f"{folder}/preprocessor.json")
        if state is None:
            raise FileNotFoundError(f"no preprocessor in {folder}")
        imputer = state["imputer"]
        scaler = state["scaler"]
        encoder = state["encoder"]
        if encoder:
            categories_df = spark.read.parquet(f"{folder}/categories")
            encoder = OneHotEncoder(
                tuple(encoder["columns"]), categories_df, encoder["width"]
            )
        steps = (
            imputer and MedianImputer(**imputer),
            scaler and Standardizer(**scaler),
            encoder,
        )
        return cls(tuple(state["logged"]), *steps, state["city_spellings"])
