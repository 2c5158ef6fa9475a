"""Model bundles: all the artifacts needed to turn a feature row into a prediction."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.numeric import flag
from holdfast.functions.sql import with_columns, literal
from holdfast.functions.vectors import vectorize
from holdfast.models.logistic import LogisticModel
from holdfast.models.preprocessing import MedianImputer, Preprocessor, Standardizer
from holdfast.models.scoring import score_column, with_probabilities
from holdfast.models.trees import Forest
from holdfast.session import run_concurrently
from holdfast.sources import files
from holdfast.sources.readers import read_table, require_columns
from holdfast.sources.schemas import BUNDLE_PARAMETERS, BUNDLE_TREES, Table

LOGISTIC = "logistic"
CALIBRATED = "calibrated"
STACKED = "stacked"

Components = Mapping[str, dict[str, float]]


@dataclass(frozen=True, eq=False)
class ModelBundle:
    """An imputer, base models, a stacking or calibration head, and a decision threshold per model.

    The head is ``meta`` (stacking weights by base model), ``calibrator`` (a ``slope`` for the probability of
    the only base model) or absent. ``details`` holds settings, metrics and other metadata that scoring ignores.
    With an ``encoding``, the trailing features are its indicators, derived from categorical columns when scoring.
    Construction raises ``ValueError`` if a required component is missing.
    """

    imputer: MedianImputer
    thresholds: dict[str, float]
    forests: dict[str, Forest] = field(default_factory=dict)
    scaler: Standardizer | None = None
    logistic: LogisticModel | None = None
    calibrator: LogisticModel | None = None
    meta: LogisticModel | None = None
    details: dict = field(default_factory=dict)
    encoding: Preprocessor | None = None

    def __post_init__(self) -> None:
        features = set(self.features)
        base_names = set(self.base_models)
        has_fill_values = features and all(
            set(forest.features) <= features for forest in self.forests.values()
        )
        has_scaling = (
            self.scaler
            and list(self.scaler.means) == list(self.scaler.scales) == self.features
        )
        requirements = {
            "fill values for all features": has_fill_values,
            "a mean and a scale per feature": not self.logistic or has_scaling,
            "a coefficient per feature": not self.logistic
            or set(self.logistic.weights) == features,
            "base models that match its head": (
                set(self.meta.weights) == base_names
                if self.meta
                else len(base_names) == 1
            ),
            "a calibration slope": not self.calibrator
            or set(self.calibrator.weights) == {"slope"},
            "a threshold for its final model": base_names
            and self.final_model in self.thresholds,
        }
        missing = [
            requirement
            for requirement, satisfied in requirements.items()
            if not satisfied
        ]
        if missing:
            raise ValueError(f"incomplete bundle: it lacks {' and '.join(missing)}")

    @property
    def features(self) -> list[str]:
        """Feature names, in model input order."""
        return list(self.imputer.medians)

    @property
    def input_columns(self) -> list[str]:
        """Columns required for scoring: the features, with categorical columns in place of their indicators."""
        if not self.encoding:
            return self.features
        encoder = self.encoding.encoder
        return [*self.features[: len(self.features) - encoder.width], *encoder.columns]

    @property
    def base_models(self) -> dict[str, Forest | LogisticModel]:
        """Models that take the features as input, keyed by name."""
        return ({LOGISTIC: self.logistic} if self.logistic else {}) | self.forests

    @property
    def final_model(self) -> str:
        """Name of the model that produces the final probability."""
        return (
            STACKED
            if self.meta
            else CALIBRATED if self.calibrator else next(iter(self.base_models))
        )

    @property
    def threshold(self) -> float:
        """Decision threshold of the final model."""
        return self.thresholds[self.final_model]

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Assemble the bundle's features, selected by name, into ``x``. Raises if an input column is missing."""
        require_columns(df, self.input_columns, "the table to score")
        if not self.encoding:
            return vectorize(df, self.features)
        encoder = self.encoding.encoder
        numeric_columns = [
            name for name in self.input_columns if name not in encoder.columns
        ]
        return encoder.append_to_vectors(
            self.encoding.transform(vectorize(df, numeric_columns))
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Vectorize a DataFrame with one column per feature and score it with :meth:`score_vectors`."""
        return self.score_vectors(self.vectorize(df))

    def score_vectors(self, df: DataFrame) -> DataFrame:
        """Add each base model's probability, the final ``p``, the ``threshold`` and the 0 or 1 ``prediction``.

        A bundle with a calibrator also adds the uncalibrated probability as ``raw_p``. Requires no shuffle.
        """
        df = with_probabilities(df, self.base_models, self.imputer, self.scaler)
        base_score = score_column(next(iter(self.base_models)))
        if self.meta:
            df = with_columns(df, p=self.meta.probability(score_column))
        elif self.calibrator:
            df = with_columns(
                df,
                raw_p=base_score,
                p=self.calibrator.probability(lambda _: base_score),
            )
        else:
            df = with_columns(df, p=base_score)
        return with_columns(
            df,
            threshold=literal(self.threshold),
            prediction=flag(f"p >= {literal(self.threshold)}"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the bundle to a self-contained directory. The manifest is written last as the commit marker."""
        linear_models = {
            "logistic": self.logistic,
            "calibrator": self.calibrator,
            "meta": self.meta,
        }
        components = {
            "median": self.imputer.medians,
            **(
                {"mean": self.scaler.means, "scale": self.scaler.scales}
                if self.scaler
                else {}
            ),
            **{
                name: {**model.weights, "intercept": model.intercept}
                for name, model in linear_models.items()
                if model
            },
            "threshold": self.thresholds,
        }
        manifest = {
            "final_model": self.final_model,
            "features": self.features,
            "created_at": datetime.now(UTC).isoformat(),
            "components": components,
            "details": self.details,
            "encoded": bool(self.encoding),
        }
        trees = {model: list(forest.nodes()) for model, forest in self.forests.items()}
        files.write_json(spark, f"{path}/manifest.json", None)
        files.write_json(spark, f"{path}/trees.json", trees)
        if self.encoding:
            self.encoding.save(spark, path)
        files.write_json(spark, f"{path}/manifest.json", manifest)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` contains a fully written bundle."""
        return files.read_json(spark, f"{path}/manifest.json") is not None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ModelBundle:
        """Load a bundle from its self-contained directory."""
        manifest = files.read_json(spark, f"{path}/manifest.json")
        if manifest is None:
            raise FileNotFoundError(f"no complete bundle in {path}")
        trees = files.read_json(spark, f"{path}/trees.json") or {}
        bundle = cls._assemble(manifest["components"], trees, manifest["details"])
        return (
            replace(bundle, encoding=Preprocessor.load(spark, path))
            if manifest.get("encoded")
            else bundle
        )

    @classmethod
    def from_registry(
        cls, spark: SparkSession, data_dir: str, name: str
    ) -> ModelBundle:
        """Load the named bundle from the ``bundle_parameters`` and ``bundle_trees`` tables."""

        def collect_rows(table: Table) -> list:
            return (
                read_table(spark, data_dir, table)
                .filter(f"bundle = {literal(name)}")
                .drop("bundle")
                .collect()
            )

        parameters, nodes = run_concurrently(
            spark,
            lambda: collect_rows(BUNDLE_PARAMETERS),
            lambda: collect_rows(BUNDLE_TREES),
        )
        components = defaultdict(dict)
        trees = defaultdict(list)
        for component, term, value in sorted(parameters):
            components[component][term] = value
        for model, *node in sorted(nodes):
            trees[model].append(node)
        return cls._assemble(components, trees, {"name": name})

    @classmethod
    def _assemble(
        cls,
        components: Components,
        trees: Mapping[str, Iterable[Sequence]],
        details: dict,
    ) -> ModelBundle:
        def build_linear_model(name: str) -> LogisticModel | None:
            if name not in components:
                return None
            weights = dict(components[name])
            if "intercept" not in weights:
                raise ValueError(f"incomplete bundle: it lacks the intercept of {name}")
            intercept = weights.pop("intercept")
            return LogisticModel(weights, intercept)

        medians, means, scales, thresholds = (
            components.get(n, {}) for n in ("median", "mean", "scale", "threshold")
        )
        return cls(
            imputer=MedianImputer(medians),
            thresholds=thresholds,
            forests={model: Forest.from_nodes(nodes) for model, nodes in trees.items()},
            scaler=Standardizer(means, scales) if means else None,
            logistic=build_linear_model("logistic"),
            calibrator=build_linear_model("calibrator"),
            meta=build_linear_model("meta"),
            details=details,
        )
