"""Gradient-boosted trees, trained sequentially with MLlib and exported as a :class:`Forest`."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import with_columns, literal
from holdfast.functions.vectors import to_mllib_vectors
from holdfast.models.fit_store import FitStore
from holdfast.models.gaps import GapCoding
from holdfast.models.settings import BoosterSettings
from holdfast.models.task_sizes import booster_memory_share, booster_task_count
from holdfast.models.trees import Forest
from holdfast.session import run_concurrently
from holdfast.sources.schemas import SNAPSHOT_KEY
from holdfast.sources.workspace import materialize, resolve_output_dir


@dataclass(frozen=True)
class BoostingTask:
    """Inputs for one fit: ``rows`` with the key, ``y`` and finite ``features`` in ``x``, and an approximate row count.

    With ``learn_gaps``, missing values in ``x`` are ``trees.MISSING_SENTINEL`` and each split learns their direction.
    ``core_share`` is the fraction of cluster cores available to this fit while others run concurrently.
    ``examples`` holds the materialized training data when it is shared with other fits.
    """

    rows: DataFrame
    row_count: int
    features: Sequence[str]
    positive_weight: float
    settings: BoosterSettings
    learn_gaps: bool = False
    core_share: float = 1.0
    examples: DataFrame | None = None

    def among(self, fits: Iterable[BoosterSettings]) -> BoostingTask:
        """Return a copy with its core share scaled by tree levels, so that the concurrent ``fits`` finish together."""
        share = self.settings.levels / sum(settings.levels for settings in fits)
        return replace(self, core_share=self.core_share * share)


class _LightweightGBTModel(GBTClassificationModel):
    """A GBT model that skips the per-tree Python wrappers, which take seconds to create."""

    trees = None


class _LightweightGBTEstimator(GBTClassifier):
    def _create_model(self, java_model) -> _LightweightGBTModel:
        return _LightweightGBTModel(java_model)


def _task_count(task: BoostingTask) -> int:
    cores = task.rows.sparkSession.sparkContext.defaultParallelism
    return booster_task_count(
        task.row_count, len(task.features), cores, task.core_share
    )


def _materialize_examples(task: BoostingTask) -> DataFrame:
    """Materialize the training data, partitioned and sorted by key so that sampling is independent of input order.

    Vectors are made sparse first, so zeros are not shuffled, stored or validated in MLlib's three passes.
    """
    df = (
        to_mllib_vectors(task.rows)
        .repartition(_task_count(task), *SNAPSHOT_KEY)
        .sortWithinPartitions(*SNAPSHOT_KEY)
    )
    df = with_columns(df, weight=f"if(y = 1, {literal(task.positive_weight)}, 1D)")
    return materialize(df.selectExpr("y", "weight", "x AS features"))


def fit_model(task: BoostingTask) -> GBTClassificationModel:
    """Fit an MLlib GBT classifier on all of the task's rows."""
    settings = task.settings
    estimator = _LightweightGBTEstimator(
        labelCol="y",
        weightCol="weight",
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        featureSubsetStrategy=str(float(settings.feature_share)),
        subsamplingRate=settings.row_share,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
        checkpointInterval=10,
    )
    return estimator.fit(
        _materialize_examples(task) if task.examples is None else task.examples
    )


def to_forest(
    spark: SparkSession, model: GBTClassificationModel, features: Sequence[str]
) -> Forest:
    """Convert to a forest with log-odds leaves. MLlib's probability is the sigmoid of twice its weighted sum."""
    path = f"{resolve_output_dir(spark, 'booster')}/model"
    model.save(path)
    records = (
        spark.read.parquet(f"{path}/data")
        .selectExpr("treeID", "nodeData.*")
        .toArrow()
        .to_pylist()
    )
    nodes = {(node["treeID"], node["id"]): node for node in records}
    weights = model.treeWeights

    def walk(tree_id: int, node_id: int = 0, heap_index: int = 1) -> Iterator[tuple]:
        node = nodes[tree_id, node_id]
        if node["leftChild"] < 0:
            yield tree_id, heap_index, True, "", 0.0, 0.0, 2 * weights[tree_id] * node[
                "prediction"
            ]
            return
        split = node["split"]
        gain = node["gain"] * node["impurityStats"][0]
        yield tree_id, heap_index, False, features[split["featureIndex"]], split[
            "leftCategoriesOrThreshold"
        ][0], gain, 0.0
        yield from walk(tree_id, node["leftChild"], 2 * heap_index)
        yield from walk(tree_id, node["rightChild"], 2 * heap_index + 1)

    return Forest.from_nodes(
        node for tree_id in range(len(weights)) for node in walk(tree_id)
    )


def fit_booster(task: BoostingTask, store: FitStore | None = None) -> Forest:
    """Fit a booster, or reuse one cached in ``store`` for the same training data and settings."""
    if store:
        settings = (
            list(task.features),
            task.positive_weight,
            task.settings,
            task.learn_gaps,
        )
        train_df = task.rows.select(*SNAPSHOT_KEY, "y", "x")
        return Forest.from_nodes(
            store.once(train_df, settings, lambda: list(fit_booster(task).nodes()))
        )
    if task.learn_gaps:
        encoding = GapCoding.fit(task.rows, task.features, task.settings.max_bins)
        encoded_task = replace(
            task,
            rows=encoding.encode(task.rows),
            features=list(encoding.copies),
            learn_gaps=False,
        )
        return encoding.decode(fit_booster(encoded_task))
    return to_forest(task.rows.sparkSession, fit_model(task), task.features)


def _share_examples(tasks: Sequence[BoostingTask]) -> Sequence[BoostingTask]:
    """Share one materialized training set across the tasks if each would otherwise write an identical copy."""
    layouts = {
        (id(task.rows), task.positive_weight, _task_count(task)) for task in tasks
    }
    if len(tasks) == 1 or len(layouts) > 1 or any(task.learn_gaps for task in tasks):
        return tasks
    examples = _materialize_examples(tasks[0])
    return [replace(task, examples=examples) for task in tasks]


def _exceeds_memory_budget(tasks: Sequence[BoostingTask], cores: int) -> bool:
    """Return whether each fit can saturate all cores and their combined training data does not fit in memory."""
    min_task_count = min(map(_task_count, tasks))
    memory_share = sum(
        booster_memory_share(task.row_count, len(task.features), cores)
        for task in tasks
    )
    return min_task_count >= cores and memory_share > 1


def fit_boosters(tasks: Mapping[str, BoostingTask]) -> dict[str, Forest]:
    """Fit independent boosters and return their forests keyed by name.

    Fits run concurrently unless their binned rows would spill to disk and be reread for every tree level. In that case
    they run sequentially with the same partitioning, so the resulting trees are identical.
    """
    if not tasks:
        return {}
    spark = next(iter(tasks.values())).rows.sparkSession
    all_settings = [task.settings for task in tasks.values()]
    prepared_tasks = _share_examples(
        [task.among(all_settings) for task in tasks.values()]
    )
    if _exceeds_memory_budget(prepared_tasks, spark.sparkContext.defaultParallelism):
        forests = [fit_booster(task) for task in prepared_tasks]
    else:
        forests = run_concurrently(
            spark, *(partial(fit_booster, task) for task in prepared_tasks)
        )
    return dict(zip(tasks, forests, strict=True))
