"""Forest inference in the JVM.

Spark cannot compile thousands of splits as a single expression. The forest is therefore written in MLlib's persistence
format for boosted regression trees and loaded as an MLlib model, which is broadcast and evaluated natively.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Iterator, Sequence
from weakref import WeakKeyDictionary

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.ml.util import JavaMLReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.sql import literal
from holdfast.models.trees import MISSING_SENTINEL, LEAF, Forest
from holdfast.sources import files
from holdfast.sources.workspace import resolve_output_dir

_DOUBLES = pa.list_(pa.float64())
_SPLIT_TYPE = pa.struct(
    {
        "featureIndex": pa.int32(),
        "leftCategoriesOrThreshold": _DOUBLES,
        "numCategories": pa.int32(),
    }
)
_NODE_TYPE = pa.struct(
    {
        "id": pa.int32(),
        "prediction": pa.float64(),
        "impurity": pa.float64(),
        "impurityStats": _DOUBLES,
        "rawCount": pa.int64(),
        "gain": pa.float64(),
        "leftChild": pa.int32(),
        "rightChild": pa.int32(),
        "split": _SPLIT_TYPE,
    }
)

_forest_cache: WeakKeyDictionary[Forest, dict[tuple, JvmForest]] = WeakKeyDictionary()


class _LightweightGBTModel(GBTRegressionModel):
    """A GBT model that skips the per-tree wrappers, which PySpark takes seconds to create when listing parameters."""

    trees = None

    @classmethod
    def _from_java(cls, java_model) -> _LightweightGBTModel:
        return cls(java_model)


class _GBTModelReader(JavaMLReader):
    @classmethod
    def _java_loader_class(cls, _) -> str:
        return super()._java_loader_class(GBTRegressionModel)


def missing_as_high(expr: str) -> str:
    """Return a SQL expression that maps the missing sentinel to infinity, so it sorts last instead of first."""
    return f"if({expr} = {literal(MISSING_SENTINEL)}, double('inf'), {expr})"


def _serialize_nodes(
    forest: Forest, input_indices: dict[tuple[str, bool], int]
) -> Iterator[tuple[int, tuple]]:
    for tree_id, tree in enumerate(forest.trees):
        node_ids = {
            heap_index: node_id
            for node_id, heap_index in enumerate(tree["number"].tolist())
        }
        for heap_index, feature, threshold, _, value, missing_high in tree.tolist():
            split = (
                (-1, [], -1)
                if feature == LEAF
                else (
                    input_indices[forest.features[feature], missing_high],
                    [threshold],
                    -1,
                )
            )
            children = node_ids.get(2 * heap_index, -1), node_ids.get(
                2 * heap_index + 1, -1
            )
            yield tree_id, (
                node_ids[heap_index],
                value,
                0.0,
                [0.0] * 3,
                0,
                0.0,
                *children,
                split,
            )


def _load_mllib_model(
    spark: SparkSession, forest: Forest, inputs: Sequence[tuple[str, bool]]
) -> GBTRegressionModel:
    """Write the forest in MLlib's format and load it. Each input is a ``(feature, missing_high)`` pair."""
    model_dir = resolve_output_dir(spark, "forest")
    n_trees = len(forest.trees)

    def build_metadata(class_name: str) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                "timestamp": 0,
                "sparkVersion": spark.version,
                "uid": class_name,
                "paramMap": {"impurity": "variance", "featuresCol": "_inputs"},
                "defaultParamMap": {},
                "numFeatures": len(inputs),
                "numTrees": n_trees,
            }
        )

    tree_ids, nodes = zip(
        *_serialize_nodes(forest, {pair: index for index, pair in enumerate(inputs)}),
        strict=True,
    )
    tables = {
        "data": {
            "treeID": pa.array(tree_ids, pa.int32()),
            "nodeData": pa.array(nodes, _NODE_TYPE),
        },
        "treesMetadata": {
            "treeID": pa.array(range(n_trees), pa.int32()),
            "metadata": [build_metadata("DecisionTreeRegressionModel")] * n_trees,
            "weights": [1.0] * n_trees,
        },
    }
    for name, columns in tables.items():
        buffer = pa.BufferOutputStream()
        pq.write_table(pa.table(columns), buffer)
        files.write_bytes(
            spark, f"{model_dir}/{name}/part-0.parquet", buffer.getvalue().to_pybytes()
        )
    files.write_bytes(
        spark,
        f"{model_dir}/metadata/part-0.txt",
        build_metadata("GBTRegressionModel").encode(),
    )
    return _GBTModelReader(_LightweightGBTModel).session(spark).load(model_dir)


class JvmForest:
    """A forest loaded into the JVM to score arrays of finite values in the given feature order."""

    def __init__(self, spark: SparkSession, forest: Forest, features: Sequence[str]):
        missing_high_features = sorted(
            {node.feature for node in forest.nodes() if node.missing_high}
        )
        self._high_places = [features.index(name) for name in missing_high_features]
        self._model = _load_mllib_model(
            spark,
            forest,
            [
                *((name, False) for name in features),
                *((name, True) for name in missing_high_features),
            ],
        )
        self._lock = threading.Lock()

    @classmethod
    def of(
        cls, spark: SparkSession, forest: Forest, features: Sequence[str]
    ) -> JvmForest:
        """Return the loaded forest, cached for the lifetime of ``forest`` so that rescoring doesn't reload it."""
        cache = _forest_cache.setdefault(forest, {})
        key = (spark.sparkContext.applicationId, *features)
        if key not in cache:
            cache[key] = cls(spark, forest, features)
        return cache[key]

    def with_log_odds(
        self, df: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col``, the sum of the leaf values for the feature array in ``input_col``."""
        missing_high_sql = ", ".join(
            missing_as_high(f"{input_col}[{index}]") for index in self._high_places
        )
        inputs = array_to_vector(
            F.expr(
                f"concat({input_col}, array({missing_high_sql}))"
                if missing_high_sql
                else input_col
            )
        )
        with self._lock:
            model = self._model.setPredictionCol(output_col)
            return model.transform(df.withColumn("_inputs", inputs)).drop("_inputs")
