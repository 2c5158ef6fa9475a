"""Test that boosters trained on batch-imputed sparse vectors learn the same trees as on dense vectors."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector, SparseVector

from holdfast.functions import vectors
from holdfast.functions.sql import with_columns
from holdfast.models import boosting
from holdfast.models.settings import BoosterSettings
from holdfast.models.training import TrainingSet
from holdfast.sources.readers import create_local_dataframe
from tests.support import day, get_executed_plan, settings

SCHEMA_DDL = (
    "customer_id bigint, snapshot_date date, split string, y int, x array<double>"
)


@pytest.mark.parametrize(
    ("values", "kind"),
    [
        ([0.0, -0.0, 0.0, 5e-324, -1e308], SparseVector),
        ([0.0], SparseVector),
        ([0.0, 0.1, -2.0, 3.0], DenseVector),
    ],
)
def test_vectors_use_smaller_representation_and_preserve_values(spark, values, kind):
    x = np.array([np.roll(values, shift) for shift in range(20)])
    df = create_local_dataframe(
        spark, enumerate(x.tolist()), "id int, x array<double>"
    ).repartition(2)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = [row.x for row in sorted(vectors.to_mllib_vectors(df).collect())]
    assert {type(vector) for vector in actual} == {kind}
    np.testing.assert_array_equal([vector.toArray() for vector in actual], x)


def test_booster_input_omits_zeros_and_yields_same_trees_as_dense_input(
    spark, monkeypatch
):
    x = np.random.default_rng(2).choice(
        [*[0.0] * 12, -0.0, -1.5, 0.1, 7.0, np.nan, np.inf], (600, 6)
    )
    x[:, 0] += 1
    rows = [
        (i, day("2025-01-01"), "train", int(row[0] > 1 or row[1] < 0), row)
        for i, row in enumerate(x.tolist())
    ]
    rows.append((600, day("2025-01-01"), "train", 1, [None] * 6))
    training_set = TrainingSet.from_vectors(
        create_local_dataframe(spark, rows, SCHEMA_DDL), list("abcdef")
    )
    original_fit = boosting._LightweightGBTEstimator.fit
    fit_calls = []
    monkeypatch.setattr(
        boosting._LightweightGBTEstimator,
        "fit",
        lambda *args: fit_calls.append(args) or original_fit(*args),
    )

    task = training_set.boosting_task(
        BoosterSettings(4, 3, 0.3, feature_share=0.7, row_share=0.8)
    )
    forest = boosting.fit_booster(task)
    ((estimator, train_df),) = fit_calls
    assert all(row.features.values.all() for row in train_df.collect())
    assert "lambdafunction" not in get_executed_plan(task.rows)

    sorted_df = training_set.rows.repartition(1).sortWithinPartitions("customer_id")
    dense_df = with_columns(
        sorted_df,
        weight=f"if(y = 1, {task.positive_weight}D, 1D)",
        x=training_set.imputer.filled(),
    )
    model = original_fit(
        estimator, dense_df.withColumn("features", array_to_vector("x"))
    )
    assert list(forest.nodes()) == list(
        boosting.to_forest(spark, model, training_set.features).nodes()
    )
