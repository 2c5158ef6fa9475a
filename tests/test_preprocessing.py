"""Tests that preprocessors are fitted on training data only and round-trip through save and load."""

import numpy as np
import pytest

from holdfast.models import preprocessing
from holdfast.models.preprocessing import Preprocessor
from holdfast.sources.readers import create_local_dataframe
from tests.support import assert_same_rows, get_executed_plan

SCHEMA_DDL = "amount double, constant double, empty double, city string"


def test_fitted_statistics_apply_to_new_rows_and_round_trip(spark, tmp_path):
    rows = [(1.0, "HaNoi"), (2.0, "Ha Noi"), (4.0, "Hue"), (9.0, None), (None, "")]
    train_df = create_local_dataframe(
        spark, [(amount, 0.1, None, city) for amount, city in rows], SCHEMA_DDL
    )
    preprocessor = Preprocessor.generic(
        train_df, ["amount", "constant", "empty"], ["city"]
    )
    assert preprocessor.imputer.medians == {
        "amount": 3.0,
        "constant": 0.1,
        "empty": 0.0,
    }
    assert preprocessor.scaler.means == pytest.approx(
        {"amount": 3.8, "constant": 0.1, "empty": 0.0}
    )
    assert preprocessor.scaler.scales == pytest.approx(
        {"amount": 2.785678, "constant": 1.0, "empty": 1.0}
    )
    assert preprocessor.encoder.width == 4

    cities = enumerate(["HaNoi", None, "New"])
    new_df = create_local_dataframe(
        spark,
        [(float("inf"), 0.1, float(position), city) for position, city in cities],
        SCHEMA_DDL,
    )
    transformed_rows = preprocessor.transform(new_df).orderBy("empty").collect()
    assert [row.ones for row in transformed_rows] == [[1], [3], []]
    assert (transformed_rows[0].amount, transformed_rows[0].constant) == (
        pytest.approx(-0.8 / 2.785678),
        0.0,
    )

    preprocessor.save(spark, str(tmp_path / "saved"))
    assert_same_rows(
        Preprocessor.load(spark, str(tmp_path / "saved")).transform(new_df),
        preprocessor.transform(new_df),
        0,
    )
    with pytest.raises(FileNotFoundError):
        Preprocessor.load(spark, str(tmp_path / "absent"))


def test_encoder_shuffles_only_when_categories_exceed_broadcast_limit(
    spark, monkeypatch, as_on_a_cluster
):
    df = spark.range(40).selectExpr(
        "id", "string(nullif(id % 3, 0)) AS gender", "string(id % 5) AS region"
    )
    preprocessor = Preprocessor.for_trees(df.filter("id < 4"), ["gender", "region"])
    broadcast_encoded_df = preprocessor.transform(df)
    assert "hashpartitioning" not in get_executed_plan(broadcast_encoded_df)

    monkeypatch.setattr(
        preprocessing, "MAX_BROADCAST_CATEGORIES", preprocessor.encoder.width - 1
    )
    assert "Broadcast" not in get_executed_plan(preprocessor.transform(df))
    assert_same_rows(broadcast_encoded_df, preprocessor.transform(df))
