"""Fixtures shared by all tests."""

from __future__ import annotations

import pandas as pd
import pytest

from holdfast.operators.screening import get_feature_columns
from holdfast.session import build_session
from tests import brute_force
from tests.awkward import write_edge_case_tables
from tests.support import BusinessDataBuilder, get_sample_folder, settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to mimic execution on large inputs."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        yield


@pytest.fixture
def business() -> BusinessDataBuilder:
    return BusinessDataBuilder()


@pytest.fixture(scope="session")
def tiny() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def labelled(small) -> pd.DataFrame:
    """Return deduplicated, labelled rows from the small sample's feature table, with ``y`` and ``split`` columns."""
    df = pd.read_parquet(f"{small}/feature_snapshots.parquet").drop_duplicates(
        ["customer_id", "snapshot_date"]
    )
    df = df[df.churn_next_30d.isin([0, 1])]
    return brute_force.with_split(df.assign(y=df.churn_next_30d.astype(int)))


@pytest.fixture(scope="session")
def features(labelled) -> list[str]:
    return get_feature_columns(labelled.columns.drop(["y", "split"]))
