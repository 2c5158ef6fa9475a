"""Tests for as-of joins, running totals, quantiles and folds against brute-force results on multi-partition data."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from holdfast.functions.vectors import vectorize
from holdfast.operators.asof import asof_join
from holdfast.operators.quantiles import landmarks
from holdfast.operators.running import running_totals
from holdfast.operators.splits import WalkForward
from holdfast.sources.readers import create_local_dataframe
from holdfast.timeline import DEFAULT_TIMELINE
from tests.support import day

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.mark.parametrize("strict", [True, False])
def test_asof_join_with_skewed_key(spark, strict):
    rng = random.Random(1)

    def create_random_row(row_id: int) -> tuple:
        return (
            row_id,
            rng.choice([1] * 10 + list(range(2, 20))),
            day("2025-01-01") + timedelta(rng.randrange(100)),
        )

    events = [
        *map(create_random_row, range(600)),
        (600, 1, day("2099-01-01")),
        (601, 77, day("2025-02-01")),
        (602, 1, None),
    ]
    change_log = [
        (*create_random_row(row_id), rng.choice(["a", "b", None]))
        for row_id in range(90)
    ] * 2
    joined_df = asof_join(
        create_local_dataframe(spark, events, "event int, account int, happened date"),
        create_local_dataframe(
            spark, change_log, "change int, account int, changed date, state string"
        ),
        "account",
        "happened",
        "changed",
        ["change"],
        strict,
    )

    def get_state_as_of(account: int, event_date) -> tuple:
        prior_changes = [
            row
            for row in change_log
            if row[1] == account
            and event_date
            and row[2] + timedelta(strict) <= event_date
        ]
        change_id, _, _, state = max(
            prior_changes, key=lambda row: (row[2], row[0]), default=(None,) * 4
        )
        return change_id, state

    actual = sorted(map(tuple, joined_df.select("event", "change", "state").collect()))
    assert actual == [
        (event_id, *get_state_as_of(account, event_date))
        for event_id, account, event_date in events
    ]


def test_running_totals_span_partitions_and_preserve_null_groups(spark):
    rows = [
        (("hot", "hot", "hot", "cold", None)[position % 5], position, position % 7)
        for position in range(500)
    ]
    df = create_local_dataframe(spark, rows, "name string, position int, amount int")
    for row in running_totals(df, ["name"], ["position"], ["amount"]).collect():
        group = [
            (position, amount) for name, position, amount in rows if name == row.name
        ]
        assert row.amount_through == sum(
            amount for position, amount in group if position <= row.position
        )
        assert row.amount_total == sum(amount for _, amount in group)
    assert running_totals(df, [], ["position"], ["amount"]).count() == len(rows)


@pytest.fixture(scope="module")
def columns() -> pd.DataFrame:
    rng = np.random.default_rng(2)
    return pd.DataFrame(
        {
            "spread out": rng.normal(size=1000),
            "tied": rng.integers(0, 4, 1000).astype(float),
            "halves": np.repeat([-0.0, 8.0], 500),
            "with.gaps": np.concatenate(
                [[np.nan, np.inf, -np.inf], rng.exponential(size=997)]
            ),
            "rare": np.concatenate([[1.0, 2.0, 3.0], np.zeros(997)]),
            "empty": np.nan,
        }
    )


@pytest.mark.parametrize("rank_error", [0.0005, 0.004], ids=["all values", "bracketed"])
def test_medians_and_deciles_are_exact(spark, columns, rank_error):
    names = list(columns)
    stats = landmarks(
        vectorize(spark.createDataFrame(columns).repartition(7), names),
        names,
        10,
        rank_error,
    )
    for name in names[:-1]:
        values = np.sort(columns[name][np.isfinite(columns[name])])
        deciles = [
            next(v for v in values if 10 * (values <= v).sum() >= j * len(values))
            for j in range(1, 10)
        ]
        assert (stats[name].median, stats[name].quantiles(10)) == (
            np.median(values),
            deciles,
        )
        assert (stats[name].mean, stats[name].squares) == pytest.approx(
            (values.mean(), values.var() * len(values))
        )
        assert len(stats[name].values) <= 2 + 10
    assert (stats["empty"].median, stats["empty"].quantiles(10)) == (0.0, [])


def _assert_approximate_medians(rows: list, features_pdf: pd.DataFrame) -> None:
    assert {row.feature for row in rows} == set(features_pdf)
    for feature, count, median in rows:
        values = features_pdf[feature][np.isfinite(features_pdf[feature])]
        assert count == len(values)
        assert (
            max((values < median).sum(), (values > median).sum()) <= 0.501 * count + 1
        )
        assert values.min() <= median <= values.max() if count else median == 0


def test_walk_forward_windows_exclude_months_with_immature_labels():
    assert list(WalkForward().window_ids(DEFAULT_TIMELINE)) == [1, 2, 3, 4, 5, 6]
    assert len(WalkForward(step=1).window_ids(DEFAULT_TIMELINE)) == 18
    assert not WalkForward(train=30).window_ids(DEFAULT_TIMELINE)
