"""Tests for Rice coding and for aggregating key counts across a host's groups."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import rice
from holdfast.llm.host_sums import KeyCounts, map_with_host_sums
from holdfast.sources.readers import create_local_dataframe


@given(st.lists(st.integers(0, 3) | st.integers(0, 2**63 - 1), min_size=1, max_size=50))
@settings(deadline=None)
def test_rice_coding_round_trips(values):
    assert rice.decode(rice.encode(np.array(values))).tolist() == values


def test_rice_coded_deltas_have_under_two_bits_of_overhead_per_key():
    keys = np.sort(np.random.default_rng(1).integers(0, 10_000 << 9, 10_000))
    assert 8 * len(rice.encode(np.diff(keys))) < (9 + 2) * len(keys)


def test_second_aggregation_round_uses_first_round_sums(spark, as_on_a_cluster):
    rng = np.random.default_rng(2)
    parts_by_host = {1: 20, 2: 2, 3: 1}
    rows = [
        (host, parts, part, int(key))
        for host, parts in parts_by_host.items()
        for part in range(parts)
        for key in rng.integers(0, 100, 1 + 7 * ((part + host) % 4))
    ]

    def count_repeated_keys(group):
        keys, counts = np.unique(group["key"].to_numpy(), return_counts=True)
        sums = yield KeyCounts(keys, counts, 100)
        keys, sums = keys[sums > 1], sums[sums > 1]
        groups_per_key = yield KeyCounts(keys, np.ones_like(keys), 100)
        return pa.table(
            {
                "host": group["host"][: len(keys)],
                "key": keys,
                "n": sums,
                "holders": groups_per_key,
            }
        )

    totals = Counter((host, key) for host, _, _, key in rows)
    group_counts = Counter((host, key) for host, _, _, key in set(rows))
    df = create_local_dataframe(
        spark, rows, "host bigint, parts bigint, part bigint, key bigint"
    )
    actual = map_with_host_sums(
        df, count_repeated_keys, 2, "host bigint, key bigint, n bigint, holders bigint"
    ).collect()
    assert Counter(map(tuple, actual)) == {
        (*key, n, group_counts[key]): group_counts[key]
        for key, n in totals.items()
        if n > 1
    }
