"""Tests for the largest differencing method (Karmarkar-Karp) and the document sharding built on it."""

import random
import zlib
from collections import Counter

import numpy as np

from holdfast.llm.sharding import largest_differencing, shard_documents
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def compute_shard_sizes(sizes, num_shards):
    return sorted(
        np.bincount(largest_differencing(sizes, num_shards), sizes, num_shards)
    )


def test_largest_differencing_matches_known_examples():
    assert compute_shard_sizes([8, 7, 6, 5, 4], 2) == [14, 16]
    assert compute_shard_sizes([3, 3], 4) == [0, 0, 3, 3]
    assert compute_shard_sizes([1, 2], 1) == [3]


def test_shard_sizes_match_reference_implementation():
    rng = random.Random(5)
    for num_shards in (2, 3, 16):
        sizes = [rng.randrange(10**9) for _ in range(150)]
        partial_sums = [[0] * (num_shards - 1) + [size] for size in sizes]
        while len(partial_sums) > 1:
            partial_sums.sort(key=lambda sums: sums[-1] - sums[0])
            partial_sums.append(
                sorted(
                    a + b
                    for a, b in zip(
                        partial_sums.pop(), reversed(partial_sums.pop()), strict=True
                    )
                )
            )
        assert compute_shard_sizes(sizes, num_shards) == partial_sums[0]


def test_multilevel_sharding_balances_skewed_data_regardless_of_row_order(
    spark, as_on_a_cluster
):
    rows = [
        (
            doc_id,
            (
                generate_text(doc_id, 1 + doc_id % 90)
                if doc_id % 3
                else generate_text(0, 20)
            ),
        )
        for doc_id in range(3000)
    ]
    assignments = shard_documents(
        documents(spark, rows), 4, items_per_parcel=16
    ).toPandas()
    shard_bytes = assignments.groupby("shard")["size"].sum()
    assert (
        len(shard_bytes) == 4
        and shard_bytes.max() - shard_bytes.min() < 0.001 * shard_bytes.mean()
    )
    assert assignments[assignments.doc_id % 3 == 0].shard.nunique() == 1
    for _, shard in assignments.sort_values("doc_id").groupby("shard"):
        assert shard.slot.tolist() == list(range(len(shard)))
    reordered_assignments = shard_documents(
        documents(spark, rows[::-1]).repartition(3), 4, items_per_parcel=16
    ).toPandas()
    assert sorted(reordered_assignments.values.tolist()) == sorted(
        assignments.values.tolist()
    )


def test_assigns_all_edge_case_rows_to_shards(spark):
    assignments = shard_documents(documents(spark, EDGE_CASE_ROWS), 3).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    assert Counter(row[:3] for row in assignments) == Counter(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded
    )
    assert sorted((row.shard, row.slot) for row in assignments) == [
        (0, 0),
        (1, 0),
        *((2, slot) for slot in range(7)),
    ]
    assert shard_documents(documents(spark, []), 3).collect() == []
