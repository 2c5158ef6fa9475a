"""Host-level key count aggregation for computations that see only one bounded group of a host's pages at a time.

A computation is a generator. It yields its group's :class:`KeyCounts` and receives those keys' totals over all groups.
Each step takes one shuffle by key range and one back to the groups. Keys are delta-encoded, and replies omit them:
replaying a group's computation with the earlier totals reproduces the same keys.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from holdfast.llm import rice
from holdfast.llm.batches import (
    Batches,
    Columns,
    map_batches,
    lengths_to_offsets,
    run_starts,
    rebatch_by_group,
)

# A host's keys are aggregated in buckets, each about the size of this many groups' key counts.
GROUPS_PER_BUCKET = 8

_GROUP_KEYS = ("host", "part")
_ADDRESS_SCHEMA = "host bigint, part bigint, step bigint, bucket bigint"


class KeyCounts(NamedTuple):
    """Distinct ``keys`` in ascending order, uniformly distributed over ``[0, limit)``, with a count for each."""

    keys: np.ndarray
    counts: np.ndarray
    limit: int


type Summing[Result] = Generator[KeyCounts, np.ndarray, Result]


def find_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is absent."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def run_until_step[Result](
    generator: Summing[Result],
    replies: pa.Table | None = None,
    stop_step: int | None = None,
) -> Result | KeyCounts:
    """Run ``generator`` and return its result, or the key counts it yields at ``stop_step``.

    Without ``replies``, the group is treated as the entire host.
    """
    rows = [] if replies is None else replies.sort_by("bucket").to_pylist()
    key_counts, step = next(generator), 0
    try:
        while step != stop_step:
            other_counts = [
                rice.decode(row["others"]) for row in rows if row["step"] == step
            ]
            key_counts, step = (
                generator.send(
                    key_counts.counts
                    + (np.concatenate(other_counts) if other_counts else 0)
                ),
                step + 1,
            )
    except StopIteration as stop:
        return stop.value
    return key_counts


def _build_messages(
    key_counts: KeyCounts, num_buckets: int, **address: int
) -> pa.Table:
    """Encode the key counts as one row per non-empty bucket."""
    bucket, keys = np.divmod(key_counts.keys, -(-key_counts.limit // num_buckets))
    starts = run_starts(bucket)
    spans = [slice(*span) for span in pairwise([*starts, len(keys)])]
    return pa.table(
        {
            **{name: np.full(len(spans), value) for name, value in address.items()},
            "bucket": bucket[starts],
            "gaps": pa.array(
                [rice.encode(np.diff(keys[span], prepend=0)) for span in spans],
                pa.binary(),
            ),
            "counts": pa.array(
                [rice.encode(key_counts.counts[span]) for span in spans], pa.binary()
            ),
        }
    )


def _compute_replies(messages_df: DataFrame) -> DataFrame:
    """For each message, sum its keys' counts over the host's other groups into ``others``."""

    def sum_other_counts(batches: Batches) -> Iterator[Columns]:
        for bucket in rebatch_by_group(batches, ["host", "bucket"]):
            keys = [
                np.cumsum(rice.decode(deltas)) for deltas in bucket["gaps"].to_pylist()
            ]
            split_points = lengths_to_offsets(list(map(len, keys)))[1:-1]
            keys = np.concatenate(keys)
            counts = np.concatenate(
                list(map(rice.decode, bucket["counts"].to_pylist()))
            )
            sorted_keys = np.sort(keys)
            shared_key_ids = (
                find_indices(keys, sorted_keys[1:][np.diff(sorted_keys) == 0]) + 1
            )
            other_counts = np.where(
                shared_key_ids,
                np.bincount(shared_key_ids, counts).astype(np.int64)[shared_key_ids]
                - counts,
                0,
            )
            yield *bucket.columns[:4], list(
                map(rice.encode, np.split(other_counts, split_points))
            )

    partitioned_df = messages_df.repartition("host", "bucket").sortWithinPartitions(
        "host", "bucket"
    )
    return map_batches(
        partitioned_df, sum_other_counts, f"{_ADDRESS_SCHEMA}, others binary"
    ).repartition(*_GROUP_KEYS)


def map_with_host_sums(
    df: DataFrame,
    process_group: Callable[[pa.Table], Summing[pa.Table]],
    steps: int,
    ddl: str,
) -> DataFrame:
    """Apply ``process_group`` to each group of ``df``. It yields key counts ``steps`` times, then returns a table.

    Each row carries its ``host``, that host's number of ``parts`` and its own ``part``. Rows are shuffled only once, and
    the key counts must not depend on row order. A single-part host sends no messages and is processed only once.
    """
    groups = df.repartition(*_GROUP_KEYS).groupBy(*_GROUP_KEYS)
    reply_dfs: list[DataFrame] = []

    def apply_to_groups(
        func: Callable[[pa.Table, pa.Table | None], pa.Table], schema: str
    ) -> DataFrame:
        if not reply_dfs:
            return groups.applyInArrow(lambda group: func(group, None), schema)
        return groups.cogroup(
            reduce(DataFrame.union, reply_dfs).groupBy(*_GROUP_KEYS)
        ).applyInArrow(func, schema)

    def build_step_messages(step: int) -> DataFrame:
        def build_group_messages(
            group: pa.Table, prior_replies: pa.Table | None
        ) -> pa.Table:
            host, part, num_parts = (
                group[name][0].as_py() for name in (*_GROUP_KEYS, "parts")
            )
            key_counts = (
                run_until_step(process_group(group), prior_replies, step)
                if num_parts > 1
                else KeyCounts(*np.zeros((2, 0), np.int64), 1)
            )
            return _build_messages(
                key_counts,
                -(-num_parts // GROUPS_PER_BUCKET),
                host=host,
                part=part,
                step=step,
            )

        return apply_to_groups(
            build_group_messages, f"{_ADDRESS_SCHEMA}, gaps binary, counts binary"
        )

    for step in range(steps):
        reply_dfs.append(_compute_replies(build_step_messages(step)))
    return apply_to_groups(
        lambda group, prior_replies: run_until_step(
            process_group(group), prior_replies
        ),
        ddl,
    )
