"""Count 64-bit keys across a corpus, and sum lookup table values over each text's keys.

Language models are tables that grow with the corpus and are looked up once per word or byte. A full broadcast would
be unbounded, and joining every occurrence would shuffle many times the corpus size. Instead, a fixed number of the
most frequent keys, covering most occurrences and all hot keys, are broadcast, and only the rest are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.functions.sql import aggregate, with_columns, quoted
from holdfast.llm.batches import (
    Batches,
    Columns,
    to_list_array,
    map_batches,
    run_starts,
    segment_sums,
    rebatch_by_text_size,
)
from holdfast.llm.texts import TextBuffer
from holdfast.sources.workspace import stash

MAX_BROADCAST_KEYS = 1 << 19
MAX_BUFFERED_KEYS = 1 << 21

type Keys = Callable[[TextBuffer], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup ``table`` with ``key``, its frequency ``n`` and the numeric columns named in ``values``.

    ``keys`` extracts the int64 keys from a batch of texts, with the offsets of each text's keys.
    """

    keys: Keys
    table: DataFrame
    values: Sequence[str]


def count_keys(texts_df: DataFrame, keys: Keys) -> DataFrame:
    """Return partial counts (``key``, ``n``) for the ``text`` column. Each task pre-aggregates up to its buffer limit."""

    def merge_counts(
        partial_counts: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        all_keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
        order = np.argsort(all_keys, kind="stable")
        starts = run_starts(all_keys[order])
        return all_keys[order[starts]], np.add.reduceat(counts[order], starts)

    def count_partition(batches: Batches) -> Iterator[Columns]:
        partial_counts = []
        for batch in rebatch_by_text_size(batches):
            partial_counts.append(
                np.unique(keys(TextBuffer.of(batch["text"]))[0], return_counts=True)
            )
            if (
                sum(len(unique_keys) for unique_keys, _ in partial_counts)
                > MAX_BUFFERED_KEYS
            ):
                partial_counts = [merge_counts(partial_counts)]
                if len(partial_counts[0][0]) > MAX_BUFFERED_KEYS // 2:
                    yield partial_counts.pop()
        if partial_counts:
            yield merge_counts(partial_counts)

    return map_batches(texts_df.select("text"), count_partition, "key bigint, n bigint")


def collect_frequent_keys(
    counts_df: DataFrame, max_keys: int, *columns: str
) -> pa.Table:
    """Collect ``key``, ``n`` and ``columns`` for up to ``max_keys`` of the most frequent keys in a materialized table.

    Sorting would send that many rows from every partition to one task. Instead, a histogram of the counts gives a
    threshold, and the bin containing it is downsampled by key hash.
    """
    binned_df = with_columns(counts_df, _class="floor(8 * log2(n + 1))")
    predicate, remaining = "true", max_keys
    for bin_id, count in sorted(
        aggregate(binned_df, ["_class"], keys="count(*)").collect(), reverse=True
    ):
        if count > remaining:
            predicate = f"_class > {bin_id} OR _class = {bin_id} AND pmod(xxhash64(key), {count}L) < {remaining}"
            break
        remaining -= count
    candidates = binned_df.where(predicate).select("key", "n", *columns).toArrow()
    return candidates.sort_by([("n", "descending"), ("key", "ascending")]).slice(
        0, max_keys
    )


def sum_lookups(
    df: DataFrame,
    lookups: Sequence[Lookup],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Replace ``text`` with the sum of each lookup's values over the text's keys. Missing keys contribute 0.

    ``n_keys`` is an array with the number of keys for each lookup. The result has exactly one row per input row
    and doesn't depend on ``max_broadcast_keys``.
    """
    passthrough_df = df.drop("text")
    passthrough_cols = passthrough_df.columns
    key_extractors = [lookup.keys for lookup in lookups]
    hot_entries_bc = df.sparkSession.sparkContext.broadcast(
        [_collect_hot_entries(lookup, max_broadcast_keys) for lookup in lookups]
    )

    def look_up_hot_keys(batches: Batches) -> Iterator[Columns]:
        indexes = [pd.Index(hot_keys) for hot_keys, _ in hot_entries_bc.value]
        for batch in rebatch_by_text_size(batches):
            texts = TextBuffer.of(batch["text"])
            columns = batch.select(passthrough_cols).columns
            for extract_keys, index, (_, values) in zip(
                key_extractors, indexes, hot_entries_bc.value, strict=True
            ):
                keys, offsets = extract_keys(texts)
                positions = index.get_indexer(keys)
                rare_indices = np.flatnonzero(positions < 0)
                columns += [
                    np.diff(offsets),
                    to_list_array(
                        keys[rare_indices], np.searchsorted(rare_indices, offsets)
                    ),
                ]
                columns += [
                    segment_sums(column[positions], offsets) for column in values
                ]
            yield columns

    fields = [f"{quoted(name)} {dtype}" for name, dtype in passthrough_df.dtypes]
    for i, lookup in enumerate(lookups):
        fields += [
            f"_n{i} bigint",
            f"_rare{i} array<bigint>",
            *(f"{v} double" for v in lookup.values),
        ]
    partial_sums_df = stash(
        with_columns(
            map_batches(df, look_up_hot_keys, ", ".join(fields)),
            _row="monotonically_increasing_id()",
        )
    )

    totals_df = partial_sums_df
    for i, lookup in enumerate(lookups):
        rare_df = partial_sums_df.selectExpr("_row", f"explode(_rare{i}) AS key").join(
            lookup.table, "key"
        )
        totals_df = totals_df.join(
            aggregate(
                rare_df, ["_row"], **{f"_{v}": f"sum({v})" for v in lookup.values}
            ),
            "_row",
            "left",
        )
    return totals_df.selectExpr(
        *map(quoted, passthrough_cols),
        f"array({', '.join(f'_n{i}' for i in range(len(lookups)))}) AS n_keys",
        *(
            f"{value} + coalesce(_{value}, 0) AS {value}"
            for lookup in lookups
            for value in lookup.values
        ),
    )


def _collect_hot_entries(
    lookup: Lookup, max_keys: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Collect the most frequent keys and their values. Each value column ends with a 0 sentinel for lookup misses."""
    hot_entries = collect_frequent_keys(lookup.table, max_keys, *lookup.values)
    return hot_entries["key"].to_numpy(), [
        np.append(hot_entries[value].to_numpy(), 0.0) for value in lookup.values
    ]
