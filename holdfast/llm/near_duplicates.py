"""Group near-duplicate documents using b-bit MinHash.

Two documents are candidates if they share an LSH band key. Their similarity is then estimated from the packed
signatures, and likely matches are verified on the full shingle sets. Pairs are only generated inside tasks:

1. Documents with identical shingle sets are deduplicated to one representative.
2. All band buckets with the same minimum document id, the *pivot*, form one *neighbourhood*. A group of near
   duplicates is therefore compared about once instead of once per band.
3. A neighbourhood that is too large for a task, as when many documents share a passage, is regrouped by each
   document's rarest shingles. This prefix filter is exact.
4. Neighbourhoods that are still too large are split into blocks that each include the pivot, which links a large
   cluster of near duplicates in linear time. Only documents outside the largest component are then compared with
   all others, one block pair at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from holdfast.functions.sql import aggregate, with_columns
from holdfast.llm.batches import (
    Batches,
    Columns,
    select_id_and_text,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    segment_sums,
    split_by_weight,
    rebatch_by_text_size,
    from_list_array,
    rebatch_by_group,
)
from holdfast.llm.components import connected_components
from holdfast.llm.lookup import MAX_BROADCAST_KEYS, collect_frequent_keys
from holdfast.llm.minhash import MinHash
from holdfast.llm.texts import TextBuffer
from holdfast.operators.joins import broadcast_if_small
from holdfast.sources.workspace import stash

BLOCK_WEIGHT = 1 << 19
# A document's weight in a block: its shingle count, plus a constant that limits the number of short documents.
_WEIGHT = "n_shingles + 256 AS weight"
_SKETCH_TYPES = {
    "n_shingles": "bigint",
    "digest": "binary",
    "bands": "array<bigint>",
    "signature": "array<bigint>",
    "shingles": "array<bigint>",
}


def sketch_documents(docs_df: DataFrame, minhash: MinHash, *columns: str) -> DataFrame:
    """Return ``doc_id`` and any of ``n_shingles``, the shingle set's ``digest``, ``bands``, ``signature`` and ``shingles``."""

    def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
        return to_list_array(
            matrix.ravel().view(np.int64), np.arange(len(matrix) + 1) * matrix[0].size
        )

    def compute_sketches(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches):
            shingles, offsets = minhash.shingle_sets(TextBuffer.of(batch["text"]))
            min_hashes = minhash.minima(shingles, offsets)
            sketch_columns = {
                "n_shingles": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(shingles[start:end])
                    for start, end in pairwise(offsets.tolist())
                ],
                "bands": matrix_to_list_array(minhash.band_keys(min_hashes)),
                "signature": matrix_to_list_array(minhash.signatures(min_hashes)),
                "shingles": to_list_array(shingles, offsets),
            }
            yield [batch["doc_id"], *(sketch_columns[name] for name in columns)]

    ddl = ", ".join(
        ["doc_id bigint", *(f"{name} {_SKETCH_TYPES[name]}" for name in columns)]
    )
    return map_batches(select_id_and_text(docs_df), compute_sketches, ddl)


def _build_neighbourhoods(keyed_df: DataFrame) -> DataFrame:
    """Return ``pivot``, ``doc_id`` and ``weight`` such that any two documents that share a ``key`` share a pivot."""
    buckets_df = aggregate(keyed_df, ["key"], pivot="min(doc_id)", last="max(doc_id)")
    shared_buckets_df = broadcast_if_small(
        stash(buckets_df.where("pivot < last").drop("last"))
    )
    return keyed_df.join(shared_buckets_df, "key").select("pivot", "doc_id", "weight")


def _find_oversized_neighbourhoods(
    members_df: DataFrame, block_weight: int
) -> DataFrame:
    block_counts_df = aggregate(
        members_df, ["pivot"], blocks=f"ceil(sum(weight) / {block_weight})"
    )
    return stash(block_counts_df.where("blocks > 1"))


def _prefix_filter_keys(sketches_df: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each document's prefix filter shingles as ``key``. Any two linked documents share at least one.

    Linked sets share at least ``ceil(threshold * size)`` shingles. Under any global shingle ordering, the last shared
    one is therefore at that position or later in both. A fixed number of the most frequent shingles are sorted first,
    so that they are the ones dropped; the rest follow in hash order.
    """
    doc_freq_df = aggregate(
        sketches_df.selectExpr("explode(shingles) AS key"), ["key"], n="count(*)"
    ).where("n > 1")
    frequent_keys = collect_frequent_keys(stash(doc_freq_df), MAX_BROADCAST_KEYS)[
        "key"
    ].to_numpy()
    frequent_keys_bc = sketches_df.sparkSession.sparkContext.broadcast(frequent_keys)
    numerator, denominator = minhash.exact_threshold.as_integer_ratio()

    def select_rarest_shingles(batches: Batches) -> Iterator[Columns]:
        index = pd.Index(frequent_keys_bc.value)
        for batch in batches:
            for start, end in split_by_weight(batch["weight"].to_numpy(), BLOCK_WEIGHT):
                shingles, offsets = from_list_array(batch["shingles"][start:end])
                doc_indices = offsets_to_segment_ids(offsets)
                order = np.argsort(
                    doc_indices << 32 | index.get_indexer(shingles) & 0xFFFFFFFF,
                    kind="stable",
                )
                is_key = (
                    np.arange(len(doc_indices)) - offsets[doc_indices] + 1
                ) * denominator >= np.diff(offsets)[doc_indices] * numerator
                yield *batch.select(["doc_id", "weight"]).take(
                    start + doc_indices[is_key]
                ).columns, shingles[order[is_key]]

    shingle_sets_df = sketches_df.selectExpr("doc_id", _WEIGHT, "shingles")
    return stash(
        map_batches(
            shingle_sets_df,
            select_rarest_shingles,
            "doc_id bigint, weight bigint, key bigint",
        )
    )


def _merge_tile_components(
    tile: pa.RecordBatch, minhash: MinHash
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the components of a tile's matching documents. In a two-block tile, only cross-block pairs are compared."""
    initial_components = tile["component"].to_numpy()
    block_ids = tile["block"].to_numpy()
    num_docs = len(tile)
    bands = from_list_array(tile["bands"])[0].reshape(num_docs, -1)
    signatures = (
        from_list_array(tile["signature"])[0]
        .view(np.uint64)
        .reshape(num_docs, minhash.bits, -1)
    )
    shingles, offsets = from_list_array(tile["shingles"])
    codes, unique_shingles = pd.factorize(shingles)
    sizes = np.diff(offsets)
    in_current_doc = np.zeros(len(unique_shingles), bool)
    components = initial_components.copy()
    numerator, denominator = minhash.exact_threshold.as_integer_ratio()

    second_block_start = np.searchsorted(block_ids, block_ids[-1])
    for i in range(second_block_start or num_docs - 1):
        start = max(i + 1, second_block_start)
        candidates = start + np.flatnonzero(components[start:] != components[i])
        candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
        candidates = candidates[
            minhash.estimate(signatures[i], signatures[candidates])
            >= minhash.lowest_estimate
        ]
        if not len(candidates):
            continue
        current_codes = codes[offsets[i] : offsets[i + 1]]
        in_current_doc[current_codes] = True
        overlaps = segment_sums(
            in_current_doc[codes[ranges(offsets[candidates], sizes[candidates])]],
            lengths_to_offsets(sizes[candidates]),
        )
        in_current_doc[current_codes] = False
        matches = candidates[
            overlaps * denominator
            >= numerator * (sizes[i] + sizes[candidates] - overlaps)
        ]
        if len(matches):
            components_to_merge = components[np.append(matches, i)]
            components[np.isin(components, components_to_merge)] = (
                components_to_merge.min()
            )
    return (
        initial_components[initial_components != components],
        components[initial_components != components],
    )


def _find_verified_links(
    assignments_df: DataFrame, sketches_df: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return a spanning forest of the verified links within each ``tile`` of each pivot."""

    def find_tile_links(batches: Batches) -> Iterator[Columns]:
        for tile in rebatch_by_group(batches, ["pivot", "tile"]):
            nodes, roots = _merge_tile_components(tile, minhash)
            if len(nodes):
                yield nodes, roots

    joined_df = assignments_df.select(
        "doc_id", "pivot", "tile", "block", "component"
    ).join(sketches_df.drop("n_shingles"), "doc_id")
    tiles_df = joined_df.repartition("pivot", "tile").sortWithinPartitions(
        "pivot", "tile", "block", "doc_id"
    )
    return map_batches(tiles_df, find_tile_links, "node bigint, root bigint")


def _assign_pivot_tiles(members_df: DataFrame, oversized_df: DataFrame) -> DataFrame:
    """Assign each member to one block of its neighbourhood, and replicate the pivot to all of them."""
    sized_df = members_df.join(
        broadcast_if_small(oversized_df), "pivot", "left"
    ).fillna({"blocks": 1})
    tiles_expr = "if(doc_id = pivot, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id, pivot), blocks)))"
    return with_columns(
        sized_df, tile=f"explode({tiles_expr})", block="0", component="doc_id"
    )


def _assign_cross_block_tiles(
    members_df: DataFrame, components_df: DataFrame, block_weight: int
) -> DataFrame:
    """Assign a tile to each pair of blocks in a neighbourhood, unless both are in its largest component by weight."""
    labelled_df = members_df.join(
        broadcast_if_small(components_df),
        members_df.doc_id == components_df.node,
        "left",
    )
    labelled_df = stash(
        labelled_df.selectExpr(
            "pivot", "doc_id", "weight", "coalesce(root, doc_id) AS component"
        )
    )
    layout_df = aggregate(
        aggregate(labelled_df, ["pivot", "component"], weight="sum(weight)"),
        ["pivot"],
        heaviest="max_by(component, struct(weight, component))",
        open=f"ceil((sum(weight) - max(weight)) / {block_weight})",
        settled=f"ceil(max(weight) / {block_weight})",
    )
    block_pairs_df = with_columns(
        labelled_df.join(
            broadcast_if_small(stash(layout_df.where("open > 0"))), "pivot"
        ),
        block="if(component = heaviest, open + pmod(xxhash64(doc_id), settled), pmod(xxhash64(doc_id), open))",
        other="explode(sequence(0, if(component = heaviest, open, open + settled) - 1))",
    )
    return with_columns(
        block_pairs_df,
        tile="shiftleft(least(block, other), 32) + greatest(block, other)",
    )


def find_near_duplicates(
    docs_df: DataFrame, minhash: MinHash = MinHash(), block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    ``component_id`` is the smallest id in the connected component, and that document is the one kept. A task compares
    at most two blocks of about ``block_weight`` shingles; the result doesn't depend on that setting.

    A text that is null or has no words is never linked. A row with a null id can't be referenced, so it is kept
    and has no component. Rows with the same id are treated as one document: they get the same component, and each of
    their texts contributes links. Texts are never truncated, and a candidate is shuffled at 8 bytes per shingle.
    Other columns are ignored, and empty input returns no rows.
    """
    sketches_df = stash(
        sketch_documents(docs_df, minhash, "n_shingles", "digest", "bands")
    )
    linkable_df = sketches_df.where("n_shingles > 0 AND isnotnull(doc_id)")
    digest_groups_df = aggregate(
        linkable_df, ["digest"], root="min(doc_id)", last="max(doc_id)"
    )
    duplicates_df = linkable_df.join(
        stash(digest_groups_df.where("root < last")), "digest"
    ).where("doc_id > root")
    duplicates_df = stash(
        duplicates_df.selectExpr("doc_id", "xxhash64(digest) AS version", "root")
    )

    duplicate_keys_df = broadcast_if_small(duplicates_df.drop("root"))
    deduplicated_df = with_columns(linkable_df, version="xxhash64(digest)").join(
        duplicate_keys_df, duplicate_keys_df.columns, "left_anti"
    )
    members_df = stash(
        _build_neighbourhoods(
            deduplicated_df.selectExpr("doc_id", _WEIGHT, "explode(bands) AS key")
        ).distinct()
    )
    candidate_docs_df = select_id_and_text(docs_df).join(
        broadcast_if_small(members_df.select("doc_id")), "doc_id", "left_semi"
    )
    candidate_sketches_df = stash(
        sketch_documents(
            candidate_docs_df.distinct(),
            minhash,
            "n_shingles",
            "bands",
            "signature",
            "shingles",
        )
    )

    oversized_df = _find_oversized_neighbourhoods(members_df, block_weight)
    if oversized_df.count():
        to_regroup_df = candidate_sketches_df.join(
            members_df.join(oversized_df, "pivot", "left_semi"), "doc_id", "left_semi"
        )
        regrouped_df = _build_neighbourhoods(
            _prefix_filter_keys(to_regroup_df, minhash)
        )
        members_df = stash(
            members_df.join(oversized_df, "pivot", "left_anti")
            .unionByName(regrouped_df)
            .distinct()
        )
        oversized_df = _find_oversized_neighbourhoods(members_df, block_weight)

    links_df = _find_verified_links(
        _assign_pivot_tiles(members_df, oversized_df), candidate_sketches_df, minhash
    )
    components_df = connected_components(links_df.union(duplicates_df.drop("version")))
    if oversized_df.count():
        assignments_df = _assign_cross_block_tiles(
            members_df.join(oversized_df, "pivot", "left_semi"),
            components_df,
            block_weight,
        )
        components_df = connected_components(
            components_df.union(
                _find_verified_links(assignments_df, candidate_sketches_df, minhash)
            )
        )

    labelled_df = sketches_df.join(
        broadcast_if_small(components_df),
        sketches_df.doc_id == components_df.node,
        "left",
    )
    return labelled_df.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "isnull(root) AS kept",
    )
