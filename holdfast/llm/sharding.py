"""Size-balanced sharding with the largest differencing method (Karmarkar and Karp, 1982).

The method is sequential, so it is applied hierarchically. Blocks with a bounded number of items are each partitioned
into buckets, the buckets become the next level's items, and the final level, which fits in one task, assigns the shards.
Some items in each block are left unbucketed, so that these smaller items can correct the imbalance between buckets.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from holdfast.functions.sql import aggregate, with_columns
from holdfast.llm.batches import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    rebatch_by_group,
)
from holdfast.operators.running import with_row_numbers
from holdfast.sources.workspace import stash

ITEMS_PER_BUCKET = 64
# Every Nth item is left unbucketed. With at least N blocks, the total size of these items exceeds that of a block.
UNBUCKETED_INTERVAL = 16


def largest_differencing(sizes: Sequence[int], num_parts: int) -> np.ndarray:
    """Partition ``sizes`` into balanced parts and return each item's zero-based part index.

    Each item starts as its own partial partition. The two with the widest spread between their largest and smallest
    parts are merged, pairing the largest part of one with the smallest of the other and so on, until one partition
    remains. Ties are broken by input order.
    """
    heap = [(-size, item, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        # Empty parts aren't stored. They sort last, so they pair with the other side's largest parts.
        unpaired_left = num_parts - len(right)
        unpaired_right = num_parts - len(left)
        merged = left[:unpaired_left] + right[:unpaired_right]
        for (size, items), (other_size, other_items) in zip(
            left[unpaired_left:], reversed(right[unpaired_right:]), strict=True
        ):
            if len(items) < len(other_items):
                items, other_items = other_items, items
            items += other_items
            merged.append((size + other_size, items))
        merged.sort(key=lambda part: -part[0])
        min_size = merged[-1][0] if len(merged) == num_parts else 0
        heapq.heappush(heap, (min_size - merged[0][0], tiebreaker, merged))

    assignments = np.zeros(len(sizes), np.int64)
    for part, (_, items) in enumerate(heap[0][2] if heap else []):
        assignments[items] = part
    return assignments


def assign_balanced_shards(
    items: DataFrame, num_shards: int, items_per_parcel: int = ITEMS_PER_BUCKET
) -> DataFrame:
    """Assign each indivisible ``item`` (a unique long) to a ``shard``, balancing the total ``size`` per shard."""
    if num_shards < 1 or items_per_parcel < 2:
        raise ValueError("there must be a shard, and room for two items in a parcel")
    items = stash(items.select("item", "size"))
    num_blocks = -(-items.count() // (num_shards * items_per_parcel))
    is_final_level = num_blocks < UNBUCKETED_INTERVAL

    def assign_buckets(batches: Batches) -> Iterator[Columns]:
        for block in rebatch_by_group(batches, ["block"]):
            bucket_ids = np.arange(len(block))
            is_bucketed = is_final_level | (bucket_ids % UNBUCKETED_INTERVAL > 0)
            bucket_ids += num_shards
            bucket_ids[is_bucketed] = largest_differencing(
                block["size"].to_numpy()[is_bucketed].tolist(), num_shards
            )
            yield block["item"], block["size"], block[
                "block"
            ].to_numpy() << 32 | bucket_ids

    partitioned = with_columns(
        items, block=f"pmod(xxhash64(item), {1 if is_final_level else num_blocks})"
    )
    partitioned = partitioned.repartition("block").sortWithinPartitions(
        "block", "size", "item"
    )
    bucketed = map_batches(
        partitioned, assign_buckets, "item bigint, size bigint, parcel bigint"
    )
    if is_final_level:
        return bucketed.selectExpr("item", "int(parcel) AS shard")
    bucketed = stash(bucketed)
    bucket_sizes = aggregate(
        bucketed.selectExpr("parcel AS item", "size"), ["item"], size="sum(size)"
    )
    bucket_shards = assign_balanced_shards(
        bucket_sizes, num_shards, items_per_parcel
    ).withColumnRenamed("item", "parcel")
    return bucketed.join(bucket_shards, "parcel").select("item", "shard")


def shard_documents(
    docs: DataFrame, num_shards: int, items_per_parcel: int = ITEMS_PER_BUCKET
) -> DataFrame:
    """Assign documents to shards of near-equal byte size, keeping identical texts together.

    Returns ``doc_id``, ``size`` (the UTF-8 bytes plus one for a separator), the checksum ``text_crc32``, ``shard``
    and ``slot``, the zero-based row number within the shard, ordered by id. A group of identical texts is never split,
    so a group larger than the target shard size gets its own shard and the rest are balanced across the other shards.

    Every row is assigned, including duplicates and rows with null ids, which sort first. Null texts count as empty.
    The result doesn't depend on row order or partitioning. Texts of any length are only measured and hashed, other
    columns are ignored, and empty input returns no rows.

    A single differencing pass handles up to ``(UNBUCKETED_INTERVAL - 1) * num_shards * items_per_parcel`` groups
    (15,360 for 16 shards). Larger inputs are first bucketed block by block, and the buckets are assigned recursively.
    """
    metadata_exprs = [
        "doc_id",
        "octet_length(text) + 1L AS size",
        "crc32(text) AS text_crc32",
        "xxhash64(text) AS item",
    ]
    doc_metadata = stash(select_id_and_text(docs).selectExpr(*metadata_exprs))
    group_shards = assign_balanced_shards(
        aggregate(doc_metadata, ["item"], size="sum(size)"),
        num_shards,
        items_per_parcel,
    )
    sharded = with_row_numbers(
        doc_metadata.join(group_shards, "item"), ["shard"], ["doc_id", "item"], "slot"
    )
    return sharded.select("doc_id", "size", "text_crc32", "shard", "slot")
