"""Streaming SHA-256 of each group's ordered lines, for groups too large to concatenate into one string."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from holdfast.functions.sql import aggregate, literal
from holdfast.llm.batches import Batches, Columns, map_batches

GROUPS_PER_BATCH = 4096


def joined_sha256(
    lines_df: DataFrame,
    key_col: str,
    chunk_col: str,
    separator: str,
    single_chunk_expr: str = "false",
) -> DataFrame:
    """Return the hex ``sha256`` of each group's ``line`` values, concatenated in ``chunk_col`` and ``number`` order.

    Rows are grouped by ``key_col``. ``chunk_col`` must split each group into chunks of bounded size, which are
    assembled in parallel. SHA-256 is sequential, so a single task then hashes a group's chunks incrementally, holding
    one batch in memory at a time. If ``single_chunk_expr`` marks a chunk as the only one in its group, it is hashed
    before repartitioning to avoid shuffling its text.
    """
    content_expr = f"array_join(sort_array(collect_list(struct(number, line))).line, {literal(separator)})"
    chunks_df = aggregate(
        lines_df,
        [key_col, chunk_col],
        content=content_expr,
        whole=f"every({single_chunk_expr})",
    )
    chunks_df = chunks_df.selectExpr(
        key_col, chunk_col, "whole", "if(whole, sha2(content, 256), content) AS content"
    )

    def hash_group(rows: Iterator[tuple]) -> str:
        hasher = hashlib.sha256()
        for idx, (_, _, is_hashed, content) in enumerate(rows):
            if is_hashed:
                return content
            hasher.update((separator + content if idx else content).encode())
        return hasher.hexdigest()

    def hash_partition(batches: Batches) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        digests = (
            (key, hash_group(group_rows))
            for key, group_rows in groupby(rows, itemgetter(0))
        )
        for digest_batch in batched(digests, GROUPS_PER_BATCH):
            yield list(zip(*digest_batch, strict=True))

    schema = f"{chunks_df.select(key_col).schema.toNullable().toDDL()}, sha256 string"
    return map_batches(
        chunks_df.repartition(key_col).sortWithinPartitions(key_col, chunk_col),
        hash_partition,
        schema,
    )
