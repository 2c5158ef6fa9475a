"""Data-skipping index for deduplicating appends to a large table without scanning all of its existing keys.

Each data file is indexed by its min/max key range and a Bloom filter. With monotonically increasing IDs, range pruning
eliminates nearly all files before their filters are read. The batch is probed against the filters of the remaining
files in its partitions, and only candidate files are scanned for exact matches.

Each Bloom filter consists of 512-bit blocks stored as rows. A key hashes to one block and sets two bits in each word,
so building is an aggregation and probing is a join. With at least 64 bits per key, the false positive rate is about
1e-8, which a batch of a million keys needs in order to skip most files.

The index is not the source of truth. Files missing from it after an interruption or a rewrite are indexed lazily.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import (
    aggregate,
    with_columns,
    is_in,
    literal_array,
    alias_expressions,
)
from holdfast.operators.joins import MAX_BROADCAST_CELLS
from holdfast.sources import files
from holdfast.sources.readers import create_local_dataframe
from holdfast.sources.workspace import materialize
from holdfast.sources.writers import PartitionedTable

log = logging.getLogger(__name__)

WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 8
# Compact this many segments of one generation into one of the next, keeping the segment count logarithmic.
MERGED_SEGMENTS = 8

# Types that round-trip through JSON losslessly and sort the same way in Python and Spark.
_RANGED_TYPES = {"int", "bigint", "string"}
_BLOCK_KEY = ["part", "blocks", "block"]
_FILTER_DDL = "part string, blocks bigint, block bigint, file string" + "".join(
    f", w{n} bigint" for n in range(WORDS_PER_BLOCK)
)


class _Segment(NamedTuple):
    """Metadata for an immutable directory of Bloom filters: its generation and the partitions it covers."""

    generation: int
    parts: list[str]


class _KeyStats(NamedTuple):
    """The key count of a file or batch, and the min/max of each key column that supports range pruning."""

    size: int
    ranges: list[list]

    def meets(self, other: _KeyStats) -> bool:
        """Return whether the key ranges overlap, so the two may share a key. An all-null column never matches."""
        if not (self.size and other.size):
            return False
        range_pairs = zip(self.ranges, other.ranges, strict=True)
        return all(
            None not in (*left, *right) and left[0] <= right[1] and right[0] <= left[1]
            for left, right in range_pairs
        )


def _get_file_partition(file: str) -> str:
    return file.partition("/")[0]


def _compute_block_count(keys: int) -> int:
    """Return a power-of-two block count, limiting the distinct filter sizes and thus the probes per key."""
    return 1 << (keys // KEYS_PER_BLOCK).bit_length()


def _bit_mask_sql(word_index: int) -> str:
    """Build the SQL expression for the two bits that a key sets in one word of its block."""
    return " | ".join(
        f"shiftleft(1L, int(shiftright({hash_col}, {6 * word_index}) & 63))"
        for hash_col in ("draw_1", "draw_2")
    )


class KeyIndex:
    """Bloom filter index for a table in which rows with equal ``keys`` are duplicates and thus share a partition.

    The partition column must be a date or an integer. Like the table, the index supports a single writer.
    """

    def __init__(
        self,
        table: PartitionedTable,
        keys: Sequence[str],
        merged_segments: int = MERGED_SEGMENTS,
    ):
        self._table = table
        self._spark = table.spark
        self._keys = list(keys)
        self._folder = f"{table.path}/_keys/{'-'.join(keys)}"
        self._merged_segments = merged_segments
        manifest = files.read_json(self._spark, f"{self._folder}/segments.json") or {}
        self._segments = {name: _Segment(*fields) for name, fields in manifest.items()}
        self._contents: dict[str, dict[str, _KeyStats]] = {}
        self._types = {key: table.schema[key].dataType.simpleString() for key in keys}

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the deduplicated rows whose keys are not yet in the table, so a retried append adds only missing rows.

        ``df`` is evaluated only once.
        """
        df = materialize(df)
        deduplicated_df = df.dropDuplicates(self._keys)
        candidate_files = self.files_that_may_hold(df)
        if not candidate_files:
            return deduplicated_df
        # With the batch on the right of the semi join, a small batch scans the candidate keys without shuffling them.
        candidate_keys_df = self._read(candidate_files).select(*self._keys)
        existing_keys_df = candidate_keys_df.join(
            df.select(*self._keys).distinct(), self._keys, "left_semi"
        )
        return deduplicated_df.join(existing_keys_df, self._keys, "left_anti")

    def files_that_may_hold(self, df: DataFrame) -> list[str]:
        """Return the table-relative paths of data files that may contain a key from the materialized batch ``df``.

        Each key is probed against every file in its partition whose range overlaps the batch's. If the batch has more
        keys for a partition than those files do on average, probing costs more than scanning, so all are returned.
        """
        hashed_df = self._hashed(df)
        batch_stats = self._extents(hashed_df, "part")
        files_by_partition = {
            partition: names
            for partition in batch_stats
            if (names := self._files_in(partition))
        }
        file_stats, candidate_files, files_to_probe = (
            self._covered(files_by_partition),
            set(),
            {},
        )
        for partition, names in files_by_partition.items():
            key_counts = {
                name: file_stats[name].size
                for name in names
                if file_stats[name].meets(batch_stats[partition])
            }
            if batch_stats[partition].size * len(key_counts) <= sum(
                key_counts.values()
            ):
                files_to_probe |= key_counts
            else:
                candidate_files.update(key_counts)
        if files_to_probe:
            candidate_files |= self._passed(
                hashed_df,
                files_to_probe,
                sum(
                    batch_stats[partition].size
                    for partition in set(map(_get_file_partition, files_to_probe))
                ),
            )
        log.info(
            "opening %d of %d files in %s",
            len(candidate_files),
            len(file_stats),
            self._table.path,
        )
        return sorted(candidate_files)

    def _extents(self, hashed_df: DataFrame, group_col: str) -> dict[str, _KeyStats]:
        range_key_indices = [
            i for i, key in enumerate(self._keys) if self._types[key] in _RANGED_TYPES
        ]
        range_exprs = {
            f"range_{i}": f"array(min(key_{i}), max(key_{i}))"
            for i in range_key_indices
        }
        stats_rows = aggregate(
            hashed_df, [group_col], size="count(*)", **range_exprs
        ).collect()
        return {name: _KeyStats(size, bounds) for name, size, *bounds in stats_rows}

    def _hashed(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        partition_col = self._table.partition
        cast_exprs = {
            f"key_{i}": f"CAST({key} AS {self._types[key]})"
            for i, key in enumerate(self._keys)
        }
        keys_sql = ", ".join(cast_exprs.values())
        hash_exprs = (
            f"xxhash64({salt}, {keys_sql}) AS draw_{salt}" for salt in range(3)
        )
        return df.selectExpr(
            f"concat('{partition_col}=', {partition_col}) AS part",
            *alias_expressions(cast_exprs),
            *hash_exprs,
            *extra_cols,
        )

    def _files_in(self, partition: str) -> list[str]:
        names = files.list_dir(self._spark, f"{self._table.path}/{partition}")
        return [
            f"{partition}/{name}" for name in names if not name.startswith(("_", "."))
        ]

    def _read(self, names: Iterable[str]) -> DataFrame:
        reader = self._spark.read.schema(self._table.schema).option(
            "basePath", self._table.path
        )
        return reader.parquet(*(f"{self._table.path}/{name}" for name in names))

    def _segments_of(self, partitions: Iterable[str]) -> list[str]:
        partition_set = set(partitions)
        return [
            name
            for name, segment in self._segments.items()
            if not partition_set.isdisjoint(segment.parts)
        ]

    def _filters(self, segments: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(_FILTER_DDL).parquet(
            *(f"{self._folder}/{name}" for name in segments)
        )

    def _extents_in(self, segments: Iterable[str]) -> dict[str, _KeyStats]:
        """Return the key statistics of each file indexed by the given segments."""
        file_stats = {}
        for name in segments:
            if name not in self._contents:
                manifest = files.read_json(
                    self._spark, f"{self._folder}/{name}/_files.json"
                )
                self._contents[name] = {
                    file: _KeyStats(*fields) for file, fields in manifest.items()
                }
            file_stats |= self._contents[name]
        return file_stats

    def _covered(
        self, files_by_partition: Mapping[str, list[str]]
    ) -> dict[str, _KeyStats]:
        """Return the key statistics of each given file, first indexing any that have no Bloom filter."""
        file_stats = self._extents_in(self._segments_of(files_by_partition))
        data_files = [name for names in files_by_partition.values() for name in names]
        if unindexed_files := [name for name in data_files if name not in file_stats]:
            keys_df = with_columns(
                self._hashed(self._read(unindexed_files), "_metadata.file_name"),
                file="concat(part, '/', file_name)",
            )
            new_stats = dict.fromkeys(
                unindexed_files, _KeyStats(0, [])
            ) | self._extents(keys_df, "file")
            block_counts = [
                (name, _compute_block_count(stats.size))
                for name, stats in new_stats.items()
            ]
            keys_df = keys_df.join(
                create_local_dataframe(
                    self._spark, block_counts, "file string, blocks bigint"
                ),
                "file",
            )
            word_exprs = {
                f"w{word_index}": f"bit_or({_bit_mask_sql(word_index)})"
                for word_index in range(WORDS_PER_BLOCK)
            }
            self._commit(
                aggregate(
                    with_columns(keys_df, block="pmod(draw_0, blocks)"),
                    [*_BLOCK_KEY, "file"],
                    **word_exprs,
                ),
                new_stats,
            )
            file_stats |= new_stats
        return {name: file_stats[name] for name in data_files}

    def _commit(
        self,
        filters_df: DataFrame,
        file_stats: dict[str, _KeyStats],
        generation: int = 0,
    ) -> None:
        """Commit a segment, superseding the previous generation. Superseded segments are never read and may be deleted."""
        name = f"{generation}-{uuid.uuid4().hex[:12]}"
        filters_df.sortWithinPartitions("part", "file", "block").write.parquet(
            f"{self._folder}/{name}"
        )
        files.write_json(self._spark, f"{self._folder}/{name}/_files.json", file_stats)
        self._segments = {
            key: segment
            for key, segment in self._segments.items()
            if segment.generation != generation - 1
        }
        self._segments[name] = _Segment(
            generation, sorted(set(map(_get_file_partition, file_stats)))
        )
        self._contents = {
            key: cached_stats
            for key, cached_stats in self._contents.items()
            if key in self._segments
        }
        self._contents[name] = file_stats
        files.write_json(self._spark, f"{self._folder}/segments.json", self._segments)

        merge_candidates = [
            key
            for key, segment in self._segments.items()
            if segment.generation == generation
        ]
        if len(merge_candidates) >= self._merged_segments:
            self._commit(
                self._filters(merge_candidates),
                self._extents_in(merge_candidates),
                generation + 1,
            )

    def _passed(
        self,
        hashed_df: DataFrame,
        file_key_counts: Mapping[str, int],
        batch_key_count: int,
    ) -> set[str]:
        """Return the files whose Bloom filter matches at least one key in the batch."""
        partitions = sorted(set(map(_get_file_partition, file_key_counts)))
        block_counts = sorted(set(map(_compute_block_count, file_key_counts.values())))
        probes_df = with_columns(
            hashed_df.filter(is_in("part", partitions)),
            blocks=f"explode({literal_array(block_counts)})",
        )
        probes_df = with_columns(
            probes_df, block="pmod(draw_0, blocks)"
        ).withColumnsRenamed({key: f"_{key}" for key in _BLOCK_KEY})
        if (
            batch_key_count * len(block_counts) * len(probes_df.columns)
            <= MAX_BROADCAST_CELLS
        ):
            probes_df = F.broadcast(probes_df)
        conditions = [f"{key} = _{key}" for key in _BLOCK_KEY] + [
            f"(({_bit_mask_sql(n)}) & ~w{n}) = 0" for n in range(WORDS_PER_BLOCK)
        ]
        segments = [
            name
            for name in self._segments_of(partitions)
            if self._extents_in([name]).keys() & file_key_counts.keys()
        ]
        filters_df = self._filters(segments).filter(
            is_in("file", sorted(file_key_counts))
        )
        matched_files_df = (
            filters_df.join(probes_df, F.expr(" AND ".join(conditions)), "left_semi")
            .select("file")
            .distinct()
        )
        return {row.file for row in matched_files_df.collect()}
