"""A merge-on-read table whose write cost scales with batch size rather than table size."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.sources import files

MAX_DELTAS = 32
INITIAL_BATCH_ID = -1

# "delta" must sort before "full" so that a compacted base sorts after the last delta it includes.
_DELTA, _FULL = "delta", "full"


@dataclass(frozen=True)
class LayeredTable:
    """A base layer plus one delta per batch, merged on read by the schema-preserving ``combine`` function.

    After ``deltas`` batches, the layers are compacted into a new base. Each layer is a directory named after the
    cumulative batch count. Layers are immutable and only become visible once fully written, so interrupted jobs and
    concurrent reads never expose a partial write.
    """

    spark: SparkSession
    path: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]
    deltas: int = MAX_DELTAS

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        layer_paths = [f"{self.path}/{layer}" for layer in self.layers()]
        return self.combine(
            self.spark.read.schema(self.schema).parquet(*layer_paths)
        ).select(*self.schema.names)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it or a later one is already committed. ``INITIAL_BATCH_ID`` writes the initial base."""
        layers = self.layers()
        last_batch_id = int(layers[0].partition("-")[0]) - 1 if layers else None
        if layers and last_batch_id >= batch_id:
            return
        if sum(_DELTA in layer for layer in layers) >= self.deltas:
            self._write(self.read(), _FULL, last_batch_id)
        self._write(df, _FULL if batch_id == INITIAL_BATCH_ID else _DELTA, batch_id)

    def layers(self) -> list[str]:
        """List active layers from the newest delta back to the base. Older layers are never read and may expire."""
        layers = []
        for name in sorted(files.list_dir(self.spark, self.path), reverse=True):
            if files.is_write_complete(self.spark, f"{self.path}/{name}"):
                layers.append(name)
                if _FULL in name:
                    break
        return layers

    def _write(self, df: DataFrame, kind: str, batch_id: int) -> None:
        df.select(*self.schema.names).write.parquet(
            f"{self.path}/{batch_id + 1:010}-{kind}-{uuid.uuid4().hex[:8]}"
        )
