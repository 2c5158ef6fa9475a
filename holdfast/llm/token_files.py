"""Read and write token ids as Arrow files of fixed-length sequences that a trainer can memory-map.

Each document's token ids are terminated with ``end_id`` and packed in ascending ``doc_id`` order. Files use the Arrow
IPC file format (a stream of record batches with a footer that indexes them), with one sequence per row:

- ``input_ids``: a fixed-size list of uint16, or of uint32 for a larger vocabulary.
- ``attention_mask``: a fixed-size list of booleans, false on the padding of a file's last sequence.
- ``doc_ids`` and ``doc_ends``: the documents that end in the sequence, and their exclusive end positions.
  ``end_id`` may also occur inside a text, so document boundaries can't be inferred from the token ids.

Every batch in a file except the last has the same number of sequences, which allows zero-copy random access.
The ``manifest`` Parquet table lists the files in order, with each file's ``start`` offset in the token stream. Each task
attempt uses unique file names and only files in the manifest are committed, so retries can't duplicate data.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from holdfast.llm.batches import (
    Batches,
    Columns,
    select_id_and_text,
    to_list_array,
    map_batches,
    rebatch_by_text_size,
    from_list_array,
)
from holdfast.llm.pieces import CHUNK_BYTES, PieceCache
from holdfast.llm.texts import TextBuffer
from holdfast.operators.running import running_totals
from holdfast.sources import files
from holdfast.sources.workspace import resolve_output_dir


@dataclass(frozen=True)
class TokenFileLayout:
    """Token file layout settings. A file is closed after the batch of documents that reaches ``tokens_per_file``."""

    sequence_length: int = 2048
    sequences_per_batch: int = 256
    tokens_per_file: int = 1 << 28
    end_id: int = 0

    def schema(self, max_token_id: int) -> pa.Schema:
        token_type = (
            pa.uint16() if max(max_token_id, self.end_id) < 1 << 16 else pa.uint32()
        )
        fields = {
            "input_ids": pa.list_(token_type, self.sequence_length),
            "attention_mask": pa.list_(pa.bool_(), self.sequence_length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_ends": pa.list_(pa.int32()),
        }
        return pa.schema(fields)


def _supports_piecewise_encoding(config: dict) -> bool:
    """Return whether the tokenizer splits only on the byte-level regex, so that pieces can be encoded independently."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and all(token["special"] for token in config.get("added_tokens", []))
    )


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Load an encoder, cached per worker across tasks. Parallelism defaults to off, as Spark gives a task one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    def encode(texts: list[str]) -> list[list[int]]:
        batches = (texts[start : start + 256] for start in range(0, len(texts), 256))
        return [
            encoding.ids
            for batch in batches
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]

    if _supports_piecewise_encoding(json.loads(definition)):
        return PieceCache(encode).encode
    return lambda column: pa.array(encode(column.to_pylist()), pa.list_(pa.int32()))


def _resolve_file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if path.startswith(("file:", "/")):
        return pyarrow.fs.LocalFileSystem(use_mmap=True), "/" + path.removeprefix(
            "file:"
        ).lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(path)


def _pack_batches(
    encoded: Iterable[tuple[pa.Array, pa.ListArray]],
    layout: TokenFileLayout,
    schema: pa.Schema,
) -> Batches:
    """Yield the record batches for one file, consuming ``encoded`` only until the file is full."""
    seq_len, capacity = (
        layout.sequence_length,
        layout.sequence_length * layout.sequences_per_batch,
    )
    dtype = schema.field("input_ids").type.value_type.to_pandas_dtype()
    tokens, doc_ids, ends, total_tokens = (
        np.empty(0, dtype),
        pa.array([], pa.int64()),
        np.empty(0, np.int64),
        0,
    )

    def pop_batch(num_tokens: int) -> pa.RecordBatch:
        nonlocal tokens, doc_ids, ends
        padded = np.pad(
            tokens[:num_tokens],
            (0, -num_tokens % seq_len),
            constant_values=layout.end_id,
        )
        list_offsets = np.searchsorted(
            ends, np.arange(0, len(padded) + 1, seq_len), side="right"
        )
        num_docs = list_offsets[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(padded), seq_len),
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(padded)) < num_tokens), seq_len
            ),
            to_list_array(doc_ids[:num_docs], list_offsets),
            to_list_array(
                ((ends[:num_docs] - 1) % seq_len + 1).astype(np.int32), list_offsets
            ),
        ]
        tokens, doc_ids, ends = (
            tokens[num_tokens:],
            doc_ids[num_docs:],
            ends[num_docs:] - num_tokens,
        )
        return pa.record_batch(columns, schema=schema)

    for chunk_doc_ids, chunk_tokens in encoded:
        values, offsets = from_list_array(chunk_tokens)
        terminated = np.insert(values.astype(dtype), offsets[1:], layout.end_id)
        ends = np.append(ends, len(tokens) + offsets[1:] + np.arange(1, len(offsets)))
        tokens, doc_ids = np.append(tokens, terminated), pa.concat_arrays(
            [doc_ids, chunk_doc_ids]
        )
        while len(tokens) >= capacity:
            yield pop_batch(capacity)
        total_tokens += len(terminated)
        if total_tokens >= layout.tokens_per_file:
            break
    if len(tokens):
        yield pop_batch(len(tokens))


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    out_dir: str | None = None,
    layout: TokenFileLayout = TokenFileLayout(),
) -> str:
    """Tokenize all texts using a ``tokenizers`` JSON file, write the token files, and return the output directory.

    No special tokens are added, and special token strings in the input are encoded as plain text. Every row is written,
    including duplicates; null ids sort first and equal ids are ordered by text. A null or empty text produces only
    ``end_id``. The directory must be accessible to PyArrow, and ``FileExistsError`` is raised if it already has a
    manifest. Each text is encoded in full, using memory linear in its length, and spans as many sequences as needed.
    Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    directory = files.qualify_path(
        spark, resolve_output_dir(spark, "token_files", out_dir)
    )
    if files.is_write_complete(spark, f"{directory}/manifest"):
        raise FileExistsError(f"{directory} already holds token files")
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    schema = layout.schema(
        max(Tokenizer.from_file(tokenizer_path).get_vocab().values())
    )

    def write_partition(batches: Batches) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        chunks = rebatch_by_text_size(batches, budget=CHUNK_BYTES)
        encoded = (
            (chunk["doc_id"], _load_encoder(definition.value)(chunk["text"]))
            for chunk in chunks
        )
        file_idx = 0
        while (
            first_batch := next(
                file_batches := _pack_batches(encoded, layout, schema), None
            )
        ) is not None:
            file_name = f"tokens-{partition_id:06}-{file_idx:04}-{attempt_id}.arrow"
            fs, path = _resolve_file_system(f"{directory}/{file_name}")
            with fs.open_output_stream(path) as stream, pa.ipc.new_file(
                stream, schema
            ) as writer:
                totals = _write_and_count(writer, first_batch) + sum(
                    _write_and_count(writer, batch) for batch in file_batches
                )
            yield [[value] for value in (file_name, *totals.tolist())]
            file_idx += 1

    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    file_stats = map_batches(
        sorted_docs,
        write_partition,
        "file string, n_sequences bigint, n_tokens bigint, n_docs bigint",
    )
    manifest = running_totals(
        file_stats, [], ["file"], ["n_tokens", "n_sequences"]
    ).selectExpr(
        *file_stats.columns,
        "n_tokens_through - n_tokens AS start",
        "n_sequences_through - n_sequences AS first_sequence",
    )
    manifest.write.parquet(f"{directory}/manifest")
    return directory


def _write_and_count(
    writer: pa.ipc.RecordBatchFileWriter, batch: pa.RecordBatch
) -> np.ndarray:
    writer.write_batch(batch)
    return np.array(
        [
            len(batch),
            batch["attention_mask"].flatten().true_count,
            len(batch["doc_ids"].flatten()),
        ]
    )


class TokenFile:
    """Token file reader, memory-mapped if local. ``file[i]`` returns zero-copy views of a sequence's ids and mask."""

    def __init__(self, path: str) -> None:
        fs, fs_path = _resolve_file_system(path)
        self._reader = pa.ipc.open_file(fs.open_input_file(fs_path))
        self._per_batch = len(self._reader.get_batch(0))

    def __len__(self) -> int:
        last_batch_idx = self._reader.num_record_batches - 1
        return last_batch_idx * self._per_batch + len(
            self._reader.get_batch(last_batch_idx)
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        batch_idx, row = divmod(range(len(self))[index], self._per_batch)
        batch = self._reader.get_batch(batch_idx)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield batches of complete documents in order, as ``doc_id`` values, concatenated token ids and offsets."""
        pending: list[np.ndarray] = []
        for batch_idx in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_idx)
            num_pending = sum(map(len, pending))
            pending.append(batch["input_ids"].flatten().to_numpy())
            ends, list_offsets = from_list_array(batch["doc_ends"])
            if len(ends):
                row_starts = (
                    num_pending
                    + np.arange(len(batch)) * batch["input_ids"].type.list_size
                )
                offsets = np.append(
                    0, np.repeat(row_starts, np.diff(list_offsets)) + ends
                )
                token_ids, *pending = np.split(np.concatenate(pending), offsets[-1:])
                yield batch["doc_ids"].flatten(), token_ids, offsets


def read_token_files(
    spark: SparkSession, directory: str, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its offset in the token stream), ``n_tokens`` and ``ids``.

    The trailing ``end_id`` is included. ``ids`` is an array, or little-endian uint32 bytes if ``as_bytes`` is set.
    """
    directory = files.qualify_path(spark, directory)

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            start = entry["start"]
            for doc_ids, token_ids, offsets in TokenFile(
                f"{directory}/{entry['file']}"
            ).documents():
                ids_int32 = token_ids.astype("<i4")
                ids_column = (
                    TextBuffer(ids_int32.view(np.uint8), 4 * offsets).to_arrow()
                    if as_bytes
                    else to_list_array(ids_int32, offsets)
                )
                yield doc_ids, start + offsets[:-1], np.diff(offsets), ids_column
                start += len(token_ids)

    manifest = spark.read.schema("file string, start bigint").parquet(
        f"{directory}/manifest"
    )
    ddl = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
    return map_batches(
        manifest.repartition(max(1, manifest.count())), read_partition, ddl
    )
