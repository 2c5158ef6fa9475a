"""Test that token files store the exact IDs from the ``tokenizers`` library, in order, and support random access."""

import zlib
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from holdfast.llm.jobs import TOKENIZER_FILE, token_file_index
from holdfast.llm.pieces import resolve_tokenizer_path
from holdfast.llm.token_files import (
    TokenFileLayout,
    TokenFile,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows
from tests.support import settings


def build_expected_documents(rows, tokenizer_file=TOKENIZER_FILE, end_id=0):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    encoded_docs = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    starts = accumulate(map(len, encoded_docs), initial=0)
    return [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, encoded_docs)
    ]


def test_documents_and_sequences_round_trip_across_many_small_files(
    spark, as_on_a_cluster, tmp_path
):
    rows = [
        (doc_id, generate_text(doc_id, doc_id) + "!") for doc_id in range(60)
    ] + EDGE_CASE_ROWS
    layout = TokenFileLayout(
        sequence_length=64, sequences_per_batch=4, tokens_per_file=500
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        output_dir = write_token_files(
            documents(spark, rows),
            resolve_tokenizer_path(TOKENIZER_FILE),
            tmp_path / "a b",
            layout,
        )
    expected = build_expected_documents(rows)
    assert [
        tuple(row)
        for row in read_token_files(spark, output_dir).orderBy("start").collect()
    ] == expected

    token_stream = []
    for entry in (
        pd.read_parquet(tmp_path / "a b" / "manifest").sort_values("file").itertuples()
    ):
        token_file = TokenFile(f"{output_dir}/{entry.file}")
        assert (len(token_file), len(token_stream)) == (entry.n_sequences, entry.start)
        for ids, mask in token_file:
            assert (
                len(ids) == len(mask) == 64
                and ids.dtype == np.uint16
                and not ids.flags.owndata
            )
            token_stream += ids[: mask.true_count].tolist()
    assert token_stream == [token for *_, ids in expected for token in ids]
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, rows),
            resolve_tokenizer_path(TOKENIZER_FILE),
            tmp_path / "a b",
        )


def test_supports_word_bpe_tokenizer_and_ids_above_uint16(spark):
    rows = [(2, "Two  WORDS, it's"), (1, None)]
    tokenizer_file = "word_bpe_49k.json"
    output_dir = write_token_files(
        documents(spark, rows),
        resolve_tokenizer_path(tokenizer_file),
        layout=TokenFileLayout(end_id=70_000),
    )
    assert sorted(
        map(tuple, read_token_files(spark, output_dir).collect())
    ) == build_expected_documents(rows, tokenizer_file, 70_000)


def test_empty_input_round_trips(spark):
    assert (
        read_token_files(
            spark,
            write_token_files(
                documents(spark, []), resolve_tokenizer_path(TOKENIZER_FILE)
            ),
        ).collect()
        == []
    )


def test_sample_data_checksums_match_reference(spark, tiny):
    expected = [
        (*row[:3], zlib.crc32(np.array(row[3], "<u4")))
        for row in build_expected_documents(read_sample_rows(tiny))
    ]
    assert sorted(map(tuple, token_file_index(spark, tiny).collect())) == expected
