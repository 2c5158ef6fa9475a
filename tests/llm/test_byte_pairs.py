"""Tests comparing RankQueue with heapq and the BPE codec with tiktoken."""

import base64
import hashlib
import heapq
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.byte_pairs import (
    BytePairCodec,
    RankQueue,
    decode_documents,
    encode_documents,
    load_codec,
)
from holdfast.llm.jobs import RANKS_FILE, byte_pair_round_trip
from holdfast.llm.pieces import SPLIT_PATTERN, resolve_tokenizer_path
from holdfast.sources.readers import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows


@pytest.fixture(scope="module")
def codec():
    return load_codec(Path(resolve_tokenizer_path(RANKS_FILE)).read_bytes())


@pytest.fixture(scope="module")
def library():
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(RANKS_FILE)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_rank_queue_pop_order_matches_heapq():
    rng = random.Random(1)
    queue = RankQueue(200_000)
    heap = []
    for _ in range(5000):
        if heap and rng.random() < 0.5:
            assert queue.pop() == heapq.heappop(heap)
        else:
            entry = rng.choice(
                [0, 63, 64, 4095, 4096, 199_999, rng.randrange(200_000)]
            ), rng.randrange(9)
            queue.push(*entry)
            heapq.heappush(heap, entry)
        assert bool(queue.top) == bool(heap)


def test_merge_can_create_lower_rank_pair():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aba": 256, b"ab": 257}
    assert BytePairCodec(ranks).merge(b"abab") == [256, ord("b")]


@given(
    st.lists(
        st.text(max_size=40) | st.text("aB'sll1 \n\t.é \x85\x1c", max_size=40),
        max_size=5,
    )
)
@settings(deadline=None, max_examples=300, derandomize=True)
def test_encoding_matches_tiktoken_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_very_long_pre_tokens(codec, library):
    texts = [
        generate_text(1, 8000).replace(" ", ""),
        "a" * 30_001,
        "=" * 9999,
        " " * 5000 + "x",
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        library(text) for text in texts
    ]


def test_edge_case_rows_round_trip(spark, library):
    ranks_path = resolve_tokenizer_path(RANKS_FILE)
    encoded_df = encode_documents(documents(spark, EDGE_CASE_ROWS), ranks_path)
    assert Counter((i, *ids) for i, ids in encoded_df.collect()) == Counter(
        (i, *library(t or "")) for i, t in EDGE_CASE_ROWS
    )
    decoded = Counter(
        (doc_id, bytes(data))
        for doc_id, data in decode_documents(encoded_df, ranks_path).collect()
    )
    assert decoded == Counter(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS
    )

    null_tokens_df = create_local_dataframe(
        spark, [(1, None), (2, [0, None])], "doc_id bigint, ids array<int>"
    )
    assert [
        bytes(row.decoded)
        for row in decode_documents(null_tokens_df, ranks_path).collect()
    ] == [b"", b"!"]
    assert (
        decode_documents(
            encode_documents(documents(spark, []), ranks_path), ranks_path
        ).collect()
        == []
    )


def test_sample_digests_match_tiktoken(spark, tiny, library):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [(doc_id, text, library(text)) for doc_id, text in read_sample_rows(tiny)]
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    ]
    assert sorted(map(tuple, byte_pair_round_trip(spark, tiny).collect())) == sorted(
        expected
    )
