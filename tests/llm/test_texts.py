"""Compare the vectorized text helpers with pure Python equivalents."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.batches import rebatch_by_text_size, rebatch_by_group
from holdfast.llm.pieces import SPLIT_PATTERN, PieceCache, find_split_points
from holdfast.llm.texts import TextBuffer
from tests.llm.corpus import make_texts, split_words

TEXT_BATCH_STRATEGY = st.lists(
    st.text("aB's1 \n\t.é 　\x85\x1c\x00漢", max_size=30), max_size=6
)


@given(TEXT_BATCH_STRATEGY)
@settings(deadline=None)
def test_words_respect_text_boundaries_and_hash_by_content(texts):
    buffer = make_texts(*texts).lowered()
    words = buffer.words()
    decoded_words = [
        buffer.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends, strict=True)
    ]
    assert decoded_words == [word for text in texts for word in split_words(text)]
    assert np.diff(words.offsets).tolist() == [len(split_words(text)) for text in texts]
    hashes = buffer.hashes(words.starts, words.ends).tolist()
    assert (
        len(set(zip(decoded_words, hashes, strict=True)))
        == len(set(decoded_words))
        == len(set(hashes))
    )


def test_hash_depends_on_every_byte_and_its_position():
    variants = [
        "a" * 40,
        "a" * 41,
        *("a" * i + "b" + "a" * (39 - i) for i in range(40)),
    ]
    buffer = make_texts(*variants)
    assert len(
        set(buffer.hashes(buffer.offsets[:-1], buffer.offsets[1:]).tolist())
    ) == len(variants)


@given(TEXT_BATCH_STRATEGY)
@settings(deadline=None, max_examples=500)
def test_splitting_texts_preserves_pre_tokens(texts):
    buffer = make_texts(*texts)
    pieces = TextBuffer(buffer.data, find_split_points(buffer)).to_arrow().to_pylist()
    assert [
        match
        for piece in pieces
        for match in regex.findall(SPLIT_PATTERN, piece.decode())
    ] == [match for text in texts for match in regex.findall(SPLIT_PATTERN, text)]


def test_piece_cache_eviction_does_not_change_results():
    cache = PieceCache(
        lambda pieces: [list(piece.encode()) for piece in pieces], limit=100
    )
    for texts in (
        ["one two three two", ""],
        ["four five one"],
        [""],
        ["two six seven eight nine"],
    ):
        assert cache.encode(pa.array(texts)).to_pylist() == [
            list(text.encode()) for text in texts
        ]


def test_rebatching_preserves_rows_and_keeps_groups_together():
    batch = pa.record_batch(
        {"key": [1, 1, 2, 2, 2, 3], "text": ["aaaa", "", "b", "cccccccc", "d", "e"]}
    )
    assert pa.concat_batches(list(rebatch_by_text_size([batch], budget=4))) == batch
    groups = rebatch_by_group([batch[:3], batch[3:3], batch[3:4], batch[4:]], ["key"])
    assert [group["key"].to_pylist() for group in groups] == [[1, 1], [2, 2, 2], [3]]
