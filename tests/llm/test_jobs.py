"""Tests that jobs apply their operators with the specified folds and columns."""

import math
import zlib
from collections import Counter

import pytest

from holdfast.llm.jobs import balanced_shards, language_model_scores
from holdfast.llm.lookup import collect_frequent_keys
from tests.llm.corpus import read_sample_rows, split_words


def test_language_model_scores_hold_out_one_of_seven_folds(spark, tiny):
    tokens = {
        doc_id: [*split_words(text), None] for doc_id, text in read_sample_rows(tiny)
    }
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    actual = language_model_scores(spark, tiny).collect()
    total = counts.total()
    assert sorted(row.doc_id for row in actual) == sorted(tokens) and held_out
    for row in actual:
        doc_tokens = tokens[row.doc_id]
        assert row[1:5] == (
            row.doc_id in held_out,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
        )
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        assert row.base_score == pytest.approx(base_score) and row.score < 0


@pytest.mark.parametrize("groups", [15_360, 15_361], ids=["one pass", "in levels"])
def test_shards_are_balanced_at_and_above_single_pass_limit(spark, tmp_path, groups):
    text_expr = "concat(id, repeat('é', int(9000 div (1 + id % 997)))) AS text"
    spark.range(groups).selectExpr("id AS doc_id", text_expr).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    shards_pdf = balanced_shards(spark, str(tmp_path)).toPandas()
    shard_sizes = shards_pdf.groupby("shard")["size"].sum()
    assert shards_pdf.doc_id.nunique() == len(shards_pdf) == groups
    assert set(shards_pdf.law) == {"bytes"} and shards_pdf.grown_shard.isna().all()
    assert (
        list(shard_sizes.index) == list(range(16))
        and shard_sizes.max() - shard_sizes.min() <= 4
    )


def test_collect_frequent_keys_respects_limit_and_includes_top_keys(spark):
    counts_df = spark.range(5000).selectExpr(
        "id AS key", "if(id < 300, 50 + id, 2) AS n"
    )
    keys = collect_frequent_keys(counts_df, 1000)["key"].to_pylist()
    assert keys[:300] == list(range(299, -1, -1)) and 900 < len(keys) <= 1000
    assert (
        len(collect_frequent_keys(counts_df, 9000)) == 5000
        and len(collect_frequent_keys(counts_df, 0)) == 0
    )
