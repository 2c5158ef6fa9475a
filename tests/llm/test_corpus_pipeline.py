"""Tests that each pipeline stage handles the cases injected for it and leaves other documents unchanged."""

from collections import Counter

import pandas as pd

import corpus_pipeline
from holdfast.llm.byte_pairs import decode_documents
from holdfast.llm.jobs import RANKS_FILE
from holdfast.llm.pieces import resolve_tokenizer_path
from holdfast.sources.readers import create_local_dataframe
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
)


def write_corpus(spark, data_dir, rows, labels, benchmark_items):
    docs_df = documents(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "'web' AS source", "0L AS n_chars"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_local_dataframe(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_local_dataframe(
        spark, benchmark_items, "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_removes_injected_cases_and_preserves_clean_documents(spark, tmp_path):
    # The toxic documents, duplicates and benchmark item are synthetic.
    passage = generate_text(500, 60)
    item = generate_text(501, 30)
    clean = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(60)] + [
        (60, f"{passage} {generate_text(60, 100)}")
    ]
    toxic = [
        (doc_id, f"{generate_text(doc_id, 100)} idiot") for doc_id in range(100, 120)
    ]
    injected = [
        (200, clean[0][1]),
        (201, clean[1][1] + " more"),
        (202, f"{generate_text(202, 100)} {passage}"),
    ]
    injected += [(203, passage), (204, f"{generate_text(204, 100)} {item}")]
    labels = [(doc_id, 0) for doc_id, _ in clean[:40]] + [
        (doc_id, 1) for doc_id, _ in toxic[:15]
    ]
    data_dir = write_corpus(
        spark, tmp_path, clean + toxic + injected + EDGE_CASE_ROWS, labels, [(1, item)]
    )

    encoded_df = corpus_pipeline.run(spark, data_dir, tmp_path / "out")
    texts = Counter(
        (i, bytes(text).decode())
        for i, text in decode_documents(
            encoded_df, resolve_tokenizer_path(RANKS_FILE)
        ).collect()
    )
    assert texts == Counter(
        {
            *clean,
            (202, generate_text(202, 100)),
            *((i, text or "") for i, text in EDGE_CASE_ROWS),
        }
    )

    expected_ids_by_stage = {
        "toxicity": {200, 201, 202, 203, 204},
        "near_dedup": {202, 203, 204},
        "substring_dedup": {202, 204},
    }
    for stage, _ in corpus_pipeline.STAGES[:-1]:
        stage_pdf = pd.read_parquet(tmp_path / "out" / stage)
        assert list(stage_pdf) == list(pd.read_parquet(f"{data_dir}/documents.parquet"))
        assert (stage_pdf.source == "web").all() and (
            stage_pdf[CONFLICTING_COLUMNS] == "clash"
        ).all(axis=None)
        assert set(
            stage_pdf.doc_id[stage_pdf.doc_id.between(100, 299)]
        ) == expected_ids_by_stage.get(stage, {202})
    assert (stage_pdf.n_chars == stage_pdf.text.str.len()).all()


def test_removes_duplicates_but_keeps_distinct_texts_with_same_id(spark):
    expected = [
        (1, generate_text(1, 40)),
        (2, generate_text(2, 40)),
        (3, generate_text(3, 40)),
        (3, generate_text(4, 40)),
        (3, None),
        (4, None),
    ]
    expected += [(None, generate_text(1, 40))] * 2
    duplicates = [
        (1, generate_text(1, 40)),
        (2, generate_text(1, 40)),
        (2, generate_text(1, 40)),
        (4, None),
    ]
    docs_df = documents(spark, duplicates + expected)
    deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, docs_df, "")
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        map(tuple, deduplicated_df.select("doc_id", "text").collect())
    ) == Counter(expected)


def test_drops_only_contaminated_rows_for_null_or_duplicate_ids(spark, tmp_path):
    item = generate_text(501, 30)
    clean = [(None, generate_text(1, 40)), (None, None), (7, generate_text(2, 40))]
    data_dir = write_corpus(spark, tmp_path, [], [], [(1, item)])
    decontaminated_df = corpus_pipeline.drop_contaminated(
        spark, documents(spark, [*clean, (None, item), (7, item)]), data_dir
    )
    assert Counter(
        map(tuple, decontaminated_df.select("doc_id", "text").collect())
    ) == Counter(clean)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
