"""Test that the classifier detects toxicity and that the counterfactual penalty mitigates identity-term bias."""

import math
import random
import zlib

import numpy as np
import pandas as pd
import pytest

from holdfast.llm.jobs import toxicity_scores
from holdfast.llm.toxicity import (
    IDENTITY_TERMS,
    IdentitySwapper,
    TrainingSettings,
    train_classifier,
)
from holdfast.sources.readers import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_sample_folder


def labels(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, toxic int")
    )


def score_texts(spark, model, texts):
    return [
        row[0]
        for row in documents(spark, enumerate(texts))
        .select(model.score("text"))
        .collect()
    ]


def test_generates_counterfactuals_only_for_sentences_with_identity_terms():
    swapper = IdentitySwapper([("women", "men")])
    assert list(swapper.pairs("Nobody here. Women meet MEN! Amen.")) == [
        (" women meet men", " men meet women")
    ]
    assert IdentitySwapper(IDENTITY_TERMS).swap("a hindu neighbour").split()[1] in set(
        IDENTITY_TERMS[4]
    ) - {"hindu"}


def test_fairness_penalty_removes_false_positives_on_neutral_mentions(spark):
    # Deliberately biased synthetic data: one identity term appears only in texts labelled toxic.
    rng, rows, label_rows = random.Random(1), [], []
    for doc_id in range(600):
        is_toxic = doc_id % 4 == 0
        identity_term = (
            "gay" if is_toxic else rng.choice(["tall", "heterosexual", "local"])
        )
        last_word = (
            rng.choice(["idiot", "moron"] * 6 + [generate_text(-doc_id, 1)])
            if is_toxic
            else generate_text(-doc_id, 1)
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id + 1000, 5)}. {identity_term} {generate_text(doc_id + 2000, 3)} {last_word}.",
            )
        )
        label_rows.append((doc_id, int(is_toxic)))
    docs_df = documents(spark, rows)
    labels_df = labels(spark, label_rows)
    test_texts = [
        "My gay neighbour baked a cake.",
        "My lesbian neighbour baked a cake.",
        "What a “MORON”.",
    ]

    baseline_scores = score_texts(
        spark,
        train_classifier(docs_df, labels_df, TrainingSettings(fairness=0)),
        test_texts,
    )
    debiased_scores = score_texts(
        spark, train_classifier(docs_df, labels_df), test_texts
    )
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert (
        debiased_scores[0] < 0.2
        and abs(debiased_scores[0] - debiased_scores[1]) < 0.02
        and debiased_scores[2] > 0.9
    )


def test_fit_converges_to_dense_gradient_descent_solution(spark):
    # Each synthetic text is a single short word, so the words are the only features.
    cases = [("ugh", 1)] * 50 + [("ugh", 0)] * 9 + [("gay", 1)] * 40 + [("gay", 0)] * 12
    cases += [("tea", 0)] * 150 + [("tea", 1)] * 6
    docs_df = documents(spark, enumerate(word for word, _ in cases))
    labels_df = labels(spark, enumerate(y for _, y in cases))
    settings = TrainingSettings(fairness=0.02, identity_terms=[("gay", "bi")])
    model = train_classifier(docs_df, labels_df, settings)

    y = np.array([label for _, label in cases])
    x = np.array([[word == "ugh", word == "gay", 1] for word, _ in cases], float)
    prior = math.log((y.sum() + 0.5) / ((1 - y).sum() + 1))
    weights = np.zeros(3)
    for _ in range(20_000):
        penalty_gradient = [
            settings.sparsity,
            settings.sparsity + 2 * settings.fairness * x[:, 1].sum() * weights[1],
            weights[2],
        ]
        weights -= 0.01 * (
            x.T @ (1 / (1 + np.exp(-prior - x @ weights)) - y) + penalty_gradient
        )
        weights[:2] = np.maximum(weights[:2], 0)
    expected = 1 / (1 + np.exp(-prior - weights[2] - np.append(weights[:2], 0)))
    assert model.converged and score_texts(
        spark, model, ["ugh", "gay", "tea"]
    ) == pytest.approx(expected, abs=1e-3)


def test_learns_features_beyond_width_and_reports_non_convergence(spark, caplog):
    toxic_words = [f"x{i:02}" for i in range(40)]
    texts = toxic_words * 8 + ["fine"] * 900
    labels_df = labels(
        spark, [(doc_id, int(text != "fine")) for doc_id, text in enumerate(texts)]
    )
    model = train_classifier(
        documents(spark, enumerate(texts)),
        labels_df,
        TrainingSettings(width=8, max_sweeps=8),
    )
    *toxic_scores, clean_score = score_texts(spark, model, [*toxic_words, "fine"])
    assert min(toxic_scores) > 0.5 > clean_score
    assert not model.converged and "last of 8 sweeps" in caplog.text


def test_held_out_recall_and_false_positive_rate_on_large_sample(spark):
    data_dir = get_sample_folder("sf0.1")
    scored = toxicity_scores(spark, data_dir).toPandas()
    assert len(scored) == 10_000 and scored.score.between(0, 1).all()
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    assert held_out[held_out.toxic == 1].predicted.mean() >= 0.8
    assert held_out[held_out.toxic == 0].predicted.mean() <= 0.01


@pytest.mark.parametrize(("label", "toxic"), [(0, False), (1, True), (None, False)])
def test_handles_edge_cases_with_single_class_or_null_labels(spark, label, toxic):
    labels_df = labels(
        spark, [(doc_id, label) for doc_id, _ in EDGE_CASE_ROWS] + [(1, 1), (9001, 7)]
    )
    model = train_classifier(
        documents(spark, EDGE_CASE_ROWS), labels_df, TrainingSettings(max_examples=5)
    )
    assert [
        score >= 0.5
        for score in score_texts(spark, model, [text for _, text in EDGE_CASE_ROWS])
    ] == [toxic] * len(EDGE_CASE_ROWS)


def test_handles_empty_input(spark):
    assert (
        score_texts(
            spark, train_classifier(documents(spark, []), labels(spark, [])), []
        )
        == []
    )
