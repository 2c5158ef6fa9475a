"""Tests comparing near-duplicate groups with a brute-force pairwise reference."""

import random
from collections import Counter
from itertools import combinations

import pytest

from holdfast.llm.components import connected_components
from holdfast.llm.jobs import near_duplicate_groups
from holdfast.llm.minhash import MinHash
from holdfast.llm.near_duplicates import find_near_duplicates
from holdfast.sources.readers import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    make_texts,
    split_words,
)


def shingles(text):
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_near_duplicates(rows, threshold_pct):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(
        [doc_id for doc_id in shingle_sets if doc_id is not None], 2
    ):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((component[a], component[b]))
            component = {
                doc_id: low if root == high else root
                for doc_id, root in component.items()
            }
    return Counter(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component[doc_id],
            component[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    )


def edited(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["x", "y"])
    return " ".join(words)


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimates_correct_for_random_collisions(bits):
    minhash = MinHash(bits=bits)
    words = generate_text(1, 3000).split()
    texts = [" ".join(words[offset : offset + 1000]) for offset in range(0, 1100, 25)]
    signatures = minhash.signatures(
        minhash.minima(*minhash.shingle_sets(make_texts(*texts)))
    )
    base_shingles = shingles(texts[0])
    exact_jaccard = [
        len(base_shingles & other) / len(base_shingles | other)
        for other in map(shingles, texts)
    ]
    errors = minhash.estimate(signatures[0], signatures) - exact_jaccard
    assert signatures.shape[1:] == (bits, 5) and errors[0] == 0
    assert abs(errors).max() < 0.2 and abs(errors.mean()) < 0.08


def test_finds_chain_and_star_components_across_tasks(spark):
    chain = random.Random(2).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 50) for leaf in range(20)),
        (7, 50),
        (70, 70),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "node bigint, root bigint"),
        links_per_task=20,
    )
    assert sorted(components_df.collect()) == [(n, 0) for n in (*range(1, 20), 50)] + [
        (n, 100) for n in range(101, 160)
    ]


@pytest.mark.parametrize("block_weight", [1 << 19, 3000], ids=["one block", "crowded"])
def test_groups_match_brute_force_near_similarity_threshold(
    spark, as_on_a_cluster, block_weight
):
    rng = random.Random(3)
    base_text = generate_text(1, 120)
    passage = generate_text(2, 100)
    texts = [edited(base_text, rng.randint(1, 3), rng) for _ in range(150)]
    texts += [edited(rng.choice(texts), 1, rng) for _ in range(60)]
    texts += [f"{passage} {generate_text(100 + i // 2, 25)} {i}" for i in range(80)]
    texts += [generate_text(3, 40)] * 100 + [
        generate_text(3, 40).replace("a", "A").replace(" ", "\n ")
    ]
    texts += ["two words", "Two  words", "two"]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = find_near_duplicates(
        documents(spark, rows), MinHash(0.85), block_weight
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_near_duplicates(rows, 85)


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, generate_text(1, 24)),
        (2, generate_text(1, 20)),
        (3, generate_text(2, 24)),
        (4, generate_text(2, 19)),
    ]
    assert [
        row.component_id
        for row in sorted(find_near_duplicates(documents(spark, rows)).collect())
    ] == [1, 1, 3, 4]


def test_every_text_of_duplicate_id_contributes_edges(spark):
    rows = [
        (1, generate_text(1, 200)),
        (5, generate_text(1, 201)),
        (5, "zzz"),
        (2, generate_text(2, 200)),
        (6, generate_text(2, 200)),
    ]
    rows += [(6, generate_text(3, 201)), (7, generate_text(3, 200))]
    actual = {
        row.doc_id: row.component_id
        for row in find_near_duplicates(documents(spark, rows)).collect()
    }
    assert actual == {1: 1, 5: 1, 2: 2, 6: 2, 7: 2}


def test_sample_groups_match_brute_force(spark, tiny):
    assert Counter(
        map(tuple, near_duplicate_groups(spark, tiny).collect())
    ) == brute_force_near_duplicates(read_sample_rows(tiny), 85)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
