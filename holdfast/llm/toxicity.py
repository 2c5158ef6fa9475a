"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Identity terms are overrepresented in abusive text, so a naive classifier learns to flag the terms themselves. To reduce
this bias, every labelled sentence with an identity term is paired with a copy that names another group, and the loss
penalizes the squared logit difference. The model is logistic, so with ``d`` the difference of a pair's features the
penalty is ``w' (sum of d d') w``, and Spark aggregates all pairs into that single sparse matrix.

Features are log-scaled counts of unigrams, word stems and bigrams that are significantly more common in toxic texts.
Their weights are non-negative, so benign words never offset abusive ones; only text length can lower the score.
"""

from __future__ import annotations

import logging
import math
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.sql import aggregate, with_columns
from holdfast.llm.batches import (
    Batches,
    Columns,
    select_id_and_text,
    to_list_array,
    map_batches,
    offsets_to_segment_ids,
    prepare_workers,
    rebatch_by_text_size,
    from_list_array,
)
from holdfast.llm.lookup import count_keys
from holdfast.llm.texts import HASH_MULTIPLIER, TextBuffer, is_letter, mix
from holdfast.operators.joins import broadcast_if_small
from holdfast.sources.workspace import stash

log = logging.getLogger(__name__)

# Identity terms by category. A term is only swapped for another in the same category.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "arab", "african", "european", "indigenous"),
    (
        "mexican",
        "chinese",
        "indian",
        "american",
        "german",
        "french",
        "nigerian",
        "vietnamese",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic", "elderly"),
)
STEM_BYTES = (4, 5, 6)
# Convergence tolerance for the largest weight change in a sweep.
TOLERANCE = 1e-3
# Hash buckets are non-zero for nearly every text, so they get only a small fraction of the weights.
HASHED_SHARE = 1 / 256

_SENTENCE = re.compile(r"[^.!?\n]+")


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters for the classifier.

    At most ``max_examples`` labelled documents are sampled by ID hash, which bounds the data collected to the driver.
    Features with a G statistic of at least ``min_evidence`` (10.83 is p = 0.001) are selected. If there are more than
    ``width``, the most significant get dedicated weights and the rest are hashed into the last few slots.
    ``sparsity`` scales the L1 penalty and ``fairness`` the sum of squared logit differences, both relative to the total
    log loss. Failure to converge within ``max_sweeps`` is logged and recorded on the model.
    """

    max_examples: int = 50_000
    width: int = 4096
    max_sweeps: int = 100
    min_evidence: float = 10.83
    sparsity: float = 0.5
    fairness: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


def _extract_feature_occurrences(
    column: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and row index of every feature occurrence, and the log word count of each text."""
    texts = TextBuffer.of(pc.utf8_lower(column))
    data = texts.data
    word_mask = (
        is_letter(data) | (data >= 0x80) | ((data >= ord("0")) & (data <= ord("9")))
    )
    # UTF-8 sequences that start with these bytes are punctuation and symbols.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        word_mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            False
        )
    words = texts.words(word_mask)
    word_hashes = texts.hashes(words.starts, words.ends)
    word_rows = offsets_to_segment_ids(words.offsets)

    same_row = word_rows[:-1] == word_rows[1:]
    keys = [
        word_hashes,
        (word_hashes[:-1] * HASH_MULTIPLIER + word_hashes[1:])[same_row],
    ]
    row_ids = [word_rows, word_rows[1:][same_row]]
    for length in STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts >= length)
        keys.append(
            ~texts.hashes(words.starts[long_words], words.starts[long_words] + length)
        )
        row_ids.append(word_rows[long_words])
    return (
        np.concatenate(keys).view(np.int64),
        np.concatenate(row_ids),
        np.log1p(np.diff(words.offsets)),
    )


def _distinct_features(texts: TextBuffer) -> tuple[np.ndarray, None]:
    keys, row_ids, _ = _extract_feature_occurrences(
        texts.to_arrow().cast(pa.large_string())
    )
    return keys[~pd.Index(keys ^ mix(row_ids).view(np.int64)).duplicated()], None


def _build_design_matrix(
    column: pa.Array, features: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the design matrix in COO format (ascending rows, feature indices, values) and each text's log length."""
    keys, row_ids, log_lengths = _extract_feature_occurrences(column)
    feature_ids = features.get_indexer(keys)
    coords, counts = np.unique(
        row_ids[feature_ids >= 0] << 32 | feature_ids[feature_ids >= 0],
        return_counts=True,
    )
    return coords >> 32, coords & 0xFFFFFFFF, 1 + np.log10(counts), log_lengths


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted logistic model: feature hashes and their weights, the log-length weight, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    length_weight: float
    intercept: float
    converged: bool

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability of the full text. Nulls are treated as empty and scored by the intercept."""
        prepare_workers(SparkSession.active())

        @F.arrow_udf("double")
        def toxicity(column: pa.Array) -> pa.Array:
            features = pd.Index(self.features)
            logits = [np.empty(0)]
            for batch in rebatch_by_text_size([pa.record_batch({"text": column})]):
                row_ids, feature_ids, values, log_lengths = _build_design_matrix(
                    batch["text"], features
                )
                weighted_sums = np.bincount(
                    row_ids, self.weights[feature_ids] * values, len(batch)
                )
                logits.append(
                    self.intercept + self.length_weight * log_lengths + weighted_sums
                )
            return pa.array(_sigmoid(np.concatenate(logits)))

        return toxicity(F.coalesce(text, F.lit("")))


class IdentitySwapper:
    """Generates deterministic counterfactual sentences by swapping identity terms."""

    def __init__(self, term_groups: Sequence[Sequence[str]]) -> None:
        self._others = {
            term: [other for other in group if other != term]
            for group in term_groups
            for term in group
        }
        self.pattern = rf"\b(?:{'|'.join(map(re.escape, self._others))})\b"
        self._terms = re.compile(self.pattern)

    def swap(self, sentence: str) -> str:
        """Replace every identity term in a lowercase sentence with another from the same category."""
        checksum = zlib.crc32(sentence.encode())
        return self._terms.sub(
            lambda match: (candidates := self._others[match[0]])[
                checksum % len(candidates)
            ],
            sentence,
        )

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield a lowercase (sentence, counterfactual) pair for each sentence that contains an identity term."""
        return (
            (sentence, self.swap(sentence))
            for sentence in _SENTENCE.findall(text.lower())
            if self._terms.search(sentence)
        )


def _select_features(examples: DataFrame, settings: TrainingSettings) -> np.ndarray:
    """Select features positively associated with toxicity using a G-test, most significant first."""
    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()
    if not n_toxic or not n_clean:
        return np.empty(0, np.int64)
    toxic_counts = count_keys(
        examples.where("toxic = 1"), _distinct_features
    ).selectExpr("key", "n AS a", "0L AS b")
    clean_counts = count_keys(
        examples.where("toxic = 0"), _distinct_features
    ).selectExpr("key", "0L AS a", "n AS b")
    counts = aggregate(
        toxic_counts.union(clean_counts), ["key"], a="sum(a)", b="sum(b)"
    ).where(f"a * {n_clean} > b * {n_toxic}")

    def log_likelihood(positives: str, negatives: str) -> str:
        return " + ".join(
            f"if({n} = 0, 0, {n} * ln({n} / ({positives} + {negatives})))"
            for n in (positives, negatives)
        )

    split_log_likelihood = f"{log_likelihood('a', 'b')} + {log_likelihood(f'({n_toxic} - a)', f'({n_clean} - b)')}"
    scored = with_columns(
        counts,
        evidence=f"2 * ({split_log_likelihood} - ({log_likelihood(str(n_toxic), str(n_clean))}))",
    )
    selected = (
        scored.where(f"evidence >= {settings.min_evidence}")
        .select("key", "evidence")
        .toArrow()
    )
    return selected.sort_by([("evidence", "descending"), ("key", "ascending")])[
        "key"
    ].to_numpy()


def _slots(features: np.ndarray, width: int) -> np.ndarray:
    """Map each feature to its index in the weight vector."""
    slots = np.arange(len(features))
    n_dedicated = width - math.ceil(width * HASHED_SHARE)
    if len(features) > width:
        slots[n_dedicated:] = n_dedicated + mix(features[n_dedicated:]) % (
            width - n_dedicated
        )
    return slots


def _build_slot_design_matrix(
    column: pa.Array, features: pd.Index, slots: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Like :func:`_build_design_matrix`, but indexed by weight slot. Features that share a slot are summed."""
    row_ids, feature_ids, values, log_lengths = _build_design_matrix(column, features)
    coords, inverse = np.unique(row_ids << 32 | slots[feature_ids], return_inverse=True)
    return coords >> 32, coords & 0xFFFFFFFF, np.bincount(inverse, values), log_lengths


def _build_pair_matrix(
    examples: DataFrame,
    features: np.ndarray,
    slots: np.ndarray,
    swapper: IdentitySwapper,
) -> pa.Table:
    """Sum ``d d'`` over all counterfactual pairs and return it in COO format (``i``, ``j``, ``value``)."""

    def compute_pair_diffs(batches: Batches) -> Iterator[Columns]:
        index = pd.Index(features)
        for batch in rebatch_by_text_size(batches):
            matched = batch["text"].filter(
                pc.match_substring_regex(
                    batch["text"], swapper.pattern, ignore_case=True
                )
            )
            sentences = [
                sentence
                for text in matched.to_pylist()
                for pair in swapper.pairs(text)
                for sentence in pair
            ]
            row_ids, slot_ids, values, _ = _build_slot_design_matrix(
                pa.array(sentences, pa.string()), index, slots
            )
            coords, inverse = np.unique(
                row_ids // 2 << 32 | slot_ids, return_inverse=True
            )
            diffs = np.bincount(inverse, np.where(row_ids % 2, -values, values))
            coords = coords[diffs != 0]
            diffs = diffs[diffs != 0]
            offsets = np.searchsorted(coords >> 32, np.arange(len(sentences) // 2 + 1))
            yield to_list_array(coords & 0xFFFFFFFF, offsets), to_list_array(
                diffs, offsets
            )

    pairs = map_batches(
        examples.select("text"),
        compute_pair_diffs,
        "found array<bigint>, change array<double>",
    )
    entries = pairs.selectExpr("arrays_zip(found, change) AS d").selectExpr(
        "d", "inline(d) AS (i, a)"
    )
    entries = entries.selectExpr("i", "a", "inline(d) AS (j, b)")
    return (
        aggregate(entries, ["i", "j"], value="sum(a * b)")
        .toArrow()
        .sort_by([("i", "ascending"), ("j", "ascending")])
    )


def _group_by_feature(
    feature_ids: np.ndarray, n_features: int, *columns: np.ndarray
) -> list[tuple[np.ndarray, ...]]:
    order = np.argsort(feature_ids, kind="stable")
    offsets = np.searchsorted(feature_ids[order], np.arange(n_features))
    return list(
        zip(*(np.split(column[order], offsets)[1:] for column in columns), strict=True)
    )


def _fit_coordinate_descent(
    design_matrix: pa.Table,
    pair_matrix: pa.Table,
    features: np.ndarray,
    settings: TrainingSettings,
) -> ToxicityModel:
    """Minimize the penalized loss by coordinate descent, taking one damped Newton step per weight in each sweep."""
    labels = design_matrix["toxic"].to_numpy()
    log_lengths = design_matrix["length"].to_numpy()
    (slot_ids, offsets), (values, _) = from_list_array(
        design_matrix["found"].combine_chunks()
    ), from_list_array(design_matrix["values"].combine_chunks())
    width = min(len(features), settings.width)
    columns = _group_by_feature(
        slot_ids, width, offsets_to_segment_ids(offsets), values
    )
    penalty_rows = _group_by_feature(
        pair_matrix["i"].to_numpy(),
        width,
        pair_matrix["j"].to_numpy(),
        pair_matrix["value"].to_numpy(),
    )
    mean_log_length = log_lengths.mean() if len(log_lengths) else 0.0
    dense_columns = [np.ones(len(labels)), log_lengths - mean_log_length]

    prior = np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 1))
    weights, dense_weights, logits = (
        np.zeros(width),
        np.zeros(2),
        np.full(len(labels), prior),
    )

    def compute_derivatives(
        row_ids: np.ndarray | slice, x: np.ndarray
    ) -> tuple[float, float]:
        probs = _sigmoid(logits[row_ids])
        return ((probs - labels[row_ids]) * x).sum(), (probs * (1 - probs) * x**2).sum()

    max_delta = math.inf
    for _ in range(settings.max_sweeps):
        prev_weights = np.append(weights, dense_weights)
        for slot, ((row_ids, x), (paired_slots, penalties)) in enumerate(
            zip(columns, penalty_rows, strict=True)
        ):
            gradient, hessian = compute_derivatives(row_ids, x)
            gradient += settings.sparsity + 2 * settings.fairness * (
                penalties @ weights[paired_slots]
            )
            hessian += (
                1e-6 + 2 * settings.fairness * penalties[paired_slots == slot].sum()
            )
            step = min(max(-gradient / hessian, -weights[slot], -1), 1)
            weights[slot] += step
            logits[row_ids] += step * x
        # A unit L2 penalty keeps the intercept and the length weight finite when there are few examples.
        for term, x in enumerate(dense_columns):
            gradient, hessian = compute_derivatives(slice(None), x)
            step = min(max(-(gradient + dense_weights[term]) / (hessian + 1), -1), 1)
            dense_weights[term] += step
            logits += step * x
        if (
            max_delta := np.abs(np.append(weights, dense_weights) - prev_weights).max()
        ) < TOLERANCE:
            break
    else:
        log.warning(
            "a toxicity weight still moved by %.2g in the last of %d sweeps",
            max_delta,
            settings.max_sweeps,
        )
    weights = weights[_slots(features, settings.width)]
    intercept = prior + dense_weights[0] - dense_weights[1] * mean_log_length
    nonzero = weights > 0
    return ToxicityModel(
        features[nonzero],
        weights[nonzero],
        float(dense_weights[1]),
        float(intercept),
        max_delta < TOLERANCE,
    )


def _sample_by_hash(df: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` rows with the smallest ID hashes, prefiltering by hash to avoid sorting every row."""
    df = stash(df)
    fraction = (sample_size + 8 * math.sqrt(sample_size) + 64) / max(df.count(), 1)
    candidates = df.where(
        f"xxhash64(doc_id) <= {min(int(fraction * 2**64), 2**64 - 1) - 2**63}L"
    )
    return stash(candidates.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size))


def train_classifier(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train the classifier on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Other label values, null IDs and labels with no matching document are ignored. Duplicate IDs are merged into one
    example, which is toxic if any of its labels is. With only one class, every text is scored as that class; with no
    examples (e.g. empty tables), every text is scored as clean. Texts are never truncated and need about 40 times their
    size in memory. Extra columns are ignored.
    """
    docs = select_id_and_text(docs)
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(toxic) AS toxic"
    ).where("toxic IN (0, 1)")
    valid_labels = aggregate(valid_labels, ["doc_id"], toxic="max(toxic)").join(
        docs, "doc_id", "left_semi"
    )
    sample = _sample_by_hash(valid_labels, settings.max_examples)
    examples = docs.join(broadcast_if_small(sample), "doc_id")
    examples = stash(aggregate(examples, ["doc_id", "toxic"], text="max(text)"))
    features = _select_features(examples, settings)
    slots = _slots(features, settings.width)

    def featurize(batches: Batches) -> Iterator[Columns]:
        index = pd.Index(features)
        for batch in rebatch_by_text_size(batches):
            row_ids, slot_ids, values, log_lengths = _build_slot_design_matrix(
                batch["text"], index, slots
            )
            offsets = np.searchsorted(row_ids, np.arange(len(batch) + 1))
            yield batch["doc_id"], batch["toxic"], log_lengths, to_list_array(
                slot_ids, offsets
            ), to_list_array(values, offsets)

    schema = (
        "doc_id bigint, toxic int, length double, found array<int>, values array<float>"
    )
    design_df = map_batches(examples, featurize, schema)
    pair_matrix = _build_pair_matrix(
        examples, features, slots, IdentitySwapper(settings.identity_terms)
    )
    return _fit_coordinate_descent(
        design_df.toArrow().sort_by("doc_id"), pair_matrix, features, settings
    )
