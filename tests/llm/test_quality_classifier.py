from math import exp
from random import Random

import numpy as np
import pytest

from runrate.llm.attention import Tokens, fit_gated_attention
from runrate.llm.quality_classifier import fit_quality, score_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    make_corpus,
    labels,
    empty_corpus,
    generate_text,
    rows_of,
)

FEATURES = np.random.default_rng(0).normal(size=(9, 5))
BOUNDS = np.array([0, 1, 5, 9])
OUTCOMES = np.array([1, 0, 1])
TOKENS = Tokens(
    np.arange(20) ** 2 % 7, np.array([0, 3, 3, 4, 9, 11, 14, 15, 20, 20]), 7
)


def make_document(seed, spoiled=None, passages=6):
    """Generate a document of 64-word passages, corrupting the one at index `spoiled` if given."""
    texts = [generate_text(seed * 1000 + n, 64) for n in range(passages)]
    return " ".join(
        text.upper().replace(" ", "!! ") if n == spoiled else text
        for n, text in enumerate(texts)
    )


def test_batched_forward_pass_matches_per_passage_reference():
    network = fit_gated_attention(FEATURES, TOKENS, BOUNDS, OUTCOMES, width=4, steps=20)
    weights, expected = network.weights, []
    for start, end in zip(BOUNDS, BOUNDS[1:]):
        pooled = total_weight = 0
        for passage in range(start, end):
            ids = TOKENS.ids[TOKENS.bounds[passage] : TOKENS.bounds[passage + 1]]
            token_projection = sum(
                weights["embedding"][:, token] @ weights["reader"] / len(ids) ** 0.5
                for token in ids
            )
            feature_projection = (
                (FEATURES[passage] - network.mean) / network.scale @ weights["encoder"]
            )
            encoded = np.tanh(
                feature_projection + token_projection + weights["encoder_bias"]
            )
            gated = np.tanh(encoded @ weights["content"]) / (
                1 + np.exp(-encoded @ weights["gate"])
            )
            attention_weight = exp(gated @ weights["attention"])
            pooled = pooled + attention_weight * encoded
            total_weight = total_weight + attention_weight
        expected.append(
            1
            / (
                1
                + exp(
                    -pooled / total_weight @ weights["output"]
                    - weights["output_bias"][0]
                )
            )
        )
    assert network.forward(FEATURES, TOKENS, BOUNDS).probability == pytest.approx(
        expected
    )


def test_detects_low_quality_passage_by_vocabulary_alone_in_held_out_documents(spark):
    rng, rows = Random(0), []
    shuffled_vocabulary = rng.sample(sorted(set(VOCABULARY)), len(set(VOCABULARY)))
    for doc_id in range(1000):
        words = rng.choices(shuffled_vocabulary[300:], k=384)
        start = 64 * rng.randrange(6)
        if doc_id % 2 == 0:
            words[start : start + 64 : 2] = rng.choices(shuffled_vocabulary[:300], k=32)
        rows.append((doc_id, " ".join(words)))
    model = fit_quality(
        make_corpus(spark, rows[:800]), labels(spark, [(n, n % 2) for n in range(800)])
    )
    scores = rows_of(
        score_quality(make_corpus(spark, rows[800:]), model), "doc_id", "score"
    )
    assert np.mean([(score >= 0.5) == doc_id % 2 for doc_id, score in scores]) >= 0.9


def test_gradients_match_finite_differences():
    network = fit_gated_attention(FEATURES, TOKENS, BOUNDS, OUTCOMES, width=4, steps=20)

    def compute_loss():
        probability = network.forward(FEATURES, TOKENS, BOUNDS).probability
        return -np.log(np.where(OUTCOMES, probability, 1 - probability)).mean()

    for name, gradient in network.gradients(FEATURES, TOKENS, BOUNDS, OUTCOMES).items():
        for index in np.ndindex(gradient.shape):
            baseline = compute_loss()
            network.weights[name][index] += 1e-7
            assert (compute_loss() - baseline) / 1e-7 == pytest.approx(
                gradient[index], rel=1e-3, abs=1e-7
            )
            network.weights[name][index] -= 1e-7


def test_attention_locates_corrupted_passage_from_document_labels_alone(spark):
    train_rows = [
        (n, make_document(n, n % 6 if n % 5 < 2 else None)) for n in range(300)
    ]
    labels_df = labels(spark, [(n, int(n % 5 >= 2)) for n in range(300)])
    held_out_rows = [
        (1000, make_document(1000)),
        (1001, make_document(1001, spoiled=11, passages=12)),
        (1000, make_document(1000)),
    ]
    docs_df = make_corpus(spark, [*held_out_rows, *enumerate(EDGE_CASE_TEXTS, 2000)])
    scores_df = score_quality(
        docs_df, fit_quality(make_corpus(spark, train_rows), labels_df)
    )
    clean, duplicate, corrupted, *edge_cases = sorted(scores_df.collect())
    assert clean.score == duplicate.score > 0.9 and corrupted.score < 0.1
    assert (
        max(corrupted.passages, key=lambda passage: passage.attention).first_word
        == 11 * 64
    )
    assert (
        len(edge_cases) == len(EDGE_CASE_TEXTS)
        and edge_cases[0].score == edge_cases[1].score
    )
    assert all(
        0 <= row.score <= 1
        and sum(p.attention for p in row.passages) == pytest.approx(1)
        for row in edge_cases
    )

    refit_scores_df = score_quality(
        docs_df,
        fit_quality(make_corpus(spark, train_rows[::-1], partitions=5), labels_df),
    )
    assert rows_of(refit_scores_df, "doc_id", "score") == rows_of(
        scores_df, "doc_id", "score"
    )


@pytest.mark.parametrize(("known", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, known, expected
):
    docs_df = make_corpus(spark, [(1, generate_text(1, 100)), (2, None)])
    scores_df = score_quality(docs_df, fit_quality(docs_df, labels(spark, known)))
    assert rows_of(scores_df, "doc_id", "score") == [(1, expected), (2, expected)]


def test_empty_input_gives_no_scores(spark):
    assert score_quality(
        empty_corpus(spark), fit_quality(empty_corpus(spark), labels(spark, [(1, 1)]))
    ).isEmpty()
