from collections import Counter
from itertools import accumulate
from math import exp, log, log1p, sqrt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runrate.llm.labelled import sample_labelled_docs
from runrate.llm.toxicity import (
    ChanceSegments,
    fit_toxicity,
    find_maximal_segments,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    labels,
    empty_corpus,
    generate_text,
    rows_of,
)

# Nonsense words used as placeholders for toxic terms.
TOXIC_TEXT = "Grox, blarg zork!"


def scan_segments(scores):
    prefix_sums = list(accumulate(scores))
    positive_indices = [n for n, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        [prefix_sums[n] - scores[n] for n in positive_indices],
        [prefix_sums[n] for n in positive_indices],
    )
    return [
        (positive_indices[first], positive_indices[last] + 1)
        for first, last in segments
    ]


def reference_maximal_segments(scores, start, end):
    spans = [
        (a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
        if sum(scores[a:b]) > 0
    ]
    if not spans:
        return []
    a, b = max(
        spans, key=lambda span: (sum(scores[span[0] : span[1]]), span[0] - span[1])
    )
    return [
        *reference_maximal_segments(scores, start, a),
        (a, b),
        *reference_maximal_segments(scores, b, end),
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_segment_scan_matches_recursive_reference(scores):
    assert scan_segments(scores) == reference_maximal_segments(scores, 0, len(scores))


def test_null_model_p_values_are_calibrated_on_held_out_texts():
    # Most tokens score -1; rare tokens score 1 plus an exponential random variable.
    rng = np.random.default_rng(0)
    texts = np.where(
        rng.random((2000, 300)) < 0.02, 1 + rng.exponential(0.5, (2000, 300)), -1
    )
    scores = [
        [text[a:b].sum() for a, b in scan_segments(text.tolist())] for text in texts
    ]
    null_model = ChanceSegments.fit(np.concatenate(scores[:1000]), texts[:1000].size)
    max_scores = np.array([max(row, default=0) for row in scores[1000:]])
    p_values = 1 - np.exp(-np.exp(-null_model.surprise(max_scores, 300)))
    assert [(p_values < level).mean() for level in (0.05, 0.5)] == pytest.approx(
        [0.05, 0.5], abs=0.04
    )


def test_detects_toxic_passages_at_any_position(spark):
    train_texts = [
        f"{generate_text(n, 30)} {TOXIC_TEXT if n % 5 == 0 else ''} {generate_text(-n, 30)}"
        for n in range(200)
    ]
    long_text = f"{generate_text(1, 9000)} {TOXIC_TEXT.upper()} {generate_text(2, 9000)} {TOXIC_TEXT}"
    held_out = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(777, 200)], 1000),
        (2000, long_text),
        (2000, long_text),
    ]
    docs = make_corpus(spark, [*enumerate(train_texts), *held_out])
    model = fit_toxicity(
        docs, labels(spark, [(n, int(n % 5 == 0)) for n in range(200)])
    )
    *clean, toxic, duplicate = sorted(
        score_toxicity(make_corpus(spark, held_out), model).collect()
    )
    assert [(passage.first_word, passage.n_words) for passage in toxic.passages] == [
        (9000, 3),
        (18003, 3),
    ]
    assert toxic == duplicate and toxic.score > 0.5
    assert len(clean) == len(held_out) - 2 and all(
        0 < row.score < 0.1 and not row.passages for row in clean
    )


@pytest.mark.parametrize(
    ("known", "expected"),
    [([], 0.5), ([(1, 0), (2, 0)], 0.25), ([(1, 1), (2, 1)], 0.75)],
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, known, expected):
    docs = make_corpus(spark, [(1, TOXIC_TEXT), (2, None)])
    scores = score_toxicity(docs, fit_toxicity(docs, labels(spark, known)))
    assert [row.score for row in scores.collect()] == pytest.approx(
        [expected] * 2, abs=0.01
    )


def test_empty_input_returns_no_scores(spark):
    assert score_toxicity(
        empty_corpus(spark), fit_toxicity(empty_corpus(spark), labels(spark, [(1, 1)]))
    ).isEmpty()


def test_sampling_respects_size_limits_and_deduplicates_texts(spark):
    docs = make_corpus(
        spark,
        [(n, f"text {n:05d}") for n in range(100)]
        + [(n, "copy") for n in range(100, 200)],
    )
    distinct_doc_labels = labels(spark, [(n, n % 2) for n in range(-500, 100)])
    assert sample_labelled_docs(docs, distinct_doc_labels, 30, 10_000).count() == 30
    assert sample_labelled_docs(docs, distinct_doc_labels, 30, 125).count() == 12
    duplicate_doc_labels = labels(
        spark, [(n, 1) for n in range(100, 200)] + [(100, 0), (5, 7)]
    )
    assert rows_of(
        sample_labelled_docs(docs, duplicate_doc_labels, 500, 10_000), "text", "label"
    ) == [("copy", 1)]


def test_passage_log_odds_and_scores_match_brute_force(spark):
    toxic_phrases = ["grox blarg", "blarg zork grox", "zork", "grox"]
    train_texts = [
        f"{generate_text(n, 12)} {toxic_phrases[n % 4] if n < 40 or n % 50 == 0 else ''}"
        for n in range(160)
    ]
    train_labels = labels(spark, [(n, int(n < 40)) for n in range(160)])
    model = fit_toxicity(
        make_corpus(spark, enumerate(train_texts)), train_labels, cutoffs=[1.0]
    )
    toxic_counts, clean_counts = (
        Counter(w for text in subset for w in set(text.split()))
        for subset in (train_texts[:40], train_texts[40:])
    )

    def smooth_counts(counts, word):
        prior = counts.total() / (toxic_counts.total() + clean_counts.total())
        return counts[word] + prior, counts.total() - counts[word] + prior

    lexicon = {}
    for word in toxic_counts:
        (a, b), (c, d) = smooth_counts(toxic_counts, word), smooth_counts(
            clean_counts, word
        )
        if log(a * d / (b * c)) - 2 * sqrt(1 / a + 1 / c) >= 1:
            lexicon[word] = log(a * d / (b * c))
    toxic_oov_rate, clean_oov_rate = (
        1 - sum(counts[w] for w in lexicon) / (counts.total() + 1)
        for counts in (toxic_counts, clean_counts)
    )
    assert lexicon.keys() == {"grox", "blarg", "zork"}

    texts = [
        f"grox {generate_text(1, 3)} zork {generate_text(2, 80)} blarg blarg",
        generate_text(3, 20),
        f"{generate_text(4, 30)} zork",
    ]
    null_model, intercept, slope, _ = model.calibration
    for text, row in zip(
        texts,
        sorted(score_toxicity(make_corpus(spark, enumerate(texts)), model).collect()),
        strict=True,
    ):
        scores = [
            lexicon.get(word, log(toxic_oov_rate / clean_oov_rate))
            for word in text.split()
        ]
        totals = [
            sum(scores[a:b])
            for a, b in reference_maximal_segments(scores, 0, len(scores))
        ]
        surprises = [
            null_model.decay * (total - null_model.least)
            - log(null_model.rate * len(scores))
            for total in totals
        ]
        significant = [
            total for total, surprise in zip(totals, surprises) if surprise > 0
        ]
        assert [passage.log_odds for passage in row.passages] == pytest.approx(
            significant, abs=1e-3
        )
        evidence = sum(max(surprise, 0) for surprise in surprises)
        assert row.score == pytest.approx(
            1 / (1 + exp(-intercept - slope * log1p(evidence))), abs=1e-3
        )
