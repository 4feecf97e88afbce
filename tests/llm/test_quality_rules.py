import re
from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
import pytest

from runrate.llm.arrays import GOLDEN_GAMMA
from runrate.llm.quality_rules import apply_quality_rules, fit_log_ratios
from runrate.llm.words import Words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    empty_corpus,
    generate_text,
    rows_of,
    split_words,
)


def reference_quality_metrics(text):
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
        not failed,
        0.0,
    )


def test_metrics_match_reference_and_only_base_rules_apply_without_target_corpus(spark):
    half_repeated = " ".join(
        [generate_text(1, 15), generate_text(2, 30), generate_text(1, 15)]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\na b\n a b\na b\r\n \n \n\na b",
        generate_text(3, 49),
        generate_text(3, 50),
        half_repeated,
    ]
    rows = [
        *enumerate(
            [*texts, half_repeated.replace(generate_text(2, 30), generate_text(2, 29))]
        ),
        (3, "one"),
        (3, "other"),
    ]
    docs_df = make_corpus(spark, rows)
    result_df = apply_quality_rules(
        docs_df, fit_log_ratios(docs_df, empty_corpus(spark))
    )
    assert rows_of(result_df) == sorted(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )


def test_log_ratio_is_mean_over_smoothed_multinomials(spark):
    raw_df = make_corpus(spark, enumerate(["aa"] * 6 + ["bb"] * 2))
    scores = dict(
        rows_of(
            apply_quality_rules(
                raw_df, fit_log_ratios(raw_df, raw_df.where("doc_id < 4"))
            ),
            "doc_id",
            "log_ratio",
        )
    )
    # Scaled to the four target documents, the raw counts are 3 for "aa" and 1 for "bb".
    assert (scores[0], scores[7]) == pytest.approx(
        (log((4 + 2) / (3 + 2)), log((0 + 2) / (1 + 2)))
    )


def test_rejects_out_of_distribution_text_at_any_length_and_keeps_unseen_prose(spark):
    clean_texts = [generate_text(n, 60 + 5 * n) for n in range(200)]
    noisy_texts = [
        generate_text(-n, 60 * n).upper().replace(" ", "!! ") for n in range(1, 7)
    ] + [generate_text(999, 80).replace(" ", " | ")]
    docs_df = make_corpus(spark, enumerate(clean_texts + noisy_texts))
    result_df = apply_quality_rules(
        docs_df, fit_log_ratios(docs_df, docs_df.where("doc_id < 100"))
    )
    assert rows_of(result_df, "doc_id", "base_failed", "kept") == [
        (n, False, n < 200) for n in range(207)
    ]


def test_empty_input_gives_zero_log_ratios_and_no_results(spark):
    log_ratios = fit_log_ratios(
        empty_corpus(spark), make_corpus(spark, [(1, "trusted")])
    )
    assert (
        not np.any(log_ratios)
        and apply_quality_rules(empty_corpus(spark), log_ratios).isEmpty()
    )


def test_log_ratios_match_reference_ngram_counting(spark):
    def hash_ngram(*words):
        tokenized = Words(pa.array([" ".join(words)]))
        return int(
            (
                tokenized.hashes
                if len(words) == 1
                else tokenized.gram_hashes(np.array([0]), range(2))
            )[0]
        )

    def compute_buckets(text):
        words = split_words(text)
        affixes = [bytes([1]) + word.encode()[:2] for word in words] + [
            bytes([2]) + word.encode()[-2:] for word in words
        ]
        features = [
            *map(hash_ngram, words),
            *map(hash_ngram, words, words[1:]),
            *map(int.from_bytes, affixes),
        ]
        return [feature * int(GOLDEN_GAMMA) % 2**64 >> 54 for feature in features]

    texts = (
        [generate_text(n, 20 + n) for n in range(6)]
        + [generate_text(n, 30).upper() for n in range(3)]
        + ["echo " * 40]
    )
    target_counts, raw_counts = (
        Counter(bucket for text in corpus for bucket in compute_buckets(text))
        for corpus in (texts[:4], texts)
    )
    scale = target_counts.total() / raw_counts.total()
    expected = [
        np.mean(
            [
                log((target_counts[b] + 2) / (raw_counts[b] * scale + 2))
                for b in compute_buckets(text)
            ]
        )
        for text in texts
    ]
    docs_df = make_corpus(spark, enumerate(texts))
    result_df = apply_quality_rules(
        docs_df,
        fit_log_ratios(
            docs_df, make_corpus(spark, enumerate(texts[:4])), bucket_bits=10
        ),
    )
    assert [
        ratio for _, ratio in rows_of(result_df, "doc_id", "log_ratio")
    ] == pytest.approx(expected)
