"""Quality rules: counts of words, symbols and repetition, and a likelihood ratio against trusted text.

The ratio compares two multinomials over hashed n-grams, one estimated on a trusted target and one on the whole raw
corpus (Xie et al., NeurIPS 2023). The n-grams are word unigrams, word bigrams, and each word's two-byte prefix and
suffix. Prefixes and suffixes capture all-caps text and markup even in words that are rare in both corpora.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from runrate.llm.arrays import GOLDEN_GAMMA, count_flags_per_row, mix64
from runrate.llm.corpus import Columns, map_texts, iter_text_slices, select_texts
from runrate.llm.words import Words, build_byte_table

_IS_SYMBOL = build_byte_table(lambda byte: byte in b"#*$%&|<>")
_IS_UTF8_CONTINUATION = build_byte_table(lambda byte: byte[0] >> 6 == 0b10)
_METRICS_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "log_ratio double"
)


def fit_log_ratios(
    raw: DataFrame, trusted: DataFrame, bucket_bits: int = 18, smoothing: float = 2.0
) -> np.ndarray:
    """Estimate log P(bucket | trusted) - log P(bucket | raw) for `2 ** bucket_bits` buckets from both full corpora.

    The raw counts are scaled to the trusted total before `smoothing` is added to both, so a bucket with little
    evidence has a log ratio near 0. If either corpus has no words, all log ratios are 0.
    """
    trusted_counts = _count_ngrams(trusted, bucket_bits)
    raw_counts = _count_ngrams(raw, bucket_bits)
    if not raw_counts.any():
        return np.zeros(1 << bucket_bits)
    expected_counts = raw_counts * (trusted_counts.sum() / raw_counts.sum())
    return np.log(trusted_counts + smoothing) - np.log(expected_counts + smoothing)


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_log_ratio: float = -0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Compute quality metrics and flags per row, in one pass without a shuffle. Words are split on ASCII whitespace.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `#*$%&|<>`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words in a trigram that occurs more than once in the text;
    - `base_failed`: fewer than `min_words` words, or over `max_repeat_percent` of them repeated;
    - `kept`: not `base_failed`, and `log_ratio` at least `min_log_ratio`;
    - `log_ratio`: the mean of `log_ratios` over the text's n-grams.

    Texts that are null or have no words get 0 for every metric and fail. Duplicate rows are evaluated separately.
    Rows with a null id and extra columns are dropped.
    """
    bucket_bits = len(log_ratios).bit_length() - 1
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_metrics(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"])
        text_indices, buckets = _hash_ngrams(words, bucket_bits)
        word_bytes = np.bincount(
            words.text, words.ends - words.starts, len(batch)
        ).astype(np.int64)
        log_ratio_sums = np.bincount(
            text_indices, broadcast_ratios.value[buckets], len(batch)
        )
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "word_chars": word_bytes
            - count_flags_per_row(
                words.marked(_IS_UTF8_CONTINUATION), words.text_bounds
            ),
            "n_symbols": count_flags_per_row(
                words.marked(_IS_SYMBOL), words.text_bounds
            ),
            "n_dup_lines": _count_duplicate_lines(words),
            "n_repeat_words": count_flags_per_row(
                words.in_repeated_window(3), words.bounds
            ),
            "log_ratio": log_ratio_sums
            / np.maximum(np.bincount(text_indices, minlength=len(batch)), 1),
        }

    metrics = map_texts(select_texts(docs), compute_metrics, _METRICS_SCHEMA)
    n_words = col("n_words")
    fails_base_rules = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    passes_all_rules = ~fails_base_rules & (col("log_ratio") >= min_log_ratio)
    return metrics.select(
        *metrics.columns[:-1],
        fails_base_rules.alias("base_failed"),
        passes_all_rules.alias("kept"),
        "log_ratio"
    )


def _hash_ngrams(words: Words, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every n-gram."""

    def encode_byte_pairs(offsets: np.ndarray, tag: int) -> np.ndarray:
        return (
            words.data[offsets].astype(np.uint64) << 8
            | words.data[offsets + 1]
            | tag << 16
        )

    bigram_starts = words.window_starts(2)
    ngrams = (
        words.hashes,
        words.gram_hashes(bigram_starts, range(2)),
        encode_byte_pairs(words.starts, 1),
        encode_byte_pairs(words.ends - 2, 2),
    )
    buckets = np.concatenate(ngrams)
    buckets *= GOLDEN_GAMMA
    buckets >>= 64 - bucket_bits
    return np.concatenate(
        (words.text, words.text[bigram_starts], words.text, words.text)
    ), buckets.view(np.int64)


def _count_ngrams(docs: DataFrame, bucket_bits: int) -> np.ndarray:
    """Count n-grams per bucket. Each task emits one histogram, and the driver collects one row per bucket."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bucket_bits, np.int64)
        for batch in iter_text_slices(batches):
            counts += np.bincount(
                _hash_ngrams(Words(batch["text"]), bucket_bits)[1],
                minlength=len(counts),
            )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    histograms = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_partition, "bucket long, n long")
    )
    totals = histograms.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["bucket"].to_numpy(), totals["n"].to_numpy(), 1 << bucket_bits
    )


def _count_duplicate_lines(words: Words) -> np.ndarray:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate(([0], ends[:-1] + 1))
    has_words = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_words], ends[has_words]
    text_indices = np.searchsorted(words.text_bounds, starts, side="right") - 1
    _, first_occurrences = np.unique(
        words.span_hashes(starts, ends) + mix64(text_indices), return_index=True
    )
    return np.bincount(
        np.delete(text_indices, first_occurrences), minlength=len(words.counts)
    )
