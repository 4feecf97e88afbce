"""Scores documents as bags of passages, learning attention over the passages from document-level labels only.

A passage is represented by learnt embeddings of its words, hashed into 2^16 buckets, and by the fraction of its words
with each first-byte class, last-byte class, length and each of three kinds of repetition. Passages are extracted on
the executors; only those of a bounded sample are collected to fit the network.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from runrate.llm.arrays import (
    counts_to_offsets,
    from_binary_array,
    mix64,
    positions_in_row,
    to_binary_array,
    to_struct_lists,
)
from runrate.llm.attention import GatedAttention, Tokens, fit_gated_attention
from runrate.llm.corpus import Columns, map_texts, select_texts
from runrate.llm.labelled import sample_labelled_docs
from runrate.llm.words import Words, build_byte_table


def _classify_byte(byte: bytes) -> int:
    checks = (
        byte.islower(),
        byte.isupper(),
        byte.isdigit(),
        not byte.isascii(),
        byte == b".",
        byte in b",;:",
    )
    return [*checks, byte in b"!?", byte in b"\"'()[]-", True].index(True)


_BYTE_CLASSES = np.frombuffer(build_byte_table(_classify_byte), np.uint8)
_N_BYTE_CLASSES = int(_BYTE_CLASSES.max()) + 1
_N_LENGTH_BINS = 12
_N_BUCKETS = 1 << 16
_N_REPEAT_FEATURES = 3
_N_FEATURES = 2 * _N_BYTE_CLASSES + _N_LENGTH_BINS + _N_REPEAT_FEATURES


@dataclass(frozen=True)
class QualityModel:
    """A fitted network and the passage length on which it was fitted."""

    network: GatedAttention
    passage_words: int


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_bytes: int = 48 << 20,
    passage_words: int = 64,
) -> QualityModel:
    """Fit a model to `labels` (`doc_id`, `label`; 1 is good) on a sample capped by `max_examples` and `max_bytes`.

    Training is deterministic regardless of row order. Unless both classes are present, every text's score is the
    smoothed fraction of positive labels.
    """

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        features, tokens, offsets = extract_passage_features(
            Words(batch["text"]), passage_words
        )
        return {
            "key": batch["key"],
            "label": batch["label"],
            "features": to_binary_array(features.ravel(), offsets * _N_FEATURES),
            "lengths": to_binary_array(np.diff(tokens.bounds), offsets),
            "buckets": to_binary_array(tokens.ids, tokens.bounds[offsets]),
        }

    sample = sample_labelled_docs(docs, labels, max_examples, max_bytes).withColumn(
        "key", xxhash64("text", "label")
    )
    schema = "key long, label int, features binary, lengths binary, buckets binary"
    bags = map_texts(sample, encode_batch, schema).toArrow().sort_by("key")
    features = from_binary_array(bags["features"], np.float32)[0].reshape(
        -1, _N_FEATURES
    )
    lengths, offsets = from_binary_array(bags["lengths"], np.int64)
    tokens = Tokens(
        from_binary_array(bags["buckets"], np.uint16)[0],
        counts_to_offsets(lengths),
        _N_BUCKETS,
    )
    network = fit_gated_attention(features, tokens, offsets, bags["label"].to_numpy())
    return QualityModel(network, passage_words)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score every row without a shuffle, returning `doc_id`, a `score` from 0 to 1, and all its `passages`.

    Each passage has a `first_word` and an `attention` weight; the weights sum to 1 per document. A text that is null
    or has no words yields one passage with all-zero features. Duplicate rows are scored separately. Rows with a null
    id and extra columns are dropped.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"])
        features, tokens, offsets = extract_passage_features(words, model.passage_words)
        result = model.network.forward(features, tokens, offsets)
        passage_counts = np.diff(offsets)
        first_words = -(
            -positions_in_row(passage_counts)
            * np.repeat(words.counts, passage_counts)
            // np.repeat(passage_counts, passage_counts)
        )
        passages = to_struct_lists(
            offsets, first_word=first_words, attention=result.attention
        )
        return {
            "doc_id": batch["doc_id"],
            "score": result.probability.round(9),
            "passages": passages,
        }

    schema = "doc_id long, score double, passages array<struct<first_word: long, attention: double>>"
    return map_texts(select_texts(docs), score_batch, schema)


def extract_passage_features(
    words: Words, passage_words: int
) -> tuple[np.ndarray, Tokens, np.ndarray]:
    """Return one feature row per passage, the hash buckets of its words, and each text's passage offsets.

    Texts are split evenly into passages of at most `passage_words` words, so a short remainder cannot be an outlier.
    """
    passage_counts = np.maximum(-(-words.counts // passage_words), 1)
    offsets = counts_to_offsets(passage_counts)
    text_indices = words.text
    passage_indices = (
        offsets[text_indices]
        + words.place * passage_counts[text_indices] // words.counts[text_indices]
    )

    def histogram(values: np.ndarray, n_bins: int) -> np.ndarray:
        return np.bincount(
            passage_indices * n_bins + values, minlength=offsets[-1] * n_bins
        ).reshape(-1, n_bins)

    repeat_flags = (
        (words.hashes == np.roll(words.hashes, 1)) & (words.place > 0),
        pd.Index(words.hashes + mix64(passage_indices)).duplicated(),
        words.in_repeated_window(3),
    )
    counts = [
        histogram(_BYTE_CLASSES[words.data[words.starts]], _N_BYTE_CLASSES),
        histogram(_BYTE_CLASSES[words.data[words.ends - 1]], _N_BYTE_CLASSES),
        histogram(
            np.minimum(words.ends - words.starts, _N_LENGTH_BINS) - 1, _N_LENGTH_BINS
        ),
        *(histogram(flags, 2)[:, 1:] for flags in repeat_flags),
    ]
    passage_lengths = counts[0].sum(axis=1)
    features = np.sqrt(
        np.hstack(counts) / np.maximum(passage_lengths, 1)[:, None]
    ).astype(np.float32)
    return (
        features,
        Tokens(
            words.hashes.astype(np.uint16),
            counts_to_offsets(passage_lengths),
            _N_BUCKETS,
        ),
        offsets,
    )
