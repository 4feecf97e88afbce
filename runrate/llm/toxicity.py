"""Detect toxic passages as the maximal-scoring segments of a text's token log-odds.

1. Each token is scored by its log-odds ratio between toxic and clean documents under a Dirichlet prior (Monroe et
   al., 2008). Non-significant tokens share a single negative score.
2. A linear scan finds all maximal-scoring segments (Ruzzo and Tompa, 1999).
3. In a clean text of n words, the expected number of segments scoring at least S (the E-value) is about
   K n exp(-lambda S) (Karlin and Altschul, 1990), so the top score follows a Gumbel distribution. Both constants are
   fitted to the segments of clean examples. A segment is significant if its E-value is below 1, and a text's
   evidence is the sum of -log(E-value) over its significant segments.
4. Logistic calibration maps the evidence to a probability.

Steps 3 and 4 are fitted on out-of-fold scores, so each example is scored like an unseen text. The same scores select
the token significance cutoff, which tends to be lower for small training sets and higher for large ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, or_
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    log,
    pmod,
    sqrt,
    xxhash64,
)

from runrate.llm.arrays import mix64, row_indices, run_offsets, sigmoid, to_struct_lists
from runrate.llm.corpus import Columns, map_texts, select_texts
from runrate.llm.labelled import sample_labelled_docs
from runrate.llm.words import Words
from runrate.storage.workspace import materialise

_N_FOLDS = 4
_CLASSES = ("clean", "toxic")
_COUNT_COLUMNS = [f"{label}_{fold}" for label in _CLASSES for fold in range(_N_FOLDS)]
_COUNT_SLICE_BYTES = 4 << 20
_SCORE_SCHEMA = (
    "doc_id long, score double, evidence double, "
    "passages array<struct<first_word: long, n_words: long, log_odds: double, expected: double>>"
)


class Segments(NamedTuple):
    """Maximal-scoring segments for a batch of texts, ordered by text and position."""

    text: np.ndarray
    first_word: np.ndarray
    n_words: np.ndarray
    score: np.ndarray

    def bounds(self, n_texts: int) -> np.ndarray:
        """Return the offsets that delimit each text's segments."""
        return np.searchsorted(self.text, np.arange(n_texts + 1)).astype(np.int32)


class Lexicon(NamedTuple):
    """Log-odds of significant tokens, indexed by hash, with a pooled default for all other tokens."""

    log_odds: pd.Series
    other: float

    def scores(self, hashes: np.ndarray) -> np.ndarray:
        """Look up token scores, quantised to 2 ** -16 so sums are exact and unaffected by earlier texts in a batch."""
        quantised = np.floor(np.append(self.log_odds.to_numpy(), self.other) * 2**16)
        return (quantised / 2**16)[
            self.log_odds.index.get_indexer(hashes.view(np.int64))
        ]


@dataclass(frozen=True)
class ChanceSegments:
    """Null model for clean text: `rate` segments per word, with scores distributed as `least` + Exp(`decay`)."""

    rate: float
    least: float
    decay: float

    @classmethod
    def fit(cls, scores: np.ndarray, n_words: int) -> "ChanceSegments":
        """Fit by maximum likelihood, adding one pseudo-observation of excess 1 since exact log-odds have decay 1."""
        min_score = scores.min() if len(scores) else 0.0
        return cls(
            (len(scores) + 1) / (n_words + 1),
            min_score,
            (len(scores) + 1) / ((scores - min_score).sum() + 1),
        )

    def surprise(self, scores: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return -log(E-value) for each segment score, given a clean text of `n_words` words."""
        return self.decay * (scores - self.least) - np.log(self.rate * n_words)


class Calibration(NamedTuple):
    """The null model, the logistic coefficients for log(1 + evidence), and the cross-entropy loss of the fit."""

    chance: ChanceSegments
    intercept: float
    slope: float
    loss: float


class ToxicityModel(NamedTuple):
    """The fitted lexicon and calibration used for scoring."""

    lexicon: Lexicon
    calibration: Calibration


def find_maximal_segments(
    cumsum_before: Sequence[float], cumsum_after: Sequence[float]
) -> list[tuple[int, int]]:
    """Return the first and last token index of every maximal-scoring segment, in linear time.

    The inputs cover only positive-scoring tokens and give the cumulative score before and after each one.
    """
    # Each entry links to the nearest earlier entry with a lower starting sum, so searches can skip those in between.
    stack: list[tuple[int, int, int]] = []
    for last in range(len(cumsum_before)):
        first, prev_lower = last, len(stack) - 1
        while True:
            while (
                prev_lower >= 0
                and cumsum_before[stack[prev_lower][0]] >= cumsum_before[first]
            ):
                prev_lower = stack[prev_lower][2]
            if (
                prev_lower < 0
                or cumsum_after[stack[prev_lower][1]] >= cumsum_after[last]
            ):
                break
            merge_from = prev_lower
            first, _, prev_lower = stack[merge_from]
            del stack[merge_from:]
        stack.append((first, last, prev_lower))
    return [(first, last) for first, last, _ in stack]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_bytes: int = 256 << 20,
    prior: float = 1.0,
    cutoffs: Sequence[float] = (0.25, 0.75, 1.25, 2.0, 3.0),
) -> ToxicityModel:
    """Fit a model to `labels` (`doc_id`, `label`; 1 is toxic) on a sample capped by `max_examples` and `max_bytes`.

    Tokens are counted once per document. `prior` is the Dirichlet pseudo-count per token, split between the classes
    in proportion to their size. A token is significant if its log-odds ratio minus two standard errors reaches the
    cutoff, which is selected from `cutoffs` by cross-validation. If either class has no examples, no token is
    significant and every text scores the smoothed fraction of toxic labels.
    """
    sample = sample_labelled_docs(docs, labels, max_examples, max_bytes)
    sample = sample.select(
        "text", "label", pmod(xxhash64("text"), lit(_N_FOLDS)).alias("fold")
    )
    lexicons = _fit_lexicons(sample, prior, cutoffs)
    lexicons_bc = docs.sparkSession.sparkContext.broadcast(lexicons)

    def score_out_of_fold(batch: pa.RecordBatch) -> Columns:
        batch = batch.sort_by("fold")
        words = Words.folded(batch["text"])
        folds = np.split(
            words.hashes,
            words.bounds[np.searchsorted(batch["fold"].to_numpy(), range(1, _N_FOLDS))],
        )
        result = {"label": batch["label"], "n_words": words.counts}
        for index, by_fold in enumerate(lexicons_bc.value):
            segments = _segments(
                words, np.concatenate([*map(Lexicon.scores, by_fold, folds)])
            )
            result[f"scores_{index}"] = pa.ListArray.from_arrays(
                segments.bounds(len(batch)), segments.score
            )
        return result

    score_columns = [f"scores_{index}" for index in range(len(cutoffs))]
    schema = ", ".join(
        [
            "label int, n_words long",
            *(f"{name} array<double>" for name in score_columns),
        ]
    )
    examples = map_texts(sample, score_out_of_fold, schema).toArrow()
    is_toxic = examples["label"].to_numpy() == 1
    n_words = examples["n_words"].to_numpy()
    calibrations = (
        _calibrate(examples[name].combine_chunks(), n_words, is_toxic)
        for name in score_columns
    )
    models = (
        ToxicityModel(by_fold[-1], calibration)
        for by_fold, calibration in zip(lexicons, calibrations)
    )
    return min(models, key=lambda model: round(model.calibration.loss, 6))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1), `evidence` and the significant `passages` for each row, without a shuffle.

    Case and ASCII punctuation are ignored. Each passage has `first_word`, `n_words`, `log_odds` and `expected` (its
    E-value). Null and empty texts get no passages and the minimum score. Duplicate rows are scored separately.
    Rows with a null id are dropped, as are all other columns.
    """
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(model.lexicon)
    null_model, intercept, slope, _ = model.calibration

    def score_batch(batch: pa.RecordBatch) -> Columns:
        words = Words.folded(batch["text"])
        segments = _segments(words, lexicon_bc.value.scores(words.hashes))
        neg_log_e = null_model.surprise(segments.score, words.counts[segments.text])
        segments, neg_log_e = (
            Segments(*(field[neg_log_e > 0] for field in segments)),
            neg_log_e[neg_log_e > 0],
        )
        evidence = np.bincount(segments.text, neg_log_e, len(batch))
        return {
            "doc_id": batch["doc_id"],
            "score": sigmoid(intercept + slope * np.log1p(evidence)),
            "evidence": evidence,
            "passages": to_struct_lists(
                segments.bounds(len(batch)),
                first_word=segments.first_word,
                n_words=segments.n_words,
                log_odds=segments.score,
                expected=np.exp(-neg_log_e),
            ),
        }

    return map_texts(select_texts(docs), score_batch, _SCORE_SCHEMA)


def _segments(words: Words, scores: np.ndarray) -> Segments:
    positive_idx = np.flatnonzero(scores > 0)
    after = np.cumsum(scores)[positive_idx]
    before = after - scores[positive_idx]
    text_offsets = run_offsets(words.text[positive_idx]).tolist()
    spans = [
        (start + first, start + last)
        for start, end in zip(text_offsets, text_offsets[1:])
        for first, last in find_maximal_segments(
            before[start:end].tolist(), after[start:end].tolist()
        )
    ]
    firsts, lasts = np.array(spans, np.int64).reshape(-1, 2).T
    idx = positive_idx[firsts]
    return Segments(
        words.text[idx],
        words.place[idx],
        positive_idx[lasts] - idx + 1,
        after[lasts] - before[firsts],
    )


def _count_tokens(batch: pa.RecordBatch) -> Columns:
    """Compute each token's document frequency within a batch, by class and fold."""
    words = Words.folded(batch["text"])
    is_first_in_text = ~pd.Index(words.hashes + mix64(words.text)).duplicated()
    codes, tokens = pd.factorize(words.hashes[is_first_in_text].view(np.int64))
    column_idx = (batch["label"].to_numpy() * _N_FOLDS + batch["fold"].to_numpy())[
        words.text[is_first_in_text]
    ]
    counts = np.bincount(
        column_idx * len(tokens) + codes, minlength=len(_COUNT_COLUMNS) * len(tokens)
    )
    return {"token": tokens} | dict(
        zip(_COUNT_COLUMNS, counts.reshape(len(_COUNT_COLUMNS), len(tokens)))
    )


def _fit_lexicons(
    sample: DataFrame, prior: float, cutoffs: Sequence[float]
) -> list[list[Lexicon]]:
    """For each cutoff, fit one lexicon per holdout fold, followed by one on all folds."""
    schema = ", ".join(f"{name} long" for name in ["token", *_COUNT_COLUMNS])
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS]
    counts = materialise(
        map_texts(sample, _count_tokens, schema, _COUNT_SLICE_BYTES)
        .groupBy("token")
        .agg(*sums)
    )
    totals = counts.agg(*sums).first()

    def train_cols(label: str, holdout: int) -> list[str]:
        return [f"{label}_{fold}" for fold in range(_N_FOLDS) if fold != holdout]

    def class_size(label: str, holdout: int) -> int:
        return sum(totals[column] for column in train_cols(label, holdout))

    def estimate_log_odds(holdout: int) -> dict[str, Column]:
        """Build columns for a token's log-odds ratio and its lower bound; both are null if a class has no examples."""
        sizes = {label: class_size(label, holdout) for label in _CLASSES}
        log_odds, variance = {}, lit(0.0)
        for label, size in sizes.items():
            doc_freq = reduce(add, map(col, train_cols(label, holdout)))
            pseudo_count = lit(prior * size / sum(sizes.values()) if size else None)
            log_odds[label] = log(
                (doc_freq + pseudo_count) / (size - doc_freq + pseudo_count)
            )
            variance += 1 / (doc_freq + pseudo_count)
        ratio = log_odds["toxic"] - log_odds["clean"]
        return {
            f"ratio_{holdout}": ratio,
            f"bound_{holdout}": ratio - 2 * sqrt(variance),
        }

    holdouts = range(_N_FOLDS + 1)
    estimates = counts.withColumns(reduce(or_, map(estimate_log_odds, holdouts)))
    significant = estimates.where(
        greatest(*(f"bound_{holdout}" for holdout in holdouts)) >= min(cutoffs)
    )
    candidates = significant.toArrow().to_pandas().set_index("token").sort_index()

    def build_lexicon(cutoff: float, holdout: int) -> Lexicon:
        vocab = candidates[candidates[f"bound_{holdout}"] >= cutoff]
        clean_oov_rate, toxic_oov_rate = (
            1
            - vocab[train_cols(c, holdout)].to_numpy().sum()
            / (class_size(c, holdout) + prior)
            for c in _CLASSES
        )
        return Lexicon(
            vocab[f"ratio_{holdout}"], float(np.log(toxic_oov_rate / clean_oov_rate))
        )

    return [
        [build_lexicon(cutoff, holdout) for holdout in holdouts] for cutoff in cutoffs
    ]


def _calibrate(
    segment_scores: pa.ListArray, n_words: np.ndarray, is_toxic: np.ndarray
) -> Calibration:
    """Fit the null model and the logistic calibration to each example's segment scores."""
    rows = row_indices(segment_scores.value_lengths().to_numpy())
    scores = segment_scores.flatten().to_numpy()
    null_model = ChanceSegments.fit(scores[~is_toxic[rows]], n_words[~is_toxic].sum())
    log_evidence = np.log1p(
        np.bincount(
            rows,
            np.maximum(null_model.surprise(scores, n_words[rows]), 0),
            len(is_toxic),
        )
    )
    intercept, slope = _fit_logistic(log_evidence, is_toxic)
    logits = intercept + slope * log_evidence
    return Calibration(
        null_model,
        intercept,
        slope,
        np.logaddexp(0, np.where(is_toxic, -logits, logits)).sum(),
    )


def _fit_logistic(values: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit an intercept and a non-negative slope by Newton's method. Platt's smoothed targets keep both finite."""
    n_positive = is_toxic.sum()
    n_negative = (~is_toxic).sum()
    targets = np.where(
        is_toxic, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack((np.ones(len(values)), values))
    weights = np.zeros(2)
    ridge = 1e-3
    for _ in range(50):
        probs = sigmoid(design @ weights)
        hessian = design.T * (probs * (1 - probs)) @ design + ridge * np.eye(2)
        weights += np.clip(
            np.linalg.solve(hessian, design.T @ (targets - probs) - ridge * weights),
            -1,
            1,
        )
    return (
        _fit_logistic(np.zeros(len(values)), is_toxic)
        if weights[1] < 0
        else tuple(weights.tolist())
    )
