from collections import Counter
from dataclasses import replace
from math import log, log10
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkFiles
from tokenizers import Tokenizer

from runrate.llm import language_model
from runrate.llm.causal_attention import NO_TARGET, Adam, CausalAttention, NetworkShape
from runrate.llm.language_model import (
    LanguageModel,
    encode_texts,
    fit_language_model,
    score_texts,
)
from runrate.llm.queries import MODEL_VOCABULARY
from runrate.llm.tokenizing import resolve_tokenizer_path
from runrate.llm.unigram import compute_unigram_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    empty_corpus,
    generate_text,
    rows_of,
    split_words,
)


@pytest.fixture
def network():
    untrained = CausalAttention.untrained(
        np.arange(12)[::-1], NetworkShape(3, 2, 4, 2, 3)
    )
    rng = np.random.default_rng(0)
    return replace(
        untrained,
        weights={
            name: rng.normal(0, 0.5, value.shape)
            for name, value in untrained.weights.items()
        },
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        encode_corpus(spark, [(n, generate_text(n, 300)) for n in range(150)]),
        batch_windows=32,
    )


def encode_corpus(spark, rows, partitions=3):
    return encode_texts(
        make_corpus(spark, rows, partitions), resolve_tokenizer_path(MODEL_VOCABULARY)
    )


def softmax(log2_logits):
    return 2**log2_logits / (2**log2_logits).sum()


def probability(network, context_ids, target):
    """Return the probability of one target token given only the preceding ids, without batching."""
    weights = network.weights
    width = network.shape.width
    embeddings = weights["embedding"][context_ids[::-1]].astype(float)
    queries = (embeddings[0] @ weights["query"]).reshape(-1, width)
    heads = [
        softmax(embeddings @ query + bias[: len(embeddings)]) @ embeddings
        for query, bias in zip(queries, weights["distance"])
    ]
    hidden = embeddings[0] + np.concatenate(heads) @ weights["output"]
    hidden = hidden + np.maximum(hidden @ weights["expand"], 0) @ weights["contract"]
    target_class = network.class_of[target]
    rows = slice(*network.class_bounds[target_class : target_class + 2])
    token_probs = softmax(weights["token"][rows] @ hidden + weights["token_bias"][rows])
    return (
        softmax(weights["class"] @ hidden + weights["class_bias"])[target_class]
        * token_probs[target - rows.start]
    )


def test_next_token_probabilities_sum_to_one_and_attention_is_causal(network):
    log_probs = network.log_probabilities(
        np.array([[3, 1, 4, 1, token_id, 9] for token_id in range(12)])
    )
    assert np.exp(log_probs[:, 1]).sum() == pytest.approx(1)
    assert (
        log_probs[:, 0] == pytest.approx(log_probs[0, 0])
        and log_probs[:, 2].std() > 0.01
    )


def test_gradients_match_finite_differences(network):
    windows = np.array(
        [[3, 1, 4, 1, 5, 9], [0, 0, 2, 11, 7, 7], [6, 6, 6, 0, NO_TARGET, NO_TARGET]]
    )
    gradients = {name: np.zeros_like(value) for name, value in network.weights.items()}
    for name, rows, gradient in network.gradients(windows):
        np.add.at(gradients[name], rows, gradient)
    baseline = network.log_probabilities(windows).sum()
    for name, gradient in gradients.items():
        for index in np.ndindex(gradient.shape):
            network.weights[name][index] += 1e-7
            numerical_gradient = (
                (baseline - network.log_probabilities(windows).sum())
                / log(2)
                / 7
                / 1e-7
            )
            assert numerical_gradient == pytest.approx(
                gradient[index], rel=1e-3, abs=1e-6
            ), name
            network.weights[name][index] -= 1e-7


def test_gradients_merge_adjacent_classes_and_skip_classes_without_targets():
    network = CausalAttention.untrained(np.full(100, 5), NetworkShape(3, 2, 4, 2, 3))
    bounds = network.class_bounds.tolist()
    gradients = network.gradients(
        np.array([[3, 1, 4, bounds[4], bounds[1], bounds[2]]])
    )
    for weight_name in ("token", "token_bias"):
        row_slices = [rows for name, rows, _ in gradients if name == weight_name]
        assert row_slices == [slice(bounds[1], bounds[3]), slice(bounds[4], bounds[5])]


def test_in_place_steps_match_adam_formula_and_skip_rows_without_gradients(network):
    optimiser = Adam(network)
    expected = {name: value.copy() for name, value in network.weights.items()}
    first_moment, second_moment = (
        {name: np.zeros_like(value) for name, value in expected.items()}
        for _ in range(2)
    )
    batches = np.array(
        [
            [[3, 1, 4, 1, 5, 9]],
            [[0, 0, 2, 11, 7, 7]],
            [[6, 6, 6, 0, NO_TARGET, NO_TARGET]],
        ]
    )
    for step, windows in enumerate(batches, 1):
        step_size = 0.1 * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for name, rows, gradient in network.gradients(windows):
            first_moment[name][rows] = 0.9 * first_moment[name][rows] + 0.1 * gradient
            second_moment[name][rows] = (
                0.99 * second_moment[name][rows] + 0.01 * gradient**2
            )
            expected[name][rows] -= (
                step_size
                * first_moment[name][rows]
                / (np.sqrt(second_moment[name][rows]) + 1e-5)
            )
        optimiser.step(windows, 0.1)
        assert all((network.weights[name] == expected[name]).all() for name in expected)


def test_overlapping_windows_score_each_token_and_eos_exactly_once(spark, model):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(" the" * count for count in (14, 15, 16, 31, 32)),
        generate_text(-1, 2500),
    ]
    rows = [*enumerate(texts), (3, texts[3])]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(MODEL_VOCABULARY))
    context, stride = model.network.shape[-2:]
    scored = rows_of(
        score_texts(encode_corpus(spark, rows), model), "doc_id", "n_subwords", "score"
    )
    assert [row[0] for row in scored] == sorted(row[0] for row in rows)
    for doc_id, n_subwords, score in scored:
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids
        ranks = model.ranks[[-1] * (context + 1) + ids + [-1]]
        probabilities = [
            probability(
                model.network,
                ranks[position - position % stride : position + context + 1],
                target,
            )
            for position, target in enumerate(ranks[context + 1 :])
        ]
        assert (n_subwords, score) == (
            len(ids) + 1,
            pytest.approx(sum(map(log10, probabilities)), rel=1e-4),
        )


def test_model_beats_unigram_baseline_on_unseen_text_but_not_on_reversed_text(
    spark, model
):
    unseen_text = generate_text(999, 2000)
    encoded_df = encode_corpus(spark, [(0, unseen_text), (1, unseen_text[::-1])])
    unseen_score, reversed_score = (
        row.score / row.n_subwords
        for row in sorted(score_texts(encoded_df, model).collect())
    )
    counts = Counter(
        Tokenizer.from_file(resolve_tokenizer_path(MODEL_VOCABULARY))
        .encode(unseen_text)
        .ids
    )
    unigram_baseline = (
        sum(count * log(count / counts.total(), 10) for count in counts.values())
        / counts.total()
    )
    assert unseen_score > 0.8 * unigram_baseline > reversed_score


def test_model_round_trip_preserves_scores(spark, model, tmp_path):
    model.write(spark, tmp_path / "model")
    encoded_df = encode_corpus(spark, [(1, None), (2, generate_text(999, 200))])
    reloaded = LanguageModel.read(spark, tmp_path / "model")
    assert rows_of(score_texts(encoded_df, reloaded)) == rows_of(
        score_texts(encoded_df, model)
    )


def test_replica_averaging_is_independent_of_row_order_and_partitioning(spark):
    rows = [(n, generate_text(n, 200)) for n in range(20)]
    fit_kwargs = {"averagings": 2, "batch_windows": 1}
    first, second = (
        fit_language_model(
            encoded_df,
            NetworkShape(4, 1, 4, 2, 4),
            window_share=0.2,
            min_tokens=0,
            **fit_kwargs,
        ).network.weights
        for encoded_df in (
            encode_corpus(spark, rows),
            encode_corpus(spark, rows[::-1], partitions=2),
        )
    )
    assert first["class"].any() and all(
        (first[name] == second[name]).all() for name in first
    )


def test_each_token_is_a_training_target_exactly_once(spark, monkeypatch):
    tokenizer, rows = Tokenizer.from_file(resolve_tokenizer_path(MODEL_VOCABULARY)), [
        (n, generate_text(n, 400)) for n in range(5)
    ]
    rows += [rows[0], (5, None)]
    n_targets = spark.sparkContext.accumulator(0)
    rank_sum = spark.sparkContext.accumulator(0)

    class CountingAdam(Adam):
        def step(self, windows, learning_rate):
            targets = windows[:, -self.network.shape.stride :]
            n_targets.add(int((targets != NO_TARGET).sum()))
            rank_sum.add(int(targets[targets != NO_TARGET].sum()))
            super().step(windows, learning_rate)

    monkeypatch.setattr(language_model, "Adam", CountingAdam)
    model = fit_language_model(encode_corpus(spark, rows), min_tokens=0)
    ids = [
        token_id
        for _, text in rows
        for token_id in [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            -1,
        ]
    ]
    assert (n_targets.value, rank_sum.value) == (len(ids), model.ranks[ids].sum())


def test_shuffle_and_broadcast_files_are_cleaned_up_after_each_averaging_round(
    spark, monkeypatch
):
    original_draw = language_model._draw_windows
    original_average = language_model._average_into
    snapshots_before = []
    snapshots_after = []
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_scratch_files():
        shuffle_files = {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }
        return shuffle_files.union(
            Path(SparkFiles.getRootDirectory()).parent.glob("pyspark-*/*")
        )

    def snapshot_then_draw(*args):
        snapshots_before.append(list_scratch_files())
        return original_draw(*args)

    def average_then_snapshot(*args):
        original_average(*args)
        snapshots_after.append(list_scratch_files())

    monkeypatch.setattr(language_model, "_draw_windows", snapshot_then_draw)
    monkeypatch.setattr(language_model, "_average_into", average_then_snapshot)
    fit_language_model(
        encode_corpus(spark, [(n, generate_text(n, 200)) for n in range(20)]),
        NetworkShape(4, 1, 4, 2, 4),
        averagings=3,
    )
    assert [
        after - before for before, after in zip(snapshots_before, snapshots_after)
    ] == [set()] * 3


def test_empty_training_set_gives_uniform_model_and_empty_input_gives_no_scores(spark):
    encoded_df = encode_corpus(spark, [(1, " the end")])
    uniform_model = fit_language_model(encoded_df.where("false"))
    assert rows_of(score_texts(encoded_df, uniform_model), "score") == [
        (pytest.approx(-3 * log10(len(uniform_model.ranks))),)
    ]
    assert score_texts(encoded_df.where("false"), uniform_model).isEmpty()


@pytest.mark.parametrize("max_broadcast", [0, 100, 10_000])
def test_unigram_scores_match_reference_for_any_broadcast_limit(spark, max_broadcast):
    def tokenize(text):
        return [*split_words((text or "").encode().lower().decode()), None]

    train_rows = [
        *enumerate(EDGE_CASE_TEXTS[1::2]),
        (20, generate_text(1, 500).upper()),
        (21, "two words"),
        (21, "two words"),
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, EDGE_CASE_TEXTS[4])]
    counts = Counter(t for _, text in train_rows for t in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in sorted(rows):
        token_counts = [counts[token] for token in tokenize(text)]
        score = pytest.approx(
            sum(log10((count + 0.1) / smoothed_total) for count in token_counts)
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                score,
            )
        )
    scores_df = compute_unigram_scores(
        make_corpus(spark, rows),
        make_corpus(spark, train_rows),
        max_broadcast=max_broadcast,
    )
    assert rows_of(scores_df.drop("text_hash")) == expected


def test_unigram_scores_handle_empty_training_set_and_empty_input(spark):
    docs_df = make_corpus(spark, [(1, "never seen")])
    assert rows_of(
        compute_unigram_scores(docs_df, empty_corpus(spark)).drop("text_hash")
    ) == [(1, 3, 0, 0, 0)]
    assert compute_unigram_scores(empty_corpus(spark), docs_df).isEmpty()
