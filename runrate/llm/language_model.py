"""Trains a causal self-attention model on a corpus's subword ids, and scores whole texts with it.

Texts are encoded once. Each is split into windows that overlap by the context length, so that every token, including
the end-of-text token, is predicted exactly once. Windows from many texts are batched through the network together.

Token counts over all training texts determine the output classes and their priors. Gradient descent then runs on the
executors over every window: each replica trains on its own shard, and the weight deltas are averaged over a few
rounds (local SGD; Stich, 2019). Nothing larger than the model is collected or broadcast, and only one round's windows
are on disk at a time.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from io import BytesIO
from itertools import groupby, islice
from math import ceil, log, sqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from runrate.llm.arrays import (
    counts_to_offsets,
    from_binary_array,
    mix64,
    positions_in_row,
    row_indices,
    to_binary_array,
)
from runrate.llm.causal_attention import NO_TARGET, Adam, CausalAttention, NetworkShape
from runrate.llm.corpus import Columns, split_batch_by_size, map_texts, select_texts
from runrate.llm.tokenizing import broadcast_encoder
from runrate.storage.workspace import materialise

_SLICE_BYTES = 4 << 20
_SLICE_IDS = 1 << 20
_SCORING_WINDOWS = 2048
_MAX_REPLICA_STEPS = 2048
# Weight deltas are quantized to integer multiples of this step so that their sum is order-independent.
_QUANTIZATION_STEP = 2.0**-24


@dataclass(frozen=True)
class EncodedTexts:
    """A tokenized corpus whose `rows` have `doc_id`, `text_hash`, `n_subwords` and binary `ids`.

    Every text ends with `boundary`, the end-of-text token, which is the highest id.
    """

    rows: DataFrame
    boundary: int

    def where(self, condition: Column | str) -> "EncodedTexts":
        """Filter the texts by `condition`, for example to select a training split."""
        return replace(self, rows=self.rows.where(condition))


@dataclass(frozen=True)
class LanguageModel:
    """A network and the mapping from subword ids to the frequency ranks it takes as input."""

    network: CausalAttention
    ranks: np.ndarray

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new Parquet directory for later scoring, with one row per array in NPY format."""
        network = self.network
        layout = {
            "shape": network.shape,
            "class_bounds": network.class_bounds,
            "class_of": network.class_of,
        }
        arrays = {"ranks": self.ranks, **layout, **network.weights}
        table = pa.table(
            {
                "name": list(arrays),
                "npy": [_to_npy_bytes(array) for array in arrays.values()],
            }
        )
        spark.createDataFrame(table).write.parquet(str(path))

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a saved model, which reproduces the original's scores exactly."""
        arrays = {
            row.name: np.load(BytesIO(row.npy))
            for row in spark.read.parquet(str(path)).collect()
        }
        ranks, shape, class_bounds, class_of = map(
            arrays.pop, ("ranks", "shape", "class_bounds", "class_of")
        )
        return cls(
            CausalAttention(
                NetworkShape(*shape.tolist()), class_bounds, class_of, arrays
            ),
            ranks,
        )


def encode_texts(docs: DataFrame, tokenizer_path: str) -> EncodedTexts:
    """Tokenize each text in full and materialise the result. Rows with a null id and extra columns are dropped."""
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    eos_id = max(Tokenizer.from_file(tokenizer_path).get_vocab().values()) + 1

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = get_encoder().encode(batch["text"])
        ids = ids.astype(np.min_scalar_type(eos_id))
        ids[offsets[1:] - 1] = eos_id
        key_columns = {name: batch[name] for name in ("doc_id", "text_hash")}
        return key_columns | {
            "n_subwords": np.diff(offsets),
            "ids": to_binary_array(ids, offsets),
        }

    texts = select_texts(docs).withColumn("text_hash", xxhash64("text"))
    schema = "doc_id long, text_hash long, n_subwords long, ids binary"
    return EncodedTexts(
        materialise(map_texts(texts, encode_batch, schema, _SLICE_BYTES)), eos_id
    )


def fit_language_model(
    texts: EncodedTexts,
    shape: NetworkShape = NetworkShape(),
    window_share: float = 1.0,
    min_tokens: int = 1 << 20,
    averagings: int = 4,
    batch_windows: int = 128,
    learning_rate: float = 0.025,
) -> LanguageModel:
    """Train a model on all texts. The result is deterministic regardless of row order and partitioning.

    Every token is counted and is a target in exactly one gradient step. Rows are not deduplicated. Empty input yields
    a uniform distribution over ids. For a quick trial run, a `window_share` below 1 samples that fraction of each
    text's windows, evenly spaced and at least one per text. The fraction is raised if the sample would otherwise have
    fewer than `min_tokens` tokens in total.
    """
    counts = _count_ids(texts)
    order = np.argsort(-counts, kind="stable")
    model = LanguageModel(
        CausalAttention.untrained(counts[order], shape),
        np.argsort(order).astype(np.int32),
    )
    if not counts.any():
        return model

    share = float(min(1, max(window_share, min_tokens / counts.sum())))
    n_windows = texts.rows.agg(
        F.sum(F.ceil(F.ceil(col("n_subwords") / shape.stride) * share))
    ).first()[0]
    steps = n_windows / (averagings * batch_windows)
    # More replicas only reduce variance and more steps take longer, so scale both together up to the per-task step cap.
    replicas = ceil(max(sqrt(steps / 160), steps / _MAX_REPLICA_STEPS))
    for round_idx in range(averagings):
        windows = _draw_windows(texts, model, share, round_idx, averagings)
        windows = windows.selectExpr(
            f"int(draw DIV {averagings} % {replicas}) AS replica", "draw", "window"
        )
        rates = learning_rate * (
            1
            - (round_idx + np.linspace(0, 1, ceil(steps / replicas), endpoint=False))
            / averagings
        )
        _average_into(
            model.network,
            _train_replicas(windows, model.network, replicas, rates, batch_windows),
            replicas,
        )
    return model


def score_texts(texts: EncodedTexts, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_subwords` and `score` (log10 probability) for each row, without a shuffle.

    The end-of-text token counts as a subword, so a null or empty text is scored on that token alone. Texts are never
    truncated, rows are not deduplicated, and empty input yields an empty result.
    """
    if texts.boundary != len(model.ranks) - 1:
        raise ValueError(
            "the texts were encoded with another vocabulary than the model's"
        )
    network = model.network
    shape = model.network.shape
    model_state = (model.ranks, network.class_bounds, network.class_of, network.weights)
    broadcast_state = texts.rows.sparkSession.sparkContext.broadcast(model_state)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = broadcast_state.value[0]
        network = CausalAttention(shape, *broadcast_state.value[1:])
        for batch in _iter_slices(batches):
            windows, starts, window_counts = _build_windows(batch, ranks, shape)
            window_log_probs = [
                network.log_probabilities(
                    windows[starts[offset : offset + _SCORING_WINDOWS]]
                ).sum(axis=1, dtype=float)
                for offset in range(0, len(starts), _SCORING_WINDOWS)
            ]
            scores = np.add.reduceat(
                np.concatenate(window_log_probs), counts_to_offsets(window_counts)[:-1]
            ) / log(10)
            yield batch.drop_columns("ids").append_column("score", pa.array(scores))

    return texts.rows.mapInArrow(
        score_partition, "doc_id long, text_hash long, n_subwords long, score double"
    )


def _to_npy_bytes(array: np.ndarray | NetworkShape) -> bytes:
    buffer = BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()


def _iter_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from split_batch_by_size(
            batch, batch["n_subwords"].to_numpy(), _SLICE_IDS
        )


def _build_windows(
    batch: pa.RecordBatch, ranks: np.ndarray, shape: NetworkShape
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sliding window view of the batch, the start index of each strided window, and the window count per text.

    Each text is left-padded with a full context of end-of-text tokens and right-padded to a multiple of the stride,
    so no window spans two texts.
    """
    ids, offsets = from_binary_array(batch["ids"], np.min_scalar_type(len(ranks) - 1))
    lengths = np.diff(offsets)
    left_pad = shape.context + 1
    counts = -(-lengths // shape.stride)
    sizes = np.stack(
        [np.full_like(lengths, left_pad), lengths, counts * shape.stride - lengths],
        axis=1,
    )
    padded = np.tile(np.int32([ranks[-1], 0, NO_TARGET]), len(lengths)).repeat(
        sizes.ravel()
    )
    padded[np.tile([False, True, False], len(lengths)).repeat(sizes.ravel())] = (
        ranks.take(ids)
    )
    starts = (
        counts_to_offsets(sizes.sum(axis=1))[:-1].repeat(counts)
        + positions_in_row(counts) * shape.stride
    )
    return sliding_window_view(padded, left_pad + shape.stride), starts, counts


def _count_ids(texts: EncodedTexts) -> np.ndarray:
    n_vocab = texts.boundary + 1

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_vocab, np.int64)
        for batch in _iter_slices(batches):
            counts += np.bincount(
                from_binary_array(batch["ids"], np.min_scalar_type(n_vocab - 1))[0],
                minlength=n_vocab,
            )
        yield _to_sparse_batch(counts)

    return _sum_sparse_vectors(
        texts.rows.mapInArrow(count_partition, "cell long, value long"), n_vocab
    )


def _draw_windows(
    texts: EncodedTexts, model: LanguageModel, share: float, part: int, parts: int
) -> DataFrame:
    """Sample a fraction `share` of each text's windows and return shard `part` of `parts`.

    Shards are assigned by `draw`, a deterministic hash. Windows overlap, so they are rebuilt for each shard rather
    than stored. Their ids are encoded as offsets from `NO_TARGET`.
    """
    ranks, shape = model.ranks, model.network.shape

    def sample_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_slices(batches):
            windows, starts, counts = _build_windows(batch, ranks, shape)
            n_samples = np.ceil(counts * share).astype(np.int64)
            rows = row_indices(n_samples)
            sample_idx = positions_in_row(n_samples)
            seed = (mix64(batch["doc_id"].to_numpy()) >> 2).astype(np.int64)[rows]
            sampled = (
                counts_to_offsets(counts)[rows]
                + (sample_idx * counts[rows] + seed % counts[rows]) // n_samples[rows]
            )
            draws = (mix64(seed + sample_idx) >> 1).astype(np.int64)
            in_shard = draws % parts == part
            shard = (windows[starts[sampled[in_shard]]] - NO_TARGET).astype(
                np.min_scalar_type(len(ranks))
            )
            encoded_windows = to_binary_array(
                shard.ravel(), np.arange(len(shard) + 1) * shard.shape[1]
            )
            yield pa.record_batch({"draw": draws[in_shard], "window": encoded_windows})

    return texts.rows.mapInArrow(sample_partition, "draw long, window binary")


def _train_replicas(
    windows: DataFrame,
    network: CausalAttention,
    replicas: int,
    learning_rates: np.ndarray,
    batch_windows: int,
) -> np.ndarray:
    """Train each replica on its windows, streamed in `draw` order, and return the summed quantized weight deltas."""
    shape = network.shape
    id_dtype = np.min_scalar_type(len(network.class_of))
    broadcast_state = windows.sparkSession.sparkContext.broadcast(
        (network.class_bounds, network.class_of, network.weights)
    )

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["replica"].to_pylist(), batch["window"].to_pylist())
        )
        for _, replica_rows in groupby(rows, itemgetter(0)):
            *class_layout, initial_weights = broadcast_state.value
            weights = {name: value.copy() for name, value in initial_weights.items()}
            optimiser = Adam(CausalAttention(shape, *class_layout, weights))
            lr_schedule = iter(learning_rates.tolist())
            while minibatch := [
                window for _, window in islice(replica_rows, batch_windows)
            ]:
                ids = (
                    np.frombuffer(b"".join(minibatch), id_dtype)
                    .reshape(len(minibatch), -1)
                    .astype(np.int32)
                    + NO_TARGET
                )
                optimiser.step(ids, next(lr_schedule, float(learning_rates[-1])))
            deltas = np.concatenate(
                [
                    (weights[name] - initial_weights[name]).ravel()
                    for name in initial_weights
                ]
            )
            yield _to_sparse_batch(np.rint(deltas / _QUANTIZATION_STEP))

    sorted_windows = windows.repartitionById(replicas, "replica").sortWithinPartitions(
        "replica", "draw", "window"
    )
    n_weights = sum(value.size for value in network.weights.values())
    summed_deltas = _sum_sparse_vectors(
        sorted_windows.mapInArrow(train_partition, "cell long, value long"), n_weights
    )
    broadcast_state.destroy()
    return summed_deltas


def _average_into(network: CausalAttention, changes: np.ndarray, replicas: int) -> None:
    offsets = counts_to_offsets([weight.size for weight in network.weights.values()])
    mean_deltas = changes * (_QUANTIZATION_STEP / replicas)
    for weight, delta in zip(
        network.weights.values(), np.split(mean_deltas, offsets[1:-1])
    ):
        weight += delta.reshape(weight.shape)


def _to_sparse_batch(values: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(values)
    return pa.record_batch({"cell": indices, "value": values[indices].astype(np.int64)})


def _sum_sparse_vectors(entries: DataFrame, size: int) -> np.ndarray:
    """Sum `value` by `cell` into a dense vector. Shuffle files are released immediately, not at the next driver GC."""
    sums_df = entries.groupBy("cell").agg(F.sum("value").alias("value"))
    sums = sums_df.toArrow()
    dense = np.zeros(size, np.int64)
    # Clean up through the DataFrame that was collected: only it tracks these shuffles, and a derived one would rerun them.
    sums_df.rdd.cleanShuffleDependencies(blocking=True)
    dense[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return dense
