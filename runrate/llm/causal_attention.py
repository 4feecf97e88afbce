"""A small causal self-attention network over windows of token ids, with backpropagation and an Adam optimiser.

One layer of multi-query attention (Shazeer, 2019) with a learnt relative position bias is followed by a feed-forward
layer. The key projection is folded into each head's query matrix and the value projection into the output matrix, so
the embeddings serve as keys and values. The next token is predicted with a class-based hierarchical softmax
(Goodman, 2001), which is exactly normalised over the whole vocabulary at a fraction of the cost of a full softmax.

A window holds `context + stride + 1` ids. The last `stride` are the targets, each predicted from the ids before it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import log
from typing import NamedTuple

import numpy as np

from runrate.llm.arrays import positions_in_row, row_indices, run_offsets

# A sparse gradient: (weight name, affected rows, gradient values).
Gradient = tuple[str, slice | np.ndarray, np.ndarray]

NO_TARGET = -1

# Logits are base 2 because exp2 is the cheapest exponential. Clipping avoids subtracting the row maximum in softmax.
_MAX_LOGIT = 50
# Chunks are sized to fit in the per-core CPU cache.
_LOGITS_PER_CHUNK = 1 << 16
_WINDOWS_PER_CHUNK = 48
_UNSEEN_PSEUDOCOUNT = 0.01


class NetworkShape(NamedTuple):
    """Network dimensions. Each token is predicted from between `context + 1` and `context + stride` ids."""

    width: int = 32
    heads: int = 2
    hidden: int = 32
    context: int = 16
    stride: int = 16


class _Activations(NamedTuple):
    embedded: np.ndarray
    keys: np.ndarray
    current: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    mixed: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray
    states: np.ndarray


class _SoftmaxBlocks(NamedTuple):
    """Softmax blocks for one weight matrix. Each pairs a slice of its rows with a slice of target positions (`places`).

    `cells` holds each target's index into the flattened, unnormalised probabilities of its block.
    """

    name: str
    places: np.ndarray
    blocks: list[tuple[slice, slice]]
    cells: np.ndarray


@dataclass(frozen=True)
class CausalAttention:
    """A language model over frequency-ranked token ids. Class `c` covers `class_bounds[c]:class_bounds[c + 1]`."""

    shape: NetworkShape
    class_bounds: np.ndarray
    class_of: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, counts: np.ndarray, shape: NetworkShape, seed: int = 0
    ) -> "CausalAttention":
        """Initialise a network that predicts the smoothed unigram distribution of `counts` (sorted descending).

        Classes have equal sums of square-root probabilities, which minimises the expected work per token.
        The long tail is split further so that no observed id shares a class with thousands of very rare ones.
        """
        probs = (counts + _UNSEEN_PSEUDOCOUNT) / (counts + _UNSEEN_PSEUDOCOUNT).sum()
        rank_bucket = np.log2(1 + np.arange(len(counts)) / 512).astype(int)
        bounds = run_offsets(
            np.cumsum(np.sqrt(probs)).astype(int) + rank_bucket + (counts == 0)
        )
        class_of = row_indices(np.diff(bounds)).astype(np.uint16)
        class_probs = np.add.reduceat(probs, bounds[:-1])
        rng, (width, heads, hidden, context, stride) = (
            np.random.default_rng(seed),
            shape,
        )
        weights = {
            "embedding": rng.normal(0, 0.2, (len(counts), width)),
            "query": rng.normal(0, 0.05, (width, heads * width)),
            # Initialise each head to attend further back than the previous one.
            "distance": -np.outer(
                0.7 / 16.0 ** np.arange(heads), np.arange(context + stride)
            ),
            "output": rng.normal(0, 0.1, (heads * width, width)),
            "expand": rng.normal(0, 0.2, (width, hidden)),
            "contract": rng.normal(0, 0.1, (hidden, width)),
            "class": np.zeros((len(class_probs), width)),
            "class_bias": np.log2(class_probs),
            "token": np.zeros((len(counts), width)),
            "token_bias": np.log2(probs / class_probs[class_of]),
        }
        return cls(
            shape,
            bounds,
            class_of,
            {name: np.float32(value) for name, value in weights.items()},
        )

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each window's last `stride` ids, or 0 for `NO_TARGET`."""
        prior = self._prior()
        targets = windows[:, -self.shape.stride :].ravel()
        chunks = (
            windows[start : start + _WINDOWS_PER_CHUNK]
            for start in range(0, len(windows), _WINDOWS_PER_CHUNK)
        )
        states = np.concatenate(
            [self._forward(chunk, prior).states for chunk in chunks]
        )
        log_probs = np.zeros(len(targets), states.dtype)
        for name, positions, blocks, target_indices in self._choices(targets):
            ordered_states = states.take(positions, 0)
            probs = np.empty(len(positions), states.dtype)
            for rows, cols in blocks:
                exp_logits, totals = self._output(name, rows, ordered_states[cols])
                np.divide(
                    exp_logits.take(target_indices[cols]), totals, out=probs[cols]
                )
            log_probs[positions] += np.log(probs)
        return log_probs.reshape(len(windows), -1)

    def gradients(self, windows: np.ndarray) -> list[Gradient]:
        """Compute gradients of the targets' mean cross-entropy (in bits) for the affected rows of each weight."""
        weights, (width, heads, _, context, stride), all_rows = (
            self.weights,
            self.shape,
            slice(None),
        )
        activations = self._forward(windows, self._prior())
        targets = windows[:, -stride:].ravel()
        embedded, keys, current, queries, attention, mixed, attended, hidden, states = (
            activations
        )
        (d_states, class_grads), (d_token_states, token_grads) = (
            self._output_gradients(softmax, states)
            for softmax in self._choices(targets)
        )
        d_states += d_token_states

        d_hidden = d_states @ weights["contract"].T
        d_hidden *= hidden > 0
        d_attended = d_hidden @ weights["expand"].T
        d_attended += d_states
        d_mixed = (d_attended @ weights["output"].T).reshape(queries.shape)
        d_scores = d_mixed @ keys
        d_scores *= attention
        d_scores *= log(2)
        d_scores -= attention * _row_sums(d_scores)
        d_queries = (d_scores @ embedded).reshape(len(current), -1)
        d_embedded = attention.mT @ d_mixed
        d_embedded += d_scores.mT @ queries
        d_embedded[:, context:] += (
            d_attended + d_queries @ weights["query"].T
        ).reshape(-1, stride, width)
        d_distance, (head, distance) = (
            np.zeros_like(weights["distance"]),
            self._distances(),
        )
        np.add.at(d_distance, (head, distance), d_scores.sum(axis=0))
        return [
            *class_grads,
            *token_grads,
            (
                "embedding",
                *_sum_by_id(windows[:, :-1].ravel(), d_embedded.reshape(-1, width)),
            ),
            ("query", all_rows, current.T @ d_queries),
            ("distance", all_rows, d_distance),
            ("output", all_rows, mixed.T @ d_attended),
            ("expand", all_rows, attended.T @ d_hidden),
            ("contract", all_rows, hidden.T @ d_states),
        ]

    def _output_gradients(
        self, softmax: _SoftmaxBlocks, states: np.ndarray
    ) -> tuple[np.ndarray, list[Gradient]]:
        """Backpropagate one softmax level, returning its state gradient and weight gradients by contiguous row range."""
        (name, positions, blocks, target_indices), weight = (
            softmax,
            self.weights[softmax.name],
        )
        ranges = _merge_slices([rows for rows, _ in blocks])
        n_rows = max((rows.stop for rows in ranges), default=0)
        d_weight = np.zeros_like(weight[:n_rows])
        d_bias = np.zeros(n_rows, weight.dtype)
        # The extra row provides a zero gradient for states without a target.
        ordered = states.take(positions, 0)
        d_ordered = np.zeros((len(positions) + 1, self.shape.width), states.dtype)
        for rows, cols in blocks:
            d_logits, totals = self._output(name, rows, ordered[cols])
            d_logits /= totals * len(positions)
            d_logits.ravel()[target_indices[cols]] -= 1 / len(positions)
            np.matmul(d_logits.T, weight[rows], out=d_ordered[cols])
            d_weight[rows] += d_logits @ ordered[cols]
            d_bias[rows] += np.add.reduce(d_logits, axis=1)
        inverse = np.full(len(states), len(positions))
        inverse[positions] = np.arange(len(positions))
        grads = {name: d_weight, f"{name}_bias": d_bias}
        return d_ordered.take(inverse, 0), [
            (key, rows, grad[rows]) for key, grad in grads.items() for rows in ranges
        ]

    def _forward(self, windows: np.ndarray, prior: np.ndarray) -> _Activations:
        """Run the forward pass. Attention is one batched matmul over all windows, with a row per (position, head)."""
        weights = self.weights
        embedded = weights["embedding"].take(windows[:, :-1], 0)
        current = embedded[:, self.shape.context :].reshape(-1, self.shape.width)
        queries = (current @ weights["query"]).reshape(
            len(windows), -1, self.shape.width
        )
        keys = embedded.mT.copy()
        attention = _clipped_exp2(queries @ keys)
        attention *= prior
        attention *= 1 / _row_sums(attention)
        mixed = (attention @ embedded).reshape(len(current), -1)
        attended = mixed @ weights["output"]
        attended += current
        hidden = attended @ weights["expand"]
        states = hidden.clip(0, np.inf, out=hidden) @ weights["contract"]
        states += attended
        return _Activations(
            embedded, keys, current, queries, attention, mixed, attended, hidden, states
        )

    def _prior(self) -> np.ndarray:
        """Return the exponentiated relative position bias, with future positions zeroed as the causal mask."""
        head, distance = self._distances()
        return np.exp2(self.weights["distance"][head, distance]) * (distance >= 0)

    def _distances(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the head index of each attention row and the query-to-key distance of each entry."""
        _, heads, _, context, stride = self.shape
        position, head = np.divmod(np.arange(stride * heads)[:, None], heads)
        return head, context + position - np.arange(context + stride)

    def _choices(self, targets: np.ndarray) -> Iterator[_SoftmaxBlocks]:
        """Yield the softmax blocks for the targets: first over classes, then over the tokens in each target's class."""
        positions, bounds = (
            np.flatnonzero(targets != NO_TARGET),
            self.class_bounds.tolist(),
        )
        classes = self.class_of[targets[positions]]
        blocks = [
            (slice(0, len(bounds) - 1), cols)
            for cols in _chunk_slices(0, len(positions), len(bounds))
        ]
        yield _SoftmaxBlocks(
            "class", positions, blocks, _target_indices(classes, blocks)
        )
        order = np.argsort(classes, kind="stable")
        positions, classes = positions[order], classes[order]
        offsets = run_offsets(classes)
        blocks = [
            (slice(*bounds[class_id : class_id + 2]), cols)
            for class_id, (start, end) in zip(
                classes[offsets[:-1]].tolist(), pairwise(offsets.tolist())
            )
            for cols in _chunk_slices(
                start, end, bounds[class_id + 1] - bounds[class_id]
            )
        ]
        yield _SoftmaxBlocks(
            "token",
            positions,
            blocks,
            _target_indices(targets[positions] - self.class_bounds[classes], blocks),
        )

    def _output(
        self, name: str, rows: slice, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exponentiated logits for the given weight rows, one column per state, and their column sums."""
        logits = self.weights[name][rows] @ states.T
        logits += self.weights[f"{name}_bias"][rows, None]
        exp_logits = _clipped_exp2(logits)
        return exp_logits, np.ones(len(exp_logits), exp_logits.dtype) @ exp_logits


class Adam:
    """Sparse Adam optimiser (Kingma and Ba, 2015). Updates weights in place, skipping rows without a gradient."""

    def __init__(self, network: CausalAttention) -> None:
        self.network = network
        self._steps = 0
        self._momentum, self._energy = (
            {
                name: np.zeros(value.shape, value.dtype)
                for name, value in network.weights.items()
            }
            for _ in range(2)
        )

    def step(self, windows: np.ndarray, learning_rate: float) -> None:
        """Run one optimisation step on a batch of windows."""
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, rows, gradient in self.network.gradients(windows):
            arrays = (
                self._momentum[name],
                self._energy[name],
                self.network.weights[name],
            )
            if isinstance(rows, slice):
                _adam_step(*(array[rows] for array in arrays), gradient, step_size)
            else:
                subsets = [array.take(rows, 0) for array in arrays]
                _adam_step(*subsets, gradient, step_size)
                for array, subset in zip(arrays, subsets):
                    array[rows] = subset


def _adam_step(
    exp_avg: np.ndarray,
    exp_avg_sq: np.ndarray,
    weight: np.ndarray,
    grad: np.ndarray,
    step_size: float,
) -> None:
    """Apply one Adam update in place, overwriting `grad` as a scratch buffer."""
    update = 0.1 * grad
    exp_avg *= 0.9
    exp_avg += update
    np.multiply(exp_avg, step_size, out=update)
    grad *= grad
    grad *= 0.01
    exp_avg_sq *= 0.99
    exp_avg_sq += grad
    denominator = np.sqrt(exp_avg_sq, out=grad)
    denominator += 1e-5
    update /= denominator
    weight -= update


def _target_indices(
    target_rows: np.ndarray, blocks: list[tuple[slice, slice]]
) -> np.ndarray:
    sizes = np.array([cols.stop - cols.start for _, cols in blocks], np.int64)
    return target_rows * sizes.repeat(sizes) + positions_in_row(sizes)


def _merge_slices(slices: list[slice]) -> list[slice]:
    """Merge overlapping or adjacent slices. The input must be in ascending order."""
    merged = []
    for part in slices:
        merged.append(
            slice(merged.pop().start, part.stop)
            if merged and part.start <= merged[-1].stop
            else part
        )
    return merged


def _sum_by_id(ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the sum of the `values` rows for each id."""
    (unique_ids, inverse), width = np.unique(ids, return_inverse=True), values.shape[1]
    flat_indices = (
        np.arange(len(unique_ids) * width).reshape(-1, width).take(inverse, 0)
    )
    return unique_ids, np.bincount(flat_indices.ravel(), values.ravel()).reshape(
        -1, width
    ).astype(values.dtype)


def _chunk_slices(start: int, end: int, logits_per_target: int) -> list[slice]:
    chunk_size = max(_LOGITS_PER_CHUNK // logits_per_target, 16)
    return [
        slice(offset, min(offset + chunk_size, end))
        for offset in range(start, end, chunk_size)
    ]


def _clipped_exp2(logits: np.ndarray) -> np.ndarray:
    return np.exp2(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis using a matmul with ones, which is much faster than `sum` when that axis is short."""
    length = values.shape[-1]
    return (values.reshape(-1, length) @ np.ones(length, values.dtype)).reshape(
        *values.shape[:-1], 1
    )
