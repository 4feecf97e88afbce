"""Multiple-instance learning with gated attention (Ilse et al., ICML 2018).

A bag is a non-empty slice of the rows of `features` between two consecutive `offsets`. Each instance is encoded from
its features and learned token embeddings. Gated attention weights the instances within each bag, and the weighted
mean of their encodings is classified.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from runrate.llm.arrays import counts_to_offsets, positions_in_row, row_indices, sigmoid

Weights = dict[str, np.ndarray]


class Tokens(NamedTuple):
    """Ragged array of token `ids`. `bounds` holds the per-instance offsets and `kinds` is the vocabulary size."""

    ids: np.ndarray
    bounds: np.ndarray
    kinds: int

    def of(self, instances: np.ndarray) -> "Tokens":
        """Select the tokens of the given instances."""
        indices, offsets = _gather_ragged(self.bounds, instances)
        return Tokens(self.ids[indices], offsets, self.kinds)


class Activations(NamedTuple):
    """Forward-pass activations. `pooled` and `probability` are per bag; the rest are per instance."""

    inputs: np.ndarray
    embedded: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """Gated attention model, holding the feature standardisation statistics and the network weights."""

    mean: np.ndarray
    scale: np.ndarray
    weights: Weights

    def forward(
        self, features: np.ndarray, tokens: Tokens, offsets: np.ndarray
    ) -> Activations:
        """Run the forward pass on a batch of bags."""
        weights = self.weights
        bag_starts = offsets[:-1]
        bag_ids = row_indices(np.diff(offsets))
        inputs = (features - self.mean) / self.scale
        embedded = np.zeros((len(inputs), len(weights["embedding"])))
        lengths = np.diff(tokens.bounds)
        sums = np.add.reduceat(
            weights["embedding"].take(tokens.ids, 1),
            tokens.bounds[:-1][lengths > 0],
            axis=1,
        )
        embedded[lengths > 0] = (sums / np.sqrt(lengths[lengths > 0])).T
        encoded = np.tanh(
            inputs @ weights["encoder"]
            + embedded @ weights["reader"]
            + weights["encoder_bias"]
        )
        content = np.tanh(encoded @ weights["content"])
        gate = sigmoid(encoded @ weights["gate"])
        logits = (content * gate) @ weights["attention"]
        attention = np.exp(logits - np.maximum.reduceat(logits, bag_starts)[bag_ids])
        attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        probability = sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return Activations(
            inputs, embedded, encoded, content, gate, attention, pooled, probability
        )

    def gradients(
        self,
        features: np.ndarray,
        tokens: Tokens,
        offsets: np.ndarray,
        labels: np.ndarray,
    ) -> Weights:
        """Compute the gradients of the mean cross-entropy loss over a batch of bags."""
        weights = self.weights
        bag_ids = row_indices(np.diff(offsets))
        inputs, embedded, encoded, content, gate, attention, pooled, probs = (
            self.forward(features, tokens, offsets)
        )
        d_output = (probs - labels) / len(labels)
        d_pooled = np.outer(d_output, weights["output"])[bag_ids]
        d_logits = attention * ((encoded - pooled[bag_ids]) * d_pooled).sum(axis=1)
        d_gated = np.outer(d_logits, weights["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = (
            attention[:, None] * d_pooled
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_encoded *= 1 - encoded**2
        lengths = np.diff(tokens.bounds)
        ids = tokens.ids.astype(np.intp)
        d_embedded = weights["reader"] @ d_encoded.T / np.sqrt(np.maximum(lengths, 1))
        return {
            "embedding": np.stack(
                [
                    np.bincount(ids, row.repeat(lengths), tokens.kinds)
                    for row in d_embedded
                ]
            ),
            "reader": embedded.T @ d_encoded,
            "encoder": inputs.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": (content * gate).T @ d_logits,
            "output": pooled.T @ d_output,
            "output_bias": d_output.sum(keepdims=True),
        }


def fit_gated_attention(
    features: np.ndarray,
    tokens: Tokens,
    offsets: np.ndarray,
    labels: np.ndarray,
    width: int = 24,
    embedding_dim: int = 4,
    steps: int = 1200,
    batch_size: int = 64,
    learning_rate: float = 0.01,
    embedding_learning_rate: float = 10.0,
    l2_penalty: float = 2e-3,
    seed: int = 0,
) -> GatedAttention:
    """Train the model with Adam and linear learning rate decay.

    If the labels do not include both classes, the model predicts the smoothed positive rate for every bag.

    Embeddings are initialised to zero and updated with plain SGD. Adam would update rare tokens as much as frequent
    ones, causing the model to memorise the training bags.
    """
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]

    def init_weights(fan_in: int, *output_dims: int) -> np.ndarray:
        return rng.normal(0, 0.5 / np.sqrt(fan_in), (fan_in, *output_dims))

    weights = {
        "encoder": init_weights(num_features, width),
        "encoder_bias": np.zeros(width),
        "content": init_weights(width, width // 2),
        "gate": init_weights(width, width // 2),
        "attention": init_weights(width // 2),
        "output": np.zeros(width),
        "output_bias": np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]),
        "reader": init_weights(embedding_dim, width),
        "embedding": np.zeros((embedding_dim, tokens.kinds)),
    }
    if len(np.unique(labels)) < 2:
        return GatedAttention(np.zeros(num_features), np.ones(num_features), weights)

    model = GatedAttention(
        features.mean(axis=0, dtype=float), features.std(axis=0) + 0.05, weights
    )
    first_moment, second_moment = (
        {name: np.zeros_like(value) for name, value in weights.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_bags = rng.integers(len(labels), size=batch_size)
        lr_decay = 1 - (step - 1) / steps
        instances, batch_offsets = _gather_ragged(offsets, batch_bags)
        gradients = model.gradients(
            features[instances], tokens.of(instances), batch_offsets, labels[batch_bags]
        )
        weights["embedding"] -= (
            embedding_learning_rate * lr_decay * gradients.pop("embedding")
        )
        step_size = (
            learning_rate * lr_decay * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        for name, gradient in gradients.items():
            gradient += 0 if name.endswith("bias") else l2_penalty * weights[name]
            first_moment[name] += 0.1 * (gradient - first_moment[name])
            second_moment[name] += 0.001 * (gradient**2 - second_moment[name])
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return model


def _gather_ragged(
    offsets: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat value indices of the selected ragged rows, and the offsets of those rows once concatenated."""
    lengths = offsets[rows + 1] - offsets[rows]
    return np.repeat(offsets[rows], lengths) + positions_in_row(
        lengths
    ), counts_to_offsets(lengths)
