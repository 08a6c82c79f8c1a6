"""A small byte-level convolutional network, in NumPy.

Each text is split into overlapping chunks. A chunk passes through a byte embedding, a 1D convolution and global max
pooling. A hidden layer maps the pooled features to the chunk's logit, and the sigmoid of the mean logit over all
chunks gives the text's probability.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelflift.llm.arrays import expand_group_indices

FILTER_BYTES = 5
CHUNK_STRIDE = 128
# Chunks overlap enough that every window of ``FILTER_BYTES`` bytes is fully contained in one of them.
CHUNK_BYTES = CHUNK_STRIDE + FILTER_BYTES - 1

_BYTE_VALUES = 256
_EMBEDDING_SIZE = 6
_FILTERS = 32
_HIDDEN_UNITS = 16
_CHUNKS_PER_BATCH = 32

_TRAIN_BATCH_SIZE = 48
_LEARNING_RATE = 0.02
_MOMENTUM, _VARIANCE_MOMENTUM = 0.9, 0.99


class Network(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "Network":
        """Initialize a network with random weights and a zero output layer, so every text has probability 0.5."""
        fan_in = FILTER_BYTES * _EMBEDDING_SIZE
        hidden = rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN_UNITS))
        weights = (
            rng.normal(0, 0.5, (_BYTE_VALUES, _EMBEDDING_SIZE)),
            rng.normal(0, fan_in**-0.5, (_FILTERS, FILTER_BYTES, _EMBEDDING_SIZE)),
            # Pooled features are all positive, so uncentred weights would leave half the ReLU units permanently dead.
            hidden - hidden.mean(axis=0),
            np.full(_HIDDEN_UNITS, 0.1),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict a probability for each of the concatenated texts, using all of its bytes."""
        counts = np.maximum(
            -(-(np.diff(offsets) - FILTER_BYTES + 1) // CHUNK_STRIDE), 1
        )
        chunks = sample_byte_chunks(data, offsets, counts)
        batch_starts = range(0, len(chunks), _CHUNKS_PER_BATCH)
        pooled = np.vstack(
            [
                self._responses(chunks[i : i + _CHUNKS_PER_BATCH]).max(axis=2).T
                for i in batch_starts
            ]
        )
        logits = self._log_odds(self._activations(pooled)).astype(np.float64)
        return _sigmoid(np.add.reduceat(logits, np.cumsum(counts) - counts) / counts)

    def gradient(self, texts: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean cross-entropy loss. All texts must have the same number of chunks."""
        chunks = texts.reshape(-1, CHUNK_BYTES)
        responses = self._responses(chunks)
        max_pos = responses.argmax(axis=2)
        pooled = np.take_along_axis(responses, max_pos[..., None], axis=2)[..., 0].T
        activations = self._activations(pooled)
        errors = (
            _sigmoid(self._log_odds(activations).reshape(len(texts), -1).mean(axis=1))
            - labels
        )
        d_logits = np.repeat(errors, texts.shape[1]) / len(chunks)
        d_hidden = np.outer(d_logits, self.output) * (activations > 0)
        d_pooled = self.hidden @ d_hidden.T
        # Max pooling backpropagates only to each filter's argmax window, so sum gradients per filter, tap and byte.
        max_windows = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
            np.arange(len(chunks)), max_pos
        ]
        taps = np.arange(_FILTERS * FILTER_BYTES).reshape(_FILTERS, 1, FILTER_BYTES)
        bins = (taps * _BYTE_VALUES + max_windows).ravel()
        d_taps = np.bincount(
            bins, np.repeat(d_pooled, FILTER_BYTES), taps.size * _BYTE_VALUES
        ).reshape(taps.size, -1)
        return Network(
            d_taps.T @ self.filters.reshape(taps.size, -1),
            (d_taps @ self.embedding).reshape(self.filters.shape),
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            activations.T @ d_logits,
            d_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution outputs, indexed by filter, chunk and position."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        fan_in = FILTER_BYTES * _EMBEDDING_SIZE
        patches = sliding_window_view(embedded, fan_in, axis=1)[
            :, ::_EMBEDDING_SIZE
        ].reshape(-1, fan_in)
        return (self.filters.reshape(_FILTERS, fan_in) @ patches.T).reshape(
            _FILTERS, len(chunks), CHUNK_STRIDE
        )

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)

    def _log_odds(self, activations: np.ndarray) -> np.ndarray:
        return activations @ self.output + self.output_bias


def sample_byte_chunks(
    data: np.ndarray, offsets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Sample ``counts[n]`` chunks of text ``n``, evenly spaced from start to end. Short texts are zero-padded."""
    text_ids, chunk_idx = expand_group_indices(counts)
    sizes = np.diff(offsets)[text_ids]
    starts = offsets[text_ids] + np.maximum(
        sizes - CHUNK_BYTES, 0
    ) * chunk_idx // np.maximum(counts[text_ids] - 1, 1)
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    return chunks * (np.arange(CHUNK_BYTES) < sizes[:, None])


def train(texts: np.ndarray, labels: np.ndarray, num_steps: int, seed: int) -> Network:
    """Fit a network with Adam and linear learning rate decay. Return it untrained if there are no examples."""
    rng = np.random.default_rng(seed)
    network = Network.untrained(rng)
    means, variances = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, num_steps + 1 if len(texts) else 0):
        batch_idx = rng.integers(len(texts), size=_TRAIN_BATCH_SIZE)
        bias_correction = (1 - _VARIANCE_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / num_steps) * bias_correction
        gradients = network.gradient(texts[batch_idx], labels[batch_idx])
        for weights, grad, mean, variance in zip(network, gradients, means, variances):
            mean += (1 - _MOMENTUM) * (grad - mean)
            variance += (1 - _VARIANCE_MOMENTUM) * (grad**2 - variance)
            weights -= learning_rate * mean / (np.sqrt(variance) + 1e-8)
    return network


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
