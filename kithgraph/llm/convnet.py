"""A small byte-level convolutional network with manual backpropagation.

bytes -> embedding -> convolution -> max pooling per chunk -> hidden layer -> mean and max pooling
across chunks -> probability. The hidden layer is applied per chunk, so it can also detect features
that are absent from a chunk, such as punctuation.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kithgraph.llm.tasks import sizes_to_offsets, concat_ranges

CHUNK_SIZE = 256
# Chunks overlap by more than the filter width, so no byte n-gram is lost at a chunk boundary.
STRIDE = 240
WIDTH, EMBEDDING, FILTERS, HIDDEN = 4, 8, 32, 24
PADDING_SYMBOL = 256
CHUNKS_PER_PASS = 16

STEPS = 700
TEXTS_PER_STEP = 32
CHUNKS_PER_TEXT = 3
LEARNING_RATE, WEIGHT_DECAY = 0.01, 0.1


def get_chunk_bounds(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end offsets of each chunk, and the number of chunks per text."""
    max_starts = np.maximum(np.diff(offsets) - CHUNK_SIZE, 0)
    chunk_counts = 1 + -(-max_starts // STRIDE)
    text_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    starts = offsets[text_idx] + np.minimum(
        concat_ranges(0, chunk_counts) * STRIDE, max_starts[text_idx]
    )
    return starts, np.minimum(starts + CHUNK_SIZE, offsets[text_idx + 1]), chunk_counts


def read_chunks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return one row of symbols per chunk, right-padded with ``PADDING_SYMBOL``."""
    positions = starts[:, None] + np.arange(CHUNK_SIZE)
    in_bounds = positions < ends[:, None]
    chunks = np.full(positions.shape, PADDING_SYMBOL, np.int16)
    chunks[in_bounds] = data[positions[in_bounds]]
    return chunks


@dataclass
class ByteConvNet:
    """Network weights: a few thousand parameters, regardless of the training set size."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, prior: float, rng: np.random.Generator) -> "ByteConvNet":
        """Initialize a random network whose output layer predicts ``prior`` for every text."""
        weights = [
            rng.normal(0, 0.3, (PADDING_SYMBOL + 1, EMBEDDING)),
            rng.normal(0, (WIDTH * EMBEDDING) ** -0.5, (WIDTH * EMBEDDING, FILTERS)),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN)),
            np.zeros(HIDDEN),
            np.zeros(2 * HIDDEN),
            np.log([prior / (1 - prior)]),
        ]
        return cls(*(weight.astype(np.float32) for weight in weights))

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each text, using all of its bytes."""
        starts, ends, chunk_counts = get_chunk_bounds(offsets)
        pooled = np.empty((len(starts), FILTERS))
        for batch_start in range(0, len(starts), CHUNKS_PER_PASS):
            batch_slice = slice(batch_start, batch_start + CHUNKS_PER_PASS)
            pooled[batch_slice] = self._convolve(
                read_chunks(data, starts[batch_slice], ends[batch_slice])
            ).max(axis=2)
        return self._combine(pooled, chunk_counts)[-1]

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return the filter activations, with shape (chunks, filters, positions)."""
        embedded = self.embedding.take(chunks, axis=0).transpose(0, 2, 1).copy()
        windows = sliding_window_view(
            embedded, CHUNK_SIZE - WIDTH + 1, axis=2
        ).transpose(0, 2, 1, 3)
        return self.filters.T @ windows.reshape(len(chunks), WIDTH * EMBEDDING, -1)

    def _combine(
        self, pooled: np.ndarray, chunk_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the hidden activations per chunk, and the features and probability per text."""
        chunk_offsets = sizes_to_offsets(chunk_counts)[:-1]
        hidden = np.tanh(pooled @ self.hidden + self.hidden_bias)
        means = np.add.reduceat(hidden, chunk_offsets) / chunk_counts[:, None]
        features = np.hstack([means, np.maximum.reduceat(hidden, chunk_offsets)])
        return (
            hidden,
            features,
            1 / (1 + np.exp(-(features @ self.output + self.output_bias))),
        )

    def gradients(
        self,
        chunks: np.ndarray,
        chunk_counts: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> list[np.ndarray]:
        """Return the gradients of the weighted log loss, in dataclass field order."""
        activations = self._convolve(chunks)
        max_positions = activations.argmax(axis=2)[:, :, None]
        pooled = np.take_along_axis(activations, max_positions, axis=2)[:, :, 0]
        hidden, features, probabilities = self._combine(pooled, chunk_counts)

        d_logit = sample_weights * (probabilities - labels)
        text_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        d_mean, d_max = np.split(d_logit[text_idx, None] * self.output, 2, axis=1)
        is_max = hidden == features[text_idx, HIDDEN:]
        tie_counts = np.add.reduceat(
            is_max, sizes_to_offsets(chunk_counts)[:-1], dtype=np.int64
        )[text_idx]
        d_hidden = (
            d_mean / chunk_counts[text_idx, None] + d_max * is_max / tie_counts
        ) * (1 - hidden**2)
        d_pooled = d_hidden @ self.hidden.T

        # Max pooling passes gradients only to the bytes at each filter's maximum activation.
        max_symbols = chunks[
            np.arange(len(chunks))[:, None, None], max_positions + np.arange(WIDTH)
        ]
        windows = self.embedding[max_symbols].reshape(len(chunks), FILTERS, -1)
        d_windows = (d_pooled[:, :, None] * self.filters.T).reshape(-1, EMBEDDING)
        return [
            np.stack(
                [
                    np.bincount(max_symbols.ravel(), d_channel, PADDING_SYMBOL + 1)
                    for d_channel in d_windows.T
                ],
                1,
            ),
            np.einsum("cfw,cf->wf", windows, d_pooled),
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            features.T @ d_logit,
            d_logit.sum(keepdims=True),
        ]


def train(
    chunks: np.ndarray, chunk_counts: np.ndarray, labels: np.ndarray, seed: int
) -> ByteConvNet:
    """Train a network with AdamW, where text ``i`` has ``chunk_counts[i]`` consecutive ``chunks``.

    Each step samples a class-balanced batch and reweights it by the class priors, so the minority
    class is learned early and the output remains a calibrated probability.
    """
    rng = np.random.default_rng(seed)
    class_priors = np.bincount(labels) / len(labels)
    network = ByteConvNet.untrained(class_priors[1], rng)
    indices_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    chunk_offsets = sizes_to_offsets(chunk_counts)
    batch_chunk_counts = np.full(TEXTS_PER_STEP, CHUNKS_PER_TEXT)
    optimizer_state = [
        (w, np.zeros_like(w), np.zeros_like(w)) for w in vars(network).values()
    ]
    for step in range(1, STEPS + 1):
        sampled_idx = np.concatenate(
            [rng.choice(indices, TEXTS_PER_STEP // 2) for indices in indices_by_label]
        )
        text_idx = np.repeat(sampled_idx, CHUNKS_PER_TEXT)
        batch = chunks[chunk_offsets[text_idx] + rng.integers(chunk_counts[text_idx])]
        sample_weights = 2 * class_priors[labels[sampled_idx]] / TEXTS_PER_STEP
        gradients = network.gradients(
            batch, batch_chunk_counts, labels[sampled_idx], sample_weights
        )
        learning_rate = LEARNING_RATE * min(1, 2 * (1 - step / STEPS))
        for (weight, first_moment, second_moment), gradient in zip(
            optimizer_state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
            )
            weight -= learning_rate * (update + WEIGHT_DECAY * weight)
    return network
