"""A small byte-level convolutional text classifier and its gradient descent training, implemented in NumPy.

Each text is split into overlapping chunks. The bytes are embedded and convolved with learned filters, and the
activations are max-pooled over each region of the chunk. A hidden layer takes the mean of the pooled activations and
their variation between regions (looping text shows none) and produces the chunk's logit. The logits are averaged into
one probability per text, so the whole text contributes and texts of any length are scored the same way.
"""

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from trialweave.llm.batches import flatten_bytes, concat_ranges

# Padding symbol for texts shorter than one chunk.
_PADDING = 256

# Chunks per block, chosen so that a block's activations fit in the CPU cache.
_BLOCK_CHUNKS = 16

# Adam's decay rates (beta1, beta2) for the moving averages of the gradient and the squared gradient.
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99


class Architecture(NamedTuple):
    """Network dimensions. Chunks overlap by at least ``overlap_bytes`` so that the filters cover every position."""

    chunk_bytes: int = 260
    overlap_bytes: int = 16
    filter_bytes: int = 5
    n_regions: int = 8
    byte_dimensions: int = 8
    n_filters: int = 32
    n_hidden: int = 32


class TrainingSchedule(NamedTuple):
    """Training settings: ``n_steps`` Adam steps of ``batch_texts`` texts, with the learning rate decaying to zero."""

    n_steps: int = 400
    batch_texts: int = 16
    learning_rate: float = 0.01
    weight_decay: float = 0.5
    seed: int = 0


class Weights(NamedTuple):
    """Trainable parameters. ``filters`` has one row per filter, holding its concatenated per-byte weight vectors."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Chunks:
    """Overlapping text chunks. Each text has at least one, and the last is aligned to its end. Nulls count as empty."""

    def __init__(self, texts: pa.Array, architecture: Architecture):
        data, offsets = flatten_bytes(texts)
        self._size = size = architecture.chunk_bytes
        stride = size - architecture.overlap_bytes
        lengths = np.diff(offsets)
        last_starts = np.maximum(lengths - size, 0)
        self.counts = -(-last_starts // stride) + 1
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        local_starts = np.minimum(
            stride * concat_ranges(np.zeros_like(lengths), self.counts),
            last_starts[self.owner],
        )
        self._starts, self._lengths = (
            offsets[self.owner] + local_starts,
            lengths[self.owner],
        )
        self._windows = sliding_window_view(
            np.frombuffer(data + bytes(size), np.uint8), size
        )

    def blocks(self) -> Iterator[np.ndarray]:
        """Yield the padded chunks in small blocks, with one row of symbols per chunk."""
        positions = np.arange(self._size)
        for start in range(0, len(self.owner), _BLOCK_CHUNKS):
            rows = slice(start, start + _BLOCK_CHUNKS)
            yield np.where(
                positions < self._lengths[rows, None],
                self._windows[self._starts[rows]],
                np.intp(_PADDING),
            )

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average the per-chunk ``values`` for each text."""
        return np.bincount(self.owner, values, len(self.counts)) / self.counts


class ByteNetwork(NamedTuple):
    """A binary classifier that scores whole texts."""

    architecture: Architecture
    weights: Weights

    @classmethod
    def untrained(
        cls, architecture: Architecture = Architecture(), seed: int = 0
    ) -> "ByteNetwork":
        """Create a network with random filters that predicts a probability of 0.5 for every text."""
        if (
            not 0
            < architecture.filter_bytes
            <= architecture.overlap_bytes + 1
            <= architecture.chunk_bytes
        ):
            raise ValueError(
                "chunks must overlap by less than their size, and by a filter's less one byte"
            )
        n_positions = architecture.chunk_bytes - architecture.filter_bytes + 1
        if architecture.n_regions < 2 or n_positions % architecture.n_regions:
            raise ValueError(
                f"a filter's {n_positions} places in a chunk must make two or more equal regions"
            )
        rng = np.random.default_rng(seed)
        n_pooled = 2 * architecture.n_filters
        n_inputs = architecture.filter_bytes * architecture.byte_dimensions
        weights = Weights(
            embedding=rng.normal(0, 0.5, (_PADDING + 1, architecture.byte_dimensions)),
            filters=rng.normal(0, n_inputs**-0.5, (architecture.n_filters, n_inputs)),
            hidden=rng.normal(0, n_pooled**-0.5, (n_pooled, architecture.n_hidden)),
            hidden_bias=np.zeros(architecture.n_hidden),
            output=np.zeros(architecture.n_hidden),
            output_bias=np.zeros(1),
        )
        return cls(
            architecture, Weights(*(array.astype(np.float32) for array in weights))
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        chunks = Chunks(texts, self.architecture)
        logits = [
            self._judge(self._responses(block).max(axis=0))[-1]
            for block in chunks.blocks()
        ]
        return _sigmoid(chunks.mean(np.concatenate([[], *logits])))

    def gradient(self, texts: pa.Array, labels: np.ndarray) -> Weights:
        """Return the gradient of the mean log loss on ``texts`` with respect to every weight."""
        chunks = Chunks(texts, self.architecture)
        # Only the max-pooled activations affect the loss, so the rest are discarded.
        pooled, positions = zip(*map(self._strongest, chunks.blocks()))
        features, hidden, logits = self._judge(pooled := np.concatenate(pooled))

        weights = self.weights
        n_regions = self.architecture.n_regions
        errors = (_sigmoid(chunks.mean(logits)) - labels) / (
            len(labels) * chunks.counts
        )
        d_logits = errors[chunks.owner].astype(logits.dtype)
        d_hidden = np.outer(d_logits, weights.output) * (1 - hidden**2)
        d_mean, d_variation = np.split(
            (d_hidden @ weights.hidden.T)[:, None], 2, axis=2
        )
        sign_diffs = np.diff(
            np.pad(np.sign(np.diff(pooled, axis=1)), [(0, 0), (1, 1), (0, 0)]), axis=1
        )
        d_symbols = self._by_symbols(
            chunks,
            positions,
            d_mean / n_regions - d_variation * sign_diffs / (n_regions - 1),
        )
        return Weights(
            embedding=d_symbols.T @ weights.filters.reshape(len(d_symbols), -1),
            filters=(d_symbols @ weights.embedding).reshape(weights.filters.shape),
            hidden=features.T @ d_hidden,
            hidden_bias=d_hidden.sum(axis=0),
            output=d_logits @ hidden,
            output_bias=d_logits.sum(keepdims=True),
        )

    def _responses(self, block: np.ndarray) -> np.ndarray:
        """Return the convolution activations, indexed by (position in region, chunk, region, filter)."""
        embedding, filters = self.weights[:2]
        vectors = embedding.take(block, axis=0).reshape(len(block), -1)
        windows = sliding_window_view(vectors, filters.shape[1], axis=1)[
            :, :: embedding.shape[1]
        ]
        patches = windows.reshape(
            len(block), self.architecture.n_regions, -1, filters.shape[1]
        ).transpose(2, 0, 1, 3)
        inputs = np.ascontiguousarray(patches).reshape(-1, filters.shape[1])
        return (inputs @ filters.T).reshape(*patches.shape[:3], -1)

    def _strongest(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled activations and their positions in the chunk, indexed by (chunk, region, filter)."""
        activations = self._responses(block)
        pooled = activations.max(axis=0)
        local_positions = np.arange(len(activations), dtype=np.int16)
        region_starts = (
            len(activations)
            * np.arange(self.architecture.n_regions, dtype=np.int32)[:, None]
        )
        return (
            pooled,
            ((activations == pooled) * local_positions[:, None, None, None]).max(axis=0)
            + region_starts,
        )

    def _judge(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute each chunk's features, hidden activations and logit from ``pooled`` (chunk, region, filter)."""
        features = np.hstack(
            [pooled.mean(axis=1), np.abs(np.diff(pooled, axis=1)).mean(axis=1)]
        )
        hidden = np.tanh(features @ self.weights.hidden + self.weights.hidden_bias)
        return features, hidden, hidden @ self.weights.output + self.weights.output_bias

    def _by_symbols(
        self, chunks: Chunks, positions: Sequence[np.ndarray], d_pooled: np.ndarray
    ) -> np.ndarray:
        """Sum the gradients ``d_pooled`` by input symbol, for each byte position of each filter."""
        width = self.architecture.filter_bytes
        n_symbols = len(self.weights.embedding)
        bin_offsets = n_symbols * np.arange(
            self.architecture.n_filters * width
        ).reshape(-1, width)
        totals = np.zeros(bin_offsets.size * n_symbols)
        for block_start, block, block_positions in zip(
            count(0, _BLOCK_CHUNKS), chunks.blocks(), positions
        ):
            starts = (
                block_positions + block.shape[1] * np.arange(len(block))[:, None, None]
            )
            symbols = block.take(starts[..., None] + np.arange(width))
            grads = np.repeat(d_pooled[block_start : block_start + len(block)], width)
            totals += np.bincount((bin_offsets + symbols).ravel(), grads, len(totals))
        return totals.reshape(-1, n_symbols)


def train_network(
    texts: pa.Array,
    labels: np.ndarray,
    architecture: Architecture = Architecture(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> ByteNetwork:
    """Train a network on whole ``texts`` with 0/1 ``labels``. Empty input returns an untrained network.

    Both classes are sampled equally often, since the minority class would otherwise barely be learned. The predicted
    probabilities therefore assume equal class priors.
    """
    network = ByteNetwork.untrained(architecture, schedule.seed)
    rng = np.random.default_rng(schedule.seed)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network.weights] for _ in range(2)
    )
    for step, batch in zip(
        range(1, schedule.n_steps + 1),
        _balanced_batches(rng, labels, schedule.batch_texts),
    ):
        learning_rate = schedule.learning_rate * (1 - (step - 1) / schedule.n_steps)
        grads = network.gradient(texts.take(batch), labels[batch])
        for param, grad, first_moment, second_moment in zip(
            network.weights, grads, first_moments, second_moments
        ):
            first_moment += (1 - _MOMENTUM) * (grad - first_moment)
            second_moment += (1 - _SQUARE_MOMENTUM) * (grad**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - _SQUARE_MOMENTUM**step)) + 1e-8
            param -= learning_rate * (
                first_moment / (1 - _MOMENTUM**step) / scale
                + schedule.weight_decay * param
            )
    return network


def _balanced_batches(
    rng: np.random.Generator, labels: np.ndarray, batch_size: int
) -> Iterator[np.ndarray]:
    """Yield class-balanced batches of text indices indefinitely, or nothing if ``labels`` is empty."""

    def cycle_shuffled(indices: np.ndarray) -> Iterator[int]:
        while True:
            yield from rng.permutation(indices)

    samplers = [
        cycle_shuffled(np.flatnonzero(labels == label)) for label in np.unique(labels)
    ]
    while samplers:
        yield np.array([next(samplers[i % len(samplers)]) for i in range(batch_size)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
