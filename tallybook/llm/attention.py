"""Single-layer causal self-attention in NumPy, with manual backpropagation.

The network takes windows of embedding indices. At each of a window's last ``stride`` positions it predicts a
distribution over the next token's index; earlier positions are context only. With a single head, the query
and key projections fuse into one matrix, as do the value and output projections. Token order is encoded by
a learned relative position bias.

The output is a two-level hierarchical softmax over the hidden state: first a class, then a member of that class.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallybook.llm.arrays import sizes_to_offsets, concat_ranges

# Decay rates of Adam's first and second moment estimates (beta1, beta2).
_MOMENTUM, _SMOOTHING = 0.9, 0.99
_MASK_VALUE = -1e4
_EPSILON = np.finfo(np.float32).tiny
# Positions per micro-batch, small enough for the activations to stay in the CPU cache.
_SLICE_PLACES = 3072
# Positions of the same class are multiplied by that class's output matrix in tiles of this size.
_POSITIONS_PER_TILE = 32
# float32 bit patterns as integers: those of 1 and 2**100, and the increment for a factor of e.
_BITS_OF_ONE = 127 * 2.0**23
_MAX_BITS = 227 * 2.0**23
_BITS_PER_NAT = 2.0**23 / math.log(2)


@dataclass(frozen=True)
class Architecture:
    """Network dimensions. The defaults make it cheap enough to train on every token of a corpus.

    Attributes:
        inputs: Number of embedding rows. The most frequent subwords get three quarters; the others share the rest.
        classes: Number of equal-sized groups into which the output layer divides those rows.
        width: Embedding dimension.
        window: Number of tokens in a context window.
        stride: Offset between consecutive windows. Their overlap is the minimum context that a token gets.
    """

    inputs: int = 1024
    classes: int = 32
    width: int = 8
    window: int = 24
    stride: int = 16

    def __post_init__(self) -> None:
        if not (0 < self.stride <= self.window and 0 < self.classes <= self.inputs):
            raise ValueError(
                "the stride must lie within the window, and the classes cannot outnumber the inputs"
            )

    @property
    def members(self) -> int:
        return math.ceil(self.inputs / self.classes)

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        """The shape of each field of ``Weights``."""
        width, classes = self.width, self.classes
        attention = [(width, width), (self.window,), (width, width)]
        return [
            (self.inputs, width),
            *attention,
            (classes, width),
            (classes, 1),
            (classes, width, self.members),
        ]


class Weights(NamedTuple):
    """Views into one flat parameter vector, so that updating or averaging is a single operation."""

    embedding: np.ndarray
    query: np.ndarray
    distance_bias: np.ndarray
    value: np.ndarray
    output: np.ndarray
    class_bias: np.ndarray
    member_output: np.ndarray


class Batch(NamedTuple):
    """A batch of windows. ``rows`` has one row per window; the other fields have one entry per predicted position."""

    rows: np.ndarray
    classes: np.ndarray
    members: np.ndarray
    is_token: np.ndarray

    def slices(self) -> Iterator[Batch]:
        stride = len(self.classes) // len(self.rows)
        num_windows = max(1, _SLICE_PLACES // stride)
        for start in range(0, len(self.rows), num_windows):
            positions = slice(start * stride, (start + num_windows) * stride)
            yield Batch(
                self.rows[start : start + num_windows],
                *(values[positions] for values in self[1:]),
            )


class _Activations(NamedTuple):
    """Forward-pass outputs. ``attention`` and ``odds`` are unnormalised; ``scale`` normalises ``attention``."""

    context: np.ndarray
    current: np.ndarray
    attention: np.ndarray
    scale: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray


class _Tiles(NamedTuple):
    """Positions grouped by class into padded tiles. ``slots`` maps each position to its row in ``odds``."""

    classes: np.ndarray
    slots: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray

    def true_cells(self, batch: Batch) -> np.ndarray:
        return self.slots * self.odds.shape[1] + batch.members

    def totals(self) -> np.ndarray:
        return _column_sums(self.odds.T).take(self.slots)


class Network:
    """The attention layer and its parameters.

    Activations have one column per token, so a softmax takes a few long vector operations. Context and hidden
    vectors end with a constant 1, so the matrix products also add the biases and sum the attention weights.

    Args:
        member_priors: Fixed bias of the second softmax level: a weight per member for each previous row and class.
    """

    def __init__(
        self,
        architecture: Architecture,
        parameters: np.ndarray,
        member_priors: np.ndarray,
    ) -> None:
        self.architecture = architecture
        self.parameters = parameters
        self.member_shares = member_priors
        positions = np.arange(architecture.window)
        self._distances = positions[-architecture.stride :] - positions[:, None]

    @classmethod
    def untrained(
        cls,
        architecture: Architecture,
        class_priors: np.ndarray,
        member_priors: np.ndarray,
        seed: int,
    ) -> Network:
        """Initialise a network that predicts the class and member priors."""
        size = sum(map(math.prod, architecture.shapes))
        network = cls(
            architecture,
            np.random.default_rng(seed).normal(0, 0.2, size).astype(np.float32),
            member_priors,
        )
        weights = network._views(network.parameters)
        weights.output[:] = weights.member_output[:] = 0
        weights.class_bias[:, 0] = np.log(class_priors)
        return network

    def log_probabilities(self, batch: Batch) -> np.ndarray:
        """Return the natural log probability of the target class and member at each position."""
        weights, probs = self._views(self.parameters), []
        for micro_batch in batch.slices():
            activations = self._forward(weights, micro_batch.rows)
            tiles = self._member_odds(weights, micro_batch, activations.hidden)
            class_probs = activations.odds.take(
                _target_flat_indices(micro_batch)
            ) / _column_sums(activations.odds)
            probs.append(
                class_probs
                * (tiles.odds.take(tiles.true_cells(micro_batch)) / tiles.totals())
            )
        return np.log(np.concatenate(probs) + _EPSILON)

    def trained_on(self, batches: Iterable[Batch], learning_rate: float) -> Network:
        """Return a copy of the network trained with one Adam step per batch."""
        network = Network(self.architecture, self.parameters.copy(), self.member_shares)
        first_moment = np.zeros_like(self.parameters)
        second_moment = np.zeros_like(self.parameters)
        for step, batch in enumerate(batches, 1):
            gradient = network.gradient(batch)
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SMOOTHING) * (gradient * gradient - second_moment)
            step_size = (
                learning_rate * math.sqrt(1 - _SMOOTHING**step) / (1 - _MOMENTUM**step)
            )
            network.parameters -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-4)
            )
        return network

    def gradient(self, batch: Batch) -> np.ndarray:
        """Return the gradient of the batch's summed cross-entropy, in the same layout as the parameters."""
        weights = self._views(self.parameters)
        gradient = np.zeros_like(self.parameters)
        gradient_views = self._views(gradient)
        for micro_batch in batch.slices():
            self._add_gradient(weights, micro_batch, gradient_views)
        return gradient

    def _forward(self, weights: Weights, rows: np.ndarray) -> _Activations:
        width = self.architecture.width
        stride = self.architecture.stride
        augmented = np.ones((len(weights.embedding), width + 1), np.float32)
        augmented[:, :width] = weights.embedding
        context = augmented.take(rows, axis=0)
        current = weights.embedding.take(rows[:, -stride:].ravel(), axis=0)

        scores = context[:, :, :width] @ self._by_window(
            (weights.query.T * _BITS_PER_NAT) @ current.T
        )
        causal_bias = np.where(
            self._distances >= 0, weights.distance_bias[self._distances], _MASK_VALUE
        )
        scores += causal_bias * _BITS_PER_NAT + _BITS_OF_ONE
        attention = _fast_exp(scores)
        weighted_sum = self._blend(context, attention)
        scale = 1 / (weighted_sum[width] + _EPSILON)
        attended = weighted_sum[:width] * scale

        hidden = np.ones_like(weighted_sum)
        np.add(weights.value.T @ attended, current.T, out=hidden[:width])
        output = np.hstack(
            [
                weights.output * _BITS_PER_NAT,
                weights.class_bias * _BITS_PER_NAT + _BITS_OF_ONE,
            ]
        )
        return _Activations(
            context,
            current,
            attention,
            scale,
            attended,
            hidden,
            _fast_exp(output @ hidden),
        )

    def _member_odds(
        self, weights: Weights, batch: Batch, hidden: np.ndarray
    ) -> _Tiles:
        arch = self.architecture
        counts = np.bincount(batch.classes, minlength=arch.classes)
        tile_counts = -(-counts // _POSITIONS_PER_TILE)
        order = np.argsort(batch.classes.astype(np.uint16), kind="stable")
        used_slots = concat_ranges(
            sizes_to_offsets(tile_counts)[:-1] * _POSITIONS_PER_TILE, counts
        )
        slots = np.empty_like(order)
        positions = np.zeros(tile_counts.sum() * _POSITIONS_PER_TILE, order.dtype)
        slots[order], positions[used_slots] = used_slots, order

        classes = np.repeat(np.arange(arch.classes), tile_counts)
        output = np.full(
            (arch.classes, arch.width + 1, arch.members), _BITS_OF_ONE, np.float32
        )
        np.multiply(weights.member_output, _BITS_PER_NAT, out=output[:, : arch.width])
        tiled = (
            np.ascontiguousarray(hidden.T)
            .take(positions, axis=0)
            .reshape(len(classes), _POSITIONS_PER_TILE, -1)
        )
        odds = _fast_exp(tiled @ output.take(classes, axis=0)).reshape(-1, arch.members)
        prior_indices = (
            batch.rows[:, -arch.stride :].ravel() * arch.classes + batch.classes
        )
        odds *= self.member_shares.reshape(-1, arch.members).take(
            prior_indices.take(positions), axis=0
        )
        return _Tiles(classes, slots, tiled, odds)

    def _add_member_gradient(
        self, weights: Weights, batch: Batch, hidden: np.ndarray, by: Weights
    ) -> np.ndarray:
        """Accumulate the member softmax's weight gradient into ``by`` and return its gradient w.r.t. ``hidden``."""
        arch = self.architecture
        tiles = self._member_odds(weights, batch, hidden)
        scale = np.zeros((len(tiles.odds), 1), np.float32)
        scale[tiles.slots, 0] = batch.is_token / tiles.totals()
        d_logits = np.multiply(tiles.odds, scale, out=tiles.odds).reshape(
            -1, _POSITIONS_PER_TILE, arch.members
        )
        d_logits.ravel()[tiles.true_cells(batch)] -= batch.is_token
        tile_gradients = (
            tiles.hidden[:, :, : arch.width].transpose(0, 2, 1) @ d_logits
        ).reshape(len(d_logits), -1)
        class_one_hot = (tiles.classes == np.arange(arch.classes)[:, None]).astype(
            np.float32
        )
        by.member_output[:] += (class_one_hot @ tile_gradients).reshape(
            by.member_output.shape
        )
        d_hidden = d_logits @ weights.member_output.transpose(0, 2, 1).take(
            tiles.classes, axis=0
        )
        return d_hidden.reshape(-1, arch.width).take(tiles.slots, axis=0).T

    def _add_gradient(self, weights: Weights, batch: Batch, by: Weights) -> None:
        width = self.architecture.width
        stride = self.architecture.stride
        activations = self._forward(weights, batch.rows)

        d_logits = activations.odds
        d_logits *= batch.is_token / _column_sums(d_logits)
        d_logits.ravel()[_target_flat_indices(batch)] -= batch.is_token
        d_output = d_logits @ activations.hidden.T
        by.output[:] += d_output[:, :width]
        by.class_bias[:] += d_output[:, width:]
        d_hidden = weights.output.T @ d_logits
        d_hidden += self._add_member_gradient(weights, batch, activations.hidden, by)
        by.value[:] += activations.attended @ d_hidden.T

        d_scaled = d_hidden * activations.scale
        d_weighted_sum = np.empty_like(activations.hidden)
        np.matmul(weights.value, d_scaled, out=d_weighted_sum[:width])
        d_weighted_sum[width] = -np.einsum(
            "ij,ij->j", activations.attended, d_weighted_sum[:width]
        )
        d_scores = activations.context @ self._by_window(d_weighted_sum)
        d_scores *= activations.attention
        d_causal_bias = _column_sums(d_scores.reshape(len(d_scores), -1))
        by.distance_bias[:] += np.bincount(
            self._distances.clip(0).ravel(), d_causal_bias
        )
        d_queries = self._blend(activations.context[:, :, :width], d_scores)
        by.query[:] += (d_queries @ activations.current).T

        d_context = activations.attention @ self._stacked(d_scaled.T @ weights.value.T)
        d_context += d_scores @ self._stacked(activations.current @ weights.query)
        d_hidden += weights.query @ d_queries
        d_context[:, -stride:] += self._stacked(np.ascontiguousarray(d_hidden.T))
        rows = batch.rows.ravel()
        d_rows = d_context.reshape(batch.rows.size, -1)
        for column in range(width):
            by.embedding[:, column] += np.bincount(
                rows, d_rows[:, column], self.architecture.inputs
            )

    def _blend(self, context: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the embeddings in each token's window, one column per token."""
        weighted_sum = np.empty(
            (context.shape[2], len(coefficients) * self.architecture.stride), np.float32
        )
        np.matmul(
            context.transpose(0, 2, 1), coefficients, out=self._by_window(weighted_sum)
        )
        return weighted_sum

    def _by_window(self, columns: np.ndarray) -> np.ndarray:
        return columns.reshape(len(columns), -1, self.architecture.stride).transpose(
            1, 0, 2
        )

    def _stacked(self, vectors: np.ndarray) -> np.ndarray:
        return vectors.reshape(-1, self.architecture.stride, self.architecture.width)

    def _views(self, flat: np.ndarray) -> Weights:
        views, start = [], 0
        for shape in self.architecture.shapes:
            views.append(flat[start : start + math.prod(shape)].reshape(shape))
            start += math.prod(shape)
        return Weights(*views)


def _target_flat_indices(batch: Batch) -> np.ndarray:
    return batch.classes * len(batch.classes) + np.arange(len(batch.classes))


def _fast_exp(bits: np.ndarray) -> np.ndarray:
    """Approximate ``exp(x)`` given ``x * _BITS_PER_NAT + _BITS_OF_ONE``. Masked positions are exactly zero.

    Reinterpreting that integer as a float takes one vector instruction on any CPU and is accurate to within 6%
    (Schraudolph, "A Fast, Compact Approximation of the Exponential Function", 1999). Distributions are
    normalised afterwards, so they still sum to one.
    """
    return bits.clip(0, _MAX_BITS, out=bits).astype(np.int32).view(np.float32)


def _column_sums(columns: np.ndarray) -> np.ndarray:
    return np.ones(len(columns), np.float32) @ columns + _EPSILON
