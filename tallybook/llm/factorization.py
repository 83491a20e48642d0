"""A second-order factorization machine for binary classification, trained by parameter averaging across replicas.

Each feature has a linear weight and a short latent factor vector. Each pairwise interaction is the product of the
two feature values and the dot product of their factors. The sum over all pairs is computed in time linear in the
number of features (Rendle, "Factorization Machines", 2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit, pmod

from tallybook.llm.arrays import (
    sizes_to_offsets,
    flatten,
    element_row_indices,
    unflatten,
)
from tallybook.llm.tasks import Batches, group_sorted_batches, sum_arrays
from tallybook.operators.joins import get_shuffle_partitions

# Binary layout of one nonzero entry in a sparse feature vector.
_SPARSE_ENTRY_DTYPE = np.dtype([("feature", "<u4"), ("value", "<f4")])
# Parameters are summed as fixed-point integers at this resolution, so their average does not depend on task order.
_PARAMETER_UNIT = 2.0**-24
# Adam decay rates for the first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SMOOTHING = 0.9, 0.99


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Training uses all examples, without sampling.

    Attributes:
        factors: Number of latent factors per feature. With zero, the model reduces to logistic regression.
        share_examples: Target number of examples per shard. Each shard trains one replica.
        rounds: Number of parameter averaging rounds. The learning rate decays across rounds.
        min_steps: Minimum optimizer steps per replica and round. Small shards run multiple epochs to reach it.
        weight_penalty, factor_penalty: L2 regularization strengths, relative to the loss summed over all examples.
    """

    factors: int = 8
    share_examples: int = 16_384
    rounds: int = 3
    batch_size: int = 64
    min_steps: int = 300
    learning_rate: float = 0.03
    weight_penalty: float = 0.3
    factor_penalty: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A factorization machine backed by a single parameter matrix.

    ``parameters`` has one row per feature, holding its weight followed by its factors. An extra final row holds
    the bias in its first column.
    """

    parameters: np.ndarray

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of feature values."""
        bias = self.parameters[-1, 0]
        weights = self.parameters[:-1, 0]
        factors = self.parameters[:-1, 1:]
        interactions = np.square(values @ factors).sum(axis=1) - np.square(
            values
        ) @ np.square(factors).sum(axis=1)
        return np.exp(-np.logaddexp(0, -(bias + values @ weights + interactions / 2)))

    def gradient(self, values: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean logistic loss, in the same layout as ``parameters``."""
        factors = self.parameters[:-1, 1:]
        gradient = np.zeros_like(self.parameters)
        errors = (self.probabilities(values) - labels) / len(labels)
        gradient[-1, 0], gradient[:-1, 0] = errors.sum(), errors @ values
        gradient[:-1, 1:] = values.T @ (errors[:, None] * (values @ factors))
        gradient[:-1, 1:] -= (errors @ np.square(values))[:, None] * factors
        return gradient


def encode_sparse_rows(values: np.ndarray) -> pa.BinaryArray:
    """Encode dense feature rows in the sparse binary format that ``train`` expects."""
    row_indices, feature_indices = np.nonzero(values)
    entries = np.empty(len(row_indices), _SPARSE_ENTRY_DTYPE)
    entries["feature"], entries["value"] = (
        feature_indices,
        values[row_indices, feature_indices],
    )
    return unflatten(
        entries.view(np.uint64), sizes_to_offsets(np.count_nonzero(values, axis=1))
    )


def train(
    examples: DataFrame, feature_count: int, training: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Train a factorization machine on a materialized DataFrame of examples.

    ``examples`` needs a boolean ``label``, ``features`` from ``encode_sparse_rows`` and a random long ``draw``.
    ``draw`` assigns examples to shards of bounded size, so the model does not depend on the input partitioning.
    With no examples, the model predicts a probability of about one third.
    """
    total, positive_count = examples.agg(count("*"), count_if("label")).first()
    parameters = np.zeros((feature_count + 1, 1 + training.factors))
    parameters[:-1, 1:] = np.random.default_rng(training.seed).normal(
        0, 0.01, (feature_count, training.factors)
    )
    parameters[-1, 0] = math.log((positive_count + 0.5) / (total - positive_count + 1))
    if shard_count := math.ceil(total / training.share_examples):
        sharded_df = (
            examples.withColumn("share", pmod("draw", lit(shard_count)).cast("int"))
            .repartitionById(
                min(shard_count, get_shuffle_partitions(examples)), "share"
            )
            .sortWithinPartitions("share", "draw")
        )
        for round_index in range(training.rounds):
            sums = sum_arrays(
                sharded_df,
                partial(_train_replicas, parameters, training, round_index, total),
                (parameters.size + 1,),
            )
            parameters = (sums[:-1] * _PARAMETER_UNIT / sums[-1]).reshape(
                parameters.shape
            )
    return FactorizationMachine(parameters)


def _train_replicas(
    start: np.ndarray,
    training: TrainingConfig,
    number: int,
    total: int,
    batches: Batches,
) -> Iterator[np.ndarray]:
    """Train one replica per shard with Adam for round ``number``, initialized from the parameters in ``start``.

    Yields each replica's fixed-point parameters with a trailing 1, which sums to the replica count.
    """
    penalties = np.full(start.shape, training.factor_penalty / total, np.float32)
    penalties[:, 0], penalties[-1] = training.weight_penalty / total, 0
    for _, shard_batches in group_sorted_batches(batches, "share"):
        model = FactorizationMachine(start.astype(np.float32))
        first_moment = np.zeros_like(penalties)
        second_moment = np.zeros_like(penalties)
        shard = pa.Table.from_batches(shard_batches)
        step_count = max(
            training.min_steps, math.ceil(len(shard) / training.batch_size)
        )
        for step, (values, labels) in zip(
            range(step_count), _minibatches(shard, len(start) - 1, training, number)
        ):
            gradient = model.gradient(values, labels) + penalties * model.parameters
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SMOOTHING) * (gradient * gradient - second_moment)
            learning_rate = training.learning_rate * (
                1 - (number + step / step_count) / training.rounds
            )
            model.parameters[:] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-3)
            )
        yield np.append(np.rint(model.parameters / _PARAMETER_UNIT), 1).astype(np.int64)


def _minibatches(
    shard: pa.Table, feature_count: int, training: TrainingConfig, number: int
) -> Iterator[tuple]:
    """Yield minibatches of dense feature values and labels indefinitely, with a seeded shuffle each epoch."""
    features = shard["features"].combine_chunks().cast(pa.binary())
    labels = shard["label"].to_numpy()
    rng = np.random.default_rng([training.seed, number])
    while True:
        for batch_indices in np.array_split(
            rng.permutation(len(shard)), math.ceil(len(shard) / training.batch_size)
        ):
            entries, offsets = flatten(
                features.take(batch_indices), _SPARSE_ENTRY_DTYPE
            )
            values = np.zeros((len(batch_indices), feature_count), np.float32)
            values[element_row_indices(offsets), entries["feature"]] = entries["value"]
            yield values, labels[batch_indices]
