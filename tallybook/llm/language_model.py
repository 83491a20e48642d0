"""A causal self-attention language model over subword IDs, trained on a full corpus by parameter averaging.

The network uses a class-factored softmax: given the context, it predicts a subword's class and then the subword
within that class, with bigram frequencies as a prior. Rare subwords share an embedding row and split its
probability in proportion to their counts. Probabilities are therefore normalized over the whole vocabulary at
the cost of only two small softmaxes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod

from tallybook.llm.arrays import (
    as_list,
    sizes_to_offsets,
    chunks,
    flatten,
    element_row_indices,
    concat_ranges,
    row_sums,
)
from tallybook.llm.attention import Architecture, Batch, Network
from tallybook.llm.frames import draw, geometric_ranges
from tallybook.llm.tasks import (
    Batches,
    make_chunked_udf,
    group_sorted_batches,
    sum_arrays,
)
from tallybook.operators.joins import get_shuffle_partitions

# Weights are summed as fixed-point integers at this resolution, so their average does not depend on task order.
_WEIGHT_UNIT = 2.0**-20
_PRIOR_COUNT = 0.05
# Bigram smoothing: pseudo-counts per (previous row, class), split across the class by unigram frequency.
_PRIOR_PAIRS = 10
_CLUSTERING_CONTEXTS = 256
_CLUSTERING_STEPS = 15
_MAX_SHARD_BYTES = 32 << 20
# Score documents in chunks small enough for the per-token arrays to fit in the CPU cache.
_SCORING_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Training runs one epoch over every token of every training document.

    Attributes:
        share_tokens: Target number of tokens per shard. Each shard trains one replica of the network.
        growth: Factor by which the replica count grows each round. Each round starts from the averaged weights
            of the previous one.
        learning_rate: Adam learning rate for the first round. Round n uses ``learning_rate / n``.
        batch_windows: Windows per minibatch, reduced if a shard would otherwise take fewer than ``min_steps`` steps.
    """

    architecture: Architecture = Architecture()
    share_tokens: int = 4_000_000
    growth: int = 12
    learning_rate: float = 0.03
    batch_windows: int = 380
    min_steps: int = 400
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its lookup tables. Every document ends with ``end_id``, the highest token ID.

    Attributes:
        id_type: The dtype used to pack a document's token IDs into a binary value.
        rows: The embedding row of each token ID.
        classes, members: The class of each token ID's embedding row, and the row's index within that class.
        log_shares: The natural log probability of each token ID given its embedding row.
    """

    network: Network
    id_type: np.dtype
    rows: np.ndarray
    classes: np.ndarray
    members: np.ndarray
    log_shares: np.ndarray

    @property
    def end_id(self) -> int:
        return len(self.rows) - 1

    def score(self, ids: Column | str) -> Column:
        """Return a column with each document's log10 probability, scored independently and without truncation."""
        chunker = partial(chunks, max_bytes=_SCORING_CHUNK_BYTES)
        return make_chunked_udf(
            lambda documents: pa.array(self.log10_probabilities(documents)),
            "double",
            chunker,
        )(ids)

    def log10_probabilities(self, documents: pa.BinaryArray) -> np.ndarray:
        ids, offsets = flatten(documents, self.id_type)
        windows, target_counts = self._windows(ids, offsets)
        batches = self._batches(windows, target_counts, TrainingConfig.batch_windows)
        row_log_probs = [
            self.network.log_probabilities(batch)[batch.is_token] for batch in batches
        ]
        token_log_probs = np.concatenate(
            [np.empty(0, np.float32), *row_log_probs]
        ) + self.log_shares.take(ids)
        return row_sums(token_log_probs, offsets) / math.log(10)

    def trained_on(
        self, documents: pa.BinaryArray, training: TrainingConfig, learning_rate: float
    ) -> Network:
        """Return a replica of the network trained for one epoch on a seeded shuffle of the documents' windows."""
        windows, target_counts = self._windows(*flatten(documents, self.id_type))
        order = np.random.default_rng(training.seed).permutation(len(windows))
        batch_size = max(
            1, min(training.batch_windows, len(windows) // training.min_steps)
        )
        return self.network.trained_on(
            self._batches(
                windows.take(order, axis=0), target_counts[order], batch_size
            ),
            learning_rate,
        )

    def _windows(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows that predict each token exactly once, and the number of targets in each.

        Each array row holds a window's inputs plus the next ID. Documents are padded with ``end_id`` on both
        sides, so no window crosses a document boundary.
        """
        window_size = self.network.architecture.window
        stride = self.network.architecture.stride
        left_padding = window_size - stride + 1
        doc_lengths = np.diff(offsets)
        window_offsets = sizes_to_offsets(-(-doc_lengths // stride))
        doc_starts = window_offsets * stride + left_padding * np.arange(len(offsets))
        padded_ids = np.full(
            doc_starts[-1] + window_size + 1, self.end_id, self.id_type
        )
        padded_ids[concat_ranges(doc_starts[:-1] + left_padding, doc_lengths)] = ids
        doc_indices = element_row_indices(window_offsets)
        offsets_in_doc = (
            np.arange(len(doc_indices)) - window_offsets[doc_indices]
        ) * stride
        windows = sliding_window_view(padded_ids, window_size + 1)[
            doc_starts[doc_indices] + offsets_in_doc
        ]
        return windows, np.minimum(doc_lengths[doc_indices] - offsets_in_doc, stride)

    def _batches(
        self, windows: np.ndarray, target_counts: np.ndarray, batch_size: int
    ) -> Iterator[Batch]:
        stride = self.network.architecture.stride
        for start in range(0, len(windows), batch_size):
            ids, is_token = (
                windows[start : start + batch_size],
                np.arange(stride) < target_counts[start : start + batch_size, None],
            )
            targets = (
                labels.take(ids[:, -stride:]).ravel()
                for labels in (self.classes, self.members)
            )
            yield Batch(self.rows.take(ids[:, :-1]), *targets, is_token.ravel())


def train(
    documents: DataFrame,
    end_id: int,
    id_type: np.dtype,
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train a language model on all ``documents``, which need a ``key`` column and a packed ``ids`` column.

    Documents, including duplicates, are hashed into shards of bounded size, and each shard trains one replica.
    The model therefore depends on the documents and the config but not on the input partitioning, unless there
    is a hot key. With no documents, all token IDs are roughly equally likely.
    """
    counts = sum_arrays(
        documents.select("ids"), partial(_id_counts, end_id, id_type), (end_id + 1,)
    )
    model = _init_model(documents, counts + _PRIOR_COUNT, id_type, training)
    shard_count = math.ceil(counts.sum() / training.share_tokens)
    hashed_df = documents.select(draw(documents, "ids").alias("draw"), "ids")
    sharded_df = hashed_df.withColumn(
        "share", pmod("draw", lit(shard_count)).cast("int")
    )
    for round_number, shard_ids in enumerate(
        geometric_ranges(shard_count, training.growth), 1
    ):
        round_df = (
            sharded_df.filter(col("share").between(shard_ids[0], shard_ids[-1]))
            .repartitionById(
                min(len(shard_ids), get_shuffle_partitions(documents)), "share"
            )
            .sortWithinPartitions("share", "draw")
        )
        train_partition = partial(
            _train_replicas, model, training, training.learning_rate / round_number
        )
        sums = sum_arrays(
            round_df, train_partition, (len(model.network.parameters) + 1,)
        )
        if replica_count := sums[-1]:
            mean_weights = (sums[:-1] * _WEIGHT_UNIT / replica_count).astype(np.float32)
            model = replace(
                model,
                network=Network(
                    training.architecture, mean_weights, model.network.member_shares
                ),
            )
    return model


def _init_model(
    documents: DataFrame,
    counts: np.ndarray,
    id_type: np.dtype,
    training: TrainingConfig,
) -> LanguageModel:
    """Build an untrained model, assigning embedding rows by token frequency and classes by bigram context."""
    architecture = training.architecture
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    dedicated_row_count = architecture.inputs * 3 // 4
    rows = np.where(
        ranks < dedicated_row_count,
        ranks,
        dedicated_row_count + ranks % (architecture.inputs - dedicated_row_count),
    )
    count_bigrams = partial(_bigram_counts, rows, id_type, architecture.inputs)
    bigram_counts = sum_arrays(
        documents.select("ids"),
        count_bigrams,
        (architecture.inputs, architecture.inputs),
    )
    classes = _cluster_tokens(
        np.add.reduceat(
            bigram_counts, range(min(architecture.inputs, _CLUSTERING_CONTEXTS)), axis=1
        ),
        architecture.classes,
    )
    row_counts = np.bincount(rows, counts, architecture.inputs).clip(
        np.finfo(np.float32).tiny
    )
    class_counts = np.bincount(classes, row_counts)
    smoothed_counts = (
        bigram_counts + _PRIOR_PAIRS * (row_counts / class_counts[classes])[:, None]
    )
    row_probs = (
        smoothed_counts
        / (np.eye(architecture.classes)[classes].T @ smoothed_counts)[classes]
    )
    members = (
        np.eye(architecture.classes, dtype=int)[classes].cumsum(axis=0)[
            np.arange(architecture.inputs), classes
        ]
        - 1
    )
    member_probs = np.zeros(
        (architecture.inputs, architecture.classes, architecture.members), np.float32
    )
    member_probs[:, classes, members] = row_probs.T
    network = Network.untrained(
        architecture, class_counts / counts.sum(), member_probs, training.seed
    )
    log_probs_within_row = np.log(counts / row_counts[rows]).astype(np.float32)
    return LanguageModel(
        network, id_type, rows, classes[rows], members[rows], log_probs_within_row
    )


def _cluster_tokens(context_counts: np.ndarray, class_count: int) -> np.ndarray:
    """Cluster embedding rows by their preceding tokens, using k-means with Kullback-Leibler divergence.

    Seeds are chosen farthest-first: each new seed is the row that the existing seeds fit worst, and it stays in its
    class. Classes have equal capacity, and the most frequent rows are assigned first.
    """

    def compute_log_likelihoods(centroids: np.ndarray) -> np.ndarray:
        smoothed_counts = centroids + 1.0
        return (
            context_counts
            @ np.log(smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)).T
        )

    pairwise_log_likelihoods = compute_log_likelihoods(context_counts)
    seed_rows = [0]
    while len(seed_rows) < class_count:
        divergences = pairwise_log_likelihoods.diagonal() - pairwise_log_likelihoods[
            :, seed_rows
        ].max(axis=1)
        divergences[seed_rows] = -np.inf
        seed_rows.append(int(divergences.argmax()))
    centroids = context_counts[seed_rows]
    for _ in range(_CLUSTERING_STEPS):
        classes = np.full(len(context_counts), -1)
        capacity = np.full(class_count, (len(context_counts) - 1) // class_count)
        classes[seed_rows], log_likelihoods = np.arange(
            class_count
        ), compute_log_likelihoods(centroids)
        for row in np.flatnonzero(classes < 0):
            classes[row] = np.where(
                capacity > 0, log_likelihoods[row], -np.inf
            ).argmax()
            capacity[classes[row]] -= 1
        centroids = np.eye(class_count)[classes].T @ context_counts
    return classes


def _id_chunks(batches: Batches, id_type: np.dtype) -> Iterator[np.ndarray]:
    return (
        flatten(chunk, id_type)[0]
        for batch in batches
        for chunk in chunks(batch["ids"])
    )


def _id_counts(
    end_id: int, id_type: np.dtype, batches: Batches
) -> Iterator[np.ndarray]:
    return (
        np.bincount(ids, minlength=end_id + 1) for ids in _id_chunks(batches, id_type)
    )


def _bigram_counts(
    rows: np.ndarray, id_type: np.dtype, row_count: int, batches: Batches
) -> Iterator[np.ndarray]:
    for ids in _id_chunks(batches, id_type):
        yield np.bincount(
            _bigram_flat_indices(rows.take(ids), row_count), minlength=row_count**2
        )


def _bigram_flat_indices(rows: np.ndarray, row_count: int) -> np.ndarray:
    """Return each token's flat index in the (row, previous row) bigram matrix.

    The input contains only complete documents, so a document's first token always follows an end token, even
    when the roll wraps around.
    """
    return rows * row_count + np.roll(rows, 1)


def _train_replicas(
    model: LanguageModel, training: TrainingConfig, rate: float, batches: Batches
) -> Iterator[np.ndarray]:
    """Train one replica per shard and yield its fixed-point weights, with a trailing 1 for counting replicas."""
    for documents in _iter_shards(batches):
        network = model.trained_on(pa.array(documents, pa.binary()), training, rate)
        yield np.append(np.rint(network.parameters / _WEIGHT_UNIT), 1).astype(np.int64)


def _iter_shards(batches: Batches) -> Iterator[list[bytes]]:
    """Yield each shard's documents, splitting shards that exceed ``_MAX_SHARD_BYTES`` due to duplicate rows."""
    for _, shard_batches in group_sorted_batches(batches, "share"):
        documents, shard_bytes = [], 0
        for ids in (ids for batch in shard_batches for ids in as_list(batch["ids"])):
            if shard_bytes >= _MAX_SHARD_BYTES:
                yield documents
                documents, shard_bytes = [], 0
            documents.append(ids)
            shard_bytes += len(ids)
        yield documents
