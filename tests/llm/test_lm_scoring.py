import math
import zlib
from collections import Counter
from dataclasses import replace
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tallybook.llm import attention, language_model, queries
from tallybook.llm.attention import Architecture, Batch, Network
from tallybook.llm.language_model import TrainingConfig
from tallybook.llm.lm_scoring import score_documents
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    split_lowercase_words,
    read_table_rows,
)
from tests.support import assert_same_rows

SMALL_ARCHITECTURE = Architecture(inputs=16, classes=9, width=8, window=6, stride=3)
ID_TYPE = np.dtype("<u2")
END_ID = 8


def compute_unigram_scores(texts: list, training_texts: list) -> list[tuple]:
    """Return each text's token count, in-vocabulary token count, training token count and add-one smoothed score.

    ``None`` serves as the end-of-document token.
    """
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), None]
    )
    total, scores = counts.total(), []
    for tokens in ([*split_lowercase_words(text), None] for text in texts):
        score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        scores.append(
            (
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                round(score, 4),
            )
        )
    return scores


def baseline_of(row) -> tuple:
    return row.n_tokens, row.n_known, row.train_tokens, round(row.base_score, 4)


def reference_log_probability(
    network: Network, context_rows, next_class: int, next_member: int, exp=np.exp
) -> float:
    """Return one token's log probability given its context's embedding rows, using exact exponentials by default."""
    flat_weights = np.split(
        network.parameters,
        np.cumsum([math.prod(shape) for shape in SMALL_ARCHITECTURE.shapes]),
    )
    embedding, query, distance_bias, value, output, class_bias, member_output = map(
        np.reshape, flat_weights, SMALL_ARCHITECTURE.shapes
    )
    context = embedding[context_rows]
    attention_weights = exp(
        context @ (context[-1] @ query) + distance_bias[len(context_rows) - 1 :: -1]
    )
    hidden = context[-1] + attention_weights / attention_weights.sum() @ context @ value
    class_scores = exp(output @ hidden + class_bias[:, 0])
    member_scores = (
        exp(hidden @ member_output[next_class])
        * network.member_shares[context_rows[-1], next_class]
    )
    return math.log(
        class_scores[next_class]
        / class_scores.sum()
        * member_scores[next_member]
        / member_scores.sum()
    )


def reference_log_probabilities(network: Network, batch: Batch) -> np.ndarray:
    contexts = (
        rows[: position + 1]
        for rows in batch.rows
        for position in range(
            SMALL_ARCHITECTURE.window - SMALL_ARCHITECTURE.stride,
            SMALL_ARCHITECTURE.window,
        )
    )
    return np.array(
        [
            reference_log_probability(network, *example)
            for example in zip(contexts, batch.classes, batch.members)
        ]
    )


def generate_alternating_documents(seed: int, num_documents: int) -> list[bytes]:
    """Generate documents that each alternate between two random token IDs.

    The next token is independent of the current token but fully determined by the one before it.
    """
    pairs = np.random.default_rng(seed).integers(END_ID, size=(num_documents, 2))
    return [np.array([*np.tile(pair, 15), END_ID], ID_TYPE).tobytes() for pair in pairs]


def train_on_alternating_documents(
    spark, partitions: int
) -> language_model.LanguageModel:
    documents_df = spark.createDataFrame(
        enumerate(generate_alternating_documents(0, 2000)), "key long, ids binary"
    )
    config = TrainingConfig(SMALL_ARCHITECTURE, share_tokens=21_000)
    return language_model.train(
        documents_df.repartition(partitions), END_ID, ID_TYPE, config
    )


@pytest.fixture(scope="module")
def echo_model(spark):
    return train_on_alternating_documents(spark, partitions=2)


@pytest.fixture
def network_and_batch():
    rng = np.random.default_rng(0)
    parameters = rng.normal(
        0, 0.4, sum(map(math.prod, SMALL_ARCHITECTURE.shapes))
    ).astype(np.float32)
    rows = rng.integers(SMALL_ARCHITECTURE.inputs, size=(8, SMALL_ARCHITECTURE.window))
    classes = rng.integers(SMALL_ARCHITECTURE.classes, size=24)
    network = Network(
        SMALL_ARCHITECTURE,
        parameters,
        0.1
        + rng.random(
            (
                SMALL_ARCHITECTURE.inputs,
                SMALL_ARCHITECTURE.classes,
                SMALL_ARCHITECTURE.members,
            ),
            np.float32,
        ),
    )
    return network, Batch(
        rows,
        classes,
        rng.integers(SMALL_ARCHITECTURE.members, size=24),
        rng.random(24) < 0.8,
    )


def test_batched_attention_matches_reference(network_and_batch):
    network, batch = network_and_batch
    expected = reference_log_probabilities(network, batch)
    assert network.log_probabilities(batch) == pytest.approx(expected, abs=0.07)


def test_gradient_matches_finite_differences(network_and_batch):
    network, batch = network_and_batch

    def compute_loss(delta: np.ndarray) -> float:
        perturbed_network = Network(
            SMALL_ARCHITECTURE, network.parameters + delta, network.member_shares
        )
        return -reference_log_probabilities(perturbed_network, batch)[
            batch.is_token
        ].sum()

    numerical_gradient = np.array(
        [
            (compute_loss(delta) - compute_loss(-delta)) / 2e-5
            for delta in 1e-5 * np.eye(len(network.parameters))
        ]
    )
    split_indices = np.cumsum(
        [math.prod(shape) for shape in SMALL_ARCHITECTURE.shapes]
    )[:-1]
    for actual, expected in zip(
        np.split(network.gradient(batch), split_indices),
        np.split(numerical_gradient, split_indices),
    ):
        assert np.linalg.norm(actual - expected) < 0.05 * np.linalg.norm(expected)


def test_micro_batching_preserves_scores_and_gradient(network_and_batch, monkeypatch):
    network, batch = network_and_batch
    scores = network.log_probabilities(batch)
    gradient = network.gradient(batch)
    monkeypatch.setattr(attention, "_SLICE_PLACES", 10)
    assert [len(micro_batch.rows) for micro_batch in batch.slices()] == [3, 3, 2]
    assert network.log_probabilities(batch) == pytest.approx(scores, abs=1e-4)
    assert network.gradient(batch) == pytest.approx(gradient, abs=1e-4)


def test_attention_is_causal(network_and_batch):
    network, batch = network_and_batch
    before = network.log_probabilities(batch).reshape(-1, SMALL_ARCHITECTURE.stride)
    batch.rows[:, -1] = (batch.rows[:, -1] + 1) % SMALL_ARCHITECTURE.inputs
    after = network.log_probabilities(batch).reshape(-1, SMALL_ARCHITECTURE.stride)
    assert (before == after).all(axis=0).tolist() == [True, True, False]


def test_attention_learns_dependencies_beyond_bigrams(echo_model):
    scores = echo_model.log10_probabilities(
        pa.array(generate_alternating_documents(1, 100))
    )
    # A bigram model has a perplexity of about 8 on this data.
    assert 10 ** (-scores.mean() / 31) < 2


def test_document_score_is_sum_of_windowed_token_log_probabilities(echo_model):
    def piecewise_linear_exp(values: np.ndarray) -> np.ndarray:
        exponent, fraction = np.divmod(values / math.log(2), 1)
        return 2**exponent * (1 + fraction)

    def reference_score(ids: list[int]) -> float:
        pad_length = SMALL_ARCHITECTURE.window - SMALL_ARCHITECTURE.stride + 1
        total = 0
        rows = echo_model.rows[[END_ID] * pad_length + ids]
        for position, token in enumerate(ids):
            context = rows[
                position - position % SMALL_ARCHITECTURE.stride : position + pad_length
            ]
            target = echo_model.classes[token], echo_model.members[token]
            total += reference_log_probability(
                echo_model.network, context, *target, exp=piecewise_linear_exp
            )
            total += echo_model.log_shares[token]
        return total / math.log(10)

    documents = [
        [*np.random.default_rng(size).integers(END_ID, size=size), END_ID]
        for size in (0, 1, 2, 3, 10, 50)
    ]
    scores = echo_model.log10_probabilities(
        pa.array([np.array(ids, ID_TYPE).tobytes() for ids in documents])
    )
    assert scores == pytest.approx(list(map(reference_score, documents)), rel=1e-4)


def test_attention_predicts_subwords_within_single_class(spark):
    documents_df = spark.createDataFrame(
        enumerate(generate_alternating_documents(0, 2000)), "key long, ids binary"
    )
    model = language_model.train(
        documents_df,
        END_ID,
        ID_TYPE,
        TrainingConfig(replace(SMALL_ARCHITECTURE, classes=1)),
    )
    assert (
        10
        ** (
            -model.log10_probabilities(
                pa.array(generate_alternating_documents(1, 100))
            ).mean()
            / 31
        )
        < 2
    )


def test_next_token_probabilities_sum_to_one(echo_model):
    for prefix_length in range(8):
        prefix = [1, 5, 1, 2, 7, 7, 0][:prefix_length]
        sequences = [
            np.array(ids, ID_TYPE).tobytes()
            for ids in (prefix, *([*prefix, next_id] for next_id in range(END_ID + 1)))
        ]
        end_token = np.array(END_ID, ID_TYPE).tobytes()
        prefix_score, *continuation_scores = (
            echo_model.log10_probabilities(pa.array([sequence, end_token]))[0]
            for sequence in sequences
        )
        assert sum(
            10 ** (score - prefix_score) for score in continuation_scores
        ) == pytest.approx(1, abs=1e-4)


def test_score_is_independent_of_other_documents_in_batch(echo_model):
    documents = [
        ids[2 * num_skipped :]
        for num_skipped, ids in enumerate(generate_alternating_documents(2, 31))
    ]
    unbatched_scores = [
        echo_model.log10_probabilities(pa.array([ids]))[0] for ids in documents
    ]
    assert echo_model.log10_probabilities(pa.array(documents)) == pytest.approx(
        unbatched_scores, abs=1e-3
    )


def test_training_is_independent_of_partitioning(spark, echo_model):
    assert (
        train_on_alternating_documents(spark, partitions=5).network.parameters
        == echo_model.network.parameters
    ).all()


def test_scores_all_documents_and_ranks_high_quality_text_higher(
    spark, corpus_dir, corpus_texts
):
    rows = queries.language_model_scores(spark, corpus_dir).collect()
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in corpus_texts
    }
    assert_same_rows([row[:2] for row in rows], held_out.items())
    training_texts = [
        text for doc_id, text in corpus_texts.items() if not held_out[doc_id]
    ]
    assert list(map(baseline_of, rows)) == compute_unigram_scores(
        [corpus_texts[row.doc_id] for row in rows], training_texts
    )

    quality_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(corpus_dir, "labels")
    }
    low_quality_rows, high_quality_rows = (
        [
            row
            for row in rows
            if row.held_out and quality_labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert fmean(row.score / row.n_tokens for row in high_quality_rows) > fmean(
        row.score / row.n_tokens for row in low_quality_rows
    )
    assert fmean(row.perplexity for row in high_quality_rows) < 100


@pytest.mark.parametrize("common_words", [0, 5, 1 << 19])
@pytest.mark.side_by_side
def test_handles_edge_case_rows_for_any_common_words_limit(
    odd_documents, vocabulary, tokenizers_ids, common_words
):
    rows = score_documents(
        odd_documents, vocabulary, col("doc_id") % 2 == 0, common_words=common_words
    ).collect()
    training_texts = [
        text
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
        if doc_id is not None and doc_id % 2 == 0
    ]
    doc_ids, texts, _ = zip(*EDGE_CASE_DOCUMENTS)
    subword_counts = [
        1 + sum(len(tokenizers_ids(f" {word}")) for word in split_lowercase_words(text))
        for text in texts
    ]
    expected = zip(
        doc_ids, subword_counts, compute_unigram_scores(texts, training_texts)
    )
    assert_same_rows(
        [(row.doc_id, row.n_subwords, baseline_of(row)) for row in rows], expected
    )
    assert all(-math.inf < row.score < 0 for row in rows)
    assert_colliding_columns_preserved(rows, "score")


def test_subword_distribution_is_near_uniform_without_training_data(
    odd_documents, no_documents, vocabulary
):
    for row in score_documents(odd_documents, vocabulary, lit(False)).collect():
        assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0)
        assert row.perplexity == pytest.approx(vocabulary.size, rel=0.07)
    assert score_documents(no_documents, vocabulary, lit(True)).isEmpty()
