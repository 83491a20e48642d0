import math
from collections import Counter
from itertools import pairwise
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from tallybook.llm import corpus, quality, queries, words
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support import assert_same_rows, collect_by_key

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def create_texts_df(spark, texts: list[str]):
    return spark.createDataFrame([(text,) for text in texts], ["text"])


def test_corpus_metrics_match_reference(spark, corpus_dir, corpus_texts):
    metrics_df = queries.document_quality(spark, corpus_dir).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_same_rows(
        metrics_df,
        [(doc_id, *reference_metrics(text)) for doc_id, text in corpus_texts.items()],
    )


def test_predictions_match_held_out_labels(spark, corpus_dir, corpus_texts):
    labels = read_table_rows(corpus_dir, "labels")
    trusted_df = create_texts_df(
        spark, [corpus_texts[row["doc_id"]] for row in labels[::2] if row["quality"]]
    )
    documents_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    predictions = collect_by_key(
        quality.fit(trusted_df, documents_df).label(documents_df), "doc_id"
    )
    eval_labels = [
        row for row in labels[1::2] if not predictions[row["doc_id"]].base_failed
    ]
    for label in (0, 1):
        assert (
            fmean(
                predictions[row["doc_id"]].kept == label
                for row in eval_labels
                if row["quality"] == label
            )
            >= 0.95
        )


def test_sample_of_50_labels_gives_same_predictions(spark, corpus_dir):
    documents_df, labels_df = (
        corpus.read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    full_model, sampled_model = (
        corpus.fit_quality_filter(documents_df, labels_df, max_labels)
        for max_labels in (10**6, 50)
    )
    assert (full_model.log_ratios != sampled_model.log_ratios).any()
    assert_same_rows(
        *(
            model.label(documents_df).select("doc_id", "kept")
            for model in (full_model, sampled_model)
        )
    )


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    def extract_ngrams(text: str) -> list:
        return [*text.split(), *pairwise([None, *text.split()])]

    trusted = ["the cat sat", "the dog sat"]
    raw = ["the cat sat", "the dog sat", "buy buy now", "The cat"]
    config = quality.QualityConfig(slot_bits=18, prior_count=3)
    trusted_counts, raw_counts = (
        Counter(ngram for text in texts for ngram in extract_ngrams(text))
        for texts in (trusted, raw)
    )

    def get_probabilities(ngram) -> tuple[float, float]:
        """Return the n-gram's raw probability and its unnormalized trusted probability."""
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + 2**18)
        return raw_prob, raw_prob * (trusted_counts[ngram] + 3) / (
            trusted_counts.total() * raw_prob + 3
        )

    def compute_log_ratio(ngram) -> float:
        total = (
            sum(get_probabilities(seen)[1] for seen in raw_counts)
            + (2**18 - len(raw_counts)) * get_probabilities("unseen")[1]
        )
        return math.log(
            get_probabilities(ngram)[1] / total / get_probabilities(ngram)[0]
        )

    model = quality.fit(
        create_texts_df(spark, trusted), create_texts_df(spark, raw), settings=config
    )
    scores = [
        row.log_ratio
        for row in model.label(create_texts_df(spark, raw).coalesce(1)).collect()
    ]
    assert scores == pytest.approx(
        [fmean(map(compute_log_ratio, extract_ngrams(text))) for text in raw]
    )


def test_rules_at_boundary_values(spark, no_documents):
    def make_text(n_distinct: int, n_repeated: int) -> str:
        return " ".join([*map(str, range(n_distinct)), *["again"] * n_repeated])

    texts_df = create_texts_df(
        spark,
        [make_text(49, 0), make_text(50, 0), make_text(25, 25), make_text(25, 26)],
    )
    rows = quality.fit(no_documents, texts_df).label(texts_df).collect()
    assert [row.kept for row in rows] == [False, True, True, False]
    assert [row.log_ratio for row in rows] == pytest.approx([0] * 4)


def test_score_threshold_is_inclusive(spark):
    texts_df = create_texts_df(spark, [generate_text(0, 64)])
    log_ratios = np.full(1 << 14, -0.25)
    models = (
        quality.QualityFilter(
            quality.QualityConfig(min_log_ratio=threshold), log_ratios
        )
        for threshold in (-0.25, -0.2499)
    )
    assert [model.label(texts_df).first().kept for model in models] == [True, False]


def test_assessment_is_independent_of_block_size(monkeypatch):
    texts = pa.array(
        [text or "" for text in EDGE_CASE_TEXTS[:-1]] + [generate_text(0, 3000, "ab")]
    )
    assess = quality.QualityFilter(
        quality.QualityConfig(), np.random.default_rng(0).normal(size=1 << 14)
    )._assess
    expected = assess(texts).to_pylist()
    monkeypatch.setattr(words, "BLOCK_BYTES", 37)
    monkeypatch.setattr(quality, "_WINDOWS_AT_ONCE", 100)
    assert assess(texts).to_pylist() == list(map(pytest.approx, expected))


def test_handles_edge_case_rows(odd_documents):
    rows = (
        quality.fit(odd_documents.filter("doc_id = 20"), odd_documents)
        .label(odd_documents)
        .collect()
    )
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in rows] == [
        reference_metrics(row[1]) for row in EDGE_CASE_DOCUMENTS
    ]
    assert not any(row.kept for row in rows if row.base_failed)
    assert all(row.kept for row in rows if row.doc_id == 20)
    assert_colliding_columns_preserved(rows, "kept")


def test_empty_input_returns_empty_output(no_documents):
    assert quality.fit(no_documents, no_documents).label(no_documents).isEmpty()
