"""Tests for the toxicity classifier. All insults and groups in this file are fictional."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations, groupby
from statistics import fmean

import numpy as np
import pytest
import xxhash

from tallybook.llm import corpus, queries, toxicity
from tallybook.llm.factorization import FactorizationMachine, TrainingConfig
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support import assert_same_rows


def generate_comments(spark, seed: int, count: int):
    """Generate comments whose label depends on a word-group interaction, so no single word is predictive."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        word, group = rng.randrange(2), rng.randrange(2)
        filler = (generate_text(rng.random(), 8) for _ in range(2))
        template = (
            "{} " + ("Grumbly", "shiny")[word] + " {} " + ("elves", "dwarves!")[group]
        )
        rows.append((template.format(*filler), int(word == group)))
    return spark.createDataFrame(rows, "text string, toxic int")


def reference_probability(parameters: np.ndarray, values: np.ndarray) -> float:
    pairs = combinations(range(len(values)), 2)
    interactions = sum(
        values[i] * values[j] * parameters[i, 1:] @ parameters[j, 1:] for i, j in pairs
    )
    return 1 / (
        1 + math.exp(-(parameters[-1, 0] + values @ parameters[:-1, 0] + interactions))
    )


def random_model() -> toxicity.ToxicityModel:
    """Build a random model with few hash slots to force collisions. Half of the slots map to features."""
    rng = np.random.default_rng(1)
    feature_indices = np.where(np.arange(16) % 2, -1, np.arange(16) // 2)
    extractor = toxicity.FeatureExtractor(
        toxicity.FeatureSettings(slot_bits=4), feature_indices, rng.random(8)
    )
    return toxicity.ToxicityModel(
        extractor, FactorizationMachine(rng.normal(0, 0.2, (9, 4)))
    )


def reference_score(model: toxicity.ToxicityModel, text: str | None) -> float:
    """Score a text by brute force, counting every word and stem and summing each feature interaction."""
    words = [
        word.lower() for word in re.findall(r"[0-9A-Za-z\x80-\U0010FFFF]+", text or "")
    ]
    terms = (term for word in words for term in enumerate((word, word[:4], word[:6])))
    slots = [
        xxhash.xxh3_64_intdigest(term.encode(), kind) >> 60 for kind, term in terms
    ]
    counts = Counter(model.features.numbers[slot] for slot in slots)
    rates = [
        100 * counts[index] / (len(words) + 100)
        for index in range(len(model.features.scales))
    ]
    return reference_probability(
        model.machine.parameters, np.log1p(rates) * model.features.scales
    )


def test_document_scores_match_reference(odd_documents):
    model = random_model()
    scores = [row.score for row in model.label(odd_documents).collect()]
    assert scores == pytest.approx(
        [reference_score(model, text) for _, text, _ in EDGE_CASE_DOCUMENTS]
    )


def test_passages_merge_consecutive_windows_that_reach_threshold(odd_documents):
    def score_windows(words: list[str]) -> list[tuple[int, float]]:
        offsets = range(0, max(len(words) - 10, bool(words)), 10)
        return [
            (offset, reference_score(model, " ".join(words[offset : offset + 20])))
            for offset in offsets
        ]

    model = random_model()
    threshold = fmean(
        score for _, score in score_windows(split_words(generate_text(3, 500)))
    )
    rows = odd_documents.select(
        "text", model.passages(words=20, threshold=threshold)
    ).collect()
    assert max(len(passages) for _, passages in rows) > 100
    for text, passages in rows:
        words = split_words(text)
        runs = [
            list(run)
            for flagged, run in groupby(
                score_windows(words), lambda window: window[1] >= threshold
            )
            if flagged
        ]
        actual = [
            split_words(text[start : start + length]) for start, length, _ in passages
        ]
        assert actual == [words[run[0][0] : run[-1][0] + 20] for run in runs]
        assert [passage.score for passage in passages] == pytest.approx(
            [max(score for _, score in run) for run in runs]
        )


def test_detects_toxic_passage_in_mostly_clean_document(spark, no_documents):
    def generate_toxic_text(seed: int) -> str:
        return " grumbly elves ".join(
            generate_text(4 * seed + part, 10) for part in range(4)
        )

    examples = [(generate_toxic_text(seed), 1) for seed in range(60)] + [
        (generate_text(-seed, 46), 0) for seed in range(1000, 1240)
    ]
    model = toxicity.fit(spark.createDataFrame(examples, "text string, toxic int"))
    text = f"é🙁 {generate_text(5000, 20_000)} {generate_toxic_text(100)} {generate_toxic_text(101)} {generate_text(5001, 20_000)}"
    row = (
        spark.createDataFrame([(text,)], "text string")
        .select(model.assess(), model.passages(words=50))
        .first()
    )
    (_, predicted), [(start, length, _)] = row
    assert not predicted
    assert text[start : start + length].count("grumbly") == 6 and length < 1500
    assert no_documents.select(model.passages()).collect() == []


def test_factorization_machine_matches_reference_and_numeric_gradient():
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.5, (7, 4))
    values = rng.random((5, 6))
    labels = np.array([1, 0, 0, 1, 0])

    def log_loss(step: np.ndarray) -> float:
        return -fmean(
            math.log(abs(1 - y - reference_probability(parameters + step, x)))
            for x, y in zip(values, labels)
        )

    model = FactorizationMachine(parameters)
    steps = 1e-6 * np.eye(parameters.size).reshape(-1, *parameters.shape)
    assert model.probabilities(values) == pytest.approx(
        [reference_probability(parameters, row) for row in values]
    )
    numeric_gradient = [(log_loss(step) - log_loss(-step)) / 2e-6 for step in steps]
    assert model.gradient(values, labels).ravel() == pytest.approx(
        numeric_gradient, abs=1e-6
    )


@pytest.mark.parametrize(
    ("factors", "lowest", "highest"), [(8, 0.98, 1), (0, 0.3, 0.7)]
)
@pytest.mark.side_by_side
def test_latent_factors_learn_interactions_that_linear_weights_miss(
    spark, factors, lowest, highest
):
    settings = toxicity.FeatureSettings(
        training=TrainingConfig(factors=factors, share_examples=500)
    )
    rows = (
        toxicity.fit(generate_comments(spark, 0, 1500), settings=settings)
        .label(generate_comments(spark, 1, 300))
        .collect()
    )
    assert lowest <= fmean(row.predicted == row.toxic for row in rows) <= highest


def test_holdout_has_high_recall_and_low_false_positive_rate(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert (
        len({row.doc_id for row in rows})
        == len(rows)
        == corpus.read_table(spark, data_dir, "documents").count()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    clean, toxic = (
        [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert fmean(clean) <= 0.01
    assert fmean(toxic) >= 0.85


def test_holdout_labels_do_not_leak_into_training(spark, small_extract, tmp_path):
    labels_df = corpus.read_table(spark, small_extract, "labels")
    flipped_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_extract}/documents.parquet")
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, small_extract),
    )


def test_model_is_invariant_to_duplicates_and_partitioning(spark):
    examples_df = generate_comments(spark, 0, 60)
    settings = toxicity.FeatureSettings(
        training=TrainingConfig(share_examples=25, min_steps=20)
    )
    duplicated_df = examples_df.union(
        spark.createDataFrame([examples_df.first()] * 30, examples_df.schema)
    ).repartition(5)
    expected, actual = (
        toxicity.fit(df, settings=settings).machine.parameters
        for df in (examples_df, duplicated_df)
    )
    assert np.array_equal(expected, actual)


def test_labels_edge_case_documents(odd_documents):
    labelled_df = odd_documents.selectExpr("*", "doc_id = 20 AS toxic")
    rows = toxicity.fit(labelled_df).label(odd_documents).collect()
    assert [row[:3] for row in rows] == EDGE_CASE_DOCUMENTS
    assert [row.predicted for row in rows] == [
        text in (generate_text(1, 60), generate_text(2, 60))
        for _, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert all(0 <= row.score <= 1 for row in rows)
    assert rows[0].score == rows[1].score == rows[2].score
    assert_colliding_columns_preserved(rows, "score")


def test_untrained_model_predicts_non_toxic(odd_documents, no_documents):
    untrained_model = toxicity.fit(
        odd_documents.selectExpr("text", "int(NULL) AS toxic")
    )
    assert_same_rows(
        untrained_model.label(odd_documents).select("score", "predicted").distinct(),
        [(1 / 3, 0)],
    )
    assert untrained_model.label(no_documents).isEmpty()
