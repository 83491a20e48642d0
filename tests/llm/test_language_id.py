import math
import zlib
from collections import defaultdict
from statistics import fmean, median_low

import numpy as np
import pyarrow as pa
import pytest
import regex

from tallybook.llm import language_id, queries
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    generate_text,
    read_table_rows,
)

# Synthetic languages. The second uses two scripts, which a single centroid could not cover.
LANGUAGE_ALPHABETS = [("aa", "etaoinshr"), ("bb", "kwzyuj"), ("bb", "абвгде")]


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (generate_text(seed, 20 + seed, alphabet), language)
        for language, alphabet in LANGUAGE_ALPHABETS
        for seed in range(40)
    ]
    return spark.createDataFrame(
        [*rows, ("unlabelled", None), ("123", "cc"), (None, "cc")], ["text", "lang"]
    )


@pytest.fixture(scope="module")
def identifier(examples):
    return language_id.fit(examples)


def identify_languages(spark, model, texts: list[str]) -> list:
    return model.label(
        spark.createDataFrame([(text,) for text in texts], ["text"])
    ).collect()


def test_predicts_language_of_held_out_documents(spark, corpus_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(corpus_dir, "documents")
    }
    rows = queries.document_languages(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        fmean(row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out)
        >= 0.98
    )
    assert fmean(row.rejected for row in rows) <= 0.01


def test_identifies_known_scripts_and_rejects_unknown_script(spark, identifier):
    *known_rows, unknown_row = identify_languages(
        spark,
        identifier,
        [
            generate_text(99, 50, alphabet)
            for _, alphabet in [*LANGUAGE_ALPHABETS, (0, "αβγδ")]
        ],
    )
    assert [(row.lang_pred, row.rejected) for row in known_rows] == [
        (language, False) for language, _ in LANGUAGE_ALPHABETS
    ]
    assert set(identifier.languages) == {"aa", "bb"}
    assert unknown_row.rejected
    assert unknown_row.score < 0.2 < 0.6 < min(row.score for row in known_rows)


def plain_counts(text: str) -> tuple[np.ndarray, int]:
    """Return a text's hashed n-gram counts and normalized length, using a per-character reference implementation."""
    normalized = regex.sub(r"[^\p{L}\p{M}]+", " ", f" {text} ").lower()
    counts = np.zeros(1 << 14)
    for start in range(len(normalized)):
        ngram_hash = 0
        for char in normalized[start : start + 3]:
            ngram_hash = (
                ((ngram_hash ^ ngram_hash >> 15) + ord(char)) * 0x9E3779B1 % 2**32
            )
            counts[ngram_hash >> 18] += 1
    return counts, len(normalized)


def test_weights_similarities_and_rejections_match_reference(
    spark, examples, identifier
):
    training_features = [
        plain_counts(row.text) for row in examples.collect() if row.lang in ("aa", "bb")
    ]
    idf = 1 + np.log(
        (1 + len(training_features))
        / (1 + sum(counts > 0 for counts, _ in training_features))
    )

    def find_nearest_centroid(counts: np.ndarray) -> tuple[float, str]:
        vector = np.sqrt(counts) * idf
        return max(
            zip(
                identifier.centroids @ vector / np.linalg.norm(vector),
                identifier.languages,
            )
        )

    length_buckets = defaultdict(list)
    for counts, length in training_features:
        length_buckets[int(math.log2(length))].append(find_nearest_centroid(counts)[0])
    midpoints, medians = zip(
        (-0.5, 0),
        *(
            (bucket + 0.5, median_low(length_buckets[bucket]))
            for bucket in sorted(length_buckets)
        ),
    )
    texts = [
        f"{generate_text(7, 30)}, {generate_text(8, num_foreign_words, 'αβγδ')}!"
        for num_foreign_words in (0, 10, 40, 400)
    ] + [generate_text(9, 40, "KWZ")]
    rows = identify_languages(spark, identifier, texts)
    for row, (counts, length) in zip(rows, map(plain_counts, texts)):
        similarity, language = find_nearest_centroid(counts)
        is_rejected = similarity < np.interp(math.log2(length), midpoints, medians) / 2
        assert (row.lang_pred, row.score, row.rejected) == (
            language,
            pytest.approx(similarity, abs=1e-5),
            is_rejected,
        )
    assert {row.rejected for row in rows} == {False, True}


def test_breaks_ties_alphabetically(spark):
    tied_model = language_id.fit(
        spark.createDataFrame([("ab", "zz"), ("ab", "mm")], ["text", "lang"])
    )
    assert identify_languages(spark, tied_model, ["ab"])[0].lang_pred == "mm"


@pytest.mark.parametrize("slice_bytes", [1, 2, 7, 1000])
def test_ngram_counts_are_independent_of_chunk_size(monkeypatch, slice_bytes):
    monkeypatch.setattr(language_id, "_CHUNK_BYTES", slice_bytes)
    for text in EDGE_CASE_TEXTS[1:10]:
        [counts], [length] = language_id._ngram_counts(
            pa.array([text]), language_id.LanguageIdConfig()
        )
        assert (counts.tolist(), length) == (
            plain_counts(text)[0].tolist(),
            plain_counts(text)[1],
        )


def test_does_not_truncate_long_text(spark, identifier):
    [row] = identify_languages(
        spark,
        identifier,
        [generate_text(0, 500) + " " + generate_text(0, 20_000, "kwzyuj")],
    )
    assert row.lang_pred == "bb"


def test_similarity_is_independent_of_case_punctuation_and_batching(identifier):
    texts = ["a", "the toast", "THE,  toast! 12", "", "kwz"]
    _, similarities, _ = identifier.nearest(pa.array(texts))
    assert similarities == pytest.approx(
        [identifier.nearest(pa.array([text]))[1][0] for text in texts], abs=1e-6
    )
    assert similarities[1] == pytest.approx(similarities[2])


def test_model_is_independent_of_partitioning(examples):
    config = language_id.LanguageIdConfig(sample_size=10)
    model_a, model_b = (
        language_id.fit(examples.repartition(num_partitions), settings=config)
        for num_partitions in (1, 5)
    )
    assert np.array_equal(model_a.centroids, model_b.centroids)
    assert np.array_equal(model_a.usual_cosines, model_b.usual_cosines)


def test_handles_edge_case_rows(odd_documents):
    rows = language_id.fit(odd_documents).label(odd_documents).collect()
    assert [row[:3] for row in rows] == EDGE_CASE_DOCUMENTS
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred == "en" and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    assert_colliding_columns_preserved(rows, "score")


def test_untrained_model_labels_all_texts_undetermined(odd_documents, no_documents):
    untrained_model = language_id.fit(no_documents)
    assert {row[-3:] for row in untrained_model.label(odd_documents).collect()} == {
        ("und", 0, True)
    }
    assert untrained_model.label(no_documents).isEmpty()


def test_raises_when_max_languages_is_exceeded(examples):
    with pytest.raises(ValueError, match="max_languages"):
        language_id.fit(
            examples, settings=language_id.LanguageIdConfig(max_languages=1)
        )
