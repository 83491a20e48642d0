from itertools import pairwise
from pathlib import Path
from statistics import fmean
from unittest.mock import patch

import numpy as np
import pytest

import corpus_pipeline
from tallybook.llm import packing, shards
from tallybook.storage.publishing import Publisher
from tallybook.storage.scratch import get_shared_folder
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    generate_text,
    read_table_rows,
    unpacked,
)
from tests.llm.test_packing import reference_pieces, get_sequence_lengths
from tests.llm.test_quality import reference_metrics
from tests.llm.test_simhash import plain_fingerprint, reference_groups
from tests.support import assert_same_rows, collect_by_key

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def published(spark, corpus_dir, tmp_path_factory) -> dict[str, str]:
    """Return the output paths of a run that failed in its last stage and was restarted."""
    output_dir = str(tmp_path_factory.mktemp("corpus"))
    existing_names = get_shared_folder(spark).names()
    with patch.object(packing, "pack", side_effect=OSError), pytest.raises(OSError):
        corpus_pipeline.run(spark, corpus_dir, output_dir)
    corpus_pipeline.run(spark, corpus_dir, output_dir)
    assert all(
        name in existing_names or name.startswith("code-")
        for name in get_shared_folder(spark).names()
    )
    return Publisher(spark, output_dir).current()


def test_failed_run_resumes_after_last_completed_stage(published):
    run_numbers = [
        Path(published[name]).parent.name[-1]
        for name in (*STAGES, corpus_pipeline.SHARDS_DIR)
    ]
    assert run_numbers == ["1", "1", "1", "2", "2"]


def test_shards_decode_to_deduplicated_texts(spark, published, vocabulary):
    sequences = collect_by_key(
        shards.read_shards(spark, published[corpus_pipeline.SHARDS_DIR]), "sequence_id"
    )
    ids_by_doc = {}
    for piece in (
        spark.read.parquet(published["best_fit_packing"]).orderBy("piece").collect()
    ):
        stored_ids = unpacked(sequences[piece.sequence_id].token_ids, "<u2")
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            stored_ids[piece.offset :][: piece.length]
        )
    texts = (
        vocabulary.decode(np.array(ids), np.array([0, len(ids) - 1]))[0].as_py()
        for ids in ids_by_doc.values()
    )
    deduplicated_df = spark.read.parquet(published["simhash_near_dedup"]).selectExpr(
        "doc_id", "binary(text)"
    )
    assert_same_rows(deduplicated_df, zip(ids_by_doc, texts))


def test_each_stage_consumes_previous_stage_output(
    spark, corpus_dir, corpus_texts, tokenizers_ids, published
):
    pieces = spark.read.parquet(published["best_fit_packing"]).collect()
    paths = [
        f"{corpus_dir}/documents.parquet",
        *(published[name] for name in list(STAGES)[:-1]),
    ]
    tables = [set(spark.read.parquet(path).collect()) for path in paths]
    assert all(downstream <= upstream for upstream, downstream in pairwise(tables))
    _, _, filtered_texts, deduplicated_texts = (
        {row.doc_id: row.text for row in table} for table in tables
    )

    labels = [
        row
        for row in read_table_rows(corpus_dir, "labels")
        if not reference_metrics(corpus_texts[row["doc_id"]])[-1]
    ]
    for label in (0, 1):
        assert (
            fmean(
                (row["doc_id"] in filtered_texts) == label
                for row in labels
                if row["quality"] == label
            )
            >= 0.98
        )
    assert not any(reference_metrics(text)[-1] for text in filtered_texts.values())

    canonical_ids = reference_groups(
        {doc_id: plain_fingerprint(text) for doc_id, text in filtered_texts.items()}
    )
    assert set(deduplicated_texts) == set(canonical_ids.values()) < set(filtered_texts)
    assert {row.doc_id for row in pieces} == set(deduplicated_texts)
    assert sum(get_sequence_lengths(pieces)) == sum(
        1 + len(tokenizers_ids(text)) for text in deduplicated_texts.values()
    )


def test_drops_texts_in_unknown_languages(spark, corpus_dir):
    # The extra texts are synthetic test data.
    extra_rows = [
        (-1, None),
        (-2, "12 34 !"),
        (-3, "Καλημέρα σε όλους τους φίλους μας " * 20),
    ]
    unknown_language_df = spark.createDataFrame(extra_rows, "doc_id long, text string")
    documents_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").unionByName(
        unknown_language_df, allowMissingColumns=True
    )
    retained_ids = [
        row.doc_id
        for row in STAGES["language_id"](spark, documents_df, corpus_dir).collect()
    ]
    assert min(retained_ids) >= 0
    assert len(retained_ids) >= 0.98 * documents_df.count()


def test_corpus_without_language_labels_requires_examples(
    spark, small_extract, tmp_path
):
    labelled_df = spark.read.parquet(f"{small_extract}/documents.parquet")
    unlabelled_df = labelled_df.selectExpr("doc_id", "text", "string(NULL) AS lang")
    unlabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(ValueError, match="no document is labelled"):
        corpus_pipeline.run(spark, str(tmp_path))

    def get_retained_ids(documents_df, **options):
        return STAGES["language_id"](
            spark, documents_df, small_extract, **options
        ).select("doc_id")

    assert_same_rows(
        get_retained_ids(unlabelled_df, examples=labelled_df),
        get_retained_ids(labelled_df),
    )
    assert_same_rows(
        get_retained_ids(unlabelled_df),
        [row[:1] for row in labelled_df.collect() if any(map(str.isalpha, row.text))],
    )


@pytest.mark.parametrize("name", STAGES)
@pytest.mark.side_by_side
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_dir, odd_documents, no_documents, tokenizers_ids, name
):
    assert STAGES[name](spark, no_documents, corpus_dir).collect() == []
    result_df = STAGES[name](spark, odd_documents, corpus_dir)
    rows = result_df.collect()
    if name == "best_fit_packing":
        doc_pieces = (
            (doc_id, reference_pieces([*tokenizers_ids(text), 0], 2048))
            for doc_id, text, _ in EDGE_CASE_DOCUMENTS
        )
        expected = [
            (doc_id, *position, *unpacked(ids))
            for doc_id, pieces in doc_pieces
            for *position, ids in pieces
        ]
        assert_same_rows(
            [(*row[:4], *unpacked(row.token_ids, "<u2")) for row in rows], expected
        )
        return

    # Labelled texts and those in the same synthetic language pass the language filter.
    # Only the latter are long and varied enough to pass the quality rules.
    same_language_texts = [
        EDGE_CASE_TEXTS[-1],
        generate_text(1, 60),
        generate_text(2, 60),
    ]
    canonical_indices = reference_groups(
        {
            index: plain_fingerprint(row[1])
            for index, row in enumerate(EDGE_CASE_DOCUMENTS)
        }
    )
    expected = {
        "language_id": [
            row
            for row in EDGE_CASE_DOCUMENTS
            if row[1] in (*EDGE_CASE_TEXTS[3::3], *same_language_texts)
        ],
        "quality_rules": [
            row for row in EDGE_CASE_DOCUMENTS if row[1] in same_language_texts
        ],
        "simhash_near_dedup": [
            EDGE_CASE_DOCUMENTS[index] for index in set(canonical_indices.values())
        ],
    }
    assert_same_rows([row[:3] for row in rows], expected[name])
    assert result_df.columns == odd_documents.columns
    assert_colliding_columns_preserved(rows)
