import math
import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import pytest

from tallybook.llm import queries, resampling, selection
from tallybook.storage.scratch import stage
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows

OUTPUT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def reference_ranks(
    documents: list[tuple], targets: list, percent: int = 5, min_words: int = 20
) -> list[tuple]:
    """Compute the expected ranks by materializing every n-gram and fully sorting the documents."""

    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text: str | None) -> list[int]:
        tokens = tokenize(text)
        ngrams = (
            tokens[start : start + size]
            for size in (1, 2, 3)
            for start in range(len(tokens) - size + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % 10_000 for ngram in ngrams]

    features = [hash_ngrams(text) for _, text in documents]
    raw_counts, target_counts = (
        Counter(n for buckets in dataset for n in buckets)
        for dataset in (features, map(hash_ngrams, targets))
    )
    raw_total = raw_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = (
        (target_counts[n] + 1) * raw_total / ((raw_counts[n] + 1) * target_total)
        for n in range(10_000)
    )
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    rows = []
    for (doc_id, _), buckets in zip(documents, features):
        id_hash = int(
            sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8],
            16,
        )
        weight = sum(log_ratios[n] for n in buckets)
        rows.append(
            (
                doc_id,
                len(buckets),
                weight,
                weight
                + math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32))),
            )
        )
    eligible = [
        n for n, (_, text) in enumerate(documents) if len(tokenize(text)) >= min_words
    ]
    eligible.sort(key=lambda n: (-rows[n][3], rows[n][0] is None, rows[n][0]))
    ranks = {
        n: rank for rank, n in enumerate(eligible[: percent * len(eligible) // 100], 1)
    }
    return [(*row, ranks.get(n)) for n, row in enumerate(rows)]


def test_corpus_ranks_match_reference(spark, corpus_dir, corpus_texts):
    targets = [row["text"] for row in read_table_rows(corpus_dir, "benchmark")]
    expected = reference_ranks(list(corpus_texts.items()), targets)
    assert_same_rows(
        queries.importance_ranks(spark, corpus_dir).select(*OUTPUT_COLUMNS), expected
    )


@pytest.mark.parametrize(("percent", "min_words"), [(0, 20), (30, 20), (100, 0)])
@pytest.mark.side_by_side
def test_handles_edge_case_rows_with_cutoff_between_duplicates(
    odd_documents, percent, min_words
):
    config = resampling.ResamplingConfig(percent=percent, min_words=min_words)
    ranked_df = resampling.fit(
        odd_documents.filter("doc_id = 20"), odd_documents, settings=config
    ).rank(odd_documents)
    targets = [text for doc_id, text, _ in EDGE_CASE_DOCUMENTS if doc_id == 20]
    expected = reference_ranks(
        [row[:2] for row in EDGE_CASE_DOCUMENTS], targets, percent, min_words
    )
    assert_same_rows(ranked_df.select(*OUTPUT_COLUMNS), expected)
    assert_colliding_columns_preserved(ranked_df.collect(), "score")


def test_ties_at_cutoff_prefer_smaller_doc_id(spark, no_documents):
    documents = [(doc_id, "") for doc_id in range(2000, -2000, -1)]
    expected = reference_ranks(documents, [], percent=100, min_words=0)
    scores = sorted((row[3] for row in expected), reverse=True)
    percent = next(
        pct for pct in range(1, 100) if scores[40 * pct - 1] == scores[40 * pct]
    )
    resampler = resampling.fit(
        no_documents,
        no_documents,
        settings=resampling.ResamplingConfig(percent=percent, min_words=0),
    )
    ranked_df = resampler.rank(
        spark.createDataFrame(documents, "doc_id long, text string")
    )
    assert_same_rows(
        ranked_df.select(*OUTPUT_COLUMNS),
        reference_ranks(documents, [], percent, min_words=0),
    )


def test_sample_matches_target_distribution_and_preserves_text(spark):
    texts = [
        generate_text(seed, 40, "kwz" if seed % 10 else "eta") for seed in range(200)
    ]
    documents_df = spark.createDataFrame(enumerate(texts), ["doc_id", "text"])
    target_df = spark.createDataFrame([(generate_text(-1, 20_000, "eta"),)], ["text"])
    sampled_rows = (
        resampling.fit(target_df, documents_df)
        .resample(documents_df)
        .orderBy("rank")
        .collect()
    )
    assert [row.rank for row in sampled_rows] == list(range(1, 11))
    assert all(
        row.doc_id % 10 == 0 and row.text == texts[row.doc_id] for row in sampled_rows
    )


def test_empty_input_gives_empty_output_and_zero_weights(odd_documents, no_documents):
    untrained = resampling.fit(no_documents, no_documents)
    assert untrained.rank(no_documents).isEmpty()
    assert {row.weight for row in untrained.rank(odd_documents).collect()} == {0}


@pytest.mark.parametrize(
    ("first", "k"),
    [("id", 1), ("-id", 700), ("if(id % 3 = 0, 7, hash(id) % 20)", 1500)],
)
@pytest.mark.side_by_side
def test_selection_finds_kth_key_and_prunes_a_quarter_per_pivot(spark, first, k):
    skewed_df = spark.range(0, 1700, numPartitions=1).union(
        spark.range(1700, 2000, numPartitions=6)
    )
    keys_df = stage(
        skewed_df.selectExpr(f"bigint({first}) AS first", "id % 2 AS second"), "keys"
    )
    steps = list(selection.steps(keys_df, k))
    assert steps[-1].pivot == sorted(keys_df.collect())[k - 1]
    assert all(
        current.remaining <= 0.75 * previous.remaining
        for previous, current in pairwise(steps)
    )


def test_kth_smallest_raises_when_k_exceeds_row_count(spark):
    with pytest.raises(ValueError, match="no key number 4 among 3"):
        selection.kth_smallest(spark.range(3), 4)
