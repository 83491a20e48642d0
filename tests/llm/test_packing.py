import math
import zlib
from collections import defaultdict
from itertools import pairwise

import pytest
from hypothesis import given, settings, strategies

from tallybook.llm import packing, queries
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    pack_ids,
)
from tests.support import assert_same_rows, collect_by_key


def reference_pieces(token_ids: list[int], capacity: int) -> list[tuple]:
    """Return the index, start, length and packed token IDs of each piece."""
    boundaries = [0, *reversed(range(len(token_ids), 0, -capacity))]
    return [
        (piece, start, stop - start, pack_ids(token_ids[start:stop]))
        for piece, (start, stop) in enumerate(pairwise(boundaries))
    ]


def get_sequence_lengths(rows: list) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


@settings(deadline=None, database=None, derandomize=True)
@given(
    capacity=strategies.sampled_from([1, 7, 8, 100]),
    draws=strategies.lists(strategies.integers(0, 99)),
)
def test_segment_tree_finds_best_fit_bin(capacity, draws):
    packer = packing.BestFitPacker(capacity)
    bin_usage = defaultdict(int)
    for size in (1 + draw % capacity for draw in draws):
        expected_offset = max(
            (used for used in bin_usage.values() if used + size <= capacity), default=0
        )
        bin_id, offset = packer.place(size)
        assert offset == bin_usage[bin_id] == expected_offset
        bin_usage[bin_id] += size


def test_oversized_piece_raises():
    with pytest.raises(ValueError, match="cannot be packed"):
        packing.BestFitPacker(8).place(9)


def test_packs_full_corpus_with_minimal_padding(
    spark, corpus_dir, corpus_texts, tokenizers_ids
):
    rows = queries.packed_pieces(spark, corpus_dir).collect()
    expected = [
        (doc_id, *position, zlib.crc32(ids))
        for doc_id, text in corpus_texts.items()
        for *position, ids in reference_pieces([*tokenizers_ids(text), 0], 2048)
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    lengths = get_sequence_lengths(rows)
    assert max(lengths) <= 2048
    assert len(lengths) <= math.ceil(1.005 * sum(lengths) / 2048)


def test_long_pieces_are_placed_first(spark):
    pieces_df = spark.createDataFrame(
        enumerate([3, 3, 3, 7, 7, 7]), ["doc_id", "length"]
    ).selectExpr("*", "0 AS piece")
    assert get_sequence_lengths(packing.pack(pieces_df, capacity=10).collect()) == [
        10,
        10,
        10,
    ]


def test_skewed_key_is_distributed_across_shards(spark):
    pieces_df = spark.range(0, 30_000, 1, 30).selectExpr(
        "if(id % 3 = 0, 7, id) AS doc_id", "0 AS piece", "5 AS length"
    )
    shards_df = packing.pack(pieces_df, shard_pieces=3000).selectExpr(
        "shiftright(sequence_id, 32) AS shard"
    )
    assert (
        max(row["count"] for row in shards_df.groupBy("shard").count().collect()) < 5000
    )


def test_packs_edge_case_rows_across_multiple_shards(
    odd_documents, vocabulary, tokenizers_ids
):
    def split_and_pack(documents_df):
        return packing.pack(
            packing.split_documents(documents_df, vocabulary, 7, capacity=100),
            100,
            shard_pieces=150,
        )

    packed_df = split_and_pack(odd_documents)
    rows = packed_df.collect()
    expected = [
        (doc_id, *piece)
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
        for piece in reference_pieces([*tokenizers_ids(text), 7], 100)
    ]
    assert_same_rows(
        [(row.doc_id, row.piece, row.start, row.length, row.token_ids) for row in rows],
        expected,
    )
    assert max(get_sequence_lengths(rows)) == 100
    assert_colliding_columns_preserved(rows, "piece", "length")

    sequences = collect_by_key(packing.assemble_sequences(packed_df), "sequence_id")
    assert all(
        sequences[row.sequence_id].token_ids.startswith(row.token_ids, 4 * row.offset)
        for row in rows
    )
    layout_columns = ["doc_id", "piece", "sequence_id", "offset"]
    assert_same_rows(
        split_and_pack(odd_documents.repartition(5)).select(layout_columns),
        packed_df.select(layout_columns),
    )


def test_empty_input_returns_empty_output(no_documents, vocabulary):
    assert packing.assemble_sequences(
        packing.pack(packing.split_documents(no_documents, vocabulary, 0))
    ).isEmpty()
