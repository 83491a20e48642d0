import hashlib
import struct
import zlib
from dataclasses import replace
from itertools import chain, count

import numpy as np
import pytest

from tallybook.llm import queries, shards
from tallybook.llm.permutation import FeistelPermutation
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    pack_ids,
    unpacked,
    add_colliding_columns,
)
from tests.support import assert_same_rows

LAYOUT = shards.ShardLayout(pad_id=9, sequence_length=4, shard_slots=7)
SEQUENCES = [*([100 + i] * (1 + i % 4) for i in range(40)), [], [5], [5]]


def read_shard_bytes(folder) -> list[bytes]:
    return [path.read_bytes() for path in sorted(folder.glob("shard-*.bin"))]


@pytest.fixture(scope="module")
def sequences(spark):
    rows = [(pack_ids(ids) if ids else None,) for ids in SEQUENCES]
    return add_colliding_columns(spark.createDataFrame(rows, "token_ids binary"))


@pytest.fixture(scope="module")
def folder(sequences, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("shards")
    shards.write_shards(sequences, str(output_dir), LAYOUT)
    return output_dir


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    indices = np.arange(size)
    permutation = FeistelPermutation(size, "key")
    slots = permutation.forward(indices)
    assert sorted(slots) == list(indices) == list(permutation.backward(slots))


def test_permutation_is_uncorrelated_and_depends_on_key():
    indices = np.arange(20_000)
    slots_a, slots_b = (
        FeistelPermutation(10**12, key).forward(indices) for key in "ab"
    )
    assert (
        np.abs(
            np.corrcoef([indices, slots_a, slots_b, np.roll(slots_a, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )
    with pytest.raises(ValueError, match="only numbers"):
        FeistelPermutation(5, "a").forward(np.array([5]))


def reference_slot(index: int, size: int, key: str) -> int:
    """Apply the Feistel network to one index in pure Python, cycle-walking until the result is below ``size``."""
    half_modulus = next(2**bits for bits in count(1) if 4**bits >= size)
    left, right = divmod(index, half_modulus)
    for round_key in struct.unpack(
        "<8Q", hashlib.blake2b(key.encode(), digest_size=64).digest()
    ):
        mixed = (right + round_key) % 2**64
        for shift, multiplier in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            mixed = (mixed ^ mixed >> shift) * multiplier % 2**64
        left, right = right, left ^ mixed % half_modulus
    slot = right * half_modulus + left
    return slot if slot < size else reference_slot(slot, size, key)


@pytest.mark.parametrize("size", [1, 5, 64, 65, 10**12])
def test_permutation_matches_reference(size):
    indices = range(0, size, 1 + size // 70)
    slots = FeistelPermutation(size, "key").forward(np.array(indices))
    assert slots.tolist() == [reference_slot(index, size, "key") for index in indices]


def test_writes_each_sequence_to_its_slot(folder):
    order = sorted(
        range(len(SEQUENCES)),
        key=lambda index: reference_slot(index, len(SEQUENCES), LAYOUT.key),
    )
    slots = [pack_ids([*SEQUENCES[index], 9, 9, 9, 9][:4]) for index in order]
    assert read_shard_bytes(folder) == [
        b"".join(slots[start : start + 7]) for start in range(0, len(slots), 7)
    ]


def test_reader_resumes_from_any_slot(folder):
    reader = shards.ShardReader(str(folder))
    all_bytes = b"".join(read_shard_bytes(folder))
    for slot in range(len(SEQUENCES) + 2):
        assert (
            b"".join(block.tobytes() for block in reader.read(slot))
            == all_bytes[slot * LAYOUT.stride :]
        )


def test_index_maps_slots_to_source_rows(spark, folder):
    rows = shards.read_shards(spark, str(folder)).orderBy("sequence_number").collect()
    assert [unpacked(row.token_ids) for row in rows] == SEQUENCES
    assert all(
        (row.shard, row.byte_offset) == (row.slot // 7, row.slot % 7 * 16)
        for row in rows
    )
    assert_colliding_columns_preserved(rows, "slot", "shard")
    assert_same_rows(
        shards.read_shards(spark, str(folder), start_slot=30),
        [row for row in rows if row.slot >= 30],
    )


def test_shuffle_order_depends_only_on_key(sequences, folder, tmp_path):
    shards.write_shards(sequences.coalesce(2), str(tmp_path / "again"), LAYOUT, waves=1)
    shards.write_shards(
        sequences, str(tmp_path / "next"), replace(LAYOUT, key="epoch-1"), waves=1
    )
    assert (
        read_shard_bytes(tmp_path / "again")
        == read_shard_bytes(folder)
        != read_shard_bytes(tmp_path / "next")
    )


def test_write_raises_instead_of_overwriting_or_truncating(sequences, folder, tmp_path):
    with pytest.raises(FileExistsError):
        shards.write_shards(sequences, str(folder), LAYOUT)
    with pytest.raises(Exception, match="does not fit slots of 3"):
        shards.write_shards(
            sequences,
            str(tmp_path),
            replace(LAYOUT, sequence_length=3, shard_slots=100),
        )
    assert not (tmp_path / shards.MANIFEST).exists()
    assert read_shard_bytes(tmp_path) == []


def test_edge_case_documents_round_trip(
    spark, odd_documents, vocabulary, tokenizers_ids, tmp_path
):
    eos_id = vocabulary.size
    layout = shards.ShardLayout(
        pad_id=eos_id, sequence_length=64, id_type="<u2", shard_slots=1500
    )
    shards.write_shards(
        shards.concatenate_documents(odd_documents, vocabulary, eos_id, layout),
        str(tmp_path),
        layout,
    )
    rows = shards.read_shards(spark, str(tmp_path)).orderBy("sequence_number").collect()
    documents = [
        (doc_id, [*tokenizers_ids(text), eos_id])
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    documents.sort(
        key=lambda row: (row[0] is not None, row[0], np.array(row[1], "<u2").tobytes())
    )
    expected = [
        (doc_index, token)
        for doc_index, (_, ids) in enumerate(documents)
        for token in ids
    ]
    start = 0
    for row in rows:
        doc_indices, ids = zip(*expected[start : start + row.n_tokens])
        assert unpacked(row.token_ids, "<u2") == list(ids)
        assert row.doc_ids == [
            documents[doc_index][0] for doc_index in sorted(set(doc_indices))
        ]
        start += row.n_tokens
    assert start == len(expected)


def test_sequences_do_not_depend_on_partitioning(
    odd_documents, vocabulary, session_settings
):
    def build_sequences(num_partitions: int):
        session_settings({"spark.sql.shuffle.partitions": str(num_partitions)})
        return shards.concatenate_documents(
            odd_documents.repartition(num_partitions),
            vocabulary,
            0,
            layout,
            stream_documents=3,
        )

    layout = shards.ShardLayout(pad_id=0)
    assert build_sequences(2).collect() == build_sequences(5).collect()


def test_writes_full_corpus(
    spark, corpus_dir, corpus_texts, vocabulary, tokenizers_ids
):
    rows = (
        queries.training_shards(spark, corpus_dir).orderBy("sequence_number").collect()
    )
    doc_ids = list(dict.fromkeys(chain.from_iterable(row.doc_ids for row in rows)))
    assert sorted(doc_ids) == sorted(corpus_texts)
    assert sorted(row.slot for row in rows) == list(range(len(rows)))
    ids = np.array(
        [
            token
            for doc_id in doc_ids
            for token in [*tokenizers_ids(corpus_texts[doc_id]), vocabulary.size]
        ],
        "<u2",
    )
    expected_sequences = np.split(ids, np.cumsum([row.n_tokens for row in rows])[:-1])
    assert [row.ids_crc32 for row in rows] == list(map(zlib.crc32, expected_sequences))


def test_empty_input_writes_no_shards(spark, no_documents, vocabulary, tmp_path):
    empty_df = shards.concatenate_documents(no_documents, vocabulary, 0, LAYOUT)
    assert shards.write_shards(empty_df, str(tmp_path), LAYOUT).slots == 0
    assert shards.read_shards(spark, str(tmp_path)).isEmpty()
