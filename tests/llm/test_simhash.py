import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallybook.llm import queries, simhash
from tallybook.llm.anchors import find_spanning_edges
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    split_lowercase_words,
    generate_text,
)
from tests.support import assert_same_rows


def plain_fingerprint(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_groups(fingerprints: dict, max_distance: int = 3) -> dict:
    pairs = combinations(fingerprints.items(), 2)
    edges = (
        (src, dst)
        for (src, x), (dst, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, edges)


def group_by_spanning_links(
    spark, fingerprints: set[int], max_distance: int, tile_rows: int
) -> dict:
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    return find_connected_components(
        fingerprints, find_spanning_edges(df, max_distance, tile_rows).collect()
    )


def flip_bits(value: int, bits) -> int:
    """Flip the given bit positions and return the result as a signed 64-bit integer."""
    return ((value ^ sum(1 << bit for bit in bits)) + 2**63) % 2**64 - 2**63


def test_corpus_groups_match_all_pairs_reference(spark, corpus_dir, corpus_texts):
    fingerprints = {
        doc_id: plain_fingerprint(text) for doc_id, text in corpus_texts.items()
    }
    expected = [
        (key, f"{fingerprints[key]:016x}", root)
        for key, root in reference_groups(fingerprints).items()
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, corpus_dir), expected)


def test_links_all_pairs_within_hamming_distance_three(spark):
    rng = random.Random(0)
    differences = [
        bits for count in (1, 2, 3) for bits in combinations(range(64), count)
    ]
    pairs = [
        (flip_bits(value := rng.getrandbits(64), ()), flip_bits(value, bits))
        for bits in differences
    ]
    values = {value for pair in pairs for value in pair}
    assert group_by_spanning_links(spark, values, 3, 4096) == find_connected_components(
        values, pairs
    )


@pytest.mark.parametrize(
    ("max_distance", "tile_rows"), [(0, 4096), (1, 4096), (3, 4), (5, 16)]
)
@pytest.mark.side_by_side
def test_skewed_anchors_preserve_connected_components(spark, max_distance, tile_rows):
    rng = random.Random(max_distance)
    centres = [0, -1, rng.getrandbits(64)]
    values = {
        flip_bits(rng.choice(centres), rng.sample(range(64), rng.randint(1, 5)))
        for _ in range(400)
    }
    expected = reference_groups({value: value for value in values}, max_distance)
    assert group_by_spanning_links(spark, values, max_distance, tile_rows) == expected


@pytest.mark.usefixtures("large_table_plans")
def test_groups_transitive_edits_and_many_exact_duplicates(spark):
    words = generate_text(3, 1200).split()
    texts = [
        *(" ".join(words[start : start + 1000]) for start in range(120)),
        *[generate_text(4, 30)] * 60,
    ]
    random.Random(0).shuffle(texts)
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    expected = reference_groups(fingerprints)
    assert any(
        (fingerprints[key] ^ fingerprints[root]).bit_count() > 3
        for key, root in expected.items()
    )
    groups_df = simhash.find_near_duplicate_groups(
        spark.createDataFrame(enumerate(texts), ["doc_id", "text"])
    )
    assert_same_rows(groups_df.select("doc_id", "component_id"), expected.items())


@pytest.mark.parametrize("slice_bytes", [1, 4, 50])
def test_fingerprint_is_independent_of_slice_size(monkeypatch, slice_bytes):
    monkeypatch.setattr(simhash, "_SLICE_BYTES", slice_bytes)
    for text in EDGE_CASE_TEXTS[1:-1]:
        assert simhash._fingerprint(
            simhash.SimHashSettings(), text.encode()
        ) % 2**64 == plain_fingerprint(text)


def test_groups_and_deduplicates_edge_case_documents(odd_documents):
    rows = simhash.find_near_duplicate_groups(odd_documents).collect()
    fingerprints = [plain_fingerprint(text) for _, text, _ in EDGE_CASE_DOCUMENTS]
    roots = reference_groups(dict(enumerate(fingerprints)))
    expected = [
        (EDGE_CASE_DOCUMENTS[i][0], fingerprints[i], EDGE_CASE_DOCUMENTS[root][0])
        for i, root in roots.items()
    ]
    assert_same_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows],
        expected,
    )
    assert_colliding_columns_preserved(rows, "fingerprint")

    deduplicated_df = simhash.drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "lang"),
        [EDGE_CASE_DOCUMENTS[root] for root in set(roots.values())],
    )


def test_empty_input_returns_no_groups(no_documents):
    assert simhash.find_near_duplicate_groups(no_documents).isEmpty()
