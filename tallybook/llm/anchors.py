"""Hamming-distance similarity join on 64-bit fingerprints, using the anchor points algorithm.

The anchors form a covering code. Each fingerprint is indexed under its nearest anchor (a *resident* row) and
*probes* every anchor within the covering radius plus the threshold. By the triangle inequality it probes the home
anchor of each near-duplicate, so comparing residents with probes finds every matching pair (Afrati et al.,
"Fuzzy Joins Using MapReduce", 2012).

A code on all 64 bits would need about 10,000 probes per fingerprint at a threshold of 3. But two fingerprints
within 3 bits are within 1 bit on one of their halves. So each half is covered separately, at half the threshold,
by the perfect Hamming code of length 31 and radius 1. This gives 2 x 2**26 anchors and about 31 probes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from tallybook.llm.arrays import concat_ranges, slices_by_size
from tallybook.llm.tasks import Batches, map_batches
from tallybook.operators.constants import nested_literal
from tallybook.operators.joins import lookup
from tallybook.storage.scratch import stage

MAX_DISTANCE = 7

_CHECK_BITS = 5
_CODE_LENGTH = 2**_CHECK_BITS - 1
_COVERING_RADIUS = 1
_SAMPLES_PER_TILE = 128
_PAIR_BATCH_SIZE = 1 << 18


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, rows_per_tile: int
) -> DataFrame:
    """Return edges with the same connected components as all ``fingerprint`` pairs within ``max_distance`` bits.

    Each task emits a spanning forest of the matches it finds, so a large cluster of near-duplicates does not produce
    all its pairs. No task compares more than about ``rows_per_tile`` residents and probes of one anchor.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    tiles = (
        _assign_tiles(fingerprints, max_distance // 2, rows_per_tile)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return map_batches(
        tiles,
        partial(_build_spanning_forests, max_distance),
        "fingerprint long, other long",
    )


def _assign_anchors(fingerprints: DataFrame, threshold: int) -> DataFrame:
    """Return one row per ``fingerprint`` and probed ``anchor``, plus an ``is_resident`` row for each home anchor.

    The anchors near a word are found by XORing it with each error pattern of its syndrome.
    """
    halves = array(
        *(
            shiftright("fingerprint", shift).bitwiseAND(2**_CODE_LENGTH - 1)
            for shift in (0, 32)
        )
    )
    words = fingerprints.select("fingerprint", posexplode(halves).alias("half", "word"))
    syndrome = lit(0)
    for check_bit in range(_CHECK_BITS):
        parity_mask = sum(
            1 << bit for bit in range(_CODE_LENGTH) if (bit + 1) >> check_bit & 1
        )
        syndrome += bit_count(col("word").bitwiseAND(parity_mask)) % 2 * 2**check_bit
    patterns = nested_literal(
        [[errors[0], *errors] for errors in _error_patterns(threshold)],
        "array<array<long>>",
    )
    return words.select(
        "*", posexplode(patterns[syndrome]).alias("place", "error")
    ).select(
        "fingerprint",
        (col("word").bitwiseXOR(col("error")) * 2 + col("half")).alias("anchor"),
        (col("place") == 0).alias("is_resident"),
    )


def _error_patterns(threshold: int) -> list[list[int]]:
    """Return each syndrome's error patterns by ascending Hamming weight, up to covering radius + ``threshold``."""
    patterns: list[list[int]] = [[] for _ in range(_CODE_LENGTH + 1)]
    for weight in range(_COVERING_RADIUS + threshold + 1):
        for positions in combinations(range(1, _CODE_LENGTH + 1), weight):
            patterns[reduce(xor, positions, 0)].append(
                sum(1 << position - 1 for position in positions)
            )
    return patterns


def _assign_tiles(
    fingerprints: DataFrame, threshold: int, rows_per_tile: int
) -> DataFrame:
    """Return resident and probe rows keyed by ``tile``. Each anchor is one tile unless it is a hot key.

    A hot anchor is salted into a grid. Residents are hashed to a row and replicated across columns, and probes the
    reverse, so each pair still shares exactly one tile. Hot anchors are detected by sampling, which affects only
    where a pair is compared, never whether it is.
    """
    sample_modulus = max(1, rows_per_tile // _SAMPLES_PER_TILE)
    sample = _assign_anchors(
        fingerprints.filter(pmod(xxhash64("fingerprint"), lit(sample_modulus)) == 0),
        threshold,
    )
    is_resident = col("is_resident")
    grid_dims = [
        greatest(
            lit(1), ceil(count_if(condition) * sample_modulus / rows_per_tile)
        ).alias(name)
        for name, condition in {"height": is_resident, "width": ~is_resident}.items()
    ]
    hot_anchors = stage(
        sample.groupBy("anchor").agg(*grid_dims).filter("height * width > 1"),
        "crowded-anchors",
    )
    assignments = _assign_anchors(fingerprints, threshold)
    with_grid = lookup(
        assignments,
        hot_anchors,
        "anchor",
        "left",
        spread_by=["fingerprint"],
        max_table_rows=hot_anchors.count(),
    )
    height = coalesce("height", lit(1))
    width = coalesce("width", lit(1))
    salt = F.hash("fingerprint")
    replicated = with_grid.withColumn(
        "copy",
        explode(sequence(lit(0), when(is_resident, width).otherwise(height) - 1)),
    )
    grid_row = when(is_resident, pmod(salt, height)).otherwise(col("copy"))
    grid_column = when(is_resident, col("copy")).otherwise(pmod(salt, width))
    tile = shiftleft(grid_row * width + grid_column, _CODE_LENGTH + 1).bitwiseOR(
        col("anchor")
    )
    return replicated.select(tile.alias("tile"), "fingerprint", "is_resident")


def _build_spanning_forests(max_distance: int, batches: Batches) -> Batches:
    for table in _rebatch_by_tile(batches):
        tiles, fingerprints, is_resident = (
            column.to_numpy() for column in table.columns
        )
        distinct, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(distinct))
        for left, right in _find_near_pairs(
            tiles, fingerprints.view(np.uint64), is_resident, max_distance
        ):
            _union_pairs(roots, node_ids[left], node_ids[right])
        has_parent = roots != np.arange(len(distinct))
        yield pa.record_batch(
            {"fingerprint": distinct[has_parent], "other": distinct[roots[has_parent]]}
        )


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.Table]:
    """Regroup batches sorted by tile into tables that end on tile boundaries."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        tiles = batch["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        if last_tile_start or (pending and pending[-1]["tile"][-1].as_py() != tiles[0]):
            yield pa.Table.from_batches([*pending, batch[:last_tile_start]])
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def _find_near_pairs(
    tiles: np.ndarray,
    fingerprints: np.ndarray,
    is_resident: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (resident, probe) row indices that share a tile and are within ``max_distance``."""
    residents = np.flatnonzero(is_resident)
    probes = np.flatnonzero(~is_resident)
    starts, stops = (
        np.searchsorted(tiles[probes], tiles[residents], side)
        for side in ("left", "right")
    )
    counts = stops - starts
    for chunk in slices_by_size(counts, _PAIR_BATCH_SIZE):
        left = np.repeat(residents[chunk], counts[chunk])
        right = probes[concat_ranges(starts[chunk], counts[chunk])]
        is_near = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[is_near], right[is_near]


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's union-find sets in place. ``roots`` is fully path-compressed on entry and on exit."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
