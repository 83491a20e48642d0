"""Diff two copies of a large table with a hash tree, without shuffling the matching rows.

A *node* of the tree is a range of the key hash space: all keys whose hashes share a bit prefix. A node's digest
is the sum of its row hashes, so each task aggregates its own rows and only partial sums are shuffled.
The tree is built top-down, expanding only the nodes whose digests differ between the copies.

Digests are 128-bit and not cryptographic. They detect accidental differences, but not deliberate tampering.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    expr,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tallybook.functions.conditions import any_of
from tallybook.functions.digests import row_hash
from tallybook.functions.numbers import sum_counts
from tallybook.operators.joins import fits_in_memory, lookup
from tallybook.operators.reshape import alias_columns
from tallybook.storage.scratch import materialize, stage, temporary_folder

log = logging.getLogger(__name__)

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"

_KEY_BITS = 64
_MIN_STEP_BITS = 4
# To avoid overflow, hashes are summed as 32-bit halves, and those of one copy are negated.
_HASH_LANE_EXPRESSIONS = tuple(
    lane
    for seed in range(2)
    for lane in (f"hash_{seed} >> 32", f"hash_{seed} << 32 >> 32")
)


class DiffLevel(NamedTuple):
    """Statistics for one tree level: prefix length, differing node count, and their row count across both copies."""

    bits: int
    nodes: int
    rows: int


@dataclass(frozen=True)
class HashTreeDiff:
    """Result of a hash tree comparison. ``leaves`` is a materialized table of the last level's differing nodes."""

    key: str
    levels: tuple[DiffLevel, ...]
    leaves: DataFrame

    def suspects(self, df: DataFrame) -> DataFrame:
        """Filter either copy to the rows in differing leaf nodes. All other rows are identical in both copies."""
        return _filter_to_nodes(df, xxhash64(self.key), self.leaves, self.levels[-1])


def compare_hash_trees(
    before: DataFrame,
    after: DataFrame,
    key: str,
    level_nodes: int = 1 << 12,
    leaf_rows: int = 8,
) -> HashTreeDiff:
    """Find the key hash ranges in which two tables with the same columns differ. Each table is scanned once.

    Traversal stops when the differing nodes are small enough, or when their children might be too many to
    broadcast. In the latter case the copies differ so much that it is better to join the remaining rows directly.

    Args:
        level_nodes: Target number of nodes per level. Each level extends the prefix by at least four bits.
        leaf_rows: Stop once the differing nodes average no more than this many rows.
    """
    levels = [DiffLevel(bits=0, nodes=1, rows=0)]
    with temporary_folder(before.sparkSession, "hash-tree") as temp_dir:
        hashes = _hash_rows(before, key, -1).unionByName(
            _hash_rows(_align_schema(before, after), key, 1)
        )
        while True:
            parent_level = levels[-1]
            bits = min(
                _KEY_BITS,
                parent_level.bits
                + max(
                    _MIN_STEP_BITS, (level_nodes // parent_level.nodes).bit_length() - 1
                ),
            )
            hashes = materialize(hashes, temp_dir / f"hashes-{bits}")
            nodes = materialize(
                _find_differing_nodes(hashes, bits), temp_dir / f"nodes-{bits}"
            )
            level = DiffLevel(bits, *nodes.agg(count("*"), sum_counts("rows")).first())
            log.info("at %d bits, %d ranges with %d rows differ", *level)
            levels.append(level)
            nodes, is_leaf_level = (
                nodes.select("_node"),
                level.rows <= leaf_rows * level.nodes or bits == _KEY_BITS,
            )
            if is_leaf_level or not fits_in_memory(
                nodes, min(level.rows, level.nodes << _MIN_STEP_BITS)
            ):
                return HashTreeDiff(
                    key, tuple(levels[1:]), stage(nodes, "differing-ranges")
                )
            hashes = _filter_to_nodes(hashes, col("position"), nodes, level)


def find_differing_rows(
    before: DataFrame, after: DataFrame, key: str, **tree_options: int
) -> DataFrame:
    """Return one row per ``key`` that was added, removed or changed. Keys must be unique.

    Each row has the ``change`` type, the full ``before`` and ``after`` rows as structs, and the names of the
    ``changed_columns`` if both exist. Comparisons are null-safe, including on the key. ``tree_options`` are
    passed to ``compare_hash_trees`` and never affect the result.
    """
    tree_diff = compare_hash_trees(before, after, key, **tree_options)
    before_candidates, after_candidates = (
        tree_diff.suspects(df).select(struct(*before.columns).alias(side))
        for side, df in {
            "before": before,
            "after": _align_schema(before, after),
        }.items()
    )
    old_row, new_row = col("before"), col("after")
    changed_columns = array_compact(
        array(
            *(
                when(~old_row[name].eqNullSafe(new_row[name]), name)
                for name in before.columns
            )
        )
    )
    differences = before_candidates.join(
        after_candidates, old_row[key].eqNullSafe(new_row[key]), "full"
    ).filter(~old_row.eqNullSafe(new_row))
    return differences.select(
        coalesce(new_row[key], old_row[key]).alias(key),
        when(old_row.isNull(), ADDED)
        .when(new_row.isNull(), REMOVED)
        .otherwise(CHANGED)
        .alias("change"),
        when(old_row.isNotNull() & new_row.isNotNull(), changed_columns).alias(
            "changed_columns"
        ),
        old_row,
        new_row,
    )


def _align_schema(reference_df: DataFrame, df: DataFrame) -> DataFrame:
    """Match the column order and types of ``reference_df``, since row hashes depend on both."""
    return df.select(
        *(col(field.name).cast(field.dataType) for field in reference_df.schema)
    )


def _hash_rows(df: DataFrame, key: str, sign: int) -> DataFrame:
    row_hashes = (row_hash(df.columns, seed).alias(f"hash_{seed}") for seed in range(2))
    return df.select(
        xxhash64(key).alias("position"), lit(sign).alias("sign"), *row_hashes
    )


def _find_differing_nodes(hashes: DataFrame, bits: int) -> DataFrame:
    digest_deltas = {
        f"gap_{index}": expr(f"sum(sign * ({lane}))")
        for index, lane in enumerate(_HASH_LANE_EXPRESSIONS)
    }
    nodes = hashes.groupBy(_node(col("position"), bits)).agg(
        count("*").alias("rows"), *alias_columns(digest_deltas)
    )
    return nodes.filter(any_of(col(name) != 0 for name in digest_deltas)).select(
        "_node", "rows"
    )


def _filter_to_nodes(
    df: DataFrame, key_hash: Column, nodes: DataFrame, level: DiffLevel
) -> DataFrame:
    """Keep the rows in ``nodes``. Nodes are equal-width hash ranges over unique keys, so the join has no skew."""
    with_node = df.select("*", _node(key_hash, level.bits))
    matched = lookup(
        with_node,
        nodes,
        "_node",
        "left_semi",
        spread_by=[],
        max_table_rows=level.nodes,
        hot_keys=dict,
    )
    return matched.drop("_node")


def _node(key_hash: Column, bits: int) -> Column:
    return shiftright(key_hash, _KEY_BITS - bits).alias("_node")
