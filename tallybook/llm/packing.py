"""Best-fit packing of documents into training sequences, splitting only documents that exceed the sequence length.

The method is from Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

from __future__ import annotations

import math
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    posexplode,
    struct,
)
from pyspark.sql.types import StructType

from tallybook.llm.arrays import sizes_to_offsets, concat_ranges, record, unflatten
from tallybook.llm.frames import ROW_COLUMN, unnest_columns, draw, nest_columns
from tallybook.llm.tasks import (
    Batches,
    make_chunked_udf,
    map_batches,
    group_sorted_batches,
    sanitize_text,
)
from tallybook.llm.vocabulary import ID_TYPE, Vocabulary
from tallybook.operators.joins import get_shuffle_partitions
from tallybook.storage.scratch import stage

SEQUENCE_LENGTH = 2048

_PIECES_SCHEMA = (
    "array<struct<start: long, length: long, ids_crc32: long, token_ids: binary>>"
)


class BestFitPacker:
    """Best-fit bin packer that indexes equal-capacity bins by free space in a segment tree.

    Leaf ``r`` holds ``r`` if some bin has exactly that much free space, else 0, and each internal node holds
    the maximum of its children. Finding and updating the best-fitting bin therefore takes O(log capacity) time.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._bins_by_room: list[list[int]] = [[] for _ in range(capacity)]
        self._bin_count = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the fullest bin that fits it, or in a new bin. Return the bin id and the item's offset."""
        if not 0 < size <= self._capacity:
            raise ValueError(
                f"a piece of length {size} cannot be packed into sequences of {self._capacity}"
            )
        if self._tree[1] >= size:
            free_space = self._tightest_room(size)
            bin_id = self._bins_by_room[free_space].pop()
            self._update(free_space)
        else:
            free_space = self._capacity
            bin_id = self._bin_count
            self._bin_count += 1
        if free_space > size:
            self._bins_by_room[free_space - size].append(bin_id)
            self._update(free_space - size)
        return bin_id, self._capacity - free_space

    def _tightest_room(self, size: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._tree[2 * node] >= size else 2 * node + 1
        return node - self._first_leaf

    def _update(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        value = free_space if self._bins_by_room[free_space] else 0
        while node and self._tree[node] != value:
            self._tree[node] = value
            node, value = node // 2, max(value, self._tree[node ^ 1])


def split_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    text: str = "text",
    id_type: np.dtype = ID_TYPE,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of ``capacity`` tokens.

    Only a document's first piece may be shorter. A null or empty text yields one piece containing only the end
    id. Returns one row per piece, with all document columns except the text, plus ``piece`` (0-based), ``start``
    (the token offset in the document), ``length``, ``ids_crc32`` and ``token_ids``. The ids are serialized as
    ``id_type``, but the checksum is always computed over 32-bit ids.
    """
    if max(end_id, vocabulary.size - 1) > np.iinfo(id_type).max:
        raise ValueError(f"the ids do not fit the type {id_type}")
    split_udf = make_chunked_udf(
        partial(_encode_and_split, vocabulary, end_id, capacity, id_type),
        _PIECES_SCHEMA,
    )
    nested = nest_columns(documents, text, pieces=split_udf(sanitize_text(text)))
    pieces = nested.select(
        ROW_COLUMN, posexplode("pieces").alias("piece", "content")
    ).select(ROW_COLUMN, "piece", "content.*")
    return unnest_columns(pieces, *pieces.columns[1:])


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    key: str = "doc_id",
    shard_pieces: int = 100_000,
) -> DataFrame:
    """Assign each row of ``split_documents`` a ``sequence_id`` and an ``offset`` in that sequence, without gaps.

    Pieces are hash-partitioned into shards, and each shard is packed independently with best-fit decreasing.
    All shards have the same length distribution, so the loss in packing efficiency is negligible. Each task
    streams its pieces and keeps only the ids of the open bins in memory.

    Ties in length are broken by ``key``, nulls first, so the result does not depend on partitioning unless
    there is a hot key. Duplicate rows are packed separately, and empty input gives empty output. All columns
    are passed through, so drop ``token_ids`` first if only the layout is needed.
    """
    staged = stage(
        nest_columns(pieces, key=col(key), piece=col("piece"), length=col("length")),
        "pieces",
    )
    shard_count = max(1, math.ceil(staged.count() / shard_pieces))
    shards = (
        staged.withColumn(
            "shard", pmod(draw(staged, "piece", "length"), lit(shard_count)).cast("int")
        )
        .repartitionById(min(shard_count, get_shuffle_partitions(pieces)), "shard")
        .sortWithinPartitions("shard", desc("length"), "key", "piece")
        .select(ROW_COLUMN, "shard", "length")
    )
    schema = (
        StructType([staged.schema[ROW_COLUMN]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return unnest_columns(
        map_batches(shards, partial(_assign_bins, capacity), schema),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids`` and the ``keys`` and ``offsets`` of its pieces."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", col(key).alias("key"), "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("pieces.key").alias("keys"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _encode_and_split(
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int,
    id_type: np.dtype,
    texts: pa.Array,
) -> pa.ListArray:
    ids, doc_offsets = vocabulary.encode(texts, end_id)
    piece_counts = -(-np.diff(doc_offsets) // capacity)
    piece_offsets = np.append(
        0,
        np.repeat(doc_offsets[1:], piece_counts)
        + capacity * concat_ranges(1 - piece_counts, piece_counts),
    )
    pieces = record(
        start=piece_offsets[:-1] - np.repeat(doc_offsets[:-1], piece_counts),
        length=np.diff(piece_offsets),
        ids_crc32=np.fromiter(
            map(zlib.crc32, np.split(ids, piece_offsets[1:-1])), np.int64
        ),
        token_ids=unflatten(ids.astype(id_type, copy=False), piece_offsets),
    )
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(piece_counts), pa.int32()), pieces
    )


def _assign_bins(capacity: int, batches: Batches) -> Batches:
    for shard, shard_batches in group_sorted_batches(batches, "shard"):
        packer = BestFitPacker(capacity)
        for batch in shard_batches:
            bin_ids, offsets = np.array(
                [packer.place(length) for length in batch["length"].to_numpy().tolist()]
            ).T
            yield pa.record_batch(
                {
                    ROW_COLUMN: batch[ROW_COLUMN],
                    "sequence_id": (shard << 32) + bin_ids,
                    "offset": offsets,
                }
            )
