"""Write token sequences to binary shards, pre-shuffled into training order.

A seeded permutation assigns each sequence a global position, its *slot*. Slot ``s`` is stored in shard
``s // shard_slots`` at a fixed stride, so a trainer can read the files sequentially and resume from any step
with a single seek. The output folder contains:

======================  ==================================================================================
``shard-0000000.bin``   Little-endian token ids, with every sequence padded to the same length.
``index``               Parquet, one row per slot: its location, unpadded length and source metadata.
``manifest.json``       The ``ShardLayout``. Written last, so a folder without it is incomplete.
======================  ==================================================================================
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, substring

from tallybook.llm.arrays import (
    sizes_to_offsets,
    chunks,
    flatten,
    concat_ranges,
    unflatten,
)
from tallybook.llm.frames import unnest_columns, draw, nest_columns
from tallybook.llm.permutation import FeistelPermutation
from tallybook.llm.tasks import (
    Batches,
    make_chunked_udf,
    map_batches,
    group_sorted_batches,
    session_setting,
    sanitize_text,
)
from tallybook.llm.vocabulary import Vocabulary
from tallybook.operators.joins import get_shuffle_partitions
from tallybook.operators.sequences import write_with_row_numbers
from tallybook.storage.paths import StoragePath
from tallybook.storage.scratch import temporary_folder

MANIFEST = "manifest.json"

_BLOCK_SLOTS = 1024
# Makes Spark delete shuffle files as soon as a job ends instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to locate a slot.

    Attributes:
        pad_id: Token id used to pad sequences shorter than ``sequence_length``.
        id_type: NumPy dtype of the token ids, '<u2' or '<u4', in both the input and the shards.
        key: Shuffle seed. Use a different key for each epoch.
        slots: Total number of sequences, set by ``write_shards``.
    """

    pad_id: int
    sequence_length: int = 2048
    id_type: str = "<u4"
    shard_slots: int = 16_384
    key: str = "epoch-0"
    slots: int = 0

    @property
    def id_bytes(self) -> int:
        return np.dtype(self.id_type).itemsize

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes


def concatenate_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    layout: ShardLayout,
    text: str = "text",
    key: str = "doc_id",
    stream_documents: int = 8192,
) -> DataFrame:
    """Tokenize and concatenate documents, each followed by ``end_id``, and split the result into sequences.

    Documents, including duplicate texts, are hashed into streams of about ``stream_documents`` each, and every
    stream is sorted by the integer column ``key``. The sequences and their order are therefore independent of
    the input partitioning, unless there is a hot key. Use ``packing`` to split fewer documents across sequences.

    Each output row has a sequence's ``token_ids`` and the ``doc_ids`` it contains. Only the last sequence of a
    stream can be short. Null or empty text produces just the end id, null keys sort first, and duplicate rows
    are kept. Other columns are ignored, and empty input produces empty output.
    """
    if max(end_id, vocabulary.size - 1) > np.iinfo(layout.id_type).max:
        raise ValueError(f"the ids do not fit the type {layout.id_type}")

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = vocabulary.encode(texts, end_id)
        return unflatten(ids.astype(layout.id_type), offsets)

    keyed_df = documents.select(
        col(key).cast("long").alias("key"), sanitize_text(text).alias("text")
    )
    encoded_df = keyed_df.select(
        "key", make_chunked_udf(encode, "binary")("text").alias("ids")
    )
    stream_ids = range(max(1, math.ceil(documents.count() / stream_documents)))
    bucketed_df = encoded_df.withColumn(
        "stream", pmod(draw(keyed_df, "ids"), lit(len(stream_ids)))
    )
    sorted_df = _repartition_by_group_range(
        bucketed_df, "stream", stream_ids
    ).sortWithinPartitions("stream", "key", "ids")
    return map_batches(
        sorted_df,
        partial(_split_streams, layout),
        "doc_ids array<long>, token_ids binary",
    )


def write_shards(
    sequences: DataFrame, folder: str, layout: ShardLayout, waves: int = 4
) -> ShardLayout:
    """Write each row's ``token_ids`` to shards in a new folder, and its other columns to the index.

    Rows are numbered in input order, so the same input and key produce the same files. Every row gets its own
    slot, including duplicates. Null ids produce an all-padding sequence, and empty input produces a folder
    with no shards. A sequence that is too long raises an error instead of being truncated.

    Args:
        waves: Number of batches to write the shards in. Only one batch uses shuffle storage at a time.
    """
    spark = sequences.sparkSession
    output_path = StoragePath(spark, folder)
    if output_path.names():
        raise FileExistsError(f"{folder} is not empty")
    with temporary_folder(spark, "sequences") as temp_dir, session_setting(
        spark, _SHUFFLE_CLEANUP_SETTING, "true"
    ):
        nested_df = nest_columns(
            sequences, "token_ids", ids=coalesce("token_ids", lit(b""))
        )
        numbered_df, row_count = write_with_row_numbers(
            nested_df, "sequence_number", temp_dir
        )
        layout, permutation = replace(layout, slots=row_count), FeistelPermutation(
            row_count, layout.key
        )
        slot_udf = make_chunked_udf(
            lambda numbers: pa.array(permutation.forward(numbers.to_numpy())),
            "long",
            _as_single_chunk,
        )
        slotted_df = numbered_df.withColumn("slot", slot_udf("sequence_number"))
        shard_count = max(1, math.ceil(row_count / layout.shard_slots))
        boundaries = sorted({shard_count * wave // waves for wave in range(waves + 1)})
        for start, stop in pairwise(boundaries):
            _write_shard_batch(slotted_df, range(start, stop), output_path, layout)
    (output_path / MANIFEST).write_text(json.dumps(asdict(layout), indent=2))
    return layout


def read_shards(spark: SparkSession, folder: str, start_slot: int = 0) -> DataFrame:
    """Return the index rows from ``start_slot`` onward, with unpadded ``token_ids`` read from the shards."""
    input_path = StoragePath(spark, folder)
    reader = ShardReader(input_path.uri())

    def read_slots(slots: pa.Array) -> pa.Array:
        block = np.vstack(list(reader.read(slots[0].as_py(), slots[-1].as_py() + 1)))
        return unflatten(
            block.ravel(), np.arange(len(slots) + 1) * reader.layout.sequence_length
        )

    index_df = spark.read.parquet(str(input_path / "index")).filter(
        col("slot") >= start_slot
    )
    padded_ids = make_chunked_udf(read_slots, "binary", _split_consecutive_slots)(
        "slot"
    )
    unpadded_bytes = (col("n_tokens") * reader.layout.id_bytes).cast("int")
    return index_df.withColumn("token_ids", substring(padded_ids, 1, unpadded_bytes))


class ShardReader:
    """Sequential reader of a completed shard folder, for use in training. Does not require a Spark session."""

    def __init__(self, folder: str) -> None:
        self._folder = folder
        fs, path = _resolve_filesystem(folder)
        with fs.open_input_stream(f"{path}/{MANIFEST}") as manifest:
            self.layout = ShardLayout(**json.loads(manifest.read()))

    def read(
        self, start_slot: int = 0, stop_slot: int | None = None
    ) -> Iterator[np.ndarray]:
        """Yield matrices with one padded sequence per row, in slot order."""
        layout, (fs, path) = self.layout, _resolve_filesystem(self._folder)
        slot = start_slot
        stop_slot = layout.slots if stop_slot is None else min(stop_slot, layout.slots)
        while slot < stop_slot:
            shard_id, slot_offset = divmod(slot, layout.shard_slots)
            count = min(
                _BLOCK_SLOTS, layout.shard_slots - slot_offset, stop_slot - slot
            )
            with fs.open_input_file(f"{path}/{_shard_file_name(shard_id)}") as file:
                content = file.read_at(
                    count * layout.stride, slot_offset * layout.stride
                )
            yield np.frombuffer(content, layout.id_type).reshape(
                count, layout.sequence_length
            )
            slot += count


def _repartition_by_group_range(
    df: DataFrame, group_col: str, numbers: range
) -> DataFrame:
    """Range-partition by group id. Ids are consecutive and groups evenly sized, so no sampling pass is needed."""
    num_partitions = min(len(numbers), get_shuffle_partitions(df))
    return df.repartitionById(
        num_partitions,
        expr(
            f"int(({group_col} - {numbers[0]}) * {num_partitions} div {len(numbers)})"
        ),
    )


def _write_shard_batch(
    slotted_df: DataFrame,
    shard_ids: range,
    output_path: StoragePath,
    layout: ShardLayout,
) -> None:
    sharded_df = slotted_df.withColumn("shard", expr(f"slot div {layout.shard_slots}"))
    sorted_df = (
        _repartition_by_group_range(
            sharded_df.filter(col("shard").between(shard_ids[0], shard_ids[-1])),
            "shard",
            shard_ids,
        )
        .sortWithinPartitions("slot")
        .withColumn("n_tokens", expr(f"octet_length(ids) div {layout.id_bytes}"))
    )
    written_df = map_batches(
        sorted_df,
        partial(_write_shard_files, output_path.uri(), layout),
        sorted_df.drop("ids").schema,
    )
    with_offsets_df = written_df.withColumn(
        "byte_offset", col("slot") % layout.shard_slots * layout.stride
    )
    index_df = unnest_columns(
        with_offsets_df, "sequence_number", "slot", "shard", "byte_offset", "n_tokens"
    )
    index_df.write.mode("append").parquet(str(output_path / "index"))


def _write_shard_files(folder: str, layout: ShardLayout, batches: Batches) -> Batches:
    """Write each shard to a temporary file and rename it when complete, so failed or repeated tasks are safe."""
    fs, path = _resolve_filesystem(folder)
    for shard_id, shard_batches in group_sorted_batches(batches, "shard"):
        temp_path = f"{path}/.{_shard_file_name(shard_id)}.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as file:
            for batch in shard_batches:
                for sequences in chunks(batch["ids"], max_rows=_BLOCK_SLOTS):
                    file.write(_pad_sequences(sequences, layout))
                yield batch.drop_columns(["ids"])
        fs.move(temp_path, f"{path}/{_shard_file_name(shard_id)}")


def _pad_sequences(sequences: pa.Array, layout: ShardLayout) -> np.ndarray:
    ids, offsets = flatten(sequences, layout.id_type)
    if (max_length := np.diff(offsets).max()) > layout.sequence_length:
        raise ValueError(
            f"a sequence of {max_length} ids does not fit slots of {layout.sequence_length}"
        )
    padded = np.full(
        (len(sequences), layout.sequence_length), layout.pad_id, layout.id_type
    )
    padded[np.arange(layout.sequence_length) < np.diff(offsets)[:, None]] = ids
    return padded.ravel()


def _split_streams(layout: ShardLayout, batches: Batches) -> Batches:
    for _, stream_batches in group_sorted_batches(batches, "stream"):
        yield from _split_into_sequences(layout, stream_batches)


def _split_into_sequences(layout: ShardLayout, batches: Batches) -> Batches:
    """Split one stream into sequences, buffering leftover tokens with their documents' keys and end offsets."""
    buffer, doc_ends, doc_keys = (
        np.empty(0, layout.id_type),
        np.empty(0, np.int64),
        pa.array([], pa.int64()),
    )

    def build_batch(stop: int) -> pa.RecordBatch:
        boundaries = np.append(np.arange(0, stop, layout.sequence_length), stop)
        first_docs = np.searchsorted(doc_ends, boundaries[:-1], "right")
        doc_counts = np.searchsorted(doc_ends, boundaries[1:]) + 1 - first_docs
        doc_ids = pa.ListArray.from_arrays(
            pa.array(sizes_to_offsets(doc_counts), pa.int32()),
            doc_keys.take(concat_ranges(first_docs, doc_counts)),
        )
        return pa.record_batch(
            {"doc_ids": doc_ids, "token_ids": unflatten(buffer[:stop], boundaries)}
        )

    for batch in batches:
        doc_keys = pa.concat_arrays([doc_keys, batch["key"]])
        for documents in chunks(batch["ids"]):
            new_ids, offsets = flatten(documents, layout.id_type)
            buffer, doc_ends = np.concatenate([buffer, new_ids]), np.append(
                doc_ends, len(buffer) + offsets[1:]
            )
            if flush_size := len(buffer) - len(buffer) % layout.sequence_length:
                yield build_batch(flush_size)
                flushed_docs = np.searchsorted(doc_ends, flush_size, "right")
                buffer, doc_ends, doc_keys = (
                    buffer[flush_size:],
                    doc_ends[flushed_docs:] - flush_size,
                    doc_keys[flushed_docs:],
                )
    if len(buffer):
        yield build_batch(len(buffer))


def _as_single_chunk(numbers: pa.Array) -> list[pa.Array]:
    return [numbers]


def _split_consecutive_slots(slots: pa.Array) -> Iterator[pa.Array]:
    """Split slots into consecutive runs of at most ``_BLOCK_SLOTS``."""
    slot_ids = slots.to_numpy()
    run_starts = np.flatnonzero(
        (np.diff(slot_ids, prepend=-2) != 1) | (slot_ids % _BLOCK_SLOTS == 0)
    )
    return (slots[start:stop] for start, stop in pairwise([*run_starts, len(slots)]))


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a URI, mapping Hadoop's 's3a' scheme to Arrow's 's3'."""
    return FileSystem.from_uri(
        f"s3:{folder.removeprefix('s3a:')}" if folder.startswith("s3a:") else folder
    )


def _shard_file_name(shard_id: int) -> str:
    return f"shard-{shard_id:07d}.bin"
