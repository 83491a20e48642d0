"""Ragged array helpers for use within a task. Variable-length rows are a flat NumPy array plus row ``offsets``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
CHUNK_ROWS = 10_000


def flatten(
    values: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of string or binary values as one flat ``dtype`` array, and the row offsets into it."""
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return data, (offsets - offsets[0]) // data.itemsize


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from flat data and row offsets. The inverse of ``flatten``."""
    offset_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(data))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, data_buffer]
    )


def sizes_to_offsets(sizes: np.typing.ArrayLike) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def element_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row. Each sum is independent of neighbouring rows."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    totals[non_empty_rows] = np.add.reduceat(
        values, offsets[non_empty_rows], dtype=totals.dtype
    )
    return totals


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def slices_by_size(
    sizes: np.ndarray, max_total: int, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield slices of consecutive rows whose sizes sum to at most ``max_total``. A larger row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_total, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def chunks(
    values: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[pa.Array]:
    """Split non-null string or binary values into chunks of whole values, casting 64-bit offsets to 32-bit."""
    target_type = {pa.large_string(): pa.string(), pa.large_binary(): pa.binary()}.get(
        values.type, values.type
    )
    for row_slice in slices_by_size(
        pc.binary_length(values).to_numpy(), max_bytes, max_rows
    ):
        yield pa.concat_arrays([values[row_slice]]).cast(target_type)


def row_slices(size: int, rows: pa.Array | pa.RecordBatch) -> Iterator:
    return (rows[start : start + size] for start in range(0, len(rows), size))


def as_list(values: pa.Array) -> list:
    """Convert string or binary values to a list, about 10x faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def record(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser, using its standard constants."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of non-empty words and each text's offsets into it."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(is_word),
        sizes_to_offsets(is_word)[parts.offsets.to_numpy()],
    )
