"""Stream the words of many texts in bounded-size blocks, so that texts of any length can be processed."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallybook.llm.arrays import flatten, row_sums, unflatten

BLOCK_BYTES = 4 << 20

_WORD_END_SCAN_BYTES = 4096


def build_byte_classes(separators: str, *char_groups: str) -> np.ndarray:
    """Build a byte-to-class lookup table. ASCII ``separators`` are class 0; a word is a run of one nonzero class."""
    byte_classes = np.full(256, 1 + len(char_groups), np.uint8)
    for class_id, chars in enumerate((separators, *char_groups)):
        byte_classes[list(chars.encode())] = class_id
    return byte_classes


WHITESPACE_BYTE_CLASSES = build_byte_classes(string.whitespace)
# Words consist of ASCII letters and digits, and any non-ASCII character.
ALPHANUMERIC_BYTE_CLASSES = build_byte_classes(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


class WordBlock(NamedTuple):
    """A dictionary-encoded block of consecutive words.

    Attributes:
        distinct: The distinct words in the block.
        codes: Each word's index into ``distinct``.
        rows: The row index of each word's source text.
        carried: The number of leading words repeated from the end of the previous block as context.
    """

    distinct: pa.BinaryArray
    codes: np.ndarray
    rows: np.ndarray
    carried: int

    def ngram_ends(self, order: int) -> np.ndarray:
        """Return the last-word index of each ``order``-gram within a text. Each n-gram belongs to exactly one block."""
        ends = (
            order
            - 1
            + np.flatnonzero(
                self.rows[order - 1 :]
                == self.rows[: max(0, len(self.rows) - order + 1)]
            )
        )
        return ends[np.searchsorted(ends, self.carried) :]


def iter_word_blocks(
    texts: pa.Array, byte_classes: np.ndarray, overlap: int = 0
) -> Iterator[WordBlock]:
    """Yield the words of non-null texts in order. Blocks end on a word boundary, within or between texts.

    Args:
        byte_classes: A lookup table from ``build_byte_classes``.
        overlap: The number of words from the previous block to repeat at the start of each block.
    """
    data, offsets = flatten(texts)
    words = pa.array([], pa.binary())
    rows = np.empty(0, np.int32)
    start = 0
    while start < len(data):
        stop = _find_word_end(
            data, offsets, byte_classes, min(start + BLOCK_BYTES, len(data))
        )
        block_classes = byte_classes[data[start:stop]]
        is_boundary = np.ones(len(block_classes) + 1, bool)
        np.not_equal(block_classes[1:], block_classes[:-1], out=is_boundary[1:-1])
        text_boundaries = offsets.clip(start, stop) - start
        is_boundary[text_boundaries] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word = block_classes.take(boundaries[:-1]) > 0
        words_per_text = np.diff(
            np.searchsorted(boundaries[:-1][is_word], text_boundaries)
        )

        overlap_count = min(overlap, len(rows))
        words = pa.concat_arrays(
            [
                words[len(rows) - overlap_count :],
                unflatten(data[start:stop], boundaries).filter(is_word),
            ]
        )
        rows = np.append(
            rows[len(rows) - overlap_count :],
            np.repeat(np.arange(len(texts), dtype=np.int32), words_per_text),
        )
        encoded = words.dictionary_encode()
        yield WordBlock(
            encoded.dictionary, encoded.indices.to_numpy(), rows, overlap_count
        )
        start = stop


def sum_by_row(values: np.ndarray, rows: np.ndarray, row_count: int) -> np.ndarray:
    """Sum ``values`` for each row index below ``row_count``. ``rows`` must be sorted."""
    return row_sums(
        values, np.searchsorted(rows, np.arange(row_count + 1, dtype=rows.dtype))
    )


def _find_word_end(
    data: np.ndarray, offsets: np.ndarray, byte_classes: np.ndarray, place: int
) -> int:
    """Return the first byte offset at or after ``place`` that is not inside a word."""
    word_class = byte_classes[data[place - 1]]
    text_end = int(offsets[np.searchsorted(offsets, place)])
    while word_class and place < text_end:
        lookahead = data[place : min(place + _WORD_END_SCAN_BYTES, text_end)]
        if len(mismatches := np.flatnonzero(byte_classes[lookahead] != word_class)):
            return place + int(mismatches[0])
        place += len(lookahead)
    return place
