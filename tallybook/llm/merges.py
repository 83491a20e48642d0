"""Vectorized byte-pair encoding (BPE) merges over batches of text pieces, stored as rows of padded matrices."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

from tallybook.llm.arrays import sizes_to_offsets, concat_ranges

# Each piece is assigned to the narrowest bucket that fits it.
BUCKET_WIDTHS = (2, 4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256)
MATRIX_CELLS = 1 << 16

_NO_RANK = np.iinfo(np.int32).max
_PADDING = np.iinfo(np.int32).max
_EMPTY_SLOT = -1
# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MergeTable:
    """Lookup table of BPE merge rules, mapping adjacent token pairs to their rank and merged token.

    Args:
        byte_ids: The token id of each of the 256 byte values.
        pairs: Unique rows of (left token, right token, rank). Lower ranks merge first.
        merged_ids: The merged token id for each rank.
    """

    def __init__(
        self, byte_ids: np.ndarray, pairs: np.ndarray, merged_ids: np.ndarray
    ) -> None:
        self._byte_ids = byte_ids.astype(np.int32)
        self._merged_ids = merged_ids.astype(np.int32)
        self._bits = (3 * len(pairs) + 1).bit_length()
        self._keys = np.full(1 << self._bits, _EMPTY_SLOT, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_RANK, np.int32)
        self._insert(_pair_keys(pairs[:, 0], pairs[:, 1]), pairs[:, 2])
        self._byte_pair_ranks = self.ranks(
            np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256)
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair in a hash table with linear probing."""
        keys = _pair_keys(left, right)
        slots = self._home_slots(keys)
        slot_keys = self._keys.take(slots)
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys != _EMPTY_SLOT))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self._keys)
            slot_keys = self._keys.take(slots[pending])
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != _EMPTY_SLOT)]
        return self._ranks.take(slots)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the byte pieces delimited by ``offsets``. Return the token ids and each piece's offsets into them."""
        starts, sizes = offsets[:-1], np.diff(offsets)
        tokens = np.empty(len(data), np.int32)
        counts = np.zeros(len(sizes), np.int64)
        buckets = np.searchsorted(BUCKET_WIDTHS, sizes)
        for bucket, width in enumerate(BUCKET_WIDTHS):
            indices, batch_size = (
                np.flatnonzero(buckets == bucket),
                MATRIX_CELLS // width,
            )
            for batch in (
                indices[i : i + batch_size] for i in range(0, len(indices), batch_size)
            ):
                byte_matrix = data.take(
                    starts[batch, None] + np.arange(width), mode="clip"
                )
                for rows, n_merges, row_tokens in self._merge_rows(
                    byte_matrix, sizes[batch]
                ):
                    finished = batch[rows]
                    counts[finished] = sizes[finished] - n_merges
                    tokens[concat_ranges(starts[finished], counts[finished])] = (
                        row_tokens[row_tokens != _PADDING]
                    )
        for piece in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
            merged = self._merge_long(data[offsets[piece] : offsets[piece + 1]])
            counts[piece] = len(merged)
            tokens[starts[piece] : starts[piece] + len(merged)] = merged
        return tokens[concat_ranges(starts, counts)], sizes_to_offsets(counts)

    def _merge_rows(
        self, byte_matrix: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Repeatedly merge each row's leftmost lowest-rank pair, yielding rows once they have no mergeable pairs.

        Each iteration drops the finished rows and compacts the rest, so the matrix shrinks by one column.
        Only the two pairs adjacent to a merge are looked up again. A padding column on each side ensures
        that every token has two neighbours.
        """
        in_bounds = np.arange(byte_matrix.shape[1]) < sizes[:, None]
        tokens = np.full(
            (len(byte_matrix), byte_matrix.shape[1] + 2), _PADDING, np.int32
        )
        tokens[:, 1:-1] = np.where(
            in_bounds, self._byte_ids.take(byte_matrix), _PADDING
        )
        byte_pairs = byte_matrix[:, :-1].astype(np.intp) << 8 | byte_matrix[:, 1:]
        ranks = np.full(tokens.shape, _NO_RANK, np.int32)
        ranks[:, 1:-2] = np.where(
            in_bounds[:, 1:], self._byte_pair_ranks.take(byte_pairs), _NO_RANK
        )
        rows = np.arange(len(byte_matrix))
        for n_merges in range(byte_matrix.shape[1]):
            width = tokens.shape[1]
            positions = ranks.argmin(axis=1)
            min_ranks = ranks.take(np.arange(0, ranks.size, width) + positions)
            can_merge = min_ranks != _NO_RANK
            if not can_merge.all():
                yield rows[~can_merge], n_merges, tokens.compress(~can_merge, axis=0)
                rows = rows[can_merge]
                positions = positions[can_merge]
                min_ranks = min_ranks[can_merge]
            if not len(rows):
                return
            keep_mask = np.repeat(can_merge, width)
            keep_mask[np.flatnonzero(can_merge) * width + positions] = False
            tokens = tokens.ravel()[keep_mask]
            ranks = ranks.ravel()[keep_mask]
            positions += np.arange(0, len(tokens), width - 1)
            tokens[positions] = merged = self._merged_ids.take(min_ranks)
            ranks[positions - 1] = self.ranks(tokens.take(positions - 1), merged)
            ranks[positions] = self.ranks(merged, tokens.take(positions + 1))
            tokens = tokens.reshape(-1, width - 1)
            ranks = ranks.reshape(-1, width - 1)

    def _merge_long(self, piece: np.ndarray) -> list[int]:
        """Apply the merges to one long piece using a heap, since the matrix approach is quadratic in piece length."""
        initial_ids = self._byte_ids[piece]
        ranks = [
            _NO_RANK,
            *self.ranks(initial_ids[:-1], initial_ids[1:]).tolist(),
            _NO_RANK,
        ]
        tokens = [_PADDING, *initial_ids.tolist(), _PADDING]
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_RANK]
        heapq.heapify(heap)
        rank_cache: dict[tuple[int, int], int] = {}
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right], ranks[right] = (
                int(self._merged_ids[rank]),
                _PADDING,
                _NO_RANK,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                pair = (tokens[left], tokens[next_pos[left]])
                if pair not in rank_cache:
                    rank_cache[pair] = self.ranks(*np.array(pair)[:, None]).item()
                ranks[left] = rank_cache[pair]
                if ranks[left] != _NO_RANK:
                    heapq.heappush(heap, (ranks[left], left))
        return [token for token in tokens if token != _PADDING]

    def _insert(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        slots = self._home_slots(keys)
        while len(keys):
            is_empty = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _HASH_MULTIPLIER >> 64 - self._bits).view(
            np.int64
        )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
