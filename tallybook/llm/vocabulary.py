"""A byte-level BPE vocabulary, read from a ``tiktoken`` rank file or a ``tokenizers`` JSON file."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Mapping, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tallybook.llm.arrays import as_list, sizes_to_offsets, flatten, unflatten
from tallybook.llm.merges import MergeTable

# The letters and numbers added after Unicode 16.0. ``regex`` supports them, but ``tiktoken`` and ``tokenizers`` do not.
_NEWER_UNICODE_LETTERS = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f"
)
_LETTER = rf"[\p{{L}}--[{_NEWER_UNICODE_LETTERS}]]"
_NUMBER = rf"[\p{{N}}--[{_NEWER_UNICODE_LETTERS}]]"
# The GPT-2 pre-tokenization pattern. Each match (a "piece") is encoded independently.
SPLIT_PATTERN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?{_LETTER}+| ?{_NUMBER}+| ?[^\s{_LETTER}{_NUMBER}]+|\s+(?!\S)|\s+",
    regex.VERSION1,
)

# The dtype of token ids packed into a binary column, unless a function documents otherwise.
ID_TYPE = np.dtype("<u4")

# The second-to-last byte in the UTF-8 encoding of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0xC2, 0x80, 0x81, 0x9A)


class Vocabulary:
    """BPE tokens and merge rules. Loaded once and shipped to the tasks, so executors do not need the file.

    Args:
        ids: Mapping from each non-special token's bytes to its id.
        merge_pairs: The left token id, right token id and rank of every merge.
        merged_ids: The id of the token produced by each merge rank.
        match_whole_pieces: Whether a piece found in the vocabulary is encoded as that single token, even if no
            sequence of merges produces it.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merge_pairs: Sequence[tuple[int, int, int]],
        merged_ids: Sequence[int],
        match_whole_pieces: bool,
    ) -> None:
        self.size = max(ids.values()) + 1
        tokens_by_id = {token_id: token for token, token_id in ids.items()}
        self._tokens = pa.array(
            [tokens_by_id.get(token_id, b"") for token_id in range(self.size + 1)],
            pa.binary(),
        )
        byte_ids = np.array([ids[bytes([byte])] for byte in range(256)])
        self._merges = MergeTable(
            byte_ids,
            np.array(merge_pairs, np.int64).reshape(-1, 3),
            np.array(merged_ids),
        )
        self._unreachable = np.empty(0, np.int64)
        if match_whole_pieces:
            self._unreachable = np.flatnonzero(
                np.diff(self._merges.encode(*flatten(self._tokens))[1]) > 1
            )

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> Vocabulary:
        """Load a vocabulary from a ``.tiktoken`` or ``.json`` file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        parse = cls._from_tokenizers if path.suffix == ".json" else cls._from_tiktoken
        return parse(path.read_text(encoding="utf-8"))

    @classmethod
    def _from_tiktoken(cls, content: str) -> Vocabulary:
        """Parse a ``tiktoken`` file. Two tokens merge if their concatenation is a token, whose id is also the rank."""
        ids = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, content.strip().splitlines())
        }
        merge_pairs = [
            (ids[token[:split_at]], ids[token[split_at:]], rank)
            for token, rank in ids.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ids and token[split_at:] in ids
        ]
        return cls(
            ids, merge_pairs, range(max(ids.values()) + 1), match_whole_pieces=True
        )

    @classmethod
    def _from_tokenizers(cls, content: str) -> Vocabulary:
        """Parse a ``tokenizers`` file. Only listed pairs merge; special tokens are skipped and encode as plain text."""
        config = json.loads(content)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        has_supported_options = (
            pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config["normalizer"]
        )
        if not (
            has_supported_options
            and pre_tokenizer.get("type") == "ByteLevel"
            and model["type"] == "BPE"
        ):
            raise ValueError(
                "only byte-level BPE without a normalizer or a prefix space is supported"
            )
        special_ids = {token["id"] for token in config["added_tokens"]}
        vocab = model["vocab"]
        char_to_byte = _build_char_to_byte_map()
        ids = {
            bytes(map(char_to_byte.get, token)): token_id
            for token, token_id in vocab.items()
            if token_id not in special_ids
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merge_pairs = [
            (vocab[left], vocab[right], rank)
            for rank, (left, right) in enumerate(merges)
        ]
        return cls(
            ids,
            merge_pairs,
            [vocab[left + right] for left, right in merges],
            model.get("ignore_merges", False),
        )

    def narrowest_type(self, extra_ids: int = 0) -> np.dtype:
        """Return the smallest dtype that fits every token id plus ``extra_ids`` additional ids."""
        return np.dtype("<u2") if self.size + extra_ids <= 1 << 16 else ID_TYPE

    def encode(
        self, texts: pa.StringArray, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into flat token ids and per-text offsets, appending ``end_id`` to each text if given.

        Repeated words are deduplicated, so each is split and merged only once.
        """
        data, text_offsets = flatten(texts)
        split_points = _find_safe_split_points(data, text_offsets)
        segments = unflatten(data, split_points).view(pa.string()).dictionary_encode()
        ids, offsets = flatten(
            self._encode_segments(segments.dictionary).take(segments.indices), ID_TYPE
        )
        offsets = offsets[np.searchsorted(split_points, text_offsets)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Decode each row of token ids to bytes. Special and unknown ids produce no output."""
        data, token_offsets = flatten(
            self._tokens.take(np.minimum(ids.astype(ID_TYPE, copy=False), self.size))
        )
        return unflatten(data, token_offsets[offsets])

    def _encode_segments(self, segments: pa.StringArray) -> pa.BinaryArray:
        """Encode each segment. Most are a single word, and so a single piece; only the rest need the split pattern."""
        is_word = pc.match_substring_regex(
            segments, r"^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"
        ).to_numpy(zero_copy_only=False)
        matches = [
            SPLIT_PATTERN.findall(segment)
            for segment in as_list(segments.filter(~is_word))
        ]
        words = segments.filter(is_word)
        pieces = pa.concat_arrays(
            [words, pa.array(chain.from_iterable(matches), pa.string())]
        )
        ids, offsets = flatten(self._encode_pieces(pieces.view(pa.binary())), ID_TYPE)
        piece_offsets = np.append(
            np.arange(len(words)),
            len(words)
            + sizes_to_offsets([len(segment_matches) for segment_matches in matches]),
        )
        segment_indices = (
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )
        return unflatten(ids, offsets[piece_offsets]).take(segment_indices)

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        ids, offsets = self._merges.encode(*flatten(pieces))
        merged = unflatten(ids.astype(ID_TYPE), offsets)
        if not len(self._unreachable):
            return merged
        whole_piece_ids = unflatten(
            self._unreachable.astype(ID_TYPE), np.arange(len(self._unreachable) + 1)
        )
        return pc.coalesce(
            whole_piece_ids.take(
                pc.index_in(pieces, self._tokens.take(self._unreachable))
            ),
            merged,
        )


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find byte offsets that no match or lookahead of the split pattern crosses, without running the regex.

    These occur at text boundaries, before a space or newline that does not follow whitespace, and before
    a comma or period that follows a lowercase letter.
    """
    previous, current = data[:-1], data[1:]
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > ord(" ")
    )
    for byte in _WIDE_SPACE_BYTES:
        is_split_point[2:-1] &= data[:-2] != byte
    is_split_point[1:-1] |= (
        ((current == ord(",")) | (current == ord(".")))
        & (previous >= ord("a"))
        & (previous <= ord("z"))
    )
    is_split_point[text_offsets] = True
    return np.flatnonzero(is_split_point)


def _build_char_to_byte_map() -> dict[str, int]:
    """Map ``tokenizers`` characters to bytes. Printable bytes keep their code point; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }
