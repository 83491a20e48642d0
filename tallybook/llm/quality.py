"""Quality filtering with word-level heuristic rules, followed by a likelihood ratio against trusted text.

Two multinomials are estimated over hashed unigrams and bigrams, one from trusted documents and one from the
raw corpus, as in Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). A
document's score is its mean log ratio per n-gram. Documents are filtered by a fixed threshold, not resampled.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame

from tallybook.llm.arrays import (
    as_list,
    sizes_to_offsets,
    chunks,
    flatten,
    splitmix64,
    element_row_indices,
    record,
    row_sums,
)
from tallybook.llm.frames import with_struct_fields
from tallybook.llm.tasks import Batches, make_chunked_udf, sum_arrays, sanitize_text
from tallybook.llm.words import (
    WHITESPACE_BYTE_CLASSES,
    build_byte_classes,
    sum_by_row,
    iter_word_blocks,
)

# The characters that ``n_symbols`` counts.
SYMBOLS = b"#*$%&|<>"

_ASSESSMENT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, log_ratio double"
)
# A token is either a run of ASCII punctuation or a run of other non-whitespace characters.
_TOKEN_BYTE_CLASSES = build_byte_classes(string.whitespace, string.punctuation)
_WINDOWS_AT_ONCE = 1 << 18
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass(frozen=True)
class QualityConfig:
    """Settings for the heuristic rules and the likelihood ratio.

    Attributes:
        min_words: Texts with fewer words fail.
        max_repeated_percent: Texts with a higher percentage of their words in repeated trigrams fail.
        slot_bits: N-grams are hashed into ``2 ** slot_bits`` slots.
        prior_count: Pseudocount added to each slot's trusted count and to its expected count under the raw corpus.
            This keeps slots that a small trusted set hits by chance neutral. Without trusted data, all scores are 0.
        min_log_ratio: The minimum score to keep a text, in nats per n-gram. Typical text scores about 0.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    slot_bits: int = 14
    prior_count: float = 16
    min_log_ratio: float = -0.2


@dataclass(frozen=True)
class QualityFilter:
    """A fitted quality filter. ``log_ratios`` holds log(trusted probability / raw probability) for each hash slot."""

    settings: QualityConfig
    log_ratios: np.ndarray

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct of quality metrics and flags for the full text, read in blocks and split on ASCII whitespace.

        ==================  =============================================================================
        ``n_words``         The number of words. A null or empty text has none, and so fails.
        ``word_chars``      The total number of code points in the words.
        ``n_symbols``       The number of characters that are in ``SYMBOLS``.
        ``n_dup_lines``     The number of non-blank lines that duplicate an earlier line.
        ``n_repeat_words``  The number of words in repeated trigrams, including the first occurrence.
        ``base_failed``     Whether the text has too few words or too many words in repeated trigrams.
        ``kept``            Whether it passes those rules and its score is at least ``min_log_ratio``.
        ``log_ratio``       The score, or 0 if the text has no n-grams.
        ==================  =============================================================================
        """
        return make_chunked_udf(self._assess, _ASSESSMENT_SCHEMA)(sanitize_text(text))

    def label(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add the ``assess`` fields as columns. Identical texts get identical results; empty input gives empty output."""
        return with_struct_fields(documents, self.assess(text))

    def _scores(self, texts: pa.Array) -> np.ndarray:
        totals = np.zeros(len(texts))
        counts = np.zeros(len(texts))
        for rows, slots in _ngram_slots(texts, self.settings.slot_bits):
            totals += sum_by_row(
                self.log_ratios.take(slots).sum(axis=0), rows, len(texts)
            )
            counts += len(slots) * np.bincount(rows, minlength=len(texts))
        return totals / np.maximum(counts, 1)

    def _assess(self, texts: pa.Array) -> pa.StructArray:
        scores, settings, (data, text_offsets) = (
            self._scores(texts),
            self.settings,
            flatten(texts),
        )
        codes, n_words, word_chars = _factorize_words(texts)
        n_repeated = _count_repeated_words(codes, n_words)
        failed = (n_words < settings.min_words) | (
            100 * n_repeated > settings.max_repeated_percent * n_words
        )
        return record(
            n_words=n_words,
            word_chars=word_chars,
            n_symbols=np.diff(
                np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), text_offsets)
            ),
            n_dup_lines=_count_duplicate_lines(texts),
            n_repeat_words=n_repeated,
            base_failed=failed,
            kept=~failed & (scores >= settings.min_log_ratio),
            log_ratio=scores,
        )


def fit(
    trusted: DataFrame,
    raw: DataFrame,
    text: str = "text",
    settings: QualityConfig = QualityConfig(),
) -> QualityFilter:
    """Fit a filter on the n-gram counts of ``trusted`` and ``raw``. Either may be empty; neither is deduplicated."""
    count_slots = partial(_slot_counts, settings.slot_bits)
    shape = (1 << settings.slot_bits,)
    trusted_counts, raw_counts = (
        sum_arrays(df.select(sanitize_text(text)), count_slots, shape)
        for df in (trusted, raw)
    )
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    ratios = (trusted_counts + settings.prior_count) / (
        trusted_counts.sum() * raw_probs + settings.prior_count
    )
    trusted_probs = raw_probs * ratios / (raw_probs @ ratios)
    return QualityFilter(settings, np.log(trusted_probs / raw_probs))


def _slot_counts(slot_bits: int, batches: Batches) -> Iterator[np.ndarray]:
    for texts in (chunk for batch in batches for chunk in chunks(batch[0])):
        for _, slots in _ngram_slots(texts, slot_bits):
            yield np.bincount(slots.ravel(), minlength=1 << slot_bits)


def _ngram_slots(
    texts: pa.Array, slot_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, block by block, each token's row index and the hash slots of its unigram and the bigram ending at it.

    Case is preserved to distinguish all-caps text from normal prose. A text's first bigram uses a start-of-text marker.
    """
    for block in iter_word_blocks(texts, _TOKEN_BYTE_CLASSES, overlap=1):
        unigrams = np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_list(block.distinct)), np.uint64
        ).take(block.codes)
        previous = np.roll(unigrams, 1)
        previous[np.diff(block.rows, prepend=np.int32(-1)) > 0] = 1
        slots = (
            np.stack([unigrams, splitmix64(3 * previous + unigrams)])[
                :, block.carried :
            ]
            >> 64 - slot_bits
        )
        yield block.rows[block.carried :], slots.view(np.int64)


def _factorize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode the words. Return their codes and each text's word count and total word length."""
    blocks, (n_words, n_characters) = [], np.zeros((2, len(texts)), np.int64)
    for block in iter_word_blocks(texts, WHITESPACE_BYTE_CLASSES):
        blocks.append(
            pa.DictionaryArray.from_arrays(block.codes, block.distinct, safe=False)
        )
        lengths = pc.utf8_length(block.distinct.view(pa.string())).to_numpy()
        n_words += np.bincount(block.rows, minlength=len(texts))
        n_characters += sum_by_row(lengths.take(block.codes), block.rows, len(texts))
    words = (
        pa.chunked_array(blocks, pa.dictionary(pa.int32(), pa.binary()))
        .unify_dictionaries()
        .combine_chunks()
    )
    return words.indices.to_numpy(), n_words, n_characters


def _count_repeated_words(codes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Count each text's words in repeated trigrams. Trigrams are factorized word by word to avoid hash collisions.

    Identical trigrams fall into the same bucket, so buckets can be processed one at a time to limit memory use.
    """
    rows = np.repeat(np.arange(len(n_words), dtype=np.int32), n_words)
    base = np.int64(len(codes))
    bucket_count = 1 + len(codes) // _WINDOWS_AT_ONCE
    is_repeated = np.zeros(len(codes), bool)
    buckets = (codes[:-2] ^ codes[1:-1] ^ codes[2:]) % bucket_count
    buckets[rows[:-2] != rows[2:]] = -1
    for bucket in range(bucket_count):
        starts = np.flatnonzero(buckets == bucket)
        bigrams = _factorize(
            pa.array((rows[starts] * base + codes[starts]) * base + codes[starts + 1])
        )
        trigrams = _factorize(pa.array(bigrams * base + codes[starts + 2]))
        is_repeated[
            starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)
        ] = True
    return row_sums(is_repeated, sizes_to_offsets(n_words))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines.values)).to_numpy() > 0
    rows = element_row_indices(lines.offsets.to_numpy())[has_word]
    _, first_indices = np.unique(
        rows * len(lines.values) + _factorize(lines.values)[has_word], return_index=True
    )
    return np.bincount(np.delete(rows, first_indices), minlength=len(texts))


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as dense integer codes, one per distinct value."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
