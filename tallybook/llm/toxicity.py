"""Toxicity scoring with a factorization machine over hashed terms.

A linear model cannot express that an insult next to the name of a group is more toxic than either term alone.
A factorization machine learns these pairwise interactions. Words and their prefix stems are hashed into buckets
(slots). The selected features are the buckets that are most predictive of the label individually, plus the most
frequent ones, which may be predictive only through interactions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from tallybook.llm.arrays import as_list, chunks, record
from tallybook.llm.factorization import (
    FactorizationMachine,
    TrainingConfig,
    encode_sparse_rows,
    train,
)
from tallybook.llm.frames import with_struct_fields
from tallybook.llm.tasks import Batches, make_chunked_udf, sum_arrays, sanitize_text
from tallybook.llm.words import ALPHANUMERIC_BYTE_CLASSES, WordBlock, iter_word_blocks
from tallybook.storage.scratch import materialize, temporary_folder

# Term rates are per this many words. It is also added to the text length, so one word cannot dominate a short text.
_RATE_WINDOW_WORDS = 100
# Smoothing pseudo-count per bucket, split by the label prior, and the log-likelihood ratio at which confidence is 0.5.
_PRIOR_TEXTS, _HALF_TRUST = 4, 10
# Scale of a feature that is not predictive on its own.
_MIN_SCALE = 0.5
_CHUNK_CELLS = 1 << 22
_PASSAGES_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "length": pa.int32(), "score": pa.float64()})
)


@dataclass(frozen=True)
class FeatureSettings:
    """Feature extraction settings.

    Attributes:
        stem_lengths: Lengths of the word prefixes that are added as terms, so that inflected forms also match.
        slot_bits: Terms are hashed into ``2 ** slot_bits`` buckets.
        telling_slots, common_slots: How many of the most predictive and most frequent buckets to select as features.
    """

    stem_lengths: tuple[int, ...] = (4, 6)
    slot_bits: int = 18
    telling_slots: int = 2048
    common_slots: int = 512
    training: TrainingConfig = TrainingConfig()


@dataclass(frozen=True)
class FeatureExtractor:
    """Convert texts to feature vectors with values ``log1p(term rate) * scale``.

    ``numbers`` maps each hash bucket to its feature index, or to -1 if the bucket was not selected.
    """

    settings: FeatureSettings
    numbers: np.ndarray
    scales: np.ndarray

    def chunks(self, texts: pa.Array) -> Iterator[pa.Array]:
        return chunks(texts, max_rows=1 + _CHUNK_CELLS // (1 + len(self.scales)))

    def values(self, texts: pa.Array) -> np.ndarray:
        """Return a feature matrix with one row per text, without truncating any text."""
        matrix = np.zeros((len(texts), len(self.scales)))
        lengths = np.zeros(len(texts))
        for block in iter_word_blocks(texts, ALPHANUMERIC_BYTE_CLASSES):
            lengths += np.bincount(block.rows, minlength=len(texts))
            for buckets in _hash_terms(block, self.settings):
                feature_ids = self.numbers.take(buckets).take(block.codes)
                positions = np.flatnonzero(feature_ids >= 0)
                np.add.at(
                    matrix.reshape(-1),
                    block.rows[positions] * len(self.scales) + feature_ids[positions],
                    1.0,
                )
        rows, feature_ids = np.nonzero(matrix)
        rates = (
            matrix[rows, feature_ids]
            * _RATE_WINDOW_WORDS
            / (lengths[rows] + _RATE_WINDOW_WORDS)
        )
        matrix[rows, feature_ids] = np.log1p(rates) * self.scales[feature_ids]
        return matrix


@dataclass(frozen=True)
class ToxicityModel:
    features: FeatureExtractor
    machine: FactorizationMachine

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct of ``score``, from 0 to 1, and ``predicted``, which is 1 if the score is at least 0.5.

        The score depends only on the text, which is processed in full in blocks of bounded size. Term counts are
        normalized by length, so a long text needs more occurrences than a short one to reach the same score.
        Null or empty text is scored by the bias term alone.
        """
        return make_chunked_udf(
            self._assess, "score double, predicted int", self.features.chunks
        )(sanitize_text(text))

    def label(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add the fields of ``assess`` as columns, replacing any existing columns with the same names.

        Duplicate rows are kept, and empty input produces empty output.
        """
        return with_struct_fields(documents, self.assess(text))

    def passages(
        self, text: Column | str = "text", words: int = 200, threshold: float = 0.5
    ) -> Column:
        """Return an ordered array of toxic passages, which a document-level score can miss in long, mostly clean text.

        The full text is scored in sliding windows of ``words`` words with 50% overlap, so any two terms within half
        a window of each other share a window. Overlapping windows that reach ``threshold`` are merged. Each passage
        has a zero-based ``start`` and a ``length`` in characters, and the maximum ``score`` of its windows. Text
        that is null or has no words has no passages. Text that fits in one window gets the same score as ``assess``.
        """
        if words < 2:
            raise ValueError("a window needs at least two words")
        find_passages = partial(
            self._passages,
            re.compile(rf"\S++(?:\s++\S++){{0,{words // 2 - 1}}}", re.ASCII),
            threshold,
        )
        return make_chunked_udf(
            find_passages, from_arrow_type(_PASSAGES_TYPE).simpleString()
        )(sanitize_text(text))

    def _passages(
        self, half_window_pattern: re.Pattern, threshold: float, texts: pa.Array
    ) -> pa.ListArray:
        texts = as_list(texts)
        spans = [
            (row, *span)
            for row, text in enumerate(texts)
            for span in _windows(half_window_pattern, text)
        ]
        windows = pa.array(
            [texts[row][start:stop] for row, start, stop in spans], pa.large_string()
        )
        scores = (
            self.machine.probabilities(self.features.values(chunk))
            for chunk in self.features.chunks(windows)
        )
        passages: list[list[tuple]] = [[] for _ in texts]
        for (row, start, stop), score in zip(spans, chain.from_iterable(scores)):
            if score < threshold:
                continue
            if passages[row] and start <= sum(passages[row][-1][:2]):
                start, _, previous_score = passages[row].pop()
                score = max(score, previous_score)
            passages[row].append((start, stop - start, score))
        return pa.array(passages, _PASSAGES_TYPE)

    def _assess(self, texts: pa.Array) -> pa.StructArray:
        scores = self.machine.probabilities(self.features.values(texts))
        return record(score=scores, predicted=(scores >= 0.5).astype(np.int32))


def fit(
    labelled_df: DataFrame,
    text: str = "text",
    label: str = "toxic",
    settings: FeatureSettings = FeatureSettings(),
) -> ToxicityModel:
    """Train a model on all rows with a non-null ``label``, where 1 or true means toxic.

    Rows are deduplicated by text and label so that a heavily duplicated text cannot dominate the model. If there
    are no labelled rows, every text scores 1/3.
    """
    valid_df = labelled_df.select(
        col(label).cast("boolean").alias("label"), sanitize_text(text).alias("text")
    ).dropna()
    with temporary_folder(labelled_df.sparkSession, "toxicity") as temp_dir:
        texts_df = materialize(valid_df.distinct(), temp_dir / "texts")
        frequencies = sum_arrays(
            texts_df,
            partial(_count_document_frequencies, settings),
            (2, 1 << settings.slot_bits),
        )
        extractor = _select_features(frequencies, settings)
        features_udf = make_chunked_udf(
            lambda chunk: encode_sparse_rows(extractor.values(chunk)),
            "binary",
            extractor.chunks,
        )
        examples_df = texts_df.select(
            "label",
            xxhash64("text", "label").alias("draw"),
            features_udf("text").alias("features"),
        )
        machine = train(
            materialize(examples_df, temp_dir / "examples"),
            len(extractor.scales),
            settings.training,
        )
    return ToxicityModel(extractor, machine)


def _windows(half_window_pattern: re.Pattern, text: str) -> list[tuple[int, int]]:
    """Return the span of each pair of adjacent half-windows, or of the half-window itself if there is only one."""
    half_spans = [match.span() for match in half_window_pattern.finditer(text)]
    return [
        (start, stop) for (start, _), (_, stop) in pairwise(half_spans)
    ] or half_spans


def _select_features(
    frequencies: np.ndarray, settings: FeatureSettings
) -> FeatureExtractor:
    """Select the most predictive and most frequent buckets, and scale each by its log-count ratio between labels.

    This scaling improves sample efficiency; see Wang and Manning, "Baselines and Bigrams" (2012). Label priors
    are computed from the counts across all buckets and texts, so that a label with longer texts does not appear
    to be associated with every term.
    """
    totals = frequencies.sum(axis=0)
    priors = (frequencies.sum(axis=1, keepdims=True) + 1) / (frequencies.sum() + 2)
    g_statistic = 2 * (
        frequencies * np.log(frequencies.clip(1) / (totals.clip(1) * priors))
    ).sum(axis=0)
    most_predictive = np.argsort(-g_statistic, kind="stable")[: settings.telling_slots]
    most_frequent = np.argsort(-totals, kind="stable")[: settings.common_slots]
    buckets = np.intersect1d(
        np.union1d(most_predictive, most_frequent), np.flatnonzero(totals)
    )
    log_clean, log_toxic = np.log(frequencies[:, buckets] / priors + _PRIOR_TEXTS)
    confidence = g_statistic[buckets] ** 2 / (
        g_statistic[buckets] ** 2 + _HALF_TRUST**2
    )
    feature_ids = np.full(len(totals), -1)
    feature_ids[buckets] = np.arange(len(buckets))
    return FeatureExtractor(
        settings, feature_ids, _MIN_SCALE + confidence * np.abs(log_toxic - log_clean)
    )


def _count_document_frequencies(
    settings: FeatureSettings, batches: Batches
) -> Iterator[np.ndarray]:
    """Yield the document frequencies by label and hash bucket for each chunk of texts."""
    bits = settings.slot_bits
    for batch in batches:
        labels = batch["label"].to_numpy(zero_copy_only=False).astype(np.int64)
        for texts in chunks(batch["text"]):
            packed_keys = np.empty(0, np.int64)
            for block in iter_word_blocks(texts, ALPHANUMERIC_BYTE_CLASSES):
                row_offsets = block.rows.astype(np.int64) << bits
                new_keys = (
                    row_offsets + buckets.take(block.codes)
                    for buckets in _hash_terms(block, settings)
                )
                packed_keys = np.sort(np.concatenate([packed_keys, *new_keys]))
                packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
            yield np.bincount(
                (labels[packed_keys >> bits] << bits) + packed_keys % (1 << bits),
                minlength=2 << bits,
            )
            labels = labels[len(texts) :]


def _hash_terms(block: WordBlock, settings: FeatureSettings) -> Iterator[np.ndarray]:
    """Yield the hash buckets of the block's distinct words, lowercased, then those of their stems at each length."""
    words = pc.utf8_lower(block.distinct.view(pa.string()))
    for seed, stem_length in enumerate((None, *settings.stem_lengths)):
        terms = (
            words
            if stem_length is None
            else pc.utf8_slice_codeunits(words, 0, stem_length)
        ).dictionary_encode()
        hashes = map(
            xxhash.xxh3_64_intdigest,
            as_list(terms.dictionary.view(pa.binary())),
            repeat(seed),
        )
        yield (np.fromiter(hashes, np.uint64) >> 64 - settings.slot_bits).view(
            np.int64
        ).take(terms.indices.to_numpy())
