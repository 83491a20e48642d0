"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams and assigned the language
of the centroid with the highest cosine similarity. The prediction is rejected if that similarity is much lower
than is typical for training texts of similar length.
"""

from __future__ import annotations

import codecs
import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    isnotnull,
    lit,
    rlike,
    row_number,
    when,
    xxhash64,
)

from tallybook.llm.arrays import (
    as_list,
    sizes_to_offsets,
    chunks,
    flatten,
    element_row_indices,
    record,
    unflatten,
)
from tallybook.llm.frames import with_struct_fields
from tallybook.llm.tasks import Batches, make_chunked_udf, sum_arrays, sanitize_text

UNDETERMINED = "und"

_LETTER_PATTERN = regex.compile(r"\p{L}")
_CHUNK_BYTES = 1 << 18
_CHUNK_CELLS = 1 << 20
_CLUSTERING_STEPS = 10
# Similarity histograms group texts into bands by log2 of their length and bin cosine similarity in steps of 1/500.
_LENGTH_BANDS, _COSINE_STEPS = 32, 500
# 2**32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageIdConfig:
    """Settings for text vectorization and centroid fitting.

    Attributes:
        max_order: Maximum n-gram length.
        slot_bits: N-grams are hashed into ``2**slot_bits`` buckets. Increase it for dozens of languages.
        centroids: Maximum number of centroids per language.
        sample_size: Maximum number of distinct texts per language used to fit centroids, sampled by hash.
            Document frequencies and rejection thresholds are computed from all training documents.
        min_relative_cosine: Rejection threshold, as a fraction of the median cosine similarity of training texts
            of similar length.
        max_languages: Limits the size of the model sent to each task. More distinct labels raise an error.
    """

    max_order: int = 3
    slot_bits: int = 14
    centroids: int = 4
    sample_size: int = 512
    min_relative_cosine: float = 0.5
    max_languages: int = 256

    def chunks(self, texts: pa.Array) -> Iterator[pa.Array]:
        return chunks(texts, _CHUNK_BYTES, max(1, _CHUNK_CELLS >> self.slot_bits))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language identification model.

    ``centroids`` has one row per entry of ``languages``. ``usual_cosines`` holds the median cosine similarity of
    each length band.
    """

    settings: LanguageIdConfig
    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    usual_cosines: np.ndarray

    @property
    def is_untrained(self) -> bool:
        return not self.centroids.any()

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct column of ``lang_pred``, ``score`` (cosine similarity from 0 to 1) and ``rejected``.

        The prediction depends only on the text. Long texts are processed in slices and never truncated. A rejected
        text still gets its nearest language, and ties resolve to the first language in sorted order. A null text,
        or one with no letters, is labeled 'und', scored 0 and rejected, as is every text if ``is_untrained`` is true.
        """
        schema = "lang_pred string, score double, rejected boolean"
        return make_chunked_udf(self._identify, schema, self.settings.chunks)(
            sanitize_text(text)
        )

    def label(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add the ``identify`` fields to every row, including duplicates. Empty input produces empty output."""
        return with_struct_fields(documents, self.identify(text))

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's nearest centroid index, its cosine similarity to that centroid, and its log2 length."""
        counts, lengths = _ngram_counts(texts, self.settings)
        similarities = _tfidf_unit_vectors(counts, self.idf) @ self.centroids.T
        return (
            similarities.argmax(axis=1),
            similarities.max(axis=1).clip(0, 1),
            np.log2(lengths),
        )

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        centroid_indices, similarities, log_lengths = self.nearest(texts)
        is_classifiable = (
            np.array([bool(_LETTER_PATTERN.search(text)) for text in as_list(texts)])
            & self.centroids.any()
        )
        median_similarities = np.interp(
            log_lengths, np.arange(_LENGTH_BANDS) + 0.5, self.usual_cosines
        )
        return record(
            lang_pred=pc.if_else(
                is_classifiable,
                pa.array(self.languages).take(centroid_indices),
                UNDETERMINED,
            ),
            score=np.where(is_classifiable, similarities, 0).astype(np.float64),
            rejected=~is_classifiable
            | (similarities < self.settings.min_relative_cosine * median_similarities),
        )


def has_letter(text: Column | str) -> Column:
    return rlike(text, lit(_LETTER_PATTERN.pattern))


def fit(
    documents: DataFrame,
    text: str = "text",
    language: str = "lang",
    settings: LanguageIdConfig = LanguageIdConfig(),
) -> LanguageIdentifier:
    """Fit a language identifier on the documents that have a language label and contain at least one letter.

    Duplicate texts all count toward document frequencies and rejection thresholds, but are deduplicated before
    clustering so that a heavily duplicated text cannot dominate a language's centroids.
    """
    examples = documents.select(
        col(language).cast("string").alias("language"),
        sanitize_text(text).alias("text"),
    )
    examples = examples.filter(isnotnull("language") & has_letter("text"))
    texts_df = examples.select("text")
    bucket_count = 1 << settings.slot_bits

    frequencies = sum_arrays(
        texts_df, partial(_document_frequencies, settings), (bucket_count + 1,)
    )
    idf = (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )
    centroid_rows = sorted(
        _fit_centroids(
            _sample_per_language(examples, settings), idf, settings
        ).collect()
    )
    languages, centroids = zip(
        *centroid_rows or [(UNDETERMINED, np.zeros_like(idf).tobytes())]
    )
    centroid_matrix = np.frombuffer(b"".join(centroids), np.float32).reshape(
        -1, bucket_count
    )
    model = LanguageIdentifier(
        settings, idf, centroid_matrix, languages, np.zeros(_LENGTH_BANDS)
    )

    histograms = sum_arrays(
        texts_df, partial(_cosine_histograms, model), (_LENGTH_BANDS, _COSINE_STEPS + 1)
    )
    if not len(nonempty_bands := np.flatnonzero(histograms.any(axis=1))):
        return model
    cumulative_counts = histograms[nonempty_bands].cumsum(axis=1)
    medians = (2 * cumulative_counts < cumulative_counts[:, -1:]).sum(
        axis=1
    ) / _COSINE_STEPS
    return replace(
        model,
        usual_cosines=np.interp(
            np.arange(_LENGTH_BANDS), [-1, *nonempty_bands], [0, *medians]
        ),
    )


def _sample_per_language(examples: DataFrame, settings: LanguageIdConfig) -> DataFrame:
    """Sample each language's distinct texts with the smallest hashes, with ``counts`` as (bucket, count) pairs.

    A first pass estimates a hash threshold that keeps about twice the sample size, so only those candidates are
    shuffled. N-grams are counted before partitioning by language, so long texts do not overload a language's task.
    """

    def encode_sparse_counts(texts: pa.Array) -> pa.Array:
        counts, _ = _ngram_counts(texts, settings)
        row_indices, buckets = np.nonzero(counts)
        pairs = np.stack([buckets, counts[row_indices, buckets]], axis=1).astype(
            np.uint32
        )
        return unflatten(
            pairs.ravel(), 2 * sizes_to_offsets(np.count_nonzero(counts, axis=1))
        )

    hashed_df = examples.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    language_stats_df = hashed_df.groupBy("language").agg(
        approx_count_distinct("draw"), F.min("draw")
    )
    language_stats = language_stats_df.take(settings.max_languages + 1)
    if len(language_stats) > settings.max_languages:
        raise ValueError(
            f"the documents have more than max_languages = {settings.max_languages} languages"
        )
    threshold = when(lit(False), 0.0)
    for language, distinct_count, min_hash in language_stats:
        threshold = threshold.when(
            col("language") == language,
            max(min_hash, 2 * settings.sample_size / distinct_count),
        )
    counts_column = make_chunked_udf(encode_sparse_counts, "binary", settings.chunks)(
        "text"
    ).alias("counts")
    candidates_df = (
        hashed_df.filter(col("draw") <= threshold)
        .distinct()
        .select("language", "draw", counts_column)
    )
    rank = row_number().over(Window.partitionBy("language").orderBy("draw"))
    return candidates_df.withColumn("place", rank).filter(
        col("place") <= settings.sample_size
    )


def _fit_centroids(
    sample_df: DataFrame, idf: np.ndarray, settings: LanguageIdConfig
) -> DataFrame:
    def cluster_language(group: pa.Table) -> pa.Table:
        pairs, offsets = flatten(
            group.sort_by("place")["counts"].combine_chunks().cast(pa.binary()),
            np.uint32,
        )
        counts = np.zeros((len(group), len(idf)), np.float32)
        counts[element_row_indices(offsets // 2), pairs[::2]] = pairs[1::2]
        vectors = _tfidf_unit_vectors(counts, idf)
        centroids = [
            centroid.tobytes()
            for centroid in _spherical_k_means(vectors, settings.centroids)
        ]
        return pa.table(
            {
                "language": pa.repeat(group["language"][0], len(centroids)),
                "centroid": centroids,
            }
        )

    return sample_df.groupBy("language").applyInArrow(
        cluster_language, "language string, centroid binary"
    )


def _spherical_k_means(vectors: np.ndarray, count: int) -> np.ndarray:
    """Return unit-norm centroids, initialized from the first ``count`` vectors. The input is already shuffled."""
    centroids = vectors[:count]
    for _ in range(_CLUSTERING_STEPS):
        assignments = (vectors @ centroids.T).argmax(axis=1)
        sums = (assignments == np.unique(assignments)[:, None]).astype(
            np.float32
        ) @ vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def _document_frequencies(
    settings: LanguageIdConfig, batches: Batches
) -> Iterator[np.ndarray]:
    """For each chunk, yield the document frequency of every hash bucket, followed by the number of texts."""
    for texts in (chunk for batch in batches for chunk in settings.chunks(batch[0])):
        yield np.append(
            np.count_nonzero(_ngram_counts(texts, settings)[0], axis=0), len(texts)
        )


def _cosine_histograms(
    model: LanguageIdentifier, batches: Batches
) -> Iterator[np.ndarray]:
    for texts in (
        chunk for batch in batches for chunk in model.settings.chunks(batch[0])
    ):
        _, similarities, log_lengths = model.nearest(texts)
        bin_indices = log_lengths.astype(int) * (_COSINE_STEPS + 1) + np.rint(
            similarities * _COSINE_STEPS
        ).astype(int)
        yield np.bincount(bin_indices, minlength=_LENGTH_BANDS * (_COSINE_STEPS + 1))


def _ngram_counts(
    texts: pa.Array, settings: LanguageIdConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-gram counts and length, after normalizing it to lowercase words with single spaces."""
    if len(texts) == 1:
        return _sliced_ngram_counts(flatten(texts)[0], settings)
    code_points, offsets = _normalize_texts([f" {text} " for text in as_list(texts)])
    return _count_hashed_ngrams(code_points, offsets, settings), np.diff(offsets)


def _sliced_ngram_counts(
    data: np.ndarray, settings: LanguageIdConfig
) -> tuple[np.ndarray, np.ndarray]:
    """The same for one text of any length. A slice opens with the end of the last, whose n-grams are taken off."""
    slices = (
        data[start : start + _CHUNK_BYTES].tobytes()
        for start in range(0, len(data), _CHUNK_BYTES)
    )
    counts = 0
    length = 0
    overlap = np.empty(0, np.uint32)
    for text in chain(" ", codecs.iterdecode(slices, "utf-8"), " "):
        code_points = np.append(overlap, _fold_case(text))
        code_points = code_points[_collapse_spaces_mask(code_points, [0])]
        slice_counts, overlap_counts = _count_hashed_ngrams(
            np.append(code_points, overlap),
            sizes_to_offsets([len(code_points), len(overlap)]),
            settings,
        )
        counts = counts + slice_counts - overlap_counts
        length = length + len(code_points) - len(overlap)
        overlap = code_points[-settings.max_order :]
    return counts[None], np.array([length])


def _normalize_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    code_points = _fold_case("".join(texts))
    offsets = sizes_to_offsets([len(text) for text in texts])
    keep_indices = np.flatnonzero(_collapse_spaces_mask(code_points, offsets[:-1]))
    return code_points.take(keep_indices), np.searchsorted(keep_indices, offsets)


def _fold_case(text: str) -> np.ndarray:
    return _case_folding_table().take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
    )


def _collapse_spaces_mask(
    code_points: np.ndarray, start_offsets: np.typing.ArrayLike
) -> np.ndarray:
    """Return a mask that collapses consecutive spaces within each text to a single space."""
    is_space = code_points == ord(" ")
    keep_mask = ~(is_space & np.roll(is_space, 1))
    keep_mask[start_offsets] = True
    return keep_mask


def _count_hashed_ngrams(
    code_points: np.ndarray, offsets: np.ndarray, settings: LanguageIdConfig
) -> np.ndarray:
    total_buckets = len(offsets) - 1 << settings.slot_bits
    row_offsets = element_row_indices(offsets) << settings.slot_bits
    flat_indices = np.full((settings.max_order, len(code_points) + 1), total_buckets)
    hashes = np.zeros_like(code_points)
    for shift in range(settings.max_order):
        hashes = (
            (hashes ^ (hashes >> 15)) + np.roll(code_points, -shift)
        ) * _HASH_MULTIPLIER
        np.add(
            row_offsets, hashes >> 32 - settings.slot_bits, out=flat_indices[shift, :-1]
        )
        # N-grams that cross a text boundary go to a sentinel bucket, which is discarded.
        flat_indices[
            shift,
            np.maximum(offsets[1:, None] - 1 - np.arange(shift), offsets[:-1, None]),
        ] = total_buckets
    return np.bincount(flat_indices.ravel(), minlength=total_buckets + 1)[
        :total_buckets
    ].reshape(len(offsets) - 1, -1)


def _tfidf_unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return L2-normalized TF-IDF vectors, using square-root term frequencies so repeated words do not dominate."""
    vectors = np.sqrt(counts.astype(np.float32, copy=False))
    vectors *= idf
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return vectors


@cache
def _case_folding_table() -> np.ndarray:
    """Build a lookup table that maps letters and marks to lowercase and all other code points to a space."""
    table = np.full(sys.maxunicode + 1, ord(" "), np.uint32)
    letters = regex.findall(
        r"[\p{L}\p{M}]",
        np.arange(len(table), dtype="<u4").tobytes().decode("utf-32-le", "ignore"),
    )
    table[list(map(ord, letters))] = [ord(letter.lower()[0]) for letter in letters]
    return table
