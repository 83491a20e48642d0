"""Importance resampling: sample a raw corpus so that it matches a target distribution.

Two multinomials over hashed word n-grams give each document a log importance weight. Adding Gumbel noise and
taking the top scores samples without replacement in proportion to the weights (Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023). Weights and scores are integers in thousandths of a nat, so results
do not depend on summation order. ``selection`` finds the cutoff, so only the sampled rows need to be sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    floor,
    isnull,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    substring,
)

from tallybook.llm import selection
from tallybook.llm.arrays import as_list, chunks, record
from tallybook.llm.frames import ROW_COLUMN, unnest_columns, nest_columns
from tallybook.llm.tasks import Batches, make_chunked_udf, sum_arrays, sanitize_text
from tallybook.llm.words import (
    ALPHANUMERIC_BYTE_CLASSES,
    WordBlock,
    sum_by_row,
    iter_word_blocks,
)
from tallybook.operators.sequences import write_with_row_numbers
from tallybook.storage.paths import StoragePath
from tallybook.storage.scratch import new_work_folder, stage

UNITS_PER_NAT = 1000

# Unique sort key. Among eligible rows, the sampled ones come first in ascending order.
_SORT_COLUMNS = ("negated_score", "no_key", "key", "row_number")
_SPACE_CRC = zlib.crc32(b" ")


@dataclass(frozen=True)
class ResamplingConfig:
    """Feature extraction and sampling settings.

    Attributes:
        max_order: Maximum n-gram length. Features are word n-grams of orders 1 through this value.
        buckets: Number of hash buckets. A feature's bucket is the CRC-32 of its space-joined words modulo this.
        min_words: Minimum word count to be eligible for sampling. Shorter documents still get a weight.
        percent: Percentage of eligible documents to sample. The resulting row count is rounded down.
        seed: Seed for the Gumbel noise.
    """

    max_order: int = 3
    buckets: int = 10_000
    min_words: int = 20
    percent: float = 5
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.max_order, self.buckets) < 1 or not 0 <= self.percent <= 100:
            raise ValueError(
                "max_order and buckets must be positive, and percent from 0 to 100"
            )


@dataclass(frozen=True)
class Resampler:
    """A fitted resampling model. ``gains`` holds each bucket's log ratio of target to raw corpus probability."""

    settings: ResamplingConfig
    gains: np.ndarray

    def weigh(self, text: Column | str = "text") -> Column:
        """Return a struct of ``n_words``, ``n_features`` and ``weight`` (the summed log ratios) for the full text.

        Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Texts of any
        length are processed in bounded-size blocks. Null or empty texts produce zeros.
        """
        return make_chunked_udf(
            self._weigh, "n_words long, n_features long, weight long"
        )(sanitize_text(text))

    def rank(
        self, documents_df: DataFrame, text_col: str = "text", key: str = "doc_id"
    ) -> DataFrame:
        """Return all rows without the text, adding ``n_features``, ``weight``, ``score``, ``rank`` and ``n_words``.

        The score is the weight plus noise derived from the seed and the integer ``key``. Ranks start at 1 for
        sampled rows and are null otherwise. Ties are broken by the smaller key. A null key is hashed as an empty
        string and sorts last among ties. Duplicate rows are counted and ranked separately, so the cutoff may fall
        between them. Empty input gives empty output, and output columns overwrite input columns of the same name.
        """
        sampled_df, unsampled_df = self._draw(
            nest_columns(
                documents_df, text_col, key=col(key), weighed=self.weigh(text_col)
            )
        )
        return _unnest_scores(
            sampled_df.unionByName(unsampled_df, allowMissingColumns=True)
        )

    def resample(
        self, documents_df: DataFrame, text_col: str = "text", key: str = "doc_id"
    ) -> DataFrame:
        """Return only the sampled rows (those with a non-null rank in ``rank``), including their text."""
        sampled_df, _ = self._draw(
            nest_columns(documents_df, key=col(key), weighed=self.weigh(text_col))
        )
        return _unnest_scores(sampled_df)

    def _draw(self, nested_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        spark = nested_df.sparkSession
        key = col("key").cast("long")
        keyed_df = nested_df.select(
            ROW_COLUMN,
            "weighed.*",
            (-col("weighed.weight") - _gumbel_noise(key, self.settings.seed)).alias(
                "negated_score"
            ),
            isnull(key).cast("long").alias("no_key"),
            coalesce(key, lit(0)).alias("key"),
            monotonically_increasing_id().alias("row_number"),
        )
        scored_df = stage(keyed_df, "importance-scores")
        is_eligible = col("n_words") >= self.settings.min_words
        candidates_df = scored_df.filter(is_eligible).select(*_SORT_COLUMNS)
        is_sampled = lit(False)
        if sample_size := int(self.settings.percent * candidates_df.count() // 100):
            is_sampled = is_eligible & selection.is_key_at_most(
                _SORT_COLUMNS, selection.kth_smallest(candidates_df, sample_size)
            )
        sorted_df = scored_df.filter(is_sampled).orderBy(*_SORT_COLUMNS)
        sampled_df, _ = write_with_row_numbers(
            sorted_df, "rank", StoragePath(spark, new_work_folder(spark, "drawn"))
        )
        return sampled_df.withColumn("rank", col("rank") + 1), scored_df.filter(
            ~is_sampled
        )

    def _weigh(self, texts: pa.Array) -> pa.StructArray:
        counts = np.zeros((self.settings.max_order, len(texts)), np.int64)
        weights = np.zeros(len(texts), np.int64)
        for order, row_indices, buckets in _features(texts, self.settings):
            counts[order - 1] += np.bincount(row_indices, minlength=len(texts))
            weights += sum_by_row(self.gains.take(buckets), row_indices, len(texts))
        return record(n_words=counts[0], n_features=counts.sum(axis=0), weight=weights)


def fit(
    target_df: DataFrame,
    raw_df: DataFrame,
    text_col: str = "text",
    settings: ResamplingConfig = ResamplingConfig(),
) -> Resampler:
    """Fit a resampler on the feature counts of all texts in ``target_df`` and ``raw_df``, with add-one smoothing.

    Either DataFrame may be empty, and duplicate rows are counted separately. Only the counts are shuffled.
    """
    count_buckets = partial(_bucket_counts, settings)
    shape = (settings.buckets,)
    target_counts, raw_counts = (
        sum_arrays(df.select(sanitize_text(text_col)), count_buckets, shape) + 1
        for df in (target_df, raw_df)
    )
    ratios = (
        target_counts
        * float(raw_counts.sum())
        / (raw_counts * float(target_counts.sum()))
    )
    return Resampler(
        settings,
        np.array([math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios]),
    )


def _unnest_scores(df: DataFrame) -> DataFrame:
    scored_df = df.withColumn("score", -col("negated_score"))
    return unnest_columns(scored_df, "n_features", "weight", "score", "rank", "n_words")


def _gumbel_noise(key: Column, seed: int) -> Column:
    digest = sha2(concat_ws("", lit(f"{seed}:"), key.cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    return floor(-UNITS_PER_NAT * log(-log(uniform)))


def _bucket_counts(
    settings: ResamplingConfig, batches: Batches
) -> Iterator[np.ndarray]:
    for texts in (chunk for batch in batches for chunk in chunks(batch[0])):
        yield from (
            np.bincount(buckets, minlength=settings.buckets)
            for _, _, buckets in _features(texts, settings)
        )


def _features(
    texts: pa.Array, settings: ResamplingConfig
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield hashed n-gram features block by block, as (n-gram order, row indices, buckets)."""
    for block in iter_word_blocks(
        pc.ascii_lower(texts), ALPHANUMERIC_BYTE_CLASSES, overlap=settings.max_order - 1
    ):
        for order, checksums in zip(
            range(1, settings.max_order + 1), _ngram_checksums(block)
        ):
            end_indices = block.ngram_ends(order)
            yield order, block.rows.take(end_indices), checksums.take(
                end_indices
            ) % np.uint32(settings.buckets)


def _ngram_checksums(block: WordBlock) -> Iterator[np.ndarray]:
    """Yield the CRC-32 of the n-gram ending at each word for n = 1, 2, ..., without building the n-gram strings.

    CRCs are linear: the CRC of ``a + b`` is the CRC of ``b`` XOR the CRC of ``a`` shifted by ``len(b)`` bytes.
    """
    words = as_list(block.distinct)
    checksums = np.fromiter(map(zlib.crc32, words), np.uint32).take(block.codes)
    space_prefixed_checksums = np.fromiter(
        map(zlib.crc32, words, repeat(_SPACE_CRC)), np.uint32
    ).take(block.codes)
    lengths, length_indices = np.unique(
        pc.binary_length(block.distinct).to_numpy(), return_inverse=True
    )
    shift_tables = np.array(
        [_crc_shift_table(1 + length) for length in lengths.tolist()], np.uint32
    ).reshape(-1, 4, 256)
    table_offsets = 256 * length_indices.take(block.codes)
    while True:
        yield checksums
        prefix_checksums = np.roll(checksums, 1)
        checksums = space_prefixed_checksums.copy()
        for byte in range(4):
            checksums ^= shift_tables[:, byte].take(
                table_offsets + (prefix_checksums >> 8 * byte & 255)
            )


@lru_cache(maxsize=4096)
def _crc_shift_table(length: int) -> np.ndarray:
    """Build the 4 x 256 lookup table that shifts a CRC by ``length`` bytes, indexed by byte position and value."""
    zeros = bytes(length)
    shifted_bits = np.array(
        [zlib.crc32(zeros, 1 << bit) for bit in range(32)]
    ) ^ zlib.crc32(zeros)
    has_bit = np.arange(256)[:, None] >> np.arange(8) & 1
    return np.bitwise_xor.reduce(
        shifted_bits.reshape(4, 1, 8) * has_bit, axis=2
    ).astype(np.uint32)
