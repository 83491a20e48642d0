"""Exact word counts for a corpus, and the add-one smoothed unigram model they define."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, log2, octet_length

from tallybook.llm.arrays import CHUNK_ROWS, chunks, split_words
from tallybook.llm.tasks import Batches, map_batches, sanitize_text
from tallybook.storage.scratch import stage

# The end-of-text token. It cannot collide with a word, because words are never empty.
END = ""
MAX_COMMON_WORD_BYTES = 32

_MAX_PENDING_WORDS = 1 << 20


@dataclass(frozen=True)
class WordCounts:
    """A ``table`` of ``word`` and ``count``, with ``total`` and ``distinct`` token counts that include ``END``."""

    table: DataFrame
    total: int
    distinct: int

    @property
    def log10_denominator(self) -> float:
        return math.log10(self.total + self.distinct + 1)

    def most_common(self, limit: int) -> pa.Table:
        """Return at most ``limit`` of the most frequent short words, using a count histogram to avoid a global sort."""
        short_words = self.table.filter(octet_length("word") <= MAX_COMMON_WORD_BYTES)
        count_bucket = floor(8 * log2("count"))
        min_bucket, remaining = math.inf, limit
        for bucket, bucket_size in sorted(
            short_words.groupBy(count_bucket).count().collect(), reverse=True
        ):
            if bucket_size > remaining:
                break
            min_bucket = bucket
            remaining = remaining - bucket_size
        return (
            short_words.filter(count_bucket >= min_bucket)
            .toArrow()
            .cast(pa.schema({"word": pa.string(), "count": pa.int64()}))
        )


def count_words(documents: DataFrame, text: Column | str = "text") -> WordCounts:
    """Count the tokens in all documents. Map-side pre-aggregation keeps frequent words from becoming hot keys."""
    partial_counts = map_batches(
        documents.select(sanitize_text(text)),
        _count_partition_words,
        "word string, count long",
    )
    table = stage(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    total, distinct = table.agg(F.sum("count"), count("*")).first()
    return WordCounts(table, total or 0, distinct)


def tokenize_texts(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Tokenize texts and return the distinct tokens, each token's index into them, and per-text token offsets.

    A text's tokens are its ASCII-lowercased words, followed by ``END``.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    indices = np.insert(
        encoded.indices.to_numpy(), offsets[1:], len(encoded.dictionary)
    )
    return (
        pa.concat_arrays([encoded.dictionary, pa.array([END])]),
        indices,
        offsets + np.arange(len(offsets)),
    )


def _count_partition_words(batches: Batches) -> Batches:
    pending: list[pa.Table] = []
    for texts in (chunk for batch in batches for chunk in chunks(batch[0])):
        distinct_tokens, indices, _ = tokenize_texts(texts)
        pending.append(
            pa.table({"word": distinct_tokens, "count": np.bincount(indices)})
        )
        if sum(map(len, pending)) > _MAX_PENDING_WORDS:
            yield from _merge_counts(pending)
            pending = []
    if pending:
        yield from _merge_counts(pending)


def _merge_counts(tables: list[pa.Table]) -> Batches:
    sums = (
        pa.concat_tables(tables)
        .group_by("word", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return pa.table({"word": sums["word"], "count": sums["count_sum"]}).to_batches(
        CHUNK_ROWS
    )
