"""Corpus access (one Parquet file or directory per table), and settings shared by the queries and the pipeline."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tallybook.llm import packing, quality, toxicity
from tallybook.llm.shards import ShardLayout
from tallybook.llm.vocabulary import Vocabulary
from tallybook.operators.joins import lookup

# Vocabulary files under TOKENIZER_DIR.
TRAINING_VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Token id appended to each document in packed sequences.
SEPARATOR_ID = 0
# Storage layout of packed sequences. The training vocabulary's ids fit in 16 bits.
SHARD_LAYOUT = ShardLayout(
    pad_id=SEPARATOR_ID, sequence_length=packing.SEQUENCE_LENGTH, id_type="<u2"
)
# Limits a shard to 100 MB of token ids, since a single task sorts it.
_PIECES_PER_SHARD = 25_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_quality_filter(
    documents: DataFrame, labels: DataFrame, max_trusted: int = 1_000_000
) -> quality.QualityFilter:
    """Fit a quality filter by comparing all ``documents`` with those labelled as good and not as toxic.

    Args:
        max_trusted: Trusted labels are hash-sampled down to about this many so that their ids can be broadcast;
            joining to all of them would shuffle every text. The raw counts always cover all documents.
    """
    trusted_ids = labels.filter(
        (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    ).select("doc_id")
    trusted_ids = _sample_labels(max_trusted, trusted_ids)
    texts = documents.select("doc_id", "text")
    trusted_texts = lookup(
        texts,
        trusted_ids,
        "doc_id",
        "left_semi",
        spread_by=["text"],
        max_table_rows=trusted_ids.count(),
    )
    return quality.fit(trusted_texts, texts)


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_labels: int = 1_000_000
) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the ``documents`` that have a non-null ``toxic`` label.

    Args:
        max_labels: Labels are hash-sampled down to about this many, as in ``fit_quality_filter``.
    """
    sampled_labels = _sample_labels(
        max_labels, labels.select("doc_id", "toxic").dropna()
    )
    texts = documents.select("doc_id", "text")
    return toxicity.fit(
        lookup(
            texts,
            sampled_labels,
            "doc_id",
            spread_by=["text"],
            max_table_rows=sampled_labels.count(),
        )
    )


def pack_corpus(documents: DataFrame, with_ids: bool = False) -> DataFrame:
    """Return each document piece's best-fit packing placement and token checksum, plus its ids if ``with_ids``."""
    texts = documents.select("doc_id", "text")
    vocabulary = Vocabulary.read(TRAINING_VOCABULARY)
    pieces = packing.split_documents(
        texts, vocabulary, SEPARATOR_ID, id_type=np.dtype(SHARD_LAYOUT.id_type)
    )
    return (
        packing.pack(pieces, shard_pieces=_PIECES_PER_SHARD)
        if with_ids
        else packing.pack(pieces.drop("token_ids"))
    )


def _sample_labels(sample_size: int, labels: DataFrame) -> DataFrame:
    return labels.filter(
        xxhash64("doc_id") / 2.0**64 + 0.5 <= sample_size / max(1, labels.count())
    )
