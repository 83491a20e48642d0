"""Score every document in a corpus with a language model and a unigram baseline, both trained on a subset of it."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    posexplode,
)

from tallybook.llm.arrays import chunks, flatten, record, row_sums, unflatten
from tallybook.llm.frames import unnest_columns, nest_columns
from tallybook.llm.language_model import TrainingConfig, train
from tallybook.llm.tasks import make_chunked_udf, session_setting, sanitize_text
from tallybook.llm.vocabulary import Vocabulary
from tallybook.llm.word_counts import END, WordCounts, count_words, tokenize_texts
from tallybook.operators.joins import lookup
from tallybook.storage.scratch import stage

_PREPARED_SCHEMA = "n_tokens long, common_tokens long, common_log10 double, rare_words array<string>, ids binary"
_CHUNK_BYTES = 8 << 20
# Limit Arrow batches to one chunk: the JVM and Python each hold several copies of a batch on top of the word tables.
_ARROW_BATCH_SIZE_CONF = (
    "spark.sql.execution.arrow.maxBytesPerBatch",
    str(_CHUNK_BYTES * 15 // 16),
)


def score_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    is_training: Column,
    *,
    text: str = "text",
    key: str = "doc_id",
    training: TrainingConfig = TrainingConfig(),
    common_words: int = 1 << 19,
) -> DataFrame:
    """Train on all documents where ``is_training`` is true, then score every document without truncation.

    Texts are tokenized by splitting on ASCII whitespace, lowercasing A to Z and appending an end token.
    The result drops the text column and adds:

    ================  ==========================================================================================
    ``n_tokens``      Number of tokens in the document. A null or empty text has only the end token.
    ``n_known``       Number of those tokens that occur in the training documents.
    ``train_tokens``  Total number of tokens in the training documents.
    ``base_score``    Log10 probability under a unigram model of the training tokens with add-one smoothing.
    ``score``         Log10 probability of the subwords under the attention model; see ``language_model``.
    ``n_subwords``    Number of subwords in the document.
    ``perplexity``    Per-subword perplexity, which is comparable across texts of different lengths.
    ================  ==========================================================================================

    Duplicate rows are counted and scored once per occurrence, and a null ``is_training`` is treated as false.
    With no training documents, ``base_score`` is 0 and all subwords are roughly equally likely. Empty input
    produces empty output.

    Args:
        key: Column used to distribute duplicate texts across training replicas. It may be null or non-unique.
        common_words: Number of most frequent words whose counts are sent to every task. The remaining counts are
            looked up with a join, so this setting does not affect the result.
    """
    with session_setting(documents.sparkSession, *_ARROW_BATCH_SIZE_CONF):
        word_counts = count_words(documents.filter(is_training), text)
        prepared_column = _prepare_text_column(
            text, word_counts.most_common(common_words), vocabulary
        )
        nested_df = nest_columns(
            documents,
            text,
            key=col(key),
            is_training=is_training,
            prepared=prepared_column,
        )
        indexed_df = nested_df.select(
            "*", "prepared.*", monotonically_increasing_id().alias("row_number")
        )
        prepared_df = stage(indexed_df.drop("prepared"), "lm-corpus")

    id_type = vocabulary.narrowest_type(extra_ids=1)
    model = train(prepared_df.filter("is_training"), vocabulary.size, id_type, training)
    scored_df = prepared_df.withColumns(
        {
            "score": model.score("ids"),
            "n_subwords": (octet_length("ids") / id_type.itemsize).cast("long"),
        }
    )
    known_log10 = col("common_log10") + coalesce("rare_log10", lit(0.0))
    return unnest_columns(
        scored_df.drop("ids", "rare_words").join(
            _rare_word_sums(prepared_df, word_counts).hint("merge"),
            "row_number",
            "left",
        ),
        "n_tokens",
        n_known=col("common_tokens") + coalesce("rare_tokens", lit(0)),
        train_tokens=lit(word_counts.total).cast("long"),
        base_score=known_log10 - col("n_tokens") * word_counts.log10_denominator,
        score=col("score"),
        n_subwords=col("n_subwords"),
        perplexity=F.pow(10.0, -col("score") / col("n_subwords")),
    )


def _rare_word_sums(prepared_df: DataFrame, word_counts: WordCounts) -> DataFrame:
    occurrences_df = prepared_df.select(
        "row_number", posexplode("rare_words").alias("place", "word")
    )
    matched_df = lookup(
        occurrences_df, word_counts.table, "word", spread_by=["row_number", "place"]
    )
    return matched_df.groupBy("row_number").agg(
        count("*").alias("rare_tokens"),
        F.sum(log10(col("count") + 1)).alias("rare_log10"),
    )


def _prepare_text_column(text: str, common: pa.Table, vocabulary: Vocabulary) -> Column:
    """Apply ``_prepare_texts`` as a UDF. Common words are encoded once on the driver instead of in every task."""
    encoded_chunks = [
        _encode_words(words, vocabulary)
        for word_chunk in common["word"].chunks
        for words in chunks(word_chunk)
    ]
    common = common.append_column(
        "ids", pa.chunked_array(encoded_chunks, pa.binary())
    ).combine_chunks()
    prepare_udf = make_chunked_udf(
        partial(_prepare_texts, common, vocabulary),
        _PREPARED_SCHEMA,
        partial(chunks, max_bytes=_CHUNK_BYTES),
    )
    return prepare_udf(sanitize_text(text))


def _prepare_texts(
    common: pa.Table, vocabulary: Vocabulary, texts: pa.Array
) -> pa.StructArray:
    """Encode each text as subword IDs, sum the smoothed log10 counts of its common words, and list its rare words."""
    distinct_words, word_indices, offsets = tokenize_texts(texts)
    match_indices = pc.index_in(common["word"], distinct_words)
    matched_words = common.filter(match_indices.is_valid())
    common_indices = match_indices.drop_null().to_numpy()
    counts = np.zeros(len(distinct_words), np.int64)
    counts[common_indices] = matched_words["count"].to_numpy()
    rare_indices = np.flatnonzero(counts == 0)

    encodings = pa.concat_arrays(
        [
            *matched_words["ids"].chunks,
            _encode_words(distinct_words.take(rare_indices), vocabulary),
        ]
    )
    ordered_encodings = encodings.take(
        np.argsort(np.concatenate([common_indices, rare_indices]))
    )
    ids, word_offsets = flatten(ordered_encodings.take(word_indices))
    rare_token_positions = np.flatnonzero((counts == 0).take(word_indices))
    rare_offsets = np.searchsorted(rare_token_positions, offsets)
    return record(
        n_tokens=np.diff(offsets),
        common_tokens=np.diff(offsets - rare_offsets),
        common_log10=row_sums(np.log10(counts + 1).take(word_indices), offsets),
        rare_words=pa.ListArray.from_arrays(
            pa.array(rare_offsets, pa.int32()),
            distinct_words.take(word_indices[rare_token_positions]),
        ),
        ids=unflatten(ids, word_offsets[offsets]),
    )


def _encode_words(words: pa.StringArray, vocabulary: Vocabulary) -> pa.BinaryArray:
    """Encode each word, with a leading space, as packed subword IDs. The end token gets ID ``vocabulary.size``."""
    id_type = vocabulary.narrowest_type(extra_ids=1)
    ids, offsets = vocabulary.encode(pc.binary_join_element_wise(" ", words, ""))
    encoded_end = np.array(vocabulary.size, id_type).tobytes()
    return pc.if_else(
        pc.equal(words, END), encoded_end, unflatten(ids.astype(id_type), offsets)
    )
