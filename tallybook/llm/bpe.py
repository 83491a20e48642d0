"""Column functions for byte-level BPE encoding and decoding. None of them triggers a shuffle.

Token ids are packed into a binary column as little-endian uint32 values. Spark transfers such a value as one
block, and can slice, concatenate and hash it with built-in functions; ``unpack_token_ids`` converts it to an array.

No input columns are renamed or replaced. Each row gets its own result, duplicate rows get identical results,
and empty input gives empty output. Among equally ranked pairs in a word, the leftmost merges first.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, octet_length

from tallybook.llm.arrays import flatten, record, unflatten
from tallybook.llm.tasks import make_chunked_udf, sanitize_text
from tallybook.llm.vocabulary import ID_TYPE, Vocabulary


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """The ids of a whole text of any length, without special tokens. A null or empty text has none."""
    return make_chunked_udf(
        lambda texts: unflatten(*vocabulary.encode(texts)), "binary"
    )(sanitize_text(text))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode packed ids to bytes; a partial text may not be valid UTF-8. Null and unknown ids give no bytes."""
    return make_chunked_udf(
        lambda rows: vocabulary.decode(*flatten(rows, ID_TYPE)), "binary"
    )(_ids_or_empty(ids))


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode and decode text in a single Python UDF, returning a struct of ``token_ids`` and ``decoded`` bytes."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids, offsets = vocabulary.encode(texts)
        return record(
            token_ids=unflatten(ids, offsets), decoded=vocabulary.decode(ids, offsets)
        )

    return make_chunked_udf(encode_and_decode, "token_ids binary, decoded binary")(
        sanitize_text(text)
    )


def count_token_ids(ids: Column | str) -> Column:
    return (octet_length(_ids_or_empty(ids)) / ID_TYPE.itemsize).cast("long")


def unpack_token_ids(ids: Column | str) -> Column:
    """Convert packed token ids to an ``array<long>`` column."""

    def unpack(rows: pa.Array) -> pa.Array:
        values, offsets = flatten(rows, ID_TYPE)
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(values, pa.int64())
        )

    return make_chunked_udf(unpack, "array<long>")(_ids_or_empty(ids))


def _ids_or_empty(ids: Column | str) -> Column:
    return coalesce(ids, lit(b""))
