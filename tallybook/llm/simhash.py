"""SimHash near-duplicate detection: link documents whose fingerprints are within a small Hamming distance.

Fingerprints are deduplicated before comparison, so the comparison cost does not grow with the number of exact
duplicates. ``anchors`` finds edges between distinct fingerprints, and each connected component forms a group.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    monotonically_increasing_id,
    struct,
)

from tallybook.llm.anchors import find_spanning_edges
from tallybook.llm.arrays import as_list
from tallybook.llm.frames import unnest_columns, nest_columns
from tallybook.llm.tasks import make_chunked_udf, sanitize_text
from tallybook.operators.components import connected_components
from tallybook.operators.joins import lookup
from tallybook.storage.scratch import stage, stage_and_clean_up

_MAX_SHINGLES_PER_BATCH = np.iinfo(np.uint16).max
_SLICE_BYTES = 1 << 20
_WORD_END = re.compile(rb"\s|\Z")


@dataclass(frozen=True)
class SimHashSettings:
    """Fingerprinting and matching parameters. ``tile_rows`` limits the work per task and never affects the result."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    tile_rows: int = 4096


def fingerprint(
    text: Column | str, settings: SimHashSettings = SimHashSettings()
) -> Column:
    """Compute a text's SimHash as a signed 64-bit integer: the bits set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Every window of ``shingle_words`` words,
    joined by spaces, is a shingle, including repeats. A shorter text is a single shingle, and a text that is null
    or has no words has fingerprint 0. Long texts are processed in slices, without truncation.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(partial(_fingerprint, settings), as_list(texts.view(pa.binary()))),
            pa.int64(),
        )

    return make_chunked_udf(compute_fingerprints, "long")(sanitize_text(text))


def find_near_duplicate_groups(
    documents: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    settings: SimHashSettings = SimHashSettings(),
) -> DataFrame:
    """Drop the text and add each row's ``fingerprint`` and ``component_id``, the smallest key in its component.

    Texts with no words are matched like any others, and duplicate rows are kept. ``component_id`` is null only
    if every key in the group is null. Empty input produces empty output.
    """
    rows = _stored(
        nest_columns(
            documents, text, key=col(key), fingerprint=fingerprint(text, settings)
        )
    )
    representatives_df = stage_and_clean_up(
        rows.sparkSession,
        partial(_find_representatives, rows, settings),
        "group-leaders",
    )
    return unnest_columns(
        _with_representative(rows, representatives_df),
        "fingerprint",
        component_id=col("leader_key"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    settings: SimHashSettings = SimHashSettings(),
) -> DataFrame:
    """Keep one unchanged row with the smallest key per ``find_near_duplicate_groups`` group, even if rows repeat."""
    rows = _stored(
        nest_columns(documents, key=col(key), fingerprint=fingerprint(text, settings))
    )

    def find_duplicates() -> DataFrame:
        return (
            _with_representative(rows, _find_representatives(rows, settings))
            .filter("row_number != leader_row")
            .select("row_number")
        )

    duplicates_df = stage_and_clean_up(rows.sparkSession, find_duplicates, "duplicates")
    # Row numbers are unique, so the join has no hot keys.
    deduplicated_df = lookup(
        rows,
        duplicates_df,
        "row_number",
        "left_anti",
        spread_by=[],
        max_table_rows=duplicates_df.count(),
        hot_keys=dict,
    )
    return unnest_columns(deduplicated_df)


def _stored(rows: DataFrame) -> DataFrame:
    return stage(
        rows.withColumn("row_number", monotonically_increasing_id()), "fingerprints"
    )


def _with_representative(rows: DataFrame, representatives_df: DataFrame) -> DataFrame:
    return lookup(rows, representatives_df, "fingerprint", spread_by=["row_number"])


def _find_representatives(rows: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Map each ``fingerprint`` to the ``leader_key`` and ``leader_row`` of its group's first row, using salted joins."""
    sort_key = struct(isnull("key").alias("no_key"), "key", "row_number")
    distinct_df = stage(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct-fingerprints",
    )
    edges_df = find_spanning_edges(
        distinct_df.select("fingerprint"), settings.max_distance, settings.tile_rows
    )
    components_df = (
        connected_components(edges_df).toDF("fingerprint", "root").hint("merge")
    )
    with_root_df = distinct_df.join(components_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    with_root_df = stage(with_root_df, "fingerprint-roots")
    representatives_df = with_root_df.groupBy("root").agg(F.min("first").alias("first"))
    representatives_df = representatives_df.selectExpr(
        "root", "first.key AS leader_key", "first.row_number AS leader_row"
    )
    return lookup(
        with_root_df.drop("first"),
        representatives_df,
        "root",
        spread_by=["fingerprint"],
    ).drop("root")


def _fingerprint(settings: SimHashSettings, text: bytes) -> int:
    shingles = chain.from_iterable(_windows(text, settings.shingle_words))
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(settings.seed))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while digests := b"".join(islice(hashes, _MAX_SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        shingle_count += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count), "big", signed=True
    )


def _windows(text: bytes, size: int) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield sliding word windows one text slice at a time, to avoid holding all of a long text's words in memory."""
    words, start, is_short = [], 0, True
    while start < len(text):
        stop = _WORD_END.search(text, start + _SLICE_BYTES).start()
        words = (
            words[max(0, len(words) - size + 1) :] + text[start:stop].lower().split()
        )
        yield zip(*(words[offset:] for offset in range(size)))
        start = stop
        is_short = is_short and len(words) < size
    if is_short and words:
        yield [words]
