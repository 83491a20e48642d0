"""A persisted inverted trigram index for repeated roster searches without a full scan.

The roster is stored in blocks of consecutive rows. For each trigram in a block, the index holds a posting list of
the rows that contain it. A search intersects the posting lists of the term's trigrams to find blocks where a single
row contains them all. Only those blocks are read and passed to ``lists.search``, so results match an unindexed search.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    col,
    collect_list,
    explode,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    shiftright,
    size,
    when,
)
from pyspark.sql.types import StructType

from tallybook.functions.conditions import any_of
from tallybook.operators.pruning import pushdown_isin, prefilter_by_keys
from tallybook.operators.reshape import tag_matches
from tallybook.operators.sequences import ROW_BITS
from tallybook.rosters import lists
from tallybook.storage.paths import StoragePath
from tallybook.storage.scratch import stage
from tallybook.storage.tables import VersionedFolder

# A block holds 2**BLOCK_BITS rows and corresponds to one Parquet page per column.
BLOCK_BITS = 10
# Maximum number of trigrams looked up per term. More would rarely prune additional blocks.
MAX_TRIGRAMS = 10

# Capture up to three characters at every position, so the last one or two characters also start an index entry.
_NGRAM_PATTERN = r"(?s)(?=(.{1,3}))."


class SearchIndex:
    """A stored roster and its trigram index, versioned and replaced together."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._versions = VersionedFolder(spark, path)

    def replace(self, roster: DataFrame) -> None:
        """Store and index any roster. Entries are per block, so a trigram found in every row does not cause skew."""
        page_options = {"parquet.page.row.count.limit": 1 << BLOCK_BITS}
        rows = roster.withColumn("_row", monotonically_increasing_id())
        rows = rows.withColumns(
            {
                "_block": shiftright("_row", BLOCK_BITS),
                "_file": shiftright("_row", ROW_BITS),
            }
        )
        with self._versions.new_version() as version:
            sorted_rows = rows.sortWithinPartitions("_file", "_row")
            sorted_rows.write.options(**page_options).partitionBy("_file").parquet(
                f"{version}/rows"
            )
            ngrams = regexp_extract_all(
                lower(lists.concat_row_text(roster.columns)), lit(_NGRAM_PATTERN), 1
            )
            postings = (
                roster.sparkSession.read.schema(rows.schema)
                .parquet(f"{version}/rows")
                .select("_block", "_row", explode(array_distinct(ngrams)).alias("gram"))
                .groupBy("gram", "_block")
                .agg(
                    collect_list((col("_row") % (1 << BLOCK_BITS)).cast("short")).alias(
                        "places"
                    )
                )
            )
            postings.orderBy("gram", "_block").write.options(**page_options).parquet(
                f"{version}/trigrams"
            )
            StoragePath(roster.sparkSession, f"{version}/schema.json").write_text(
                rows.schema.json()
            )

    def search(self, terms: Sequence[str]) -> DataFrame:
        """Return the same rows as ``lists.search`` on the stored roster, including for short and non-ASCII terms."""
        return lists.search(self.candidates(terms), terms)

    def candidates(self, terms: Sequence[str]) -> DataFrame:
        """Return the candidate rows a search must scan. An empty term matches every row."""
        spark = self._versions.spark
        if not self._versions.exists():
            raise FileNotFoundError(
                f"no roster has been indexed in {self._versions.path}"
            )
        [version] = self._versions.current()
        schema = StructType.fromJson(
            json.loads(StoragePath(spark, f"{version}/schema.json").read_text())
        )
        rows = spark.read.schema(schema).parquet(f"{version}/rows")
        if all(terms):
            blocks = stage(
                _find_candidate_blocks(
                    terms, spark.read.parquet(f"{version}/trigrams")
                ),
                "matching-blocks",
            )
            # Safe to collect: there is at most one ID per file, and Spark already lists the files on the driver.
            file_ids = (
                blocks.select(shiftright("_block", ROW_BITS - BLOCK_BITS))
                .distinct()
                .collect()
            )
            file_ids_sql = ", ".join(str(file_id) for (file_id,) in file_ids) or "NULL"
            rows = prefilter_by_keys(
                rows.filter(f"_file IN ({file_ids_sql})"), blocks, "_block"
            )
        return rows.drop("_row", "_block", "_file")


def _find_candidate_blocks(terms: Sequence[str], index_df: DataFrame) -> DataFrame:
    """Find blocks by prefix match for terms under three characters, and by trigram intersection for longer terms."""
    lowercase_terms = {term.lower() for term in terms}
    term_grams = {
        term: _sample_trigrams(term) for term in lowercase_terms if len(term) >= 3
    }
    predicates = {term: col("gram").startswith(term) for term in lowercase_terms}
    predicates |= {
        term: pushdown_isin("gram", grams) for term, grams in term_grams.items()
    }
    postings = tag_matches(
        index_df.filter(any_of(predicates.values())), "term", predicates
    )
    per_block = postings.groupBy("term", "_block").agg(
        collect_list(when(col("term").isin(*term_grams), col("places"))).alias("lists")
    )
    has_all = any_of(
        (col("term") == term) & (size("lists") == len(grams))
        for term, grams in term_grams.items()
    )
    has_common_row = size(aggregate("lists", get("lists", 0), array_intersect)) > 0
    return (
        per_block.filter((size("lists") == 0) | (has_all & has_common_row))
        .select("_block")
        .distinct()
    )


def _sample_trigrams(term: str) -> list[str]:
    trigrams = list(
        dict.fromkeys(term[start : start + 3] for start in range(len(term) - 2))
    )
    return trigrams[:: math.ceil(len(trigrams) / MAX_TRIGRAMS)]
