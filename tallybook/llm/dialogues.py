"""Group conversation turns into parts of bounded size, regardless of conversation or turn length."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from tallybook.llm.tasks import sanitize_text
from tallybook.operators.joins import lookup
from tallybook.operators.sequences import write_with_row_numbers
from tallybook.storage.paths import StoragePath
from tallybook.storage.scratch import (
    materialize,
    new_work_folder,
    stage,
    temporary_folder,
)

# A turn uses one slot in its part, plus one per this many bytes of text. This also bounds a part's size in bytes.
BYTES_PER_TURN_SLOT = 8192

_SORT_COLUMNS = ("position", "speaker", "text")


class SplitConversations(NamedTuple):
    """Turns split by conversation length, with columns ``conversation``, ``position``, ``speaker`` and ``text``.

    Attributes:
        short: Turns of conversations that fit in one part.
        long: The remaining turns, or None if there are none. Adds a numeric ``dialogue`` id, the turn's slot offset
            in the dialogue (``place``), its ``part`` and the dialogue's ``last_part``. Offsets and parts are zero-based.
    """

    short: DataFrame
    long: DataFrame | None


def split_conversations(
    turns: DataFrame,
    conversation_col: str,
    order_col: str,
    speaker_col: str,
    text_col: str,
    max_slots: int,
) -> SplitConversations:
    """Separate short conversations from long ones, and split the long ones into parts of ``max_slots`` slots.

    Turns are sorted by ``order_col``, nulls first, with ties broken by speaker and text. Null text is treated as
    empty, and turns with a null conversation id are grouped into one conversation. Range partitioning spreads a
    long conversation across tasks, even if it consists of duplicate rows.
    """
    if max_slots < 1:
        raise ValueError("a part needs room for at least one turn")
    normalised = turns.select(
        col(conversation_col).alias("conversation"),
        col(order_col).alias("position"),
        make_valid_utf8(col(speaker_col).cast("string")).alias("speaker"),
        sanitize_text(text_col).alias("text"),
    )
    slot_count = expr(
        f"least({max_slots}, 1 + octet_length(text) div {BYTES_PER_TURN_SLOT})"
    )
    keyed = normalised.withColumns(
        {"key": xxhash64("conversation"), "places": slot_count}
    )
    sizes = keyed.groupBy("key").agg(F.sum("places").alias("places"))
    spark = turns.sparkSession
    with temporary_folder(spark, "dialogues") as temp_dir:
        oversized_keys = materialize(
            sizes.filter(col("places") > max_slots).select("key"), temp_dir / "keys"
        )
        if not (long_count := oversized_keys.count()):
            return SplitConversations(normalised, None)
        long_keys = stage(oversized_keys, "long-dialogues")
        join_on_key = partial(
            lookup, key="key", spread_by=_SORT_COLUMNS, max_table_rows=long_count
        )
        long_turns = join_on_key(keyed, long_keys, how="left_semi").withColumn(
            "copy", monotonically_increasing_id()
        )
        sorted_turns = materialize(long_turns, temp_dir / "turns").orderBy(
            "key", "conversation", *_SORT_COLUMNS, "copy"
        )
        numbered, _ = write_with_row_numbers(
            sorted_turns,
            "number",
            StoragePath(spark, new_work_folder(spark, "long-turns")),
            "places",
        )
    bounds = numbered.groupBy("key", "conversation").agg(
        F.min("number").alias("dialogue"), F.max("number").alias("last")
    )
    # Hash keys can collide, but the row number ranges of two conversations never overlap.
    with_bounds = join_on_key(
        numbered, bounds.drop("conversation"), spread_by=["number"]
    ).filter("number BETWEEN dialogue AND last")
    long_df = with_bounds.selectExpr(
        *normalised.columns,
        "dialogue",
        "number - dialogue AS place",
        f"(number - dialogue) div {max_slots} AS part",
        f"(last - dialogue) div {max_slots} AS last_part",
    )
    return SplitConversations(
        join_on_key(keyed, long_keys, how="left_anti").select(*normalised.columns),
        long_df,
    )


def collect_sorted_turns(*extra_cols: Column | str) -> Column:
    """Aggregate a part's rows into a sorted ``turns`` array of (position, speaker, text, ``extra_cols``) structs."""
    return sort_array(collect_list(struct(*_SORT_COLUMNS, *extra_cols))).alias("turns")
