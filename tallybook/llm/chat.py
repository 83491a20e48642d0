"""Chat formatting with perspective rotation: each dialogue is rendered once per speaker, as the assistant.

A dialogue with three speakers becomes three ChatML training examples. In each, one speaker's turns get the
assistant role and are the training targets, and the other speakers are named users::

    <|im_start|>user name=ana
    Shall we start?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallybook.llm.arrays import (
    CHUNK_BYTES,
    as_list,
    row_sums,
    slices_by_size,
    unflatten,
)
from tallybook.llm.dialogues import split_conversations, collect_sorted_turns
from tallybook.llm.tasks import Batches, map_batches
from tallybook.llm.vocabulary import ID_TYPE, Vocabulary
from tallybook.operators.joins import find_hot_keys, lookup

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM_SPEAKER = "system"
UNKNOWN_SPEAKER = "unknown"

_EXAMPLE_SCHEMA = (
    "part long, assistant string, n_turns int, text string, spans array<struct<start: int, stop: int>>, "
    "token_ids binary, loss_mask binary, n_tokens int, n_trained int"
)


class _EncodedTurn(NamedTuple):
    speaker: str | None
    is_context: bool
    header: str
    header_ids: bytes
    text: str
    ids: bytes


def rotate_perspectives(
    turns: DataFrame,
    vocabulary: Vocabulary,
    *,
    conversation: str = "conv_id",
    order: str = "turn",
    speaker: str = "role",
    text: str = "text",
    marker_ids: tuple[int, int] | None = None,
    max_turns: int = 2048,
    context_turns: int | None = None,
) -> DataFrame:
    """Render each full conversation once per speaker other than 'system', with that speaker as the assistant.

    ==============  ================================================================================================
    ``part``        Zero-based. A conversation longer than ``max_turns`` spans several rows per perspective, so no
                    task has to hold all of it. Their texts, ids and masks concatenate to exactly the full rendering.
    ``assistant``   The speaker rendered as the assistant.
    ``n_turns``     The number of turns in the part, excluding context turns.
    ``text``        The rendered dialogue.
    ``spans``       Code point ranges of ``text`` to train on: each assistant message and its end marker.
    ``token_ids``   Packed token ids. Marker strings inside a turn are plain text, so they cannot inject a turn.
    ``loss_mask``   One byte per token, set to 1 inside the spans.
    ``n_tokens``    The number of tokens, of which ``n_trained`` count towards the loss.
    ==============  ================================================================================================

    Turns are sorted by ``order``, nulls first, with ties broken by speaker and text. Duplicate rows are kept as
    separate turns, and null text is treated as empty. Long text is never truncated, but counts as several turns
    towards ``max_turns``. A turn without a speaker is attributed to a user named 'unknown', who is never the
    assistant. A conversation with no eligible speaker is rendered once, with a null ``assistant`` and no training
    targets. Turns with a null conversation id are grouped into one conversation. Other input columns are ignored,
    and empty input gives empty output.

    Args:
        marker_ids: The turn start and end token ids. Defaults to the two after the vocabulary's end-of-text id.
        context_turns: If set, each part becomes a standalone example, for short-context models. It is rotated
            among its own speakers and prefixed with up to this many preceding turns, which are excluded from
            the loss so that they are not trained on twice.
    """
    if context_turns is not None and context_turns < 0:
        raise ValueError("context_turns cannot be negative")
    short_df, long_df = split_conversations(
        turns, conversation, order, speaker, text, max_turns
    )
    parts = _group_short_conversations(
        short_df.withColumns({"part": lit(0).cast("long"), "is_context": lit(False)})
    )
    if long_df is not None and context_turns is None:
        parts = parts.unionByName(_group_long_conversations(long_df))
    elif long_df is not None:
        parts = parts.unionByName(
            _group_short_conversations(
                _with_context_turns(long_df, max_turns, context_turns)
            )
        )
    schema = StructType(
        [parts.schema["conversation"], *StructType.fromDDL(_EXAMPLE_SCHEMA)]
    )
    template = _ChatTemplate(
        vocabulary, marker_ids or (vocabulary.size + 1, vocabulary.size + 2)
    )
    examples = map_batches(
        parts, partial(_render_examples, template, to_arrow_schema(schema)), schema
    )
    return examples.withColumnRenamed("conversation", conversation)


def _group_short_conversations(turns: DataFrame) -> DataFrame:
    """Return one row per part, with its ``turns`` and the ``assistants`` to render it for."""
    speakers = collect_set(
        when(~col("is_context") & (col("speaker") != SYSTEM_SPEAKER), col("speaker"))
    )
    return turns.groupBy("conversation", "part").agg(
        collect_sorted_turns("is_context"), sort_array(speakers).alias("assistants")
    )


def _group_long_conversations(turns: DataFrame) -> DataFrame:
    """Return one row per part and speaker of the whole conversation, since there may be many speakers."""
    parts = turns.groupBy("conversation", "dialogue", "part").agg(
        collect_sorted_turns(lit(False).alias("is_context"))
    )
    speakers = (
        turns.where(col("speaker") != SYSTEM_SPEAKER)
        .select("dialogue", "speaker")
        .distinct()
    )
    find_hot_dialogues = partial(find_hot_keys, turns, "dialogue")
    joined = lookup(
        parts,
        speakers,
        "dialogue",
        "left",
        spread_by=["part"],
        hot_keys=find_hot_dialogues,
    )
    return joined.select(
        "conversation",
        "part",
        "turns",
        array_compact(array("speaker")).alias("assistants"),
    )


def _with_context_turns(
    turns: DataFrame, max_turns: int, context_turns: int
) -> DataFrame:
    """Duplicate the trailing turns of each part into the next part as context."""
    last_target_part = expr(
        f"least(part + 1, (place + {context_turns}) div {max_turns}, last_part)"
    )
    exploded = turns.withColumn("shown_in", explode(sequence("part", last_target_part)))
    return exploded.withColumns(
        {"is_context": col("shown_in") > col("part"), "part": col("shown_in")}
    )


class _ChatTemplate:
    """Renders dialogues as ChatML. Turns are tokenized once and reused for every perspective."""

    def __init__(self, vocabulary: Vocabulary, marker_ids: tuple[int, int]) -> None:
        self._vocabulary = vocabulary
        self._start, self._end = (
            np.array(marker, ID_TYPE).tobytes() for marker in marker_ids
        )
        self._assistant_header, self._line_feed = self._encode(["assistant\n", "\n"])

    def dialogues(self, batch: pa.RecordBatch) -> Iterator[list[_EncodedTurn]]:
        parts = batch["turns"]
        text_sizes = pc.binary_length(parts.flatten().field("text")).to_numpy()
        offsets = parts.offsets.to_numpy()
        for row_slice in slices_by_size(
            row_sums(text_sizes, offsets - offsets[0]), CHUNK_BYTES
        ):
            flat_turns, turn_counts = (
                parts[row_slice].flatten(),
                np.diff(offsets)[row_slice],
            )
            speakers, texts, is_context = (
                as_list(flat_turns.field(name))
                for name in ("speaker", "text", "is_context")
            )
            headers = list(map(_speaker_header, speakers))
            turns = map(
                _EncodedTurn,
                speakers,
                is_context,
                headers,
                self._encode(headers),
                texts,
                self._encode(texts),
            )
            for count in turn_counts:
                yield list(islice(turns, count))

    def render(self, turns: list[_EncodedTurn], assistant: str | None) -> dict:
        texts = []
        ids = []
        mask = bytearray()
        spans = []
        offset = 0
        for turn in turns:
            is_assistant = assistant is not None and turn.speaker == assistant
            header, header_ids = (
                ("assistant\n", self._assistant_header)
                if is_assistant
                else (turn.header, turn.header_ids)
            )
            for text, packed_ids, is_target in (
                (TURN_START + header, self._start + header_ids, False),
                (
                    turn.text + TURN_END,
                    turn.ids + self._end,
                    is_assistant and not turn.is_context,
                ),
                ("\n", self._line_feed, False),
            ):
                if is_target:
                    spans.append((offset, offset + len(text)))
                texts.append(text)
                ids.append(packed_ids)
                mask += bytes([is_target]) * (len(packed_ids) // ID_TYPE.itemsize)
                offset += len(text)
        return {
            "assistant": assistant,
            "n_turns": sum(not turn.is_context for turn in turns),
            "text": "".join(texts),
            "spans": spans,
            "token_ids": b"".join(ids),
            "loss_mask": bytes(mask),
            "n_tokens": len(mask),
            "n_trained": mask.count(1),
        }

    def _encode(self, texts: list[str]) -> list[bytes]:
        return as_list(
            unflatten(*self._vocabulary.encode(pa.array(texts, pa.string())))
        )


def _speaker_header(speaker: str | None) -> str:
    """Return the header line of a non-assistant turn. Whitespace and '<' in names are replaced to prevent injection."""
    if speaker == SYSTEM_SPEAKER:
        return f"{SYSTEM_SPEAKER}\n"
    name = re.sub(r"[\s<]", "_", speaker or UNKNOWN_SPEAKER)
    return f"user name={name}\n"


def _render_examples(
    template: _ChatTemplate, schema: pa.Schema, batches: Batches
) -> Batches:
    buffer, buffered_chars = [], 0
    for batch in batches:
        for row, turns in zip(
            batch.drop_columns(["turns"]).to_pylist(), template.dialogues(batch)
        ):
            for assistant in row["assistants"] or [None]:
                buffer.append(row | template.render(turns, assistant))
                buffered_chars += len(buffer[-1]["text"])
                if buffered_chars >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
