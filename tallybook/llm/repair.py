"""Repair conversation structure so that it is valid input for a chat template.

Spark detects each turn's fault and applies the edits, which ``role_edits`` chooses from one symbol per turn. Long
conversations are split into parts. They get the same edits as if unsplit, but no task holds more than one part.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    exists,
    expr,
    get,
    greatest,
    isnull,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tallybook.llm import role_edits
from tallybook.llm.arrays import row_slices
from tallybook.llm.dialogues import split_conversations, collect_sorted_turns
from tallybook.llm.role_edits import END, OTHER_ROLE, OUTSIDE, ROLE_INITIALS, UNUSABLE
from tallybook.llm.tasks import (
    Batches,
    make_chunked_udf,
    map_batches,
    group_sorted_batches,
)
from tallybook.operators.joins import lookup
from tallybook.storage.scratch import stage, stage_and_clean_up

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
# Pairs of role initials that are allowed on consecutive turns.
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
# Fan-in of the tree aggregation that combines the parts of a long conversation.
PARTS_AT_ONCE = 1024

_EDITS_SCHEMA = "struct<cost: long, audit: string, steps: array<struct<edit: string, source: int, role: string>>>"
_TRANSITION_MATRIX_SCHEMA = "array<array<array<double>>>"
_PART_KEYS = ["dialogue", "part"]
_UDF_BATCH_ROWS = 256


@dataclass(frozen=True)
class RepairResult:
    """Repaired conversations. ``whole`` holds the single-part ones and ``divided`` the multi-part ones, if any."""

    whole: DataFrame
    divided: DataFrame | None
    key: str

    def parts(self) -> DataFrame:
        """Return one row per conversation and ``part``, with its ``COUNT_COLUMNS``, ``audit`` and repaired ``turns``.

        To combine a conversation's parts, sum the counts and concatenate ``audit`` and ``turns``.
        """
        df = (
            self.whole
            if self.divided is None
            else self.whole.unionByName(self.divided.drop("dialogue"))
        )
        return df.withColumnRenamed("conversation", self.key)

    def turns(self) -> DataFrame:
        """Return one row per repaired turn, with ``part`` and ``place`` giving the turn order.

        Each row has the ``role``, ``text``, the ``edit`` that produced it, and the original ``turn`` (null if inserted).
        """
        exploded = self.parts().select(
            self.key, "part", posexplode("turns").alias("place", "repaired")
        )
        return exploded.select(self.key, "part", "place", "repaired.*")

    def report(self) -> DataFrame:
        """Return one summary row per conversation.

        ===================  ========================================================================
        ``gaps``             The count of missing turn numbers between the first and last turn.
        ``blank``            The count of blank turns; likewise ``duplicate`` and ``truncated``.
        ``illegal``          The count of adjacent role pairs not in ``VALID_ROLE_TRANSITIONS``.
        ``cost``, ``audit``  The total cost of the edits, and their initials in order.
        ``repaired_sha256``  The digest of the repaired turns, formatted as ``role:text`` lines.
        ===================  ========================================================================

        SHA-256 cannot be computed in parallel, so a single task streams all parts of a long conversation and
        keeps one character per turn in memory. ``parts`` and ``turns`` avoid this sequential step.
        """
        digest = sha2(_transcript(), 256).alias("repaired_sha256")
        report_df = self.whole.select("conversation", *COUNT_COLUMNS, "audit", digest)
        if self.divided is not None:
            parts = self.divided.withColumn("turns", _transcript().cast("binary"))
            sorted_parts = parts.repartition("dialogue").sortWithinPartitions(
                *_PART_KEYS
            )
            merged = map_batches(
                sorted_parts,
                partial(_merge_part_reports, to_arrow_schema(report_df.schema)),
                report_df.schema,
            )
            report_df = report_df.union(merged)
        return report_df.withColumnRenamed("conversation", self.key)


def repair_conversations(
    turns: DataFrame,
    *,
    conversation: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    max_turns: int = 512,
) -> RepairResult:
    """Edit each conversation, at minimum cost, into an optional system turn followed by user/assistant pairs.

    Each turn gets the first fault that applies: *blank* if it contains only ASCII whitespace, *duplicate* if an
    earlier turn has the same role and text, and *truncated* if it does not end in '.', '!' or '?'. Blank and
    duplicate turns are deleted. Others may be kept, deleted or relabelled with the other role, and empty turns may
    be inserted; see ``role_edits.EDIT_COSTS`` for the costs. Roles are matched by their initial. Ties in cost are
    broken by the smallest audit string in ASCII order. A repaired conversation may have no turns left.

    Turns are sorted by the integer ``order`` column, nulls first, then by role and text, so a repeated row counts
    as a duplicate. A null text is blank, and a null or empty role is never valid. Turns with a null conversation id
    form one conversation. Texts are never truncated, other columns are ignored, and empty input gives empty output.

    Args:
        max_turns: The part size in turns, where a long turn counts as several. It does not affect the result.
    """
    short_df, long_df = split_conversations(
        turns, conversation, order, role, text, max_turns
    )

    def flag_duplicate(turn: Column, index: Column) -> Column:
        def is_same_turn(other: Column) -> Column:
            return (other["text"] == turn["text"]) & other["speaker"].eqNullSafe(
                turn["speaker"]
            )

        return turn.withField(
            "is_repeat", exists(F.slice("turns", 1, index), is_same_turn)
        )

    single_part = (
        short_df.groupBy("conversation")
        .agg(collect_sorted_turns())
        .withColumn("turns", transform("turns", flag_duplicate))
    )
    defaults = {
        "part": lit(0).cast("long"),
        "entry": lit(OUTSIDE),
        "goal": lit(OUTSIDE),
    }
    single_part = _with_symbols(single_part, lit(True)).withColumns(
        {**defaults, "previous": get("heads", -1)}
    )
    multi_part = (
        None
        if long_df is None
        else stage_and_clean_up(
            turns.sparkSession, partial(_repair_parts, long_df), "repaired-parts"
        )
    )
    return RepairResult(_apply_edits(single_part), multi_part, conversation)


def _repair_parts(turns: DataFrame) -> DataFrame:
    """Repair each part of the long conversations, given its duplicate flags, preceding turn and boundary states."""
    hashed = turns.withColumn(
        "content", sha2(to_json(struct("dialogue", "speaker", "text")), 256)
    )
    occurrences = hashed.groupBy("content").agg(
        F.min("place").alias("first_place"), count("*").alias("copies")
    )
    flagged = lookup(
        hashed, occurrences.where("copies > 1"), "content", "left", spread_by=["place"]
    )
    is_repeat = (col("place") > col("first_place")).alias("is_repeat")
    grouped = flagged.groupBy("conversation", *_PART_KEYS, "last_part").agg(
        collect_sorted_turns(is_repeat)
    )
    parts = stage(
        _with_symbols(grouped, col("part") == col("last_part")), "dialogue-parts"
    )

    transitions = parts.select(
        *_PART_KEYS,
        _row_wise_udf(role_edits.passage, _TRANSITION_MATRIX_SCHEMA, "symbols").alias(
            "passage"
        ),
    )
    states = _boundary_states(transitions, parts.agg(F.max("part")).first()[0])
    previous = parts.select(
        "dialogue",
        (col("part") + 1).alias("part"),
        element_at("heads", -1).alias("previous"),
    )
    part_context = states.join(previous.hint("merge"), _PART_KEYS, "left")
    return _apply_edits(parts.join(part_context.hint("merge"), _PART_KEYS), "dialogue")


def _boundary_states(transitions: DataFrame, last_part: int) -> DataFrame:
    """Compute each part's ``entry`` and ``goal`` states by recursively grouping adjacent parts into parent parts."""
    groups = transitions.groupBy(
        "dialogue", expr(f"part div {PARTS_AT_ONCE}").alias("group")
    ).agg(
        sort_array(collect_list(struct("part", "passage")))["passage"].alias("passages")
    )
    groups = stage(groups.withColumnRenamed("group", "part"), "passages")
    if last_part < PARTS_AT_ONCE:
        groups = groups.withColumns({"entry": lit(OUTSIDE), "goal": lit(OUTSIDE)})
    else:
        parents = groups.select(
            *_PART_KEYS,
            _row_wise_udf(
                role_edits.chained, _TRANSITION_MATRIX_SCHEMA, "passages", rows=1
            ).alias("passage"),
        )
        groups = groups.join(
            _boundary_states(parents, last_part // PARTS_AT_ONCE).hint("merge"),
            _PART_KEYS,
        )
    states = _row_wise_udf(
        role_edits.boundaries, "array<int>", "passages", "entry", "goal", rows=1
    )
    members = groups.withColumn("states", states).selectExpr(
        "*", "posexplode(passages) AS (member, passage)"
    )
    return members.selectExpr(
        "dialogue",
        f"part * {PARTS_AT_ONCE} + member AS part",
        "states[member] AS entry",
        "states[member + 1] AS goal",
    )


def _with_symbols(parts: DataFrame, is_last: Column) -> DataFrame:
    """Add ``heads`` (each turn's number, role initial and fault) and ``symbols`` (one character per turn)."""

    def build_header(turn: Column) -> Column:
        fault = (
            when(~turn["text"].rlike(r"[^\x20\x09-\x0D]"), BLANK)
            .when(turn["is_repeat"], DUPLICATE)
            .when(~turn["text"].rlike(r"[.!?][\x20\x09-\x0D]*+\z"), TRUNCATED)
        )
        initial = substring(turn["speaker"], 1, 1)
        initial = when(initial.isin(*ROLE_INITIALS), initial).otherwise(OTHER_ROLE)
        return struct(
            turn["position"].cast("long").alias("turn"),
            initial.alias("initial"),
            fault.alias("fault"),
        )

    def to_symbol(header: Column) -> Column:
        symbol = when(isnull(header["fault"]), header["initial"]).when(
            header["fault"] == TRUNCATED, upper(header["initial"])
        )
        return symbol.otherwise(UNUSABLE)

    symbols = concat_ws("", transform("heads", to_symbol), when(is_last, END))
    return parts.withColumn("heads", transform("turns", build_header)).withColumn(
        "symbols", symbols
    )


def _apply_edits(parts: DataFrame, *kept: str) -> DataFrame:
    def sum_over_adjacent_turns(pair_fn: Callable[[Column, Column], Column]) -> Column:
        terms = transform(
            "heads",
            lambda header, index: pair_fn(
                coalesce(get("heads", index - 1), "previous"), header
            ),
        )
        return aggregate(
            array_compact(terms), lit(0).cast("long"), lambda acc, x: acc + x
        )

    def count_missing_turns(previous: Column, current: Column) -> Column:
        return greatest(current["turn"] - previous["turn"] - 1, lit(0))

    def flag_invalid_transition(previous: Column, current: Column) -> Column:
        return when(
            ~concat(previous["initial"], current["initial"]).isin(
                *VALID_ROLE_TRANSITIONS
            ),
            1,
        )

    def build_repaired_turn(step: Column) -> Column:
        turn = get("turns", step["source"])
        return struct(
            coalesce(step["role"], turn["speaker"]).alias("role"),
            coalesce(turn["text"], lit("")).alias("text"),
            step["edit"].alias("edit"),
            turn["position"].alias("turn"),
        )

    return parts.withColumn(
        "edits",
        _row_wise_udf(role_edits.cheapest, _EDITS_SCHEMA, "symbols", "entry", "goal"),
    ).select(
        *kept,
        "conversation",
        "part",
        sum_over_adjacent_turns(count_missing_turns).alias("gaps"),
        *(
            expr(f"bigint(size(filter(heads, head -> head.fault = '{name}')))").alias(
                name
            )
            for name in FAULTS
        ),
        sum_over_adjacent_turns(flag_invalid_transition).alias("illegal"),
        "edits.cost",
        "edits.audit",
        transform("edits.steps", build_repaired_turn).alias("turns"),
    )


def _row_wise_udf(
    func: Callable, return_type: str, *columns: str, rows: int = _UDF_BATCH_ROWS
) -> Column:
    """Call ``func`` per row with ``columns`` as keyword arguments, converting ``rows`` rows to Python at a time."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(values: pa.StructArray) -> pa.Array:
        return pa.array([func(**kwargs) for kwargs in values.to_pylist()], arrow_type)

    return make_chunked_udf(apply, return_type, partial(row_slices, rows))(
        struct(*columns)
    )


def _transcript() -> Column:
    return array_join(
        transform("turns", lambda turn: concat(turn["role"], lit(":"), turn["text"])),
        "\n",
    )


def _merge_part_reports(schema: pa.Schema, batches: Batches) -> Batches:
    for _, dialogue_batches in group_sorted_batches(batches, "dialogue"):
        counts = Counter()
        audits = []
        digest = hashlib.sha256()
        separator = b""
        for part in (row for batch in dialogue_batches for row in batch.to_pylist()):
            counts.update({name: part[name] for name in COUNT_COLUMNS})
            audits.append(part["audit"])
            if part["turns"]:
                digest.update(separator + part["turns"])
                separator = b"\n"
        merged = {
            **part,
            **counts,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([merged], schema)
