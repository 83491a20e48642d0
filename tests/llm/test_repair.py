"""Tests for conversation repair. All dialogues in this file are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise, product

import pytest
from hypothesis import given, settings, strategies

from tallybook.llm import repair, role_edits
from tests.llm.support import EDGE_CASE_TEXTS, read_table_rows, add_colliding_columns
from tests.support import assert_same_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def reference_report(turns: list[tuple]) -> tuple:
    """Compute the expected report for one conversation's (turn, role, text) rows.

    Uses dynamic programming over the turns, keeping the minimum-cost edit path for each last role.
    """
    turns = sorted(
        turns,
        key=lambda row: (
            row[0] is not None,
            row[0],
            row[1] is not None,
            row[1],
            row[2] or "",
        ),
    )
    faults, seen, best_paths = [], set(), {"": (0, "", ())}

    def extend_paths(paths: dict, options: list[tuple]) -> dict:
        candidates = defaultdict(list)
        for (last_role, (cost, audit, lines)), (edit_cost, edit, role, text) in product(
            paths.items(), options
        ):
            if role is None:
                candidates[last_role].append((cost + edit_cost, audit + edit, lines))
            elif role and last_role + role[0] in ("s", "u", "su", "ua", "au"):
                candidates[role[0]].append(
                    (cost + edit_cost, audit + edit, (*lines, f"{role}:{text}"))
                )
        return {
            last_role: min(role_paths) for last_role, role_paths in candidates.items()
        }

    def extend_with_inserts(options: list[tuple]) -> dict:
        candidates, paths = defaultdict(list), best_paths
        for _ in range(4):
            for last_role, path in extend_paths(paths, options).items():
                candidates[last_role].append(path)
            paths = extend_paths(
                paths, [(2, "I", role, "") for role in ("user", "assistant")]
            )
        return {
            last_role: min(role_paths) for last_role, role_paths in candidates.items()
        }

    for _, role, text in turns:
        last_char = (text or "").strip(WHITE_SPACE)[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
            None: True,
        }
        faults.append(next(fault for fault, applies in checks.items() if applies))
        seen.add((role, text))
        penalty, options = faults[-1] == "truncated", [(3, "D", None, None)]
        if faults[-1] in ("truncated", None):
            options += [
                (penalty, "K", role or "", text),
                *(
                    (2 + penalty, "R", new_role, text)
                    for new_role in ("user", "assistant")
                ),
            ]
        best_paths = extend_with_inserts(options)
    cost, audit, lines = min(
        path
        for last_role, path in extend_with_inserts([(0, "", None, None)]).items()
        if last_role in ("", "a")
    )
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, repair.FAULTS),
        sum(
            a + b not in ("su", "ua", "au")
            for a, b in pairwise((role or " ")[0] for _, role, _ in turns)
        ),
        cost,
        audit,
        sha256("\n".join(lines).encode()).hexdigest(),
    )


def reference_reports(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(turn)
    return [
        (conv_id, *reference_report(turns)) for conv_id, turns in conversations.items()
    ]


def generate_malformed_turns(seed: int, count: int) -> list[tuple]:
    """Generate skewed random turns: about a third belong to one conversation and a sixth have a null ``conv_id``."""
    rng = random.Random(seed)
    suffixes = ("", ".", "! \n", "?", ". x")
    return [
        (
            rng.choice([1, 1, None, *rng.choices(range(2, 60), k=3)]),
            rng.choice([None, *rng.choices(range(-5, 200), k=20)]),
            rng.choice(
                [*["user", "assistant"] * 6, "system", "tool", "User", "aide", "", None]
            ),
            rng.choice(
                [
                    None,
                    " \n",
                    "Again.",
                    *(f"{rng.randrange(900)}{suffix}" for suffix in suffixes),
                ]
            ),
        )
        for _ in range(count)
    ]


def test_repairs_malformed_conversation(spark):
    turns = [
        ("system", "Be brief"),
        *(("user", text) for text in ("Tea?", "Tea?", "Yes.", "Milk?")),
        ("assistant", ""),
    ]
    repaired = repair.repair_conversations(
        spark.createDataFrame(
            [(7, 2 * n, *turn) for n, turn in enumerate(turns)], TURN_SCHEMA
        )
    )
    assert repaired.report().first()[:-1] == (7, 5, 1, 1, 1, 3, 11, "KKDIKRD")
    assert [row[3:] for row in repaired.turns().orderBy("part", "place").collect()] == [
        ("system", "Be brief", "K", 0),
        ("user", "Tea?", "K", 2),
        ("assistant", "", "I", None),
        ("user", "Yes.", "K", 6),
        ("assistant", "Milk?", "R", 8),
    ]


def test_edits_match_brute_force_for_up_to_three_turns():
    inserts = [(2 * len(roles), "I" * len(roles), roles) for roles in ("", "u", "a")]
    for symbols in (
        "".join(chars) for size in range(4) for chars in product("suaoUx", repeat=size)
    ):
        choices = [inserts]
        for symbol in symbols:
            keep_or_relabel = [
                (symbol.isupper(), "K", symbol.lower()),
                *((2 + symbol.isupper(), "R", role) for role in "ua"),
            ]
            choices += [[(3, "D", ""), *keep_or_relabel * (symbol != "x")], inserts]
        candidates = (zip(*edits) for edits in product(*choices))
        valid_edits = (
            (sum(costs), "".join(ops))
            for costs, ops, roles in candidates
            if re.fullmatch("(s?(ua)+)?", "".join(roles))
        )
        assert role_edits.cheapest(symbols + role_edits.END)[:2] == min(valid_edits)


@settings(deadline=None, database=None, derandomize=True)
@given(
    runs=strategies.lists(
        strategies.tuples(
            strategies.sampled_from("suaoSUAOx"), strategies.integers(1, 21)
        )
    )
)
def test_edits_for_repeated_roles_match_per_turn_reference(runs):
    symbols = "".join(symbol * length for symbol, length in runs)
    turns = [
        (n, s.lower(), "" if s == "x" else f"{n}{'' if s.isupper() else '.'}")
        for n, s in enumerate(symbols)
    ]
    assert (
        role_edits.cheapest(symbols + role_edits.END)[:2]
        == reference_report(turns)[5:7]
    )


def test_corpus_reports_match_reference(spark, corpus_dir):
    turns_df = spark.read.parquet(f"{corpus_dir}/conversations.parquet")
    expected = reference_reports(
        [tuple(row.values()) for row in read_table_rows(corpus_dir, "conversations")]
    )
    assert_same_rows(repair.repair_conversations(turns_df).report(), expected)


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize("max_turns", [1, 7, 512])
@pytest.mark.side_by_side
def test_handles_nulls_ties_and_skew_for_any_part_size(spark, monkeypatch, max_turns):
    monkeypatch.setattr(repair, "PARTS_AT_ONCE", 8)
    rows = [*generate_malformed_turns(max_turns, 600), *[(1, 3, "user", "Same.")] * 40]
    repaired = repair.repair_conversations(
        add_colliding_columns(spark.createDataFrame(rows, TURN_SCHEMA)),
        max_turns=max_turns,
    )
    assert_same_rows(repaired.report(), reference_reports(rows))
    assert (
        max(len(row.audit.replace("I", "")) for row in repaired.parts().collect())
        <= max_turns
    )


def test_long_texts_are_not_truncated_and_reduce_turns_per_part(spark):
    rows = [
        (1, n, ("user", "assistant")[n % 2], text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "Done."])
    ]
    repaired = repair.repair_conversations(
        spark.createDataFrame(rows, TURN_SCHEMA), max_turns=20
    )
    assert_same_rows(repaired.report(), reference_reports(rows))
    assert repaired.parts().count() == 2


def test_empty_input_returns_empty_output(spark):
    repaired = repair.repair_conversations(spark.createDataFrame([], TURN_SCHEMA))
    assert repaired.report().isEmpty() and repaired.turns().isEmpty()
