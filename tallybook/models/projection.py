"""Monthly projection of existing subscriptions, using a Markov chain over plan segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    get,
    greatest,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from tallybook.functions.dates import month_index
from tallybook.ledger.books import Books
from tallybook.operators.constants import constant_table, explode_records
from tallybook.operators.reshape import explode_rows, position_in, union_all
from tallybook.periods import month_number

INACTIVE_STATE = "Inactive"


def subscriber_projection(
    books: Books, months_ahead: int = 12, months_observed: int = 12
) -> DataFrame:
    """Project expected subscriptions per state and month from the last month end, excluding new subscriptions.

    A state is a tracked segment, or Inactive for a lapsed subscription. Transition probabilities
    are pooled over the last ``months_observed`` monthly transitions.
    """
    states = (*books.rules.segments, INACTIVE_STATE)
    state_ids = range(1, len(states) + 1)
    pairs = (
        {"origin": origin, "target": target}
        for origin in state_ids
        for target in state_ids
    )
    state_pairs = constant_table(
        books.spark, explode_records(pairs, "origin: int, target: int")
    )
    counts = (
        union_all([_steps(books, months_observed), state_pairs])
        .groupBy("origin", "target")
        .agg(
            count_if("observed").alias("moves"),
            count_if(~col("observed")).alias("members"),
        )
    )
    is_same_state = col("origin") == col("target")
    probability = coalesce(
        try_divide("moves", F.sum("moves").over(Window.partitionBy("origin"))),
        is_same_state.cast("double"),
    )
    # There is only one row per state pair, so the transition matrix and initial counts fit in a single row.
    markov_chain = counts.withColumn("share", probability).agg(
        sort_array(collect_list(struct("origin", "target", "share"))).alias("matrix"),
        sort_array(collect_list(when(is_same_state, struct("origin", "members"))))[
            "members"
        ].alias("start"),
    )

    def apply_transition(expected: Column, _: Column) -> Column:
        def sum_inflows(state: Column) -> Column:
            incoming = F.filter("matrix", lambda entry: entry["target"] == state)
            inflows = transform(
                incoming,
                lambda entry: entry["share"] * get(expected, entry["origin"] - 1),
            )
            return aggregate(inflows, lit(0.0), lambda acc, x: acc + x)

        return transform(lit(list(state_ids)), sum_inflows)

    expected = aggregate(
        array_repeat(lit(0), "months_ahead"),
        col("start").cast("array<double>"),
        apply_transition,
    )
    return markov_chain.withColumn(
        "months_ahead", explode(sequence(lit(0), lit(months_ahead)))
    ).select(
        "months_ahead",
        inline(arrays_zip(lit(list(states)), expected)).alias("state", "expected_subs"),
    )


def _steps(books: Books, months_observed: int) -> DataFrame:
    """Return each subscription's ``observed`` transitions between month ends, plus a row for its current state.

    States are numbered from 1 in segment order, with Inactive last. A month end is identified by the
    index of the following month.
    """
    segments = books.rules.segments
    current_month = month_number(books.calendar.today)
    active_ranges = books.spells.select(
        "subscription_id",
        position_in("plan_segment", segments).alias("state"),
        (
            greatest(
                month_index("active_from"),
                lit(month_number(books.calendar.history_start)),
            )
            + 1
        ).alias("first"),
        month_index("active_to").alias("last"),
    ).filter("first <= last")

    def state_at(month: int) -> Column:
        has_started = col("first") <= month
        return F.min(
            when(
                has_started,
                when(col("last") >= month, col("state")).otherwise(len(segments) + 1),
            )
        )

    months = range(current_month - months_observed, current_month + 1)
    timelines = active_ranges.groupBy("subscription_id").agg(
        array(*map(state_at, months)).alias("states")
    )
    states = col("states")
    transitions = explode_rows(
        {
            "origin": states[step],
            "target": states[min(step + 1, months_observed)],
            "observed": lit(month < current_month),
        }
        for step, month in enumerate(months)
    )
    return timelines.select(transitions).filter(col("origin").isNotNull())
