from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, struct

from tallybook.functions import dates, numbers, text

ZONE = "America/Los_Angeles"


def evaluate(spark, expression, cases: dict, data_type: str) -> dict:
    """Evaluate the expression with each key of ``cases`` as column ``x`` and return the results by input."""
    rows = (
        spark.createDataFrame([(value,) for value in cases], f"x {data_type}")
        .select(expression)
        .collect()
    )
    return {value: row[0] for value, row in zip(cases, rows, strict=True)}


def test_local_date_and_time_handle_daylight_saving(spark):
    cases = {
        datetime(2026, 6, 1, 6, 59, 59, 999_999): (date(2026, 5, 31), "23:59:59"),
        datetime(2026, 6, 1, 7): (date(2026, 6, 1), "00:00:00"),
        datetime(2026, 1, 1, 7, 59, 59): (date(2025, 12, 31), "23:59:59"),
        datetime(2026, 3, 8, 9, 59, 59): (date(2026, 3, 8), "01:59:59"),
        datetime(2026, 3, 8, 10): (date(2026, 3, 8), "03:00:00"),
        datetime(2025, 11, 2, 8, 30): (date(2025, 11, 2), "01:30:00"),
        datetime(2025, 11, 2, 9, 30): (date(2025, 11, 2), "01:30:00"),
        # This wall-clock time does not exist in the session time zone.
        datetime(2025, 10, 5, 2, 15): (date(2025, 10, 4), "19:15:00"),
        datetime(1970, 1, 1): (date(1969, 12, 31), "16:00:00"),
        None: (None, None),
    }
    local_datetime = struct(dates.local_date("x", ZONE), dates.local_time("x", ZONE))
    assert evaluate(spark, local_datetime, cases, "timestamp_ntz") == cases


def test_parse_date_accepts_only_supported_formats(spark):
    valid = ["2025-03-04", " 2025-03-04 ", "2025-03-04 23:59:59", "03/04/2025"]
    invalid = [
        *(
            "2025-02-30",
            "31/12/2025",
            "0000-01-01",
            "2025-3-4",
            "2025",
            "2025-03-04T10:00:00",
            "2025-03-04 25:00:00",
        ),
        *(
            "2025-03-04 later",
            "2025-03-04\n",
            "\t2025-03-04",
            "45810",
            "today",
            "",
            None,
        ),
    ]
    cases = {**dict.fromkeys(valid, date(2025, 3, 4)), **dict.fromkeys(invalid)}
    assert evaluate(spark, text.parse_date(col("x")), cases, "string") == cases


def test_parse_amount_accepts_plain_numbers_and_defaults_to_zero(spark):
    valid = {
        " 5.49 ": "5.49",
        "+3": "3",
        "1.005": "1.01",
        "-1.005": "-1.01",
        ".5": "0.5",
        f"1.004{'9' * 50}": "1",
    }
    invalid = ["$5.49", "5,49", "NaN", "1e3", "-", "9" * 17, "9" * 60, "", None]
    cases = {
        **{raw_value: Decimal(amount) for raw_value, amount in valid.items()},
        **dict.fromkeys(invalid, 0),
    }
    assert evaluate(spark, text.parse_amount(col("x")), cases, "string") == cases


@pytest.mark.parametrize(
    ("term", "cases"),
    [
        ("test", {"the LaTESt": True, "te st": False, None: None}),
        ("a.% (b", {"xA.% (B": True, "ax% (b": False}),
        ("ÉTÉ", {"un été": True, "ete": False}),
    ],
)
def test_search_terms_are_literal_and_case_insensitive(spark, term, cases):
    assert (
        evaluate(spark, text.contains_ignore_case(col("x"), term), cases, "string")
        == cases
    )


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            numbers.rate,
            {
                (1, 160): 0.0062,
                (3, 160): 0.0188,
                (1262, 1600): 0.7888,
                (7, 2): 3.5,
                (1, 0): None,
            },
        ),
        (
            numbers.whole_mean,
            {
                (5, 2): 2,
                (7, 2): 4,
                (10**15 + 1, 2): 5 * 10**14,
                (0, 0): 0,
                (0, None): 0,
            },
        ),
    ],
)
def test_ties_round_to_even(spark, function, cases):
    assert (
        evaluate(
            spark, function(col("x.a"), col("x.b")), cases, "struct<a: long, b: long>"
        )
        == cases
    )


def test_percent_change_is_relative_to_absolute_previous_value(spark):
    cases = {
        (-5, -10): Decimal("50.0"),
        (17, 16): Decimal("6.2"),
        (19, 16): Decimal("18.8"),
        (5, 0): None,
    }
    current, previous = (col(name).cast(numbers.MONEY_TYPE) for name in ("x.a", "x.b"))
    assert (
        evaluate(
            spark,
            numbers.percent_change(current, previous),
            cases,
            "struct<a: long, b: long>",
        )
        == cases
    )
