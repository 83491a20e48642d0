"""Tests that validate sketches against exact counts and models against held-out outcomes."""

from bisect import bisect_left, bisect_right
from datetime import date, datetime
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count

from tallybook import open_books
from tallybook.metrics import queries as metrics
from tallybook.models import cash, propensity
from tallybook.models import queries as models
from tallybook.plans.controls import save_and_observe
from tallybook.sources.schemas import EXTRACT_TABLES
from tests import worked_example
from tests.support import (
    assert_same_rows,
    query_reference_result,
    collect_by_key,
    order,
    write_extract,
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def real_extract(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(params=["sf0.1", "awkward_extract", "empty_extract"])
def any_extract(request, data_root):
    return (
        str(data_root / request.param)
        if request.param.startswith("sf")
        else request.getfixturevalue(request.param)
    )


def query_reference_records(name: str, data_dir: str) -> list[dict]:
    columns, rows = query_reference_result(name, data_dir)
    return [dict(zip(columns, row, strict=True)) for row in rows]


def assert_prediction_quality(
    labeled_scores: list[tuple[bool, float]], min_auc: float, max_bias: float
) -> None:
    negatives = sorted(score for label, score in labeled_scores if not label)
    positives = [score for label, score in labeled_scores if label]
    ranks = [
        (bisect_left(negatives, score) + bisect_right(negatives, score)) / 2
        for score in positives
    ]
    assert fmean(ranks) / len(negatives) >= min_auc
    assert abs(fmean(score - label for label, score in labeled_scores)) <= max_bias


def test_trial_scores_predict_future_conversions(spark, real_extract):
    labeled_df = models.trial_conversion_model(spark, real_extract).filter(
        "trial_start < DATE'2026-05-01'"
    )
    assert_prediction_quality(
        labeled_df.select("converted", "score").collect(), min_auc=0.65, max_bias=0.08
    )


def test_churn_scores_predict_future_churn(spark, real_extract):
    scored_df = models.churn_risk_model(spark, real_extract)
    assert_prediction_quality(
        scored_df.select("churned", "score").collect(), min_auc=0.70, max_bias=0.06
    )


def test_scoring_works_after_observing_control_totals_in_same_session(spark):
    training_df = spark.range(100).selectExpr("id % 2 AS parity", "id % 2 = 1 AS label")
    save_and_observe(training_df, {"rows": count("*")}, lambda df: df.collect())
    scored_df = propensity.score(training_df, training_df, ["parity"], "label")
    assert all((row.score > 0.5) == row.label for row in scored_df.collect())


def test_forecast_is_zero_without_history(spark, empty_extract):
    assert_same_rows(
        models.cash_forecast(spark, empty_extract).drop("day"), [(0, 0)] * 28
    )


def test_forecast_uses_payment_history_from_years_ago(spark, tmp_path):
    """Both scenarios have the same payment due on June 9. Of two payments due in 2023, one or neither was renewed."""

    def get_forecast_cash(second_payment_date: str) -> float:
        historical_orders = [
            order("a", 1, "2023-01-01", "10"),
            order("b", 1, second_payment_date, "10"),
        ]
        orders = [*historical_orders, order("c", 2, "2026-05-10", "8")]
        data_dir = write_extract(
            tmp_path / second_payment_date,
            **{**worked_example.TABLES, "billing_orders": orders},
        )
        return collect_by_key(models.cash_forecast(spark, data_dir), "day")[
            date(2026, 6, 9)
        ].forecast_cash

    assert get_forecast_cash("2023-01-31") - get_forecast_cash(
        "2023-03-01"
    ) == pytest.approx(8 / (1 + 2 ** (30 / 90)), abs=0.5)


def test_forecast_rejects_horizon_beyond_one_billing_cycle(spark, empty_extract):
    with pytest.raises(ValueError, match="30 days ahead"):
        cash.cash_forecast(open_books(spark, empty_extract), date(2026, 5, 20), days=31)


def read_extract_tables(data_dir: str) -> dict[str, list[dict]]:
    return {
        table: pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        for table in EXTRACT_TABLES
    }


@pytest.mark.parametrize(
    ("model", "key", "prediction", "cutoff"),
    [
        (models.churn_risk_model, "subscription_id", "score", datetime(2026, 3, 1, 8)),
        (models.cash_forecast, "day", "forecast_cash", datetime(2026, 5, 21, 7)),
    ],
)
def test_orders_after_cutoff_do_not_leak_into_predictions(
    spark, small_extract, tmp_path, model, key, prediction, cutoff
):
    tables = read_extract_tables(small_extract)
    for order_row in tables["billing_orders"]:
        if order_row["order_ts"] >= cutoff:
            order_row["order_status"] = "Failed"
    predictions = [
        collect_by_key(model(spark, data_dir), key)
        for data_dir in (small_extract, write_extract(tmp_path, **tables))
    ]
    baseline, masked = (
        {row_key: row[prediction] for row_key, row in rows.items()}
        for rows in predictions
    )
    assert masked == pytest.approx(baseline, abs=1e-6)


def test_trial_outcome_does_not_leak_into_its_score(spark, small_extract, tmp_path):
    baseline = dict(
        models.trial_conversion_model(spark, small_extract)
        .select("subscription_id", "score")
        .collect()
    )
    tables = read_extract_tables(small_extract)
    for order_row in tables["billing_orders"]:
        if order_row["subscription_id"] in baseline and order_row["total_amt"] > 0:
            order_row["order_status"] = "Failed"
    for subscription in tables["subscriptions"]:
        subscription.update(paid_till_ts=None, end_ts=None)
    masked_df = models.trial_conversion_model(spark, write_extract(tmp_path, **tables))
    assert dict(
        masked_df.select("subscription_id", "score").collect()
    ) == pytest.approx(baseline, abs=1e-6)
