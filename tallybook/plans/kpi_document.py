"""Export all KPIs as a single nested JSON document for the web dashboard.

Spark computes the KPI tables. Their size is bounded by the reported periods, segments and months (about 150
rows in total), so they are collected and the document is assembled on the driver.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import explode

from tallybook.functions.numbers import METRIC_TYPE
from tallybook.ledger.books import SourceBooks
from tallybook.ledger.totals import CLASS_COUNTS, TYPE_COUNTS
from tallybook.metrics import (
    activity,
    breakdowns,
    churn,
    figures,
    flows,
    free_plan,
    trials,
    volume,
)
from tallybook.plans.parallel import in_parallel
from tallybook.plans.stores import staged
from tallybook.reports.metadata import report_metadata
from tallybook.storage.formats import nullify_non_finite
from tallybook.storage.paths import StoragePath
from tallybook.storage.tables import VersionedFolder

FILE_NAME = "kpis.json"

# Maps each input table of the document to the function that computes it from the books.
KPI_TABLES = {
    "overall_figures": figures.overall_figures,
    "segment_figures": figures.segment_figures,
    "report_metadata": report_metadata,
    "plan_performance": breakdowns.plan_performance,
    "funnel": breakdowns.funnel,
    "monthly_trend": breakdowns.monthly_trend,
    "active_by_plan": activity.active_by_plan,
}

# Metric columns of each document group. Period groups are keyed by period; snapshot groups are as of the report date.
PERIOD_GROUPS = {
    "subscription_counts": volume.COUNT_COLUMNS,
    "type_counts": (*TYPE_COUNTS, *CLASS_COUNTS),
    "net_revenue": flows.REVENUE_COLUMNS,
    "cancellations": flows.CANCELLATION_COLUMNS,
    "paid_churn": churn.CHURN_COLUMNS,
    "trial_conversion": trials.CONVERSION_COLUMNS,
    "free_conversion": free_plan.FREE_COLUMNS,
}
SNAPSHOT_GROUPS = {
    "active_subscribers": activity.ACTIVE_COLUMNS,
    "open_trials": trials.OPEN_TRIAL_COLUMNS,
    "renewal_state": churn.RENEWAL_STATE_COLUMNS,
}


def replace_kpi_document(books: SourceBooks, output_dir: str) -> str:
    """Compute all KPIs, publish a new version of the document, and return its folder."""
    export = VersionedFolder(books.spark, f"{output_dir}/kpi_json_export")
    with staged(books) as staged_books, export.new_version() as folder:
        write_kpi_document(
            books.spark, lambda name: KPI_TABLES[name](staged_books), folder
        )
    return folder


def write_kpi_document(
    spark: SparkSession, table: Callable[[str], DataFrame], folder: str
) -> None:
    """Write ``kpis.json`` to ``folder``. ``table`` returns the DataFrame for each name in ``KPI_TABLES``."""
    collected = in_parallel(
        spark, lambda name: nullify_non_finite(table(name)).collect(), KPI_TABLES
    )
    document = _build_document(dict(zip(KPI_TABLES, collected, strict=True)))
    (StoragePath(spark, folder) / FILE_NAME).write_text(_to_json(document))


def read_period_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Read the document's per-period groups as rows of ``metric_group``, ``period``, ``metric`` and ``value``."""
    schema = ", ".join(
        f"{group} map<string, map<string, {METRIC_TYPE}>>" for group in PERIOD_GROUPS
    )
    document = spark.read.schema(schema).json(
        f"{folder}/{FILE_NAME}", multiLine=True, mode="FAILFAST"
    )
    return (
        document.unpivot([], list(PERIOD_GROUPS), "metric_group", "periods")
        .select("metric_group", explode("periods").alias("period", "metrics"))
        .select("metric_group", "period", explode("metrics").alias("metric", "value"))
    )


def _build_document(rows_by_table: Mapping[str, list[Row]]) -> dict:
    overall = rows_by_table["overall_figures"]
    segments = rows_by_table["segment_figures"]
    longer_period_rows = [row for row in segments if row.period != "yesterday"]
    segment_keys = ["plan_segment", "period"]
    return {
        "report_metadata": rows_by_table["report_metadata"][0].asDict(),
        **{
            group: _nest_by_keys(overall, ["period"], metrics)
            for group, metrics in PERIOD_GROUPS.items()
        },
        **{
            group: {name: overall[0][name] for name in metrics}
            for group, metrics in SNAPSHOT_GROUPS.items()
        },
        "plan_performance": _nest_by_keys(
            rows_by_table["plan_performance"], segment_keys
        ),
        "funnel": _nest_by_keys(
            rows_by_table["funnel"], ["level", "group_name", "period"]
        ),
        "monthly_trend": _nest_by_keys(rows_by_table["monthly_trend"], ["month"]),
        "active_by_plan": _nest_by_keys(
            rows_by_table["active_by_plan"], ["month_start"]
        ),
        "segment_renewals": _nest_by_keys(
            longer_period_rows, segment_keys, ["renewals"]
        ),
        "segment_churn": _nest_by_keys(segments, segment_keys, churn.CHURN_COLUMNS),
        "segment_trial_conversion": _nest_by_keys(
            longer_period_rows, segment_keys, trials.CONVERSION_COLUMNS
        ),
    }


def _nest_by_keys(
    rows: Iterable[Row], keys: Sequence[str], metrics: Sequence[str] = ()
) -> dict:
    """Build a nested dict with one level per key and ``metrics`` (default: all non-key columns) as the leaves."""
    nested: dict = {}
    for row in rows:
        values = row.asDict()
        node = nested
        for key in keys:
            node = node.setdefault(str(values.pop(key)), {})
        node.update({name: values[name] for name in metrics or values})
    return nested


def _to_json(value: object) -> str:
    """Serialize to JSON with sorted keys, ISO dates, and decimals as full-precision numbers (``json`` cannot)."""
    if isinstance(value, dict):
        return (
            "{"
            + ", ".join(
                f"{json.dumps(key)}: {_to_json(value[key])}" for key in sorted(value)
            )
            + "}"
        )
    if isinstance(value, Decimal):
        return format(value, "f")
    return json.dumps(value, default=str, allow_nan=False)
