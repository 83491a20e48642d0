"""Classify churn and conversion rates against alert thresholds."""

from __future__ import annotations

import logging
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, trim, when

from tallybook.functions.text import parse_number
from tallybook.operators.reshape import explode_rows
from tallybook.sources.extract import Extract

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AlertThresholds:
    """Rate thresholds for the WARN and BAD signals. Field names match the keys in the thresholds table."""

    churn_rate_warn: float = 0.05
    churn_rate_bad: float = 0.08
    trial_conv_warn: float = 0.30
    trial_conv_bad: float = 0.20
    free_conv_warn: float = 0.10


def load_alert_thresholds(extract: Extract) -> AlertThresholds:
    """Load the extract's thresholds table, falling back to the defaults if it is missing."""
    if "thresholds" not in extract:
        log.info(
            "no thresholds table in %s; using the default alert levels", extract.folder
        )
        return AlertThresholds()
    return parse_alert_thresholds(extract["thresholds"])


def parse_alert_thresholds(thresholds_df: DataFrame) -> AlertThresholds:
    """Parse the manually edited thresholds table. The last plain numeric value for each key overrides its default."""
    key = trim("threshold_key")
    value = parse_number(col("threshold_value"), "double")
    threshold_rows = (
        thresholds_df.filter(
            key.isin(*(field.name for field in fields(AlertThresholds)))
        )
        .groupBy(key.alias("key"))
        .agg(
            max_by(value, when(value.isNotNull(), col("row_no"))).alias("level"),
            count_if(value.isNull()).alias("skipped"),
            F.min(when(value.isNull(), col("row_no"))).alias("first_skipped"),
        )
        .collect()
    )
    for row in threshold_rows:
        if row.skipped:
            log.warning(
                "skipped %d threshold row(s) for %s whose value is not a plain number, first in row %d",
                row.skipped,
                row.key,
                row.first_skipped,
            )
    return AlertThresholds(
        **{row.key: row.level for row in threshold_rows if row.level is not None}
    )


def threshold_signals(overall_df: DataFrame, thresholds: AlertThresholds) -> DataFrame:
    """Classify each rate and period of ``overall_figures`` as GOOD, WARN or BAD, or INFO if the rate is null."""
    signal_rows = [
        _signal_columns(
            "churn_rate",
            thresholds.churn_rate_warn,
            thresholds.churn_rate_bad,
            high_is_bad=True,
        ),
        _signal_columns(
            "trial_rate",
            thresholds.trial_conv_warn,
            thresholds.trial_conv_bad,
            high_is_bad=False,
        ),
        _signal_columns(
            "free_rate", thresholds.free_conv_warn, None, high_is_bad=False
        ),
    ]
    return overall_df.select("period", explode_rows(signal_rows))


def _signal_columns(
    metric: str, warn: float, bad: float | None, *, high_is_bad: bool
) -> dict[str, Column]:
    rate = col(metric)
    warn_level = lit(warn).cast("double")
    bad_level = lit(bad).cast("double")

    def breaches(threshold: Column) -> Column:
        return rate >= threshold if high_is_bad else rate < threshold

    signal = (
        when(rate.isNull(), "INFO")
        .when(breaches(bad_level), "BAD")
        .when(breaches(warn_level), "WARN")
    )
    return {
        "metric": lit(metric),
        "rate": rate,
        "warn_level": warn_level,
        "bad_level": bad_level,
        "signal": signal.otherwise("GOOD"),
    }
