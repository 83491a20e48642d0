"""Read ledger files exported from a spreadsheet, including legacy layouts."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, substring, trim, when
from pyspark.sql.types import DataType, DateType, DecimalType, StringType, StructType

from tallybook.functions import billing
from tallybook.functions.numbers import round_to_cents
from tallybook.functions.reuse import memoized
from tallybook.functions.text import parse_amount, parse_date
from tallybook.operators.reshape import alias_columns
from tallybook.sources.schemas import LEDGER
from tallybook.storage.formats import CSV_READ_OPTIONS
from tallybook.storage.paths import StoragePath

log = logging.getLogger(__name__)

# Columns expected in every saved ledger. Missing columns are logged and read as null.
REQUIRED_COLUMNS = (
    "order_identifier",
    "order_status",
    "user_id",
    "subscription_name",
    "duration",
    "subscription_amt",
    "discount",
    "total_amt",
    "trial_check",
    "subscribed_date",
    "paid_till",
    "end_date",
    "curr_status",
    "subscription_id",
    "subscription_type",
    "device_type",
    "platform",
)

# Minimum schema of a conformed ledger: the required columns plus the two derived columns.
CONFORMED_SCHEMA = StructType(
    [
        field
        for field in LEDGER
        if field.name in (*REQUIRED_COLUMNS, "plan_segment", "mrr_amount")
    ]
)

# Maps legacy headers to their current column names.
LEGACY_HEADER_RENAMES = {"trial _check": "trial_check", "plan_status": "curr_status"}

_READ_OPTIONS = {
    "parquet": {},
    "csv": CSV_READ_OPTIONS,
    "json": {"primitivesAsString": True},
}


def read_saved_ledger(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    *,
    needs_access_dates: bool = False,
) -> DataFrame:
    """Load a Parquet, CSV or JSON Lines ledger as typed ledger rows, one per input row.

    Args:
        needs_access_dates: Reject a file without ``paid_till``, since no subscriber would ever count as active.
    """
    if file_format not in _READ_OPTIONS:
        raise ValueError(
            f"unknown ledger format {file_format!r}; expected one of {', '.join(_READ_OPTIONS)}"
        )
    if not StoragePath(spark, path).exists():
        raise FileNotFoundError(f"saved ledger not found: {path}")
    raw_df = spark.read.load(path, format=file_format, **_READ_OPTIONS[file_format])
    if needs_access_dates:
        require_access_dates(raw_df, path)
    return conform_ledger(raw_df)


def require_access_dates(raw_df: DataFrame, source: str) -> None:
    if "paid_till" not in _rename_legacy_headers(raw_df).columns:
        raise ValueError(
            f"{source} has no paid_till column; set the rule use_access_dates = false to go by its status"
        )


def conform_ledger(
    raw_df: DataFrame, keep: Sequence[str] = (), *, null_amounts: bool = False
) -> DataFrame:
    """Rename and cast raw columns to the ledger schema, deriving the plan segment and monthly amount if absent.

    Unparseable dates become null and unparseable amounts become 0. Strings are left unchanged. Columns
    outside the ledger schema are dropped unless listed in ``keep``. Also supports streaming DataFrames.

    Args:
        null_amounts: Preserve null amounts. A database null is meaningful, whereas a blank spreadsheet cell means 0.
    """
    df = _rename_legacy_headers(raw_df)
    missing_columns = [name for name in REQUIRED_COLUMNS if name not in df.columns]
    if missing_columns:
        log.warning(
            "saved ledger lacks columns, which are read as null: %s",
            ", ".join(missing_columns),
        )

    df = df.withColumns(
        {name: lit(None).cast(LEDGER[name].dataType) for name in missing_columns}
    )
    source_types = {
        field.name: field.dataType for field in df.schema if field.name in LEDGER.names
    }
    typed_columns = {
        name: typed_cell(name, data_type) for name, data_type in source_types.items()
    }
    if null_amounts:
        typed_columns = {
            name: when(isnotnull(name), column)
            for name, column in typed_columns.items()
        }
    df = df.select(*alias_columns(typed_columns), *keep)
    df = df.withColumns(
        {
            name: column
            for name, column in build_derived_columns().items()
            if name not in source_types
        }
    )
    return df.select(*(name for name in LEDGER.names if name in df.columns), *keep)


def build_derived_columns() -> dict[str, Column]:
    """Return expressions that derive ``mrr_amount`` and ``plan_segment`` from the typed ledger columns."""
    return {
        "mrr_amount": billing.monthly_amount(
            yearly=billing.is_yearly(), monthly=lit(True)
        ),
        "plan_segment": billing.plan_segment(
            trim("subscription_name"), trim("duration")
        ),
    }


def _rename_legacy_headers(raw_df: DataFrame) -> DataFrame:
    headers = [header.strip() for header in raw_df.columns]
    renames = {
        old: new for old, new in LEGACY_HEADER_RENAMES.items() if new not in headers
    }
    return raw_df.toDF(*(renames.get(header, header) for header in headers))


@memoized
def typed_cell(name: str, found: DataType) -> Column:
    """Cast a ledger column from its source type, ``found``, to the type declared in the ledger schema."""
    column = col(name)
    target_type = LEDGER[name].dataType
    is_string = isinstance(found, StringType)
    if isinstance(target_type, DecimalType):
        return (
            parse_amount(column)
            if is_string
            else round_to_cents(column.try_cast(target_type))
        )
    if isinstance(target_type, DateType):
        return parse_date(
            column if is_string else substring(column.cast("string"), 1, 10)
        )
    return column.try_cast(target_type)
