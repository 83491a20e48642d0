"""Date and number parsing for manually edited text, and case-insensitive search."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, substring, trim, when

from tallybook.functions.numbers import MONEY_TYPE, round_to_cents

# Spark's casts accept far more than these formats (exponents, 'NaN', partial dates, trailing characters),
# so values are validated against a pattern before they are cast.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_US_DATE_PATTERN = rf"\A(\d\d)/(\d\d)/({_YEAR_PATTERN})\z"
_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)\z"


def parse_date(raw_value: Column) -> Column:
    """Parse a date formatted as ``yyyy-MM-dd[ HH:mm:ss]`` or ``MM/dd/yyyy``; null for anything else."""
    trimmed = trim(raw_value)
    iso_date = when(trimmed.rlike(_ISO_DATE_PATTERN), substring(trimmed, 1, 10)).when(
        trimmed.rlike(_US_DATE_PATTERN),
        regexp_replace(trimmed, _US_DATE_PATTERN, "$3-$1-$2"),
    )
    return iso_date.try_cast("date")


def parse_number(raw_value: Column, data_type: str) -> Column:
    """Parse a plain decimal number with an optional sign; null for anything else or if it does not fit the type."""
    trimmed = trim(raw_value)
    return when(trimmed.rlike(_DECIMAL_PATTERN), trimmed.try_cast(data_type))


def parse_amount(raw_value: Column) -> Column:
    """Parse a monetary amount, rounded half up to cents; 0 if the value is not a plain decimal number."""
    return round_to_cents(parse_number(raw_value, MONEY_TYPE))


def contains_ignore_case(text: Column, term: str) -> Column:
    """Return whether ``text`` contains the literal ``term``, ignoring case."""
    return (
        text.rlike(f"(?i){re.escape(term)}")
        if term.isascii()
        else lower(text).contains(term.lower())
    )


def label_to_column_name(label: str) -> str:
    """Convert a label to its column name in wide tables: 'Lite Yearly' becomes ``lite_yearly``."""
    return re.sub(r"\W+", "_", label.lower())
