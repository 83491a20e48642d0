"""Small configuration tables (periods, segments, check dates) embedded in the query plan as literals.

Literals need no broadcast or join, and avoid the Python worker that ``createDataFrame`` would start.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def nested_literal(value: list, schema: str) -> Column:
    """Build a nested literal in a single JVM call; ``lit`` would make one call per element."""
    return from_json(lit(json.dumps(value, default=str)), schema)


def explode_records(records: Iterable[Mapping[str, object]], schema: str) -> Column:
    """Return a generator column with one row per record. ``schema`` is e.g. ``'name: string, day: date'``."""
    return inline(nested_literal(list(records), f"array<struct<{schema}>>"))


def explode_labels(name: str, labels: Iterable[str]) -> Column:
    """Return a generator of one row per label, in a string column called ``name``."""
    return explode_records(({name: label} for label in labels), f"{name}: string")


def explode_dates(name: str, dates: Iterable[date]) -> Column:
    """Return a generator of one row per date, in a date column called ``name``."""
    return explode_records(({name: day} for day in dates), f"{name}: date")


def constant_table(spark: SparkSession, *generators: Column) -> DataFrame:
    """Return the Cartesian product of the generators' rows, or one row with no columns if none are given."""
    df = spark.range(1, numPartitions=1).select()
    for generator in generators:
        df = df.select("*", generator)
    return df
