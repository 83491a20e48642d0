"""Boolean helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be safely negated or displayed."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))
