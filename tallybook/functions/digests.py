"""Content hashes for comparing rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, xxhash64


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a null-aware 64-bit hash. ``xxhash64`` alone skips nulls, so it misses a value moving between columns."""
    return xxhash64(lit(seed), *map(isnull, columns), *columns)
