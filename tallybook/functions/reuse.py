"""Memoization of column expressions.

Every node of a ``Column`` costs several round trips to the JVM, which adds up to about a second per
report. Columns are immutable and not bound to a DataFrame, so functions that depend only on settings
can cache their results. Callers must not mutate a returned mapping.
"""

from functools import lru_cache

memoized = lru_cache(maxsize=32)
