"""KPI definitions. Each takes ``Books`` and returns a DataFrame, most with one row per reporting period."""
