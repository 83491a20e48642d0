"""User-facing report tables. Most only reshape the small aggregates from ``metrics.figures``."""
