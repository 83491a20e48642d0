"""Generic DataFrame operators with no billing logic: skew-resistant joins, period aggregations and reshaping."""
