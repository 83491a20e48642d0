"""Storage layer: versioned Parquet tables, export formats and shared scratch space."""
