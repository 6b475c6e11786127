"""Source feed schemas and loaders for non-Parquet formats."""
