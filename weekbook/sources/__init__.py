"""Data I/O: schema definitions, Parquet and CSV files, catalog tables and keyed tables."""
