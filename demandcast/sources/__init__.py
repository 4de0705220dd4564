"""Data I/O: explicit schemas, Parquet tables, CSV files and versioned outputs."""
