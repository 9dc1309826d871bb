"""I/O utilities: explicit schemas, Parquet and CSV tables, raw files and shared scratch storage."""
