"""Data sources and sinks: Parquet tables, record files, the store and shared scratch space."""
