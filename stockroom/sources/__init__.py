"""Data sources and storage: CSV files, Parquet tables and the warehouse."""
