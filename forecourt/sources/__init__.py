"""Readers that load the raw registries as string columns, from Parquet or from landed files."""
