"""Schemas, readers and writers for Parquet, CSV, job outputs and the catalog."""
