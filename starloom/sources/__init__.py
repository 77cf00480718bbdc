"""Readers and writers for CSV uploads, input datasets and the warehouse's Parquet tables."""
