"""Readers for rule files, plant metadata, raw sensor files and Parquet tables."""
