"""Declared schemas and readers for Parquet snapshots, CSV exports and file feeds."""
