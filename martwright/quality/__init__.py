"""Data quality tests, audits, column profiling and revenue reconciliation."""
