"""Incremental updates of source tables and marts from CDC feeds."""
