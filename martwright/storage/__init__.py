"""Storage layer: warehouse tables, catalog entries and scratch data."""
