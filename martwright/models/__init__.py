"""The star schema: staging, dimensions, the order fact and its aggregates."""
