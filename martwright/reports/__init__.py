"""Reports built on the star schema for dashboards and analysts."""
