"""An analytics warehouse for an online shop, built with Spark.

Transforms orders, CRM records and clickstream events into a star schema with aggregates, data
quality tests and reports. Supports full rebuilds, change data capture (CDC) and streaming.
"""

__version__ = "0.2.0"
