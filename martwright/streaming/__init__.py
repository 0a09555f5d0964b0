"""Structured Streaming jobs over the live clickstream and live orders."""
