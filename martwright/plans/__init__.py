"""Batch jobs that load, build, test and publish the warehouse."""
