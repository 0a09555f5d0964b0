"""Clickstream jobs: identity stitching, sessions, funnels, page paths and attribution."""
