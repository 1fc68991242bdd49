"""Reusable DataFrame operators: joins and lookups, aggregations, ordered
sequence scans and similarity search."""
