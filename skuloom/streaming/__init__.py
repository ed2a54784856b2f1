"""Structured Streaming jobs.

Each module has a ``follow_...`` function that starts a query on any streaming DataFrame, and a
job that backfills it from a landed table.
"""
