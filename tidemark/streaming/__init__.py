"""Incremental upserts fed by Structured Streaming.

Each stream keeps a merge-on-read table: every micro-batch appends its own
pre-aggregated winners per key, tagged with the batch id, and readers fold
the log with the same associative rule the batch jobs use.
"""
