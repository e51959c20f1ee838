"""Batch search against a snapshot, for testing an index before it is published.

Each search is a row with a unique `search_id`. The whole batch is evaluated in a single join.
"""
