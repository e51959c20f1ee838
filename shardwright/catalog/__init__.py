"""Snapshot catalog merging, publishing, retention and auditing across multiple repositories."""
