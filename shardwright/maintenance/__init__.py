"""Maintenance operations on completed snapshots, with no need for their source tables."""
