"""Operators that turn a raw text corpus into training data for language models.

Spark handles partitioning and shuffling. Each task processes text in batches of a few megabytes
with Arrow and NumPy, so executors need this package and its `llm` extra installed.
"""
