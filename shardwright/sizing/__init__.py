"""Source data profiling before a build: keys, shard counts, sizes and types."""
