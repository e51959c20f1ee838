"""DataFrame transformations used as building blocks for jobs."""
