"""Build index snapshots, stage them in a repository, and read them back."""
