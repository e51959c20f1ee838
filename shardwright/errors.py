"""Exceptions that callers are expected to handle."""


class ShardwrightError(Exception):
    """Base class for all errors explicitly raised by this package."""


class InvalidRequest(ShardwrightError, ValueError):
    """An option, schema, mapping or settings document is invalid."""


class IncompleteSnapshot(ShardwrightError):
    """The written data is missing a shard, or its rows do not match the recorded counts."""


class NotPublished(ShardwrightError, LookupError):
    """The requested index or generation does not exist in the catalog."""


class CommitConflict(ShardwrightError):
    """A concurrent writer committed first. No changes were applied, so the job is safe to retry."""
