"""Hash functions for shard routing, term bucketing and generating missing ids."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, java_method, lit, pmod, sha1

TERM_BUCKETS = 1 << 16


def key_hash(key: Column) -> Column:
    """Compute Java's `String.hashCode` for a string key. Null hashes to 0.

    The hash is h = 31h + unit over the UTF-16 code units, wrapped to a signed 32-bit integer.
    Unlike Spark's built-in `hash`, any client can reproduce it to find a key's shard.
    """
    return java_method(lit("java.util.Objects"), lit("hashCode"), key).cast("int")


def shard_for_key(key: Column, shard_count: int) -> Column:
    """Return the shard number for a string key, from 0 to `shard_count` - 1."""
    return pmod(key_hash(key), lit(shard_count))


def term_bucket(term: Column | str) -> Column:
    """Hash a term into a fixed number of buckets, which bounds the size of a filter on any number of terms."""
    return pmod(F.hash(term), lit(TERM_BUCKETS))


def content_hash_id(columns: Iterable[Column]) -> Column:
    """Return the hex SHA-1 of the concatenated string columns, treating null as ''.

    There is no separator, so ('ab', 'c') and ('a', 'bc') collide. Existing indices depend on
    these ids; use `sizing.audits.find_hashed_id_collisions` to list the affected rows.
    """
    return sha1(concat_ws("", *columns))
