"""Whitespace analyzer and null-safe string keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    substr,
    when,
)

# A token is a run of non-whitespace characters, split every 255 code points. Java's definition
# of whitespace excludes non-breaking spaces.
TOKEN_PATTERN = r"\P{javaWhitespace}{1,255}"

# The two uppercase letters whose default lowercase mapping is not one-to-one: İ gains a combining dot,
# and Σ has a different form at the end of a word.
LOWERCASE_OVERRIDES = {"İ": "i", "Σ": "σ"}


def never_null(text: Column) -> Column:
    """Encode a null-safe key for joins and sketches, which skip nulls: '' for null, otherwise '=' + `text`."""
    return coalesce(concat(lit("="), text), lit(""))


def decode_null_safe_key(key: Column) -> Column:
    """Decode a key produced by `never_null` back to its original value."""
    return when(key != "", substr(key, lit(2)))


def lowercase_code_points(text: Column) -> Column:
    """Lowercase each code point independently, ignoring context and preserving length."""
    for upper, lower in LOWERCASE_OVERRIDES.items():
        text = replace(text, lit(upper), lit(lower))
    return F.lower(text)


@dataclass(frozen=True)
class Analyzer:
    """Whitespace tokenizer that preserves punctuation and optionally lowercases."""

    lowercase: bool = True

    def tokens(self, text: Column) -> Column:
        """Return the tokens of `text` in order, including duplicates. Null yields an empty array."""
        text = coalesce(text, lit(""))
        return regexp_extract_all(
            lowercase_code_points(text) if self.lowercase else text,
            lit(TOKEN_PATTERN),
            0,
        )

    def distinct_terms(self, text: Column) -> Column:
        """Return the distinct terms in `text`."""
        return array_distinct(self.tokens(text))

    def token_count(self, text: Column) -> Column:
        """Return the length of `tokens(text)` without the cost of lowercasing."""
        return regexp_count(coalesce(text, lit("")), lit(TOKEN_PATTERN))
