"""Autocomplete and spelling suggestions from a term dictionary of (term, doc_freq) rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, explode, levenshtein

from shardwright.functions.text import Analyzer
from shardwright.operators.lookup import Lookup
from shardwright.operators.ordering import top_k


def compute_document_frequencies(
    documents: DataFrame, text: Column, analyzer: Analyzer
) -> DataFrame:
    """Build the term dictionary of a text column: each term and its document frequency."""
    terms = documents.select(explode(analyzer.distinct_terms(text)).alias("term"))
    return terms.groupBy("term").agg(count("*").alias("doc_freq"))


def build_completions(
    dictionary: DataFrame, longest_prefix: int, per_prefix: int
) -> DataFrame:
    """Return the top terms by document frequency for each prefix of up to `longest_prefix` code points."""
    prefixes = dictionary.selectExpr(
        "*", f"explode(sequence(1, least(length(term), {longest_prefix}))) AS typed"
    ).selectExpr("left(term, typed) AS prefix", "term", "doc_freq")
    top_terms = top_k(
        prefixes, ["prefix"], [desc("doc_freq"), "term"], per_prefix, "term_rank"
    )
    return top_terms.select("prefix", "term_rank", "term", "doc_freq")


def find_fuzzy_matches(
    dictionary: DataFrame, query_terms: DataFrame, max_edits: int
) -> DataFrame:
    """For each `query_term`, find all other terms within `max_edits` edits that share its first code point.

    Each dictionary term is split into `max_edits` + 1 segments after its first code point. At least one
    segment must be unedited and shifted by at most `max_edits` positions. Joining on segments therefore
    finds every match, and the Levenshtein distance is computed only for those candidates.
    """
    join_keys = ["initial", "size", "piece_no", "piece"]
    segments = _piece_bounds(
        dictionary.selectExpr("*", "length(term) - 1 AS size"), max_edits
    ).selectExpr(
        "*", "left(term, 1) AS initial", "substr(term, start + 2, width) AS piece"
    )
    offsets_sql = f"explode(sequence(-{max_edits}, {max_edits}))"
    candidate_lengths = (
        query_terms.selectExpr("query_term", f"{offsets_sql} AS growth")
        .selectExpr("query_term", "length(query_term) - 1 + growth AS size")
        .filter("size >= 0")
    )
    query_segments = (
        _piece_bounds(candidate_lengths, max_edits)
        .selectExpr("*", f"{offsets_sql} AS shift")
        .filter("start + shift BETWEEN 0 AND length(query_term) - 1 - width")
        .selectExpr(
            "*",
            "left(query_term, 1) AS initial",
            "substr(query_term, start + shift + 2, width) AS piece",
        )
        .select("query_term", *join_keys)
        .distinct()
    )
    return (
        Lookup(query_segments)
        .join(segments, join_keys, salt_by="term")
        .select(
            "query_term",
            "term",
            levenshtein("query_term", "term").alias("distance"),
            "doc_freq",
        )
        .filter(col("distance").between(1, max_edits))
        .distinct()
    )


def suggestions(
    dictionary: DataFrame, query_terms: DataFrame, max_edits: int, per_word: int
) -> DataFrame:
    """Return the top fuzzy matches per query term, by edit distance and then descending document frequency."""
    order = ["distance", desc("doc_freq"), "term"]
    top_matches = top_k(
        find_fuzzy_matches(dictionary, query_terms, max_edits),
        ["query_term"],
        order,
        per_word,
        "suggestion_rank",
    )
    return top_matches.selectExpr(
        "query_term", "suggestion_rank", "term AS suggestion", "distance", "doc_freq"
    )


def _piece_bounds(df: DataFrame, max_edits: int) -> DataFrame:
    """Split `size` code points into near-equal segments, returning a row with the `start` and `width` of each."""
    segment_count = max_edits + 1
    return (
        df.selectExpr("*", f"explode(sequence(0, {max_edits})) AS piece_no")
        .selectExpr("*", f"int(piece_no * size DIV {segment_count}) AS start")
        .selectExpr(
            "*", f"int((piece_no + 1) * size DIV {segment_count}) - start AS width"
        )
    )
