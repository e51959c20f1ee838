"""Term and phrase matching on analyzed fields."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, lit, struct

from shardwright.functions.hashing import term_bucket
from shardwright.index.snapshot import Snapshot
from shardwright.names import (
    ID,
    SHARD,
    TERM_BUCKET,
    column,
    in_shards,
    is_in_values,
    existing_columns,
)
from shardwright.operators.lookup import Lookup
from shardwright.operators.ordering import top_k
from shardwright.operators.sharding import shard_by_key
from shardwright.sources.literals import create_local_df

logger = logging.getLogger(__name__)


def query_terms(
    snapshot: Snapshot, field: str, searches: DataFrame, *extra_cols: str
) -> DataFrame:
    """Tokenize `query_text` with the analyzer of `field`, returning one row per search and distinct term."""
    terms = snapshot.index.mapping.analyzer_of(field).distinct_terms(col("query_text"))
    return searches.select("search_id", *extra_cols, explode(terms).alias("term"))


def look_up(
    snapshot: Snapshot, table_name: str, field: str, terms: Lookup
) -> DataFrame:
    """Join the given terms to the matching rows of the 'postings' or 'terms' table.

    The scan is pruned to the terms' buckets, regardless of the number of terms. If the terms have a
    `_shard` column, the scan is also pruned to those shards and `_shard` becomes part of the join key.
    """
    bucket_filter = is_in_values(
        TERM_BUCKET, terms.distinct_values(term_bucket("term"))
    )
    index_df = (
        snapshot.table(table_name)
        .filter((col("field") == field) & bucket_filter)
        .drop(TERM_BUCKET)
    )
    join_keys = existing_columns(terms.table, SHARD, "term")
    if SHARD in join_keys:
        index_df = index_df.filter(in_shards(terms.distinct_values(SHARD)))
    return terms.join(
        index_df, join_keys, salt_by=ID if ID in index_df.columns else SHARD
    )


def match_any(snapshot: Snapshot, field: str, searches: DataFrame) -> DataFrame:
    """Return documents containing any term of each search's `query_text`, with their `occurrences`."""
    postings = look_up(
        snapshot, "postings", field, Lookup(query_terms(snapshot, field, searches))
    )
    return (
        _repartition_by_document(postings)
        .groupBy("search_id", ID, SHARD)
        .agg(F.sum("tf").alias("occurrences"))
    )


def match_default(snapshot: Snapshot, searches: DataFrame) -> DataFrame:
    """Run `match_any` on the snapshot's default field, or on the catch-all field if none is configured."""
    field = snapshot.index.mapping.default_field
    if snapshot.index.mapping.is_analyzed(field):
        return match_any(snapshot, field, searches)
    logger.warning(
        "%s lacks its default field %r, so nothing matches", snapshot.index.name, field
    )
    id_type = dict(searches.dtypes)["search_id"]
    return create_local_df(
        snapshot.spark,
        [],
        f"search_id {id_type}, {ID} string, {SHARD} int, occurrences bigint",
    )


def match_all(snapshot: Snapshot, field: str, searches: DataFrame) -> DataFrame:
    """Return documents containing every term of `query_text` and no term of `excluded_text`.

    `occurrences` is the total frequency of the required terms. A search with no required terms matches nothing.
    """
    analyzer = snapshot.index.mapping.analyzer_of(field)
    clauses = (
        searches.select(
            "search_id",
            analyzer.distinct_terms(col("query_text")).alias("wanted"),
            analyzer.distinct_terms(col("excluded_text")).alias("unwanted"),
        )
        .filter("size(wanted) > 0")
        .selectExpr("*", "explode(array_union(wanted, unwanted)) AS term")
        .selectExpr(
            "search_id",
            "term",
            "size(wanted) AS needed",
            "array_contains(unwanted, term) AS barred",
        )
    )
    return (
        look_up(snapshot, "postings", field, Lookup(clauses))
        .groupBy("search_id", ID, SHARD)
        .agg(
            F.sum("tf").alias("occurrences"),
            expr("count(*) = max(needed) AND NOT bool_or(barred) AS matches"),
        )
        .filter("matches")
        .drop("matches")
    )


def match_phrase(snapshot: Snapshot, field: str, searches: DataFrame) -> DataFrame:
    """Return documents containing `query_text` as a phrase, with its occurrence count and first position.

    Term positions are shifted by their offset in the phrase and intersected, but only for documents
    that contain all the terms. Position arrays are never exploded.
    """
    tokens = snapshot.index.mapping.analyzer_of(field).tokens(col("query_text"))
    phrase_terms = searches.select("search_id", tokens.alias("phrase")).selectExpr(
        "search_id", "size(phrase) AS needed", "posexplode(phrase) AS (place, term)"
    )
    return (
        _repartition_by_document(
            look_up(snapshot, "postings", field, Lookup(phrase_terms))
        )
        .groupBy("search_id", ID, SHARD, "needed")
        .agg(collect_list(struct("place", "positions")).alias("words"))
        .filter("size(words) = needed")
        .withColumn(
            "starts",
            expr(
                "transform(words, word -> transform(word.positions, at -> at - word.place))"
            ),
        )
        .withColumn(
            "starts",
            expr(
                "reduce(slice(starts, 2, needed), starts[0], (a, b) -> array_intersect(a, b))"
            ),
        )
        .selectExpr(
            "search_id",
            ID,
            SHARD,
            "bigint(size(starts)) occurrences",
            "array_min(starts) first_position",
        )
        .filter("occurrences > 0")
    )


def match_routed(
    snapshot: Snapshot,
    field: str,
    searches: DataFrame,
    key: str,
    stored_fields: Sequence[str] = (),
    order: Sequence[Column | str] = (ID,),
    first: int | None = None,
) -> DataFrame:
    """Match like `match_any`, but only documents whose stored field `key` equals the search's `key` column.

    The index must be sharded by that field. Each search is routed to a single shard, and unused
    shards are not read. `stored_fields` are joined to every hit, so list only the fields needed
    for ranking and use `fetch_fields` to add the rest to the top hits.

    If `first` is set, return that many top hits per search by `order`, with a 1-based `hit_rank`. `order`
    may reference the id and `stored_fields`. A top hit for a search is also a top hit for one of its
    terms, so hits are ranked once per term, which avoids joining each search to all of its hits.
    """
    routed_searches = shard_by_key(
        searches.filter(column(key).isNotNull()), key, snapshot.index.shard_count
    )
    terms = Lookup(query_terms(snapshot, field, routed_searches, key, SHARD))
    documents = (
        snapshot.documents()
        .filter(in_shards(terms.distinct_values(SHARD)))
        .select(ID, SHARD, key, *stored_fields)
    )
    if first is None:
        matches = look_up(snapshot, "postings", field, terms)
    else:
        join_keys = [SHARD, key, "term"]
        candidates = terms.join(
            _join_documents_to_terms(snapshot, field, terms, documents),
            join_keys,
            salt_by=ID,
            how="left_semi",
        )
        matches = terms.join(
            top_k(candidates, join_keys, order, first, "hit_rank").select(
                ID, *join_keys
            ),
            join_keys,
        )
    hits = (
        _repartition_by_document(matches, key)
        .select("search_id", ID, SHARD, key)
        .distinct()
        .join(documents, [ID, SHARD, key])
    )
    return (
        hits if first is None else top_k(hits, ["search_id"], order, first, "hit_rank")
    )


def fetch_fields(
    hits: DataFrame, snapshot: Snapshot, fields: Sequence[str]
) -> DataFrame:
    """Add retrievable fields to hits. Only the shards that have a hit are read."""
    hit_lookup = Lookup(hits)
    documents = snapshot.documents().filter(
        in_shards(hit_lookup.distinct_values(SHARD))
    )
    return hit_lookup.join(
        documents.select(ID, SHARD, *map(column, fields)), [ID, SHARD]
    )


def find_by_term(snapshot: Snapshot, field: str, term: str) -> DataFrame:
    """Return the `_id` and `_shard` of documents whose analyzed `field` contains `term`."""
    postings = snapshot.table("postings").filter(
        col(TERM_BUCKET) == term_bucket(lit(term))
    )
    return postings.filter((col("field") == field) & (col("term") == term)).select(
        ID, SHARD
    )


def _join_documents_to_terms(
    snapshot: Snapshot, field: str, terms: Lookup, documents: DataFrame
) -> DataFrame:
    """Return one row per document and matching `term`, deduplicated across searches on the same shard."""
    postings = look_up(
        snapshot,
        "postings",
        field,
        Lookup(terms.table.select(SHARD, "term").distinct()),
    )
    return (
        _repartition_by_document(postings)
        .select(ID, SHARD, "term")
        .distinct()
        .join(documents, [ID, SHARD])
    )


def _repartition_by_document(postings: DataFrame, *extra_cols: str) -> DataFrame:
    """Repartition by document so downstream per-document aggregations and joins reuse one shuffle."""
    return postings.repartition(ID, SHARD, *extra_cols)
