"""BM25 scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log

from shardwright.index.snapshot import Snapshot
from shardwright.names import ID, SHARD
from shardwright.operators.inversion import field_length
from shardwright.operators.lookup import Lookup
from shardwright.search.matching import look_up, query_terms


def compute_bm25_scores(
    snapshot: Snapshot,
    field: str,
    searches: DataFrame,
    among: Lookup | None = None,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Compute the BM25 `score` of every document containing a term of a search's `query_text`.

    Statistics are aggregated across all shards, so sharding does not affect the scores. Documents
    with an empty field are excluded from the document count and the average field length.
    If `among` is given, only its (`search_id`, `_id`) pairs are scored, using the same global statistics.
    """
    terms = Lookup(query_terms(snapshot, field, searches))
    docs = snapshot.table("docs")
    length = field_length(docs, field)
    non_empty_docs = docs.filter(length > 0)
    doc_count, avg_length = non_empty_docs.agg(count("*"), avg(length)).collect()[0]

    doc_freq = F.sum("doc_freq")
    idf_weights = (
        look_up(snapshot, "terms", field, terms)
        .groupBy("search_id", "term")
        .agg(log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf"))
    )
    tf = col("tf")
    length_norm = k1 * (1 - b + b * col("length") / lit(avg_length))
    score = F.sum(col("idf") * (k1 + 1) * tf / (tf + length_norm))
    postings = look_up(snapshot, "postings", field, Lookup(idf_weights))
    if among is not None:
        postings = among.join(postings, ["search_id", ID], how="left_semi")
    return postings.groupBy("search_id", ID, SHARD).agg(score.alias("score"))
