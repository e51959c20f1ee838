"""Jobs that run the saved searches against an articles index. Each job indexes only the fields it needs."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc_nulls_last, explode, expr, lit

from shardwright.functions.text import Analyzer
from shardwright.functions.times import epoch_millis_to_date, format_month
from shardwright.index.build import build_index, stage_variant
from shardwright.index.snapshot import Snapshot
from shardwright.jobs import indices, tables
from shardwright.jobs.indices import (
    exact,
    mapping,
    numeric_id_column,
    shard,
    text,
    unindexed_field,
)
from shardwright.names import CATCH_ALL, ID, SHARD
from shardwright.operators.lookup import Lookup
from shardwright.operators.ordering import top_k
from shardwright.plans.mapping import Mapping
from shardwright.plans.request import BuildRequest
from shardwright.runtime import run_in_parallel, new_work_path
from shardwright.search import matching, relevance, suggestions, values
from shardwright.search.ranking import compute_bm25_scores
from shardwright.sources.parquet import write_table

PAGE_SIZE = 10


def search_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles whose title and body together contain every query term and no excluded term."""
    catch_all_mapping = mapping(
        {name: unindexed_field("string", store=False) for name in ("title", "body")},
        catch_all=True,
    )
    hits = matching.match_all(
        _index(spark, data_dir, catch_all_mapping),
        CATCH_ALL,
        _read_saved_searches(spark, data_dir),
    )
    return hits.select("search_id", numeric_id_column("article_id"), "occurrences")


def search_default_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each search without an explicit field against an index that defaults to `title` and one with no default."""
    field_types = {
        "site": "string",
        "topic": "string",
        "published_on": "date",
        "view_count": "long",
    }
    fields = {
        name: unindexed_field(field_type, store=False)
        for name, field_type in field_types.items()
    }
    fields |= {"title": text(), "body": unindexed_field("string", store=False)}
    repository = indices.create_repository(spark)
    searches = _read_saved_searches(spark, data_dir)

    def make_request(name: str, settings: dict) -> BuildRequest:
        request = indices.make_articles_request(
            data_dir, mapping(fields, catch_all=True, settings=settings)
        )
        return replace(request, index=replace(request.index, name=name))

    def count_hits(index: Snapshot) -> DataFrame:
        name = index.index.name
        hits = matching.match_default(index, searches).groupBy("search_id")
        totals = hits.agg(
            count("*").alias("hits"), F.sum("occurrences").alias("occurrences")
        )
        default_field = lit(index.index.mapping.default_field).alias("default_field")
        search_totals = (
            searches.select("search_id").join(totals, "search_id", "left").fillna(0)
        )
        return search_totals.select(
            lit(name).alias("index_name"),
            "search_id",
            default_field,
            "hits",
            "occurrences",
        )

    title_index = build_index(
        make_request("headlines", {"index.query.default_field": "title"}), repository
    )
    catch_all_index = stage_variant(
        title_index, make_request("everything", {}).index, repository
    )
    title_counts, catch_all_counts = run_in_parallel(
        spark, [partial(count_hits, index) for index in (title_index, catch_all_index)]
    )
    return title_counts.union(catch_all_counts)


def search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search, return the articles whose body contains the query as an exact phrase."""
    hits = matching.match_phrase(
        _build_body_index(spark, data_dir),
        "body",
        _read_saved_searches(spark, data_dir),
    )
    return hits.select(
        "search_id", numeric_id_column("article_id"), "occurrences", "first_position"
    )


def search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten articles by BM25 score for each search."""
    scores = compute_bm25_scores(
        _build_body_index(spark, data_dir),
        "body",
        _read_saved_searches(spark, data_dir),
    )
    hits = scores.select("search_id", numeric_id_column("article_id"), "score")
    top_hits = top_k(hits, ["search_id"], _ranking_order(), PAGE_SIZE, "hit_rank")
    return top_hits.select("search_id", "hit_rank", "article_id", "score")


def search_routed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest hits for each search with a site filter, querying only that site's shard."""
    stored_fields = {
        "site": unindexed_field("string"),
        "published_on": unindexed_field("date"),
        "title": unindexed_field("string"),
    }
    index = _index(
        spark, data_dir, mapping({"body": text()} | stored_fields), shard_count=8
    )
    order = [desc_nulls_last("published_on"), col(ID).cast("bigint")]
    hits = matching.match_routed(
        index,
        "body",
        _read_saved_searches(spark, data_dir),
        "site",
        ["published_on"],
        order,
        PAGE_SIZE,
    )
    latest_hits = hits.select(
        "search_id",
        "hit_rank",
        ID,
        SHARD,
        numeric_id_column("article_id"),
        "published_on",
    )
    hits_with_titles = matching.fetch_fields(latest_hits, index, ["title"])
    return hits_with_titles.select(
        "search_id", "hit_rank", shard(), "article_id", "published_on", "title"
    )


def search_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles matching each search's site and view range, with their min/max views and latest date."""
    fields = {
        "site": exact("string"),
        "view_count": exact("long"),
        "published_on": exact("date"),
    }
    index = _index(spark, data_dir, mapping(fields))
    value_columns = {
        "site": "v_string",
        "view_count": "v_long",
        "published_on": "v_long",
    }
    partial_aggregates = (
        values.attach_doc_values(
            index.table("docs").select(ID, SHARD), index, value_columns
        )
        .groupBy(col("site").alias("label"), col("view_count").alias("amount"))
        .agg(
            count("*").alias("hits"),
            epoch_millis_to_date(F.max("published_on")).alias("newest"),
        )
        .selectExpr("*", "amount AS lowest_views", "amount AS highest_views")
    )
    searches = _read_saved_searches(spark, data_dir)
    filters = searches.selectExpr(
        "search_id", "site AS label", "min_views AS low", "max_views AS high"
    )
    aggregations = {
        "hits": F.sum,
        "lowest_views": F.min,
        "highest_views": F.max,
        "newest": F.max,
    }
    search_totals = values.aggregate_by_range_filter(
        partial_aggregates, filters, "search_id", **aggregations
    )
    return (
        filters.select("search_id")
        .join(search_totals, "search_id", "left")
        .fillna({"hits": 0})
    )


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's hit count and mean rating, faceted by topic and by month."""
    rating_field = exact("double") | {"ignore_malformed": True}
    fields = {
        "body": text(),
        "topic": exact("string"),
        "published_on": exact("date"),
        "rating": rating_field,
    }
    index = _index(spark, data_dir, mapping(fields))
    hits = matching.match_any(index, "body", _read_saved_searches(spark, data_dir))
    hits = values.attach_doc_values(
        hits,
        index,
        {"topic": "v_string", "published_on": "v_long", "rating": "v_double"},
    )
    facets = {
        "topic": col("topic"),
        "month": format_month(epoch_millis_to_date(col("published_on"))),
    }
    return values.facet_counts(hits, facets, avg("rating").alias("avg_rating"))


def complete_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the autocomplete table: the top five terms by document frequency per prefix of up to four characters."""
    completions = suggestions.build_completions(
        _dictionary(spark, data_dir), longest_prefix=4, per_prefix=5
    )
    return write_table(
        completions, new_work_path(spark, "completions"), order=["prefix"]
    )


def suggest_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five spelling suggestions for each query term."""
    term_column = explode(Analyzer().distinct_terms(col("query_text"))).alias(
        "query_term"
    )
    query_terms = _read_saved_searches(spark, data_dir).select(term_column)
    return suggestions.suggestions(
        _dictionary(spark, data_dir), query_terms, max_edits=2, per_word=5
    )


def evaluate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics for BM25 over each search's judged articles."""
    index = _build_body_index(spark, data_dir)
    searches = _read_saved_searches(spark, data_dir)
    votes = _read_relevance_votes(spark, data_dir).withColumn(
        ID, col(ID).cast("string")
    )
    judgments = Lookup(votes.join(index.table("docs"), ID, "left_semi"))
    scores = compute_bm25_scores(index, "body", searches, among=judgments)
    scored_pairs = judgments.table.join(scores, ["search_id", ID], "left").select(
        "search_id",
        numeric_id_column("article_id"),
        "yes",
        "no",
        expr("coalesce(score, 0) AS score"),
    )
    metrics = relevance.compute_ranking_metrics(
        scored_pairs, _ranking_order(), cutoff=PAGE_SIZE
    )
    return metrics.join(searches, "search_id", "left_semi")


def learn_field_boosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit title and body field weights to the relevance judgments and write them."""
    fields = ["title", "body"]
    articles = tables.read(spark, data_dir, "articles").withColumnRenamed(
        "article_id", ID
    )
    examples = relevance.with_term_coverage(
        _read_relevance_votes(spark, data_dir),
        _read_saved_searches(spark, data_dir),
        articles,
        fields,
        Analyzer(),
    )
    weights = relevance.fit_field_weights(examples, fields, penalty=0.005)
    return write_table(weights, new_work_path(spark, "field-weights"))


def _index(
    spark: SparkSession, data_dir: str, index_mapping: Mapping, shard_count: int = 4
) -> Snapshot:
    return build_index(
        indices.make_articles_request(data_dir, index_mapping, shard_count),
        indices.create_repository(spark),
    )


def _build_body_index(spark: SparkSession, data_dir: str) -> Snapshot:
    return _index(spark, data_dir, mapping({"body": text()}))


def _read_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, "saved_searches")


def _read_relevance_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return relevance.aggregate_votes(
        tables.read(spark, data_dir, "relevance_labels").withColumnRenamed(
            "article_id", ID
        )
    )


def _dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    articles = tables.read(spark, data_dir, "articles")
    return suggestions.compute_document_frequencies(articles, col("body"), Analyzer())


def _ranking_order() -> list[Column | str]:
    """Return the ranking sort keys. Scores are rounded to six decimals so summation order cannot reorder ties."""
    return [F.round("score", 6).desc(), "article_id"]
