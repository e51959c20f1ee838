"""Ranking evaluation and tuning from human relevance judgments: rows of (search_id, _id, relevant)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_intersect, col, expr, lit, size

from shardwright.functions.text import Analyzer
from shardwright.names import ID, column
from shardwright.operators.lookup import Lookup
from shardwright.operators.ordering import running_sums
from shardwright.runtime import materialize
from shardwright.sources.literals import create_local_df

WEIGHTS_SCHEMA = "feature string, weight double, examples bigint"


def aggregate_votes(judgments: DataFrame) -> DataFrame:
    """Count the `yes` and `no` votes for each judged (search, document) pair."""
    return (
        judgments.filter("relevant IS NOT NULL")
        .groupBy("search_id", ID)
        .agg(expr("count_if(relevant) AS yes"), expr("count_if(NOT relevant) AS no"))
    )


def compute_ranking_metrics(
    votes: DataFrame, order: Sequence[Column | str], cutoff: int
) -> DataFrame:
    """Compute precision at `cutoff`, average precision and reciprocal rank for each search.

    `votes` holds rows from `aggregate_votes`, which `order` must rank without ties. Relevance is decided
    by majority vote. Ranking is distributed across tasks, even for a search with many documents.
    """
    labeled_pairs = votes.withColumn("relevant", expr("yes > no"))
    increments = {"rank": lit(1), "found": col("relevant").cast("int")}
    return (
        running_sums(labeled_pairs, ["search_id"], order, increments)
        .groupBy("search_id")
        .agg(
            expr("count(*) AS judged"),
            expr("count_if(relevant) AS relevant_count"),
            expr(
                f"count_if(relevant AND rank <= {cutoff}) / {cutoff} AS precision_at_{cutoff}"
            ),
            expr(
                "coalesce(avg(found / rank) FILTER (WHERE relevant), 0) AS average_precision"
            ),
            expr(
                "coalesce(1 / min(rank) FILTER (WHERE relevant), 0) AS reciprocal_rank"
            ),
        )
    )


def with_term_coverage(
    votes: DataFrame,
    searches: DataFrame,
    documents: DataFrame,
    fields: Sequence[str],
    analyzer: Analyzer,
) -> DataFrame:
    """Add `shares`, the fraction of query terms found in each field, to rows from `aggregate_votes`.

    Pairs with an unknown search or document are dropped. A query with no terms has a coverage of 0.
    """
    queries = searches.select(
        "search_id", analyzer.distinct_terms(col("query_text")).alias("wanted")
    )
    coverage_cols = [
        size(array_intersect(analyzer.tokens(column(name)), "wanted"))
        / expr("greatest(size(wanted), 1)")
        for name in fields
    ]
    # Judgments are usually small enough to broadcast, which avoids shuffling document text.
    vote_lookup = Lookup(Lookup(queries).join(votes, ["search_id"], salt_by=ID))
    return vote_lookup.join(documents, [ID]).select(
        *votes.columns, array(*coverage_cols).alias("shares")
    )


def fit_field_weights(
    examples: DataFrame, fields: Sequence[str], penalty: float
) -> DataFrame:
    """Fit a logistic regression on `with_term_coverage` output; return one row per field plus the intercept.

    Minimizes the mean log loss plus `penalty` times the sum of the squared field weights. Coverage vectors
    have low cardinality, so the model trains on distinct vectors weighted by vote count, not on every vote.
    Returns an empty DataFrame unless both classes are present.
    """
    training_df = materialize(
        examples.groupBy("shares")
        .agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
        .selectExpr("shares", "stack(2, 1D, yes, 0D, no) AS (label, verdicts)")
        .filter("verdicts > 0")
    )
    label_counts = dict(training_df.groupBy("label").sum("verdicts").collect())
    if len(label_counts) < 2:
        return create_local_df(examples.sparkSession, [], WEIGHTS_SCHEMA)
    # Spark's L2 penalty is regParam / 2 times the sum of squared weights.
    estimator = LogisticRegression(
        regParam=2 * penalty, standardization=False, weightCol="verdicts", tol=1e-9
    )
    model = estimator.fit(training_df.withColumn("features", array_to_vector("shares")))
    weights = zip(
        ["intercept", *fields],
        [model.intercept, *model.coefficients.toArray().tolist()],
    )
    return create_local_df(
        examples.sparkSession,
        [(*pair, sum(label_counts.values())) for pair in weights],
        WEIGHTS_SCHEMA,
    )
