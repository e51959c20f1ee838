"""Test index-backed searches against brute-force scans of every document."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from shardwright import Repository, build_index
from shardwright.operators.ordering import top_k
from shardwright.search import matching, relevance, suggestions, values
from shardwright.search.ranking import compute_bm25_scores
from tests import by_hand, notes
from tests.comparison import rows

SEARCHES = [
    ("a", None, "a"),
    ("B  a", "c", "d"),
    ("a a", " ", "A"),
    ("a b a", "rare", ""),
    ("rare c", "rare", None),
    ("a unknown", None, "nobody"),
    (" ", "a", "a"),
    (None, None, "a"),
]


@pytest.fixture(scope="module")
def corpus():
    """Generate notes from a small vocabulary so phrases repeat and overlap. Owners 'a' and 'd' share a shard."""
    rng = random.Random(3)
    vocabulary = ["a", "A", "b", "c", "rare"]
    owners = ["a", "d", "A", "", None]
    texts = [
        " ".join(rng.choices(vocabulary, [9, 9, 9, 4, 1], k=rng.randrange(12)))
        for _ in range(120)
    ]
    return [
        (n, str(n), rng.choice(owners), "1", text)
        for n, text in enumerate([*texts, None])
    ]


@pytest.fixture(scope="module")
def index(spark, corpus, parquet_file, tmp_path_factory):
    repository = Repository(spark, str(tmp_path_factory.mktemp("searched")))
    return build_index(
        notes.make_build_request(parquet_file(corpus, notes.SCHEMA)), repository
    )


@pytest.fixture(scope="module")
def searches(table):
    schema = "search_id int, query_text string, excluded_text string, owner string"
    return table(
        [(search_id, *search) for search_id, search in enumerate(SEARCHES)], schema
    )


@pytest.fixture(scope="module")
def pairs(corpus):
    """Return (search ID, document ID, query tokens, document tokens) for every search-document pair."""
    return [
        (search_id, doc_id, by_hand.tokens(query), by_hand.tokens(text))
        for search_id, (query, _, _) in enumerate(SEARCHES)
        for _, doc_id, _, _, text in corpus
    ]


@pytest.mark.usefixtures("either_join")
def test_match_all_requires_all_query_terms_and_no_excluded_terms(
    index, searches, pairs
):
    expected = [
        (search_id, doc_id, sum(token in query for token in tokens))
        for search_id, doc_id, query, tokens in pairs
        if query
        and set(query) <= set(tokens)
        and set(by_hand.tokens(SEARCHES[search_id][1])).isdisjoint(tokens)
    ]
    assert rows(matching.match_all(index, "note", searches).drop("_shard")) == sorted(
        expected
    )


@pytest.mark.usefixtures("either_join")
def test_match_phrase_counts_overlapping_occurrences(index, searches, pairs):
    expected = []
    for search_id, doc_id, query, tokens in pairs:
        starts = [
            start
            for start in range(len(tokens))
            if query and tokens[start : start + len(query)] == query
        ]
        if starts:
            expected.append((search_id, doc_id, len(starts), starts[0]))
    assert rows(
        matching.match_phrase(index, "note", searches).drop("_shard")
    ) == sorted(expected)


def test_routed_search_filters_by_routing_key_in_shared_shard(
    index, searches, corpus, pairs
):
    expected = [
        (i, doc_id)
        for i, doc_id, query, tokens in pairs
        if set(query) & set(tokens)
        and SEARCHES[i][2] is not None
        and SEARCHES[i][2] == corpus[int(doc_id)][2]
    ]
    assert rows(
        matching.match_routed(index, "note", searches, "owner"), "search_id", "_id"
    ) == sorted(expected)


@pytest.mark.parametrize("first", [1, 4])
def test_routed_search_with_limit_matches_top_k_of_all_hits(
    index, searches, either_join, first
):
    order = [col("_id").cast("int") % 3, desc("_id")]
    expected = top_k(
        matching.match_routed(index, "note", searches, "owner"),
        ["search_id"],
        order,
        first,
        "hit_rank",
    )
    actual = rows(
        matching.match_routed(
            index, "note", searches, "owner", order=order, first=first
        )
    )
    assert actual and actual == rows(expected)


def test_bm25_scores_use_statistics_from_all_shards(index, searches, corpus, pairs):
    nonempty_docs = [tokens for *_, text in corpus if (tokens := by_hand.tokens(text))]
    doc_freq = Counter(term for tokens in nonempty_docs for term in set(tokens))
    avg_doc_length = sum(map(len, nonempty_docs)) / len(nonempty_docs)

    def bm25_term_score(term, doc):
        idf = math.log(
            1 + (len(nonempty_docs) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
        )
        tf = doc.count(term)
        return idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len(doc) / avg_doc_length))

    expected = {
        (search_id, doc_id): sum(
            bm25_term_score(term, tokens) for term in matched_terms
        )
        for search_id, doc_id, query, tokens in pairs
        if (matched_terms := set(query) & set(tokens))
    }
    scores = {
        (i, doc_id): score
        for i, doc_id, _, score in rows(compute_bm25_scores(index, "note", searches))
    }
    assert scores == pytest.approx(expected)


def test_range_filters_handle_boundary_values(table):
    amounts = [
        None,
        -(2**63),
        -(2**60),
        -257,
        -256,
        -1,
        0,
        1,
        255,
        256,
        2**62,
        2**63 - 1,
    ]
    labels = [None, "", "x"]
    # Give each row a unique bit so the sum identifies exactly which rows matched and exposes double counting.
    records = [
        (*record, 1 << bit) for bit, record in enumerate(product(labels, amounts))
    ]
    filters = [
        (filter_id, *bounds)
        for filter_id, bounds in enumerate(product(labels, amounts, amounts))
    ]
    expected = Counter()
    for (filter_id, filter_label, low, high), (label, amount, bit) in product(
        filters, records
    ):
        meets_lower_bound = low is None or (amount is not None and amount >= low)
        meets_upper_bound = high is None or (amount is not None and amount <= high)
        if filter_label in (None, label) and meets_lower_bound and meets_upper_bound:
            expected[filter_id] += bit
    totals = values.aggregate_by_range_filter(
        table(records, "label string, amount bigint, bits bigint"),
        table(filters, "number int, label string, low bigint, high bigint"),
        "number",
        bits=F.sum,
    )
    assert dict(rows(totals)) == expected


@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_matches_agree_with_brute_force_edit_distance(table, max_edits):
    rng = random.Random(4)
    terms = sorted(
        {"".join(rng.choices("ab😀", k=rng.randint(1, 8))) for _ in range(500)}
    )
    query_terms = terms[::12]
    expected = [
        (query_term, term, distance)
        for query_term in query_terms
        for term in terms
        if query_term[0] == term[0]
        and 1 <= (distance := by_hand.edit_distance(query_term, term)) <= max_edits
    ]
    dictionary = table([(term, 1) for term in terms], "term string, doc_freq bigint")
    actual = suggestions.find_fuzzy_matches(
        dictionary, table(zip(query_terms * 2), "query_term string"), max_edits
    )
    assert rows(actual.drop("doc_freq")) == expected


def test_completions_rank_by_document_frequency_then_code_point(table):
    dictionary = table(
        [("a", 1), ("a😀", 5), ("aｚ", 5), ("abc", 9)], "term string, doc_freq bigint"
    )
    assert rows(
        suggestions.build_completions(dictionary, longest_prefix=2, per_prefix=2).drop(
            "doc_freq"
        )
    ) == [
        ("a", 1, "abc"),
        ("a", 2, "aｚ"),
        ("ab", 1, "abc"),
        ("aｚ", 1, "aｚ"),
        ("a😀", 1, "a😀"),
    ]


def test_ranking_metrics_use_majority_vote(table):
    labels_by_pair = {
        (1, 1): [True, False],
        (1, 2): [True, None],
        (1, 3): [True],
        (2, 1): [False],
        (3, 1): [None],
    }
    judgments = [
        (*pair, label) for pair, labels in labels_by_pair.items() for label in labels
    ]
    votes = relevance.aggregate_votes(
        table(judgments, "search_id int, _id int, relevant boolean")
    )
    assert rows(relevance.compute_ranking_metrics(votes, ["_id"], cutoff=2)) == [
        (1, 3, 2, 0.5, pytest.approx((1 / 2 + 2 / 3) / 2), 0.5),
        (2, 1, 0, 0.0, 0.0, 0.0),
    ]


def test_fitted_field_weights_minimize_regularized_log_loss(table):
    counts = [
        ([0.0, 0.0], 2, 30),
        ([1.0, 0.0], 9, 4),
        ([0.0, 0.5], 5, 12),
        ([0.5, 1.0], 14, 3),
        ([1.0, 1.0], 6, 0),
    ]
    examples = table(counts, "shares array<double>, yes bigint, no bigint")
    fitted = relevance.fit_field_weights(examples, ["title", "body"], penalty=0.005)
    weight_by_feature = dict(rows(fitted, "feature", "weight"))
    weights = np.array(
        [weight_by_feature[name] for name in ("intercept", "title", "body")]
    )

    features = np.array([[1.0, *shares] for shares, _, _ in counts])
    positives, negatives = np.array([count[1:] for count in counts]).T
    residuals = (positives + negatives) / (1 + np.exp(-features @ weights)) - positives
    gradient = features.T @ residuals / (
        positives + negatives
    ).sum() + 2 * 0.005 * weights * [0, 1, 1]
    assert np.abs(gradient).max() < 1e-5
    assert set(rows(fitted, "examples")) == {(85,)}
    assert (
        rows(
            relevance.fit_field_weights(
                examples.filter("no = 0"), ["title", "body"], penalty=0.005
            )
        )
        == []
    )
