"""Test shard plans, source audits and size estimates against exact counts."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from shardwright import Mapping
from shardwright.functions.text import Analyzer
from shardwright.operators.sharding import shard_by_key
from shardwright.sizing import audits, inference, routing, sketches
from shardwright.sizing.topics import (
    TopicalSharding,
    assign_topics_to_shards,
    compute_term_vectors,
)
from tests import by_hand
from tests.comparison import rows


@pytest.fixture(scope="module")
def keys():
    """Row counts for a hot key (a third of rows), mid-sized keys and a long tail. 'Aa' and 'BB' have the same hash."""
    row_counts = {"hot": 10_000, None: 2000, "": 320, "Aa": 900, "BB": 900, "cool": 140}
    return Counter(row_counts | {f"tail {i}": 1 + i % 3 for i in range(7870)})


@pytest.fixture(scope="module")
def source(table, keys):
    return table(zip(keys.elements()), "key string")


def test_computes_skew_for_candidate_shard_counts(source, keys):
    expected = []
    for shard_count in (1, 8, 20_000):
        sizes = [0] * shard_count
        for key, row_count in keys.items():
            sizes[by_hand.shard(key, shard_count)] += row_count
        skew = pytest.approx(max(sizes) * shard_count / sum(sizes))
        expected.append(
            (
                "key",
                shard_count,
                sizes.index(max(sizes)),
                max(sizes),
                min(sizes),
                sizes.count(0),
                skew,
            )
        )
    assert rows(routing.compute_shard_skew(source, ["key"], [1, 8, 20_000])) == expected


def test_split_oversized_matches_iterative_splitting(source, keys):
    hashes = {key: by_hand.key_hash(key) for key in keys}
    pending = [(4, remainder) for remainder in range(4)]
    expected = []
    while pending:
        modulus, remainder = pending.pop()
        shard_keys = [key for key in keys if hashes[key] % modulus == remainder]
        row_count = sum(keys[key] for key in shard_keys)
        oversized = row_count * 20 > keys.total()
        if (
            oversized
            and len({hashes[key] for key in shard_keys}) > 1
            and modulus < 4096
        ):
            pending += [(2 * modulus, remainder), (2 * modulus, remainder + modulus)]
        elif shard_keys:
            expected.append((modulus, remainder, row_count, len(shard_keys), oversized))
    shards = routing.split_oversized(
        source, "key", first_modulus=4, last_modulus=4096, max_percent=5
    )
    assert rows(shards) == sorted(expected)


def test_balanced_routing_isolates_hot_key_and_balances_other_shards(source, keys):
    routes = rows(
        routing.build_balanced_routing(source, "key", 5),
        "key",
        "row_count",
        "shard",
        "shard_rows",
    )
    assert {key: row_count for key, row_count, _, _ in routes} == keys and len(
        routes
    ) == len(keys)
    sizes = Counter()
    for _, row_count, shard, _ in routes:
        sizes[shard] += row_count
    assert all(sizes[shard] == shard_rows for _, _, shard, shard_rows in routes)
    assert sorted(sizes.values()) == [*[pytest.approx(5000, abs=5)] * 4, 10_000]


@pytest.mark.parametrize("hot", ["NULL", "''", "'named'"])
def test_tail_keys_are_not_routed_to_hot_key_shard(spark, hot):
    source = spark.range(100_000).selectExpr(
        f"if(id < 30000, {hot}, concat('tail ', id % 21000)) AS key"
    )
    shards = (
        routing.build_balanced_routing(source, "key", 8)
        .groupBy("shard", "shard_rows")
        .min("row_count")
    )
    _, sizes, min_key_row_counts = zip(*rows(shards))
    assert (
        len(sizes) == 8
        and max(np.subtract(sizes, min_key_row_counts)) - min(sizes) <= 2000
    )


def test_shard_skew_reports_every_candidate_for_empty_input(source):
    skews = routing.compute_shard_skew(source.limit(0), ["key"], [2, 5])
    assert rows(skews) == [
        ("key", shard_count, 0, 0, 0, shard_count, None) for shard_count in (2, 5)
    ]


def test_hot_keys_include_null_and_empty_but_exclude_rare_keys(source, keys):
    actual = dict(
        rows(
            sketches.find_hot_keys(source, ["key"], share=0.01),
            "key_value",
            "estimated_rows",
        )
    )
    expected = {
        key: row_count
        for key, row_count in keys.items()
        if row_count >= 0.01 * keys.total()
    }
    assert actual == pytest.approx(expected, abs=0.01 / 8 * keys.total())


def test_overall_cardinality_deduplicates_values_across_periods(spark):
    source = spark.range(60_000).selectExpr(
        "string(id DIV 30000) AS half",
        "id % 40000 AS many",
        "if(id % 2 = 0, '', NULL) AS blank",
        "int(NULL) AS unset",
    )
    estimates = sketches.estimate_field_cardinality(
        source, ["many", "blank", "unset"], col("half")
    )
    assert rows(estimates.filter("period != '1'")) == [
        ("blank", "0", 30_000, 15_000, 1),
        ("blank", "all", 60_000, 30_000, 1),
        ("many", "0", 30_000, 0, pytest.approx(30_000, rel=0.03)),
        ("many", "all", 60_000, 0, pytest.approx(40_000, rel=0.03)),
        ("unset", "0", 30_000, 30_000, 0),
        ("unset", "all", 60_000, 60_000, 0),
    ]


def test_quantile_splits_are_within_rank_tolerance(spark):
    source = spark.range(200_000).selectExpr(
        "id * id AS square",
        "double(element_at(array('NaN', 'Infinity', NULL), int(id % 3) + 1)) AS unusable",
    )
    splits = rows(
        sketches.estimate_quantile_splits(source, ["square", "unusable"], parts=16)
    )
    assert [split[:3] for split in splits] == [
        ("square", i, 200_000) for i in range(1, 16)
    ]
    ranks = [boundary**0.5 for *_, boundary in splits]
    assert all(rank.is_integer() for rank in ranks)
    assert ranks == pytest.approx(range(12_500, 200_000, 12_500), abs=0.005 * 200_000)


def test_total_index_size_deduplicates_terms_across_shards(table):
    sharded = table(
        [(0, "a A b"), (0, "b"), (1, "b c"), (2, None)], "_shard int, text string"
    )
    sizes = rows(sketches.estimate_index_size(sharded, col("text"), Analyzer()))
    assert sizes == [
        (-1, 4, 6, 3, 5),
        (0, 2, 4, 2, 3),
        (1, 1, 2, 2, 2),
        (2, 1, 0, 0, 0),
    ]


def test_finds_ids_duplicated_across_shards(table):
    records = [
        (1, "", "b"),
        (2, "", None),
        (3, "", "a"),
        (4, "x", "a"),
        (5, "x", "d"),
        (6, None, "a"),
        (7, None, "b"),
    ]
    sharded = shard_by_key(
        table(records, "seq int, id string, owner string"), "owner", 3
    )
    assert rows(audits.find_cross_shard_ids(sharded, "id", "seq")) == [
        ("", [0, 1, 2], 3, 3, 1)
    ]


def test_distinguishes_hashed_id_collisions_from_duplicate_rows(table):
    texts = [
        ("ab", "c"),
        ("a", "bc"),
        ("a", "bc"),
        ("x", None),
        ("x", ""),
        ("resent", "row"),
        ("resent", "row"),
    ]
    records = [(seq, None, *pair) for seq, pair in enumerate(texts)] + [
        (9, "", "abc", "")
    ]
    source = table(records, "seq int, id string, a string, b string")
    collisions = audits.find_hashed_id_collisions(source, "id", ["a", "b"], "seq")
    assert rows(collisions.drop("_id")) == [(2, 2, 3, 4), (2, 3, 0, 2)]


def test_infers_narrowest_types_and_writes_valid_mapping(spark, table, tmp_path):
    cases = {
        "flag": (["true", None, "false"], "boolean"),
        "Flag": (["True"], "string"),
        "small": (["+7", "-2147483648"], "integer"),
        "large": (["1", "2147483648"], "long"),
        "huge": (["9223372036854775808", ".5"], "double"),
        "infinite": (["1e999"], "string"),
        "padded": ([" 1"], "string"),
        "day": (["2024-02-29"], "date"),
        "no_day": (["2023-02-29"], "string"),
        "unset": ([None], None),
    }
    entries = [
        (field, value) for field, (values, _) in cases.items() for value in values
    ]
    documents = table(
        [(entries * 2,), (None,)],
        "entries array<struct<field: string, content: string>>",
    )
    types = inference.infer_field_types(documents, "entries")
    assert rows(types, "field", "mapped_type", "documents") == sorted(
        (f, dtype, 1) for f, (_, dtype) in cases.items()
    )

    inference.write_inferred_mapping(types, str(tmp_path / "proposal"))
    mapping = Mapping.parse(
        inference.read_inferred_mapping(spark, str(tmp_path / "proposal")), {}
    )
    assert all(
        mapping.field(field).type == dtype for field, (_, dtype) in cases.items()
    )


def test_similar_topics_share_shard_within_capacity():
    centroids = np.array([[1, 0, 0], [0, 1, 0], [0.96, 0, 0.28], [0.28, 0.96, 0]])
    assert assign_topics_to_shards(centroids, [10, 10, 10, 10], shard_count=2) == (
        0,
        1,
        0,
        1,
    )
    assert assign_topics_to_shards(centroids, [30, 2, 30, 2], shard_count=2) == (
        0,
        0,
        1,
        0,
    )
    assert assign_topics_to_shards(centroids, [5, 0, 0, 5], shard_count=1) == (
        0,
        0,
        0,
        0,
    )
    assert assign_topics_to_shards(centroids, [1, 1, 1, 1], shard_count=9) == (
        0,
        1,
        2,
        3,
    )


def test_held_out_documents_are_assigned_to_correct_topic(spark, table, tmp_path):
    rng = random.Random(5)

    def generate_vectors(doc_count):
        topics = [i % 4 for i in range(doc_count)]
        texts = [
            ["the", *[f"{topic}-{rng.randrange(25)}" for _ in range(30)]]
            for topic in topics
        ]
        return compute_term_vectors(
            table(
                zip(map(str, range(doc_count)), texts),
                "_id string, tokens array<string>",
            )
        )

    training_vectors = generate_vectors(200)
    sharding = TopicalSharding.learn(training_vectors, shard_count=4)
    labels_by_cluster = defaultdict(set)
    for cluster, label in rows(
        sharding.assign(training_vectors), "topic", "int(_id) % 4"
    ):
        labels_by_cluster[cluster].add(label)
    sharding.save(spark, str(tmp_path))
    held_out = rows(
        TopicalSharding.load(spark, str(tmp_path)).assign(generate_vectors(100)),
        "topic",
        "int(_id) % 4",
    )
    assert (
        sum(labels_by_cluster[cluster] == {label} for cluster, label in held_out) >= 95
    )

    edge_cases = compute_term_vectors(
        table(
            [("empty", []), ("common", ["the"]), ("new", ["x"])],
            "_id string, tokens array<string>",
        )
    )
    assert rows(sharding.assign(edge_cases).filter("topic IS NULL")) == [
        ("empty", by_hand.shard("empty", 4), None)
    ]


@pytest.mark.parametrize("count", [1, 1000])
def test_every_nonempty_document_is_assigned_a_topic(spark, count):
    tokens_expr = "transform(sequence(1, 100), n -> concat(id DIV 5, '-', n)) AS tokens"
    vectors = compute_term_vectors(
        spark.range(count, numPartitions=2).selectExpr("string(id) AS _id", tokens_expr)
    )
    assert (
        TopicalSharding.learn(vectors, shard_count=2)
        .assign(vectors)
        .filter("topic IS NOT NULL")
        .count()
        == count
    )
