"""Invariant tests on the sample tables for jobs whose output is not fully specified."""

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from shardwright.jobs import (
    builds,
    builds_sql,
    documents,
    documents_sql,
    maintenance,
    maintenance_sql,
    search,
    search_sql,
    sizing,
    sizing_sql,
    tables,
)
from tests import by_hand
from tests.comparison import assert_matches_sql, rows, fetch_sql_rows


def test_auto_id_assigns_unique_ids(spark, data_dir):
    result = documents.auto_id(spark, data_dir)
    assert rows(result.drop("doc_id")) == fetch_sql_rows(
        "SELECT name, hp FROM cars", data_dir
    )
    assert len(set(rows(result, "doc_id")) - {(None,)}) == result.count()


def test_records_are_distributed_evenly_across_shards(spark, data_dir):
    assignments = rows(documents.shard_evenly(spark, data_dir))
    assert [(seq,) for seq, _ in assignments] == fetch_sql_rows(
        "SELECT seq FROM file_records", data_dir
    )
    assert Counter(shard for _, shard in assignments) == pytest.approx(
        dict.fromkeys(range(4), len(assignments) / 4), abs=1
    )


def test_exported_records_round_trip_through_json(spark, data_dir):
    result = documents.document_json(spark, data_dir)
    assert_matches_sql(result.drop("body"), documents_sql.EXPORTED_RECORDS, data_dir)
    keys = ("tenant", "kind", "path", "path_exact", "message")
    source_rows = fetch_sql_rows(
        "SELECT seq, tenant, kind, file_path, file_path, message FROM file_records",
        data_dir,
    )
    assert [json.loads(body) for _, body in rows(result, "seq", "body")] == [
        dict(zip(keys, row[1:])) for row in source_rows
    ]


def test_evenly_sharded_build_keeps_all_valid_rows(spark, data_dir):
    result = builds.build_index_even(spark, data_dir)
    assert_matches_sql(result.drop("shard", "doc_id"), builds_sql.VALID_CARS, data_dir)
    ids, shards = zip(*rows(result, "doc_id", "shard"))
    assert len(set(ids) - {None}) == len(ids)
    assert set(shards) == {0, 1} and abs(
        shards.count(0) - shards.count(1)
    ) <= math.sqrt(len(shards))


def test_ids_are_duplicated_across_shards_without_shard_key(spark, data_dir):
    actual = rows(builds.build_index_even_with_ids(spark, data_dir))
    expected = fetch_sql_rows(builds_sql.LATEST_VERSIONS_BY_ID, data_dir)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert all(
        1 <= copies <= min(4, versions)
        for (*_, copies), (*_, versions) in zip(actual, expected)
    )
    assert any(copies > 1 for *_, copies in actual)


def test_shard_manifest_accounts_for_every_row(spark, data_dir):
    result = builds.shard_manifest(spark, data_dir)
    assert_matches_sql(
        result.drop("index_id", "snapshot_uuid"), builds_sql.SHARD_ROW_COUNTS, data_dir
    )
    (identifiers,) = set(rows(result, "index_id", "snapshot_uuid"))
    assert all(identifiers)


def test_valid_sample_requests_are_built(spark, data_dir):
    assert_matches_sql(
        builds.build_configured_indices(spark, data_dir),
        builds_sql.SAMPLE_REQUEST_OUTCOMES,
        data_dir,
    )


def test_routing_table_reduces_hash_partitioning_skew(spark, data_dir):
    shards, routed_counts, hashed_counts = zip(
        *rows(builds.build_routed_index(spark, data_dir))
    )
    tenant_counts = Counter(
        tenant
        for (tenant,) in fetch_sql_rows("SELECT tenant FROM file_records", data_dir)
    )
    assert dict(zip(shards, hashed_counts)) == Counter(
        by_hand.shard(tenant, 8) for tenant in tenant_counts.elements()
    )
    assert sum(routed_counts) == tenant_counts.total()
    assert (
        max(routed_counts)
        <= max(1.02 * tenant_counts.total() / 8, *tenant_counts.values())
        < max(hashed_counts)
    )


def test_compaction_leaves_one_file_per_small_shard(spark, data_dir):
    result = maintenance.compact_shards(spark, data_dir)
    assert_matches_sql(
        result.drop("files_after"), maintenance_sql.COMPACTED_CONTENTS, data_dir
    )
    assert set(rows(result, "files_after")) == {(1,)}


def test_optimize_compacts_files_and_preserves_contents(spark, data_dir):
    result = maintenance.optimize_snapshot(spark, data_dir)
    assert_matches_sql(
        result.drop("files_before", "files_after"),
        maintenance_sql.OPTIMIZED_CONTENTS,
        data_dir,
    )
    assert all(
        before >= after == 1
        for before, after in rows(result, "files_before", "files_after")
    )


def test_field_boosts_match_newtons_method_fit(spark, data_dir):
    examples = np.array(fetch_sql_rows(search_sql.MATCH_RATIOS, data_dir), dtype=float)
    labels = examples[:, 0]
    features = np.column_stack([np.ones(len(examples)), examples[:, 1:]])
    weights = np.zeros(3)
    penalty = np.diag([0, 0.01, 0.01]) * len(examples)
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + penalty
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + penalty @ weights
        )

    result = search.learn_field_boosts(spark, data_dir)
    expected = dict(zip(("intercept", "title", "body"), weights))
    assert dict(rows(result, "feature", "weight")) == pytest.approx(expected, abs=1e-4)
    assert set(rows(result, "examples")) == {(len(examples),)}


def test_key_routing_is_locally_optimal_within_tolerance(spark, data_dir):
    routes = rows(
        sizing.balance_key_routing(spark, data_dir),
        "tenant",
        "row_count",
        "shard",
        "shard_rows",
    )
    assert [route[:2] for route in routes] == fetch_sql_rows(
        "SELECT tenant, count(*) FROM file_records GROUP BY 1", data_dir
    )
    shard_sizes = [
        sum(row_count for _, row_count, shard, _ in routes if shard == shard_id)
        for shard_id in range(8)
    ]
    for _, row_count, shard, shard_rows in routes:
        assert shard_rows == shard_sizes[shard] and shard_rows - row_count - min(
            shard_sizes
        ) <= 0.02 * sum(shard_sizes)


def test_all_hot_keys_are_detected(spark, data_dir):
    hot_keys = rows(sizing.approx_hot_keys(spark, data_dir))
    for key_column in ("tenant", "record_id"):
        exact_counts = Counter(
            value
            for (value,) in fetch_sql_rows(
                f"SELECT {key_column} FROM file_records", data_dir
            )
        )
        estimates, tolerance = {
            value: count for column, value, count in hot_keys if column == key_column
        }, 0.005 * exact_counts.total()
        assert {
            value for value, count in exact_counts.items() if count >= 2 * tolerance
        } <= set(estimates)
        assert all(
            exact_counts[value] >= tolerance >= abs(count - exact_counts[value])
            for value, count in estimates.items()
        )


def test_approx_cardinalities_are_within_tolerance(spark, data_dir):
    values_by_group = defaultdict(list)
    for column in tables.RECORD_TEXT_COLUMNS:
        for month, value in fetch_sql_rows(
            f"SELECT strftime(received_at, '%Y-%m'), {column} FROM file_records",
            data_dir,
        ):
            values_by_group[column, month].append(value)
            values_by_group[column, "all"].append(value)
    assert rows(sizing.approx_field_cardinality(spark, data_dir)) == [
        (
            *group_key,
            len(values),
            values.count(None),
            pytest.approx(len(set(values) - {None}), rel=0.03),
        )
        for group_key, values in sorted(values_by_group.items())
    ]


def test_split_boundaries_are_observed_values_near_target_quantiles(spark, data_dir):
    splits = rows(sizing.approx_value_splits(spark, data_dir))
    fields = ("rating", "view_count")
    assert [split[:2] for split in splits] == [
        (field, split_number) for field in fields for split_number in range(1, 16)
    ]
    values = {
        f: np.array(
            fetch_sql_rows(f"SELECT {f} FROM articles WHERE isfinite({f})", data_dir)
        )
        for f in fields
    }
    for field, split_number, count, boundary in splits:
        assert count == len(values[field]) and boundary in values[field]
        assert (
            (values[field] < boundary).mean() - 0.01
            <= split_number / 16
            <= (values[field] <= boundary).mean() + 0.01
        )


def test_approx_index_sizes_are_within_tolerance(spark, data_dir):
    exact_sizes = fetch_sql_rows(sizing_sql.EXACT_INDEX_SIZES, data_dir)
    expected = [
        (*counts, pytest.approx(terms, rel=0.03), postings)
        for *counts, terms, postings in exact_sizes
    ]
    assert rows(sizing.approx_index_size(spark, data_dir)) == expected


def test_topical_sharding_has_lower_term_fanout_than_hashing(spark, data_dir):
    assignments = rows(sizing.topical_shards(spark, data_dir), "article_id", "shard")
    articles = fetch_sql_rows("SELECT article_id, body FROM articles", data_dir)
    assert [article_id for article_id, _ in assignments] == [
        article_id for article_id, _ in articles
    ]
    shard_sizes = Counter(shard for _, shard in assignments)
    assert (
        set(shard_sizes) == set(range(8))
        and max(shard_sizes.values()) < len(articles) / 3
    )

    article_ids_by_term = defaultdict(list)
    for article_id, body in articles:
        for term in set(by_hand.tokens(body)):
            article_ids_by_term[term].append(article_id)
    selective_postings = [
        ids
        for ids in article_ids_by_term.values()
        if 3 <= len(ids) <= len(articles) / 8
    ]
    topical = dict(assignments)
    hashed = {
        article_id: by_hand.shard(str(article_id), 8) for article_id, _ in articles
    }
    fanouts = [
        sum(
            len({shards[article_id] for article_id in ids})
            for ids in selective_postings
        )
        for shards in (topical, hashed)
    ]
    assert fanouts[0] < 0.9 * fanouts[1]
