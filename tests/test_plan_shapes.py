"""What the physical plans must look like for the jobs to hold up on large inputs."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from shardwright import Repository, build_index
from shardwright.jobs import maintenance, search
from shardwright.jobs.indices import read_all_versions
from shardwright.operators import inversion, sharding
from shardwright.operators.documents import upsert_by_id
from shardwright.operators.ordering import top_k
from shardwright.search.matching import match_phrase, match_routed
from shardwright.search.values import attach_doc_values
from tests import notes
from tests.comparison import explain_plan, rows


@pytest.fixture(scope="module")
def request_(parquet_file):
    return notes.make_build_request(
        parquet_file(notes.NOTES, notes.SCHEMA), hashed_columns=["id"]
    )


@pytest.fixture(scope="module")
def index(spark, request_, tmp_path_factory):
    return build_index(
        request_, Repository(spark, str(tmp_path_factory.mktemp("planned")))
    )


def find_file_scans(df, table_name):
    return [
        line
        for line in explain_plan(df).splitlines()
        if "FileScan" in line and f"/{table_name}]" in line
    ]


def find_executed_file_scans(executed_plans, path):
    lines = [
        line
        for plans in executed_plans.values()
        for plan in plans
        for line in plan.splitlines()
    ]
    return [line for line in lines if "FileScan" in line and f"{path}]" in line]


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure("spark.sql.maxMetadataStringLength", "1000")


def test_postings_avoid_shuffle_and_prune_columns(spark, request_):
    plan = explain_plan(
        inversion.text_postings(
            read_all_versions(spark, request_), request_.index.mapping
        )
    )
    assert "Exchange" not in plan
    assert "ReadSchema: struct<id:string,owner:string,note:string" in plan


@pytest.mark.parametrize("shard_count", [1, 8, 9, 1000])
def test_cluster_and_upsert_shuffle_once_for_any_shard_count(
    spark, request_, shard_count
):
    documents = read_all_versions(spark, request_)
    plan = explain_plan(sharding.cluster_by_shard(documents, shard_count))
    assert plan.count(" Exchange") == 1 and "REBALANCE_PARTITIONS_BY_COL" in plan
    assert (
        explain_plan(sharding.upsert_by_shard(documents, shard_count)).count(
            " Exchange"
        )
        == 1
    )


@pytest.mark.parametrize("sort_bytes", ["500", "1000000"])
def test_unversioned_build_shuffles_text_once(
    request_, repository, configure, executed, sort_bytes
):
    configure(sharding.SORT_BYTES_SETTING, sort_bytes)
    build_index(
        replace(request_, field_map={"note": "note"}, id_field=None), repository
    )
    (staging_plan,), (postings_plan,), (docs_plan,) = (
        executed[name] for name in ("documents", "postings", "docs")
    )
    assert "Exchange" not in staging_plan and postings_plan.count(" Exchange") == 1
    assert (
        "Generate" not in postings_plan.split(" Exchange")[1]
        and "note#" not in docs_plan.split(" Exchange")[0]
    )


def test_build_computes_sizes_and_input_counts_in_one_column_pruned_scan(
    request_, repository, executed
):
    build_index(request_, repository)
    other_plans = {
        name: plans
        for name, plans in executed.items()
        if name not in ("docs", "postings", "values", "rejects")
    }
    (scan,) = find_executed_file_scans(other_plans, "/documents")
    assert (
        "note" not in scan.split("ReadSchema")[1]
        and "owner" not in scan.split("ReadSchema")[1]
    )


def test_upsert_splits_hot_shard_and_preaggregates_hot_id_before_shuffle(spark):
    documents = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id DIV 2)) AS _id",
        "int(if(id % 3 < 2, 0, id % 64)) AS _shard",
        "id AS _version",
    )
    latest = sharding.upsert_by_shard(documents, 64)
    assert rows(latest) == rows(upsert_by_id(documents))
    assert (
        "partial_max_by"
        in explain_plan(latest).rsplit(" Exchange hashpartitioning", 1)[1]
    )
    partition_stats = latest.groupBy(spark_partition_id()).agg(
        F.count("*"), count_distinct("_shard")
    )
    _, row_counts, shard_counts = zip(*rows(partition_stats))
    assert (
        len(row_counts) == 8
        and max(row_counts) < 1.2 * min(row_counts)
        and sum(shard_counts) < 64 + 8
    )


def test_upsert_handles_skew_when_shard_count_is_unknown(spark):
    documents = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id DIV 2)) AS _id",
        "int(if(id % 3 < 2, 0, id % 64)) AS _shard",
        "id AS _version",
    )
    latest = sharding.upsert_by_shard(documents, None)
    assert rows(latest) == rows(upsert_by_id(documents))
    _, row_counts = zip(*rows(latest.groupBy(spark_partition_id()).count()))
    assert len(row_counts) == 8 and max(row_counts) < 1.2 * min(row_counts)


def test_upsert_and_top_k_reduce_rows_before_shuffle(spark, request_):
    documents = read_all_versions(spark, request_)
    _, map_side_plan = explain_plan(upsert_by_id(documents)).split("Exchange")
    assert "partial_max_by" in map_side_plan
    _, map_side_plan = explain_plan(
        top_k(documents, ["owner"], ["size"], 10, "place")
    ).split("Exchange")
    assert "WindowGroupLimit" in map_side_plan


@pytest.mark.parametrize("count", [2, 5000])
def test_routed_search_prunes_shards_and_term_buckets(spark, index, count):
    searches = spark.range(count).selectExpr(
        "id AS search_id", "concat('new w', id) AS query_text", "'a' AS owner"
    )
    hits = match_routed(index, "note", searches, "owner")
    (postings_scan,), (docs_scan,) = find_file_scans(hits, "postings"), find_file_scans(
        hits, "docs"
    )
    assert "In(_bucket, [" in postings_scan and "positions" not in postings_scan
    assert all(
        "= 1)" in scan.split("PartitionFilters")[1]
        for scan in (postings_scan, docs_scan)
    )
    assert hits.count() == count


def test_routed_search_limits_documents_per_term_before_join(spark, index):
    searches = spark.range(50).selectExpr(
        "id AS search_id", "'new words' AS query_text", "'a' AS owner"
    )
    hits = match_routed(index, "note", searches, "owner", first=1)
    group_limit = [
        line for line in explain_plan(hits).splitlines() if "WindowGroupLimit" in line
    ][-1]
    assert (
        "term#" in group_limit
        and "search_id" not in group_limit
        and "Partial" in group_limit
    )
    assert all(
        "= 1)" in scan.split("PartitionFilters")[1]
        for scan in find_file_scans(hits, "postings") + find_file_scans(hits, "docs")
    )
    assert rows(hits, "search_id", "_id", "hit_rank") == [
        (search_id, "n1", 1) for search_id in range(50)
    ]


def test_phrase_search_does_not_explode_positions(table, index):
    searches = table([(1, "new words")], "search_id int, query_text string")
    assert "Generate" not in explain_plan(match_phrase(index, "note", searches))


def test_multiple_exact_fields_are_read_in_one_scan(index):
    assert (
        len(
            find_file_scans(
                attach_doc_values(
                    index.table("docs"), index, {"a": "v_long", "b": "v_string"}
                ),
                "values",
            )
        )
        == 1
    )


def test_titles_are_fetched_only_for_top_hits(spark, data_dir):
    result = search.search_routed(spark, data_dir)
    assert (
        "Window" not in explain_plan(result)
        and "title" in find_file_scans(result, "docs")[0]
    )


def test_monthly_merge_avoids_extra_scan_for_names_and_shuffles_postings_once(
    spark, data_dir, executed
):
    sizes = maintenance.merge_monthly_indices(spark, data_dir)
    assert len(find_executed_file_scans(executed, "/file_records.parquet")) == 2
    after_join, before_join = executed["postings"][-1].split("ShuffledHashJoin")
    assert set(re.findall(r" Exchange (\w+)", before_join)) == {
        "shufflepartitionidpassthrough"
    }
    assert "Exchange" not in after_join and "Join" not in explain_plan(sizes)


def test_indices_differing_only_in_default_field_are_built_once(
    spark, data_dir, executed
):
    result = search.search_default_field(spark, data_dir)
    assert (
        len(find_executed_file_scans(executed, "/articles.parquet"))
        == len(executed["postings"])
        == 1
    )
    assert set(rows(result, "index_name", "default_field")) == {
        ("headlines", "title"),
        ("everything", "_all"),
    }
