"""Compare deterministic jobs with their reference SQL on the sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shardwright.jobs import (
    analysis,
    analysis_sql,
    builds,
    builds_sql,
    catalogs,
    catalogs_sql,
    documents,
    documents_sql,
    fields,
    fields_sql,
    maintenance,
    maintenance_sql,
    search,
    search_sql,
    sizing,
    sizing_sql,
    streams,
    streams_sql,
)
from tests import awkward_tables
from tests.comparison import assert_matches_sql, explain_plan

FIXED_RESULTS = {
    documents.parquet_scan: documents_sql.COMBINED_DELIVERIES,
    documents.field_mapping: documents_sql.RENAMED_CARS,
    documents.fill_missing_id: documents_sql.FILLED_IDS,
    documents.extract_id: documents_sql.EXTRACTED_IDS,
    documents.shard_by_key: documents_sql.TENANT_SHARDS,
    documents.upsert_by_id: documents_sql.LATEST_VERSIONS,
    documents.parse_local_time: documents_sql.LOCAL_TIMES,
    documents.apply_mapping: documents_sql.TYPED_REPORTS,
    documents.reject_invalid: documents_sql.REJECTED_FIELDS,
    documents.stored_fields: documents_sql.RETRIEVABLE_ARTICLES,
    analysis.analyze_text: analysis_sql.ARTICLE_TOKENS,
    analysis.text_postings: analysis_sql.REPORT_POSTINGS,
    analysis.term_dictionary: analysis_sql.ARTICLE_TERMS,
    analysis.catch_all_field: analysis_sql.CATCH_ALL_TERMS,
    analysis.exact_value_index: analysis_sql.ARTICLE_VALUES,
    analysis.field_statistics: analysis_sql.FIELD_STATISTICS,
    builds.build_index_keyed: builds_sql.LATEST_VALID_REPORTS,
    builds.build_index_multi_path: builds_sql.LATEST_ACROSS_DELIVERIES,
    builds.build_text_index: builds_sql.DOCUMENT_TERMS,
    builds.build_value_index: builds_sql.ORDER_LINE_RANGES,
    builds.save_article_headers: builds_sql.HEADER_SHARD_SIZES,
    builds.save_prepared_documents: builds_sql.DEDUPLICATED_PREPARED_DOCUMENTS,
    builds.build_monthly_indices: builds_sql.MONTHLY_OUTCOMES,
    builds.snapshot_restore: builds_sql.RESTORED_GENERATIONS,
    fields.build_nested_index: fields_sql.PRODUCT_TERMS,
    fields.build_inferred_index: fields_sql.INFERRED_VALUES,
    fields.index_booleans_and_dates: fields_sql.TYPED_RELEASES,
    maintenance.update_index_incremental: maintenance_sql.REBUILT_DICTIONARY,
    maintenance.diff_snapshots: maintenance_sql.CHANGED_REPORTS,
    maintenance.reshard_index: maintenance_sql.RESHARDED_REPORTS,
    maintenance.reindex_from_source: maintenance_sql.RETYPED_REPORTS,
    maintenance.merge_monthly_indices: maintenance_sql.QUARTERLY_SIZES,
    maintenance.delete_by_query: maintenance_sql.SHARDS_AFTER_DELETION,
    maintenance.rebuild_text_from_postings: maintenance_sql.SEARCHABLE_BODIES,
    maintenance.export_snapshot: maintenance_sql.EXPORTED_ARTICLES,
    catalogs.catalog_scan: catalogs_sql.MANIFEST_ENTRIES,
    catalogs.stitch_staged_shards: catalogs_sql.STAGED_SHARDS,
    catalogs.plan_staged_moves: catalogs_sql.STAGED_ENTRIES,
    catalogs.merge_snapshots: catalogs_sql.MERGED_SNAPSHOT_LISTS,
    catalogs.merge_indices: catalogs_sql.MERGED_INDEX_ENTRIES,
    catalogs.publish_catalog: catalogs_sql.PUBLISHED_INDICES,
    catalogs.resume_catalog_publish: catalogs_sql.REPOSITORIES_AFTER_RESTART,
    catalogs.expire_indices: catalogs_sql.EXPIRED_INDICES,
    catalogs.catalog_history: catalogs_sql.INDEX_CHANGES,
    catalogs.dangling_snapshots: catalogs_sql.DANGLING_SNAPSHOTS,
    catalogs.snapshot_groups: catalogs_sql.CONNECTED_INDICES,
    catalogs.orphan_index_folders: catalogs_sql.ORPHANED_FOLDERS,
    catalogs.check_restorable: catalogs_sql.RESTORABLE_INDICES,
    catalogs.forecast_repository_growth: catalogs_sql.GROWTH_FORECASTS,
    search.search_boolean: search_sql.BOOLEAN_HITS,
    search.search_default_field: search_sql.DEFAULT_FIELD_HITS,
    search.search_phrase: search_sql.PHRASE_HITS,
    search.search_ranked: search_sql.TOP_HITS,
    search.search_routed: search_sql.LATEST_SITE_HITS,
    search.search_ranges: search_sql.FILTER_TOTALS,
    search.search_facets: search_sql.FACET_COUNTS,
    search.complete_prefixes: search_sql.COMPLETIONS,
    search.suggest_terms: search_sql.SPELLING_SUGGESTIONS,
    search.evaluate_ranking: search_sql.RANKING_QUALITY,
    sizing.plan_shard_counts: sizing_sql.SHARD_SKEW,
    sizing.split_oversized_shards: sizing_sql.SPLIT_SHARDS,
    sizing.audit_cross_shard_ids: sizing_sql.CROSS_SHARD_IDS,
    sizing.audit_hashed_id_collisions: sizing_sql.COLLIDING_IDS,
    sizing.infer_field_types: sizing_sql.NARROWEST_TYPES,
    streams.stream_index_upserts: streams_sql.FINAL_DOCUMENTS,
    streams.stream_term_dictionary: streams_sql.FINAL_DICTIONARY,
    streams.stream_ingest_monitor: streams_sql.DAILY_COUNTS,
    streams.stream_publish_catalog: streams_sql.FINAL_CATALOGS,
}

SLOW_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, spark, data_dir, tmp_path_factory):
    return (
        data_dir
        if request.param == "sample"
        else awkward_tables.write(tmp_path_factory.mktemp("awkward"))
    )


@pytest.fixture(scope="module")
def running(request, spark, folder):
    """Yield a future per selected job. Jobs run concurrently because one small job leaves most cores idle."""
    selected_jobs = {
        item.callspec.params.get("job")
        for item in request.session.items
        if hasattr(item, "callspec")
    }
    pool = ThreadPoolExecutor(5)
    yield {
        job: pool.submit(job, spark, folder)
        for job in FIXED_RESULTS
        if job in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", FIXED_RESULTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(running, folder, job):
    result = running[job].result()
    assert not any(operator in explain_plan(result) for operator in SLOW_OPERATORS)
    assert_matches_sql(result, FIXED_RESULTS[job], folder)
