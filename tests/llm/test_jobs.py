"""Test jobs on the sample corpus against reference SQL, the `tokenizers` library or held-out labels."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pytest

from shardwright.llm import jobs, jobs_sql
from tests.comparison import assert_matches_sql, rows, fetch_sql_rows
from tests.llm.corpus import library, reference_token_ids


@pytest.fixture(scope="module")
def texts(data_dir):
    return dict(fetch_sql_rows("SELECT doc_id, text FROM documents", data_dir))


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.find_benchmark_overlap, jobs_sql.BENCHMARK_OVERLAP),
        (jobs.group_similar_documents, jobs_sql.SIMILAR_DOCUMENT_GROUPS),
        (jobs.group_similar_vectors, jobs_sql.SIMILAR_VECTOR_GROUPS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_encoding_digests_match_reference_tokenizer(spark, data_dir, texts):
    def compute_expected(text):
        token_ids = reference_token_ids(text)
        payloads = " ".join(map(str, token_ids)), library().decode(
            token_ids, skip_special_tokens=False
        )
        return len(token_ids), *[
            hashlib.sha256(payload.encode()).hexdigest() for payload in payloads
        ]

    actual = rows(
        jobs.encode_and_decode(spark, data_dir),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == [
        (doc_id, *compute_expected(text)) for doc_id, text in texts.items()
    ]


def test_stored_token_ids_round_trip_in_doc_id_order(spark, data_dir, texts):
    token_arrays = [
        np.array([*reference_token_ids(text), jobs.EOD_TOKEN_ID], "<u4")
        for text in texts.values()
    ]
    offsets = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (doc_id, offset, len(token_ids), zlib.crc32(token_ids.tobytes()))
        for doc_id, offset, token_ids in zip(texts, offsets, token_arrays)
    ]
    assert rows(jobs.store_token_ids(spark, data_dir)) == expected


def test_sentence_token_counts_sum_to_reference_count(spark, data_dir, texts):
    sum_expr = "aggregate(sections.n_tokens, 0L, (a, b) -> a + b)"
    expected_counts = {
        doc_id: len(reference_token_ids(text, jobs.BYTE_TOKENIZER_FILE))
        for doc_id, text in texts.items()
    }
    actual = rows(
        jobs.count_tokens_by_sentence(spark, data_dir), "doc_id", "n_tokens", sum_expr
    )
    assert actual == [
        (doc_id, count, count) for doc_id, count in expected_counts.items()
    ]


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    true_labels = dict(fetch_sql_rows("SELECT doc_id, lang FROM documents", data_dir))
    held_out = rows(
        jobs.identify_languages(spark, data_dir).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert [doc_id for doc_id, _ in held_out] == [
        key for key in true_labels if zlib.crc32(str(key).encode()) % 4 == 2
    ]
    assert (
        np.mean([true_labels[doc_id] == predicted for doc_id, predicted in held_out])
        >= 0.95
    )


def test_quality_accuracy_on_held_out_documents(spark, data_dir):
    true_labels = dict(fetch_sql_rows("SELECT doc_id, quality FROM labels", data_dir))
    held_out = rows(
        jobs.score_quality(spark, data_dir).filter("held_out"), "doc_id", "predicted"
    )
    assert (
        np.mean(
            [
                true_labels[doc_id] == predicted
                for doc_id, predicted in held_out
                if doc_id in true_labels
            ]
        )
        >= 0.9
    )


def test_redacts_only_documents_containing_secrets(spark, data_dir, texts):
    scan_results = rows(
        jobs.scan_for_secrets(spark, data_dir), "doc_id", "n_secrets", "redacted"
    )
    assert [count for _, count, _ in scan_results] == [
        text.lower().count('token = "') for text in texts.values()
    ]
    assert all(
        (redacted == texts[doc_id]) == (count == 0)
        for doc_id, count, redacted in scan_results
    )
