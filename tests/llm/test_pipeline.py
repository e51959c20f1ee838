"""Pipeline tests on a synthetic corpus with an injected case for each stage. The secret token is fake."""

import pytest

import corpus_pipeline
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_low_quality_text,
    reference_token_ids,
    generate_prose,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = generate_prose(900, 40)
TOKEN = "9f2c4e7a1b8d3f60c5a7e9b2d4f6081a3c5e7f9b"
CLEAN_TEXTS = {doc_id: generate_prose(doc_id, 300 + doc_id) for doc_id in range(60)}
LOW_QUALITY_TEXTS = {
    doc_id: generate_low_quality_text(doc_id, 300) for doc_id in range(100, 140)
}
INJECTED_TEXTS = {
    200: CLEAN_TEXTS[1],
    201: f"{CLEAN_TEXTS[2]} and one more",
    202: f"{generate_prose(202, 300)} {BENCHMARK_ITEM}",
    203: f'{generate_prose(203, 300)} token = "{TOKEN}" {generate_prose(204, 30)}',
}


@pytest.fixture(scope="module")
def write_tables(parquet_file, tmp_path_factory):
    def write(texts, labels):
        input_dir = tmp_path_factory.mktemp("corpus")
        documents = [
            (doc_id, text, None, None, text and len(text) or None)
            for doc_id, text in texts
        ]
        parquet_file(documents, SCHEMA, input_dir / "documents.parquet")
        parquet_file(labels, "doc_id bigint, quality int", input_dir / "labels.parquet")
        parquet_file(
            [(1, BENCHMARK_ITEM)],
            "item_id bigint, text string",
            input_dir / "benchmark.parquet",
        )
        return str(input_dir)

    return write


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, write_tables):
    labels = [
        (doc_id, int(doc_id not in LOW_QUALITY_TEXTS))
        for doc_id in CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS
    ]
    input_dir = write_tables(
        (CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS).items(), labels
    )
    expected = CLEAN_TEXTS | {203: INJECTED_TEXTS[203].replace(TOKEN, "[REDACTED]")}
    actual = rows(corpus_pipeline.run(spark, input_dir), "doc_id", "token_ids")
    assert actual == [
        (doc_id, reference_token_ids(text)) for doc_id, text in expected.items()
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, write_tables, name, stage):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
        (51, f"{generate_prose(5, 900)} " * 400),
    ]
    input_dir = write_tables(texts, [])
    docs = with_conflicting_columns(
        spark.read.parquet(f"{input_dir}/documents.parquet")
    )
    result = stage(spark, docs, input_dir)
    assert len(rows(result, "doc_id")) == len(texts) - (name == "minhash_near_dedup")
    assert result.dtypes == docs.dtypes or name == "bpe_encoding"


def test_empty_corpus_returns_no_rows(spark, write_tables):
    assert rows(corpus_pipeline.run(spark, write_tables([], []))) == []
