"""Test that BPE encoding with deduplicated chunks matches full-text encoding."""

import pyarrow as pa
import pytest

from shardwright.llm import bpe
from shardwright.llm.jobs import BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE
from shardwright.llm.texts import Texts
from shardwright.llm.tokenizer import TokenizerFile, get_tokenizer_path
from tests.comparison import sort_rows, explain_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    library,
    reference_token_ids,
    generate_fuzz_text,
    generate_prose,
)

PASSAGE = generate_prose(1, 600)


def fingerprints(*texts):
    return bpe.Chunks.cut(Texts.of(pa.array(texts)), chunk_bytes=64).fingerprints


def test_chunk_boundaries_are_independent_of_passage_offset():
    standalone = fingerprints(PASSAGE)
    embedded = fingerprints("another text", f"{generate_prose(2, 77)} {PASSAGE} more")
    assert len(standalone) > 20 and len(set(standalone) - set(embedded)) <= 3
    assert fingerprints("another text", PASSAGE)[1:] == standalone


@pytest.mark.parametrize(
    "name, chunk_bytes",
    [(WORD_TOKENIZER_FILE, 8), (BYTE_TOKENIZER_FILE, 8), (WORD_TOKENIZER_FILE, 1024)],
)
def test_chunk_boundary_repair_matches_full_text_encoding(
    spark, documents, name, chunk_bytes
):
    unspaced_text = (
        generate_prose(3, 300).replace(" ", "").replace(",", "").replace(".", "")
    )
    texts = [
        *EDGE_CASE_TEXTS,
        unspaced_text,
        *[generate_fuzz_text(seed, 200) for seed in range(40)],
    ]
    texts += [
        f"{generate_fuzz_text(seed, 9)}{PASSAGE[seed:]}{generate_fuzz_text(seed % 3, 200)}"
        for seed in range(10)
    ]
    input_rows = [
        *enumerate(texts + texts[:30]),
        (None, PASSAGE),
        (7, "same id, other text"),
        (0, PASSAGE),
        (0, PASSAGE),
    ]
    tokenizer = TokenizerFile(spark, get_tokenizer_path(name))
    encoded_df = bpe.encode_documents(
        documents(input_rows), tokenizer, chunk_bytes, with_decoded=True
    )

    expected = [
        (
            doc_id,
            ids := reference_token_ids(text, name),
            library(name).decode(ids, False),
        )
        for doc_id, text in input_rows
    ]
    assert rows(encoded_df, "doc_id", "token_ids", "decoded") == sort_rows(expected)


def test_shares_only_duplicate_chunks_and_shuffles_texts_once(
    documents, word_tokenizer, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = [
        PASSAGE,
        PASSAGE,
        f"{generate_prose(4, 600)} {PASSAGE}",
        generate_prose(5, 600),
    ]
    encoded_df = bpe.encode_documents(
        documents(enumerate(texts)), word_tokenizer, chunk_bytes=256
    )
    original_ratio, duplicate_ratio, partial_ratio, unique_ratio = [
        row.n_shared_chunks / row.n_chunks for row in sorted(encoded_df.collect())
    ]
    assert (
        original_ratio == duplicate_ratio == 1
        and 0.25 < partial_ratio < 0.75
        and unique_ratio == 0
    )
    assert "ReusedExchange [row_key" in explain_plan(encoded_df)


def test_fully_encodes_text_larger_than_block(documents, word_tokenizer):
    encoded_df = bpe.encode_documents(
        documents([(1, f"{PASSAGE} " * 600)]), word_tokenizer
    )
    assert rows(encoded_df, "token_ids") == [(reference_token_ids(PASSAGE) * 600,)]


def test_byte_level_encoding_round_trips(documents, byte_tokenizer):
    encoded_df = bpe.encode_documents(
        documents(enumerate(EDGE_CASE_TEXTS)), byte_tokenizer, chunk_bytes=32
    )
    assert rows(bpe.decode_documents(encoded_df, byte_tokenizer)) == [
        (n, t or "") for n, t in enumerate(EDGE_CASE_TEXTS)
    ]


def test_decoding_skips_invalid_token_ids(table, word_tokenizer):
    token_ids_df = table(
        [(1, None), (2, []), (3, [None, -1, 320, 10**6])],
        "doc_id bigint, token_ids array<int>",
    )
    assert rows(bpe.decode_documents(token_ids_df, word_tokenizer)) == [
        (1, ""),
        (2, ""),
        (3, "a</w>"),
    ]


def test_empty_input_returns_no_rows(documents, word_tokenizer):
    assert (
        rows(
            bpe.decode_documents(
                bpe.encode_documents(documents([]), word_tokenizer), word_tokenizer
            )
        )
        == []
    )
