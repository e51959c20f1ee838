"""Tests for token attribution against a brute-force reference that checks every token and section pair."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from shardwright import InvalidRequest
from shardwright.llm import token_counts
from shardwright.llm.jobs import BYTE_TOKENIZER_FILE
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    library,
    reference_token_ids,
    generate_fuzz_text,
    generate_prose,
)

SECTIONED_DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, sections array<struct<name: string, length: int>>"
)


def reference_token_counts(text, layout, rule):
    lengths = [max(length or 0, 0) for _, length in layout or []]
    bounds = [min(bound, len(text or "")) for bound in accumulate(lengths, initial=0)]
    sections = [
        {"name": name, "start": start, "end": end, "n_tokens": 0, "n_crossing": 0}
        for (name, _), start, end in zip(layout or [], bounds, bounds[1:])
        if name is not None
    ]
    spans = (
        library(BYTE_TOKENIZER_FILE)
        .encode(text or "", add_special_tokens=False)
        .offsets
    )
    for start, end in spans:
        overlaps = [
            min(end, section["end"]) - max(start, section["start"])
            for section in sections
        ]
        overlapping = [i for i, overlap in enumerate(overlaps) if overlap > 0]
        if overlapping:
            section_index = {
                "first": overlapping[0],
                "last": overlapping[-1],
                "largest_overlap": overlaps.index(max(overlaps)),
            }[rule]
            sections[section_index]["n_tokens"] += 1
            sections[section_index]["n_crossing"] += len(overlapping) > 1
    n_assigned, n_crossing = (
        sum(section[metric] for section in sections)
        for metric in ("n_tokens", "n_crossing")
    )
    return len(spans), n_crossing, len(spans) - n_assigned, sections


@pytest.mark.parametrize("rule", ["largest_overlap", "first", "last"])
def test_assigns_tokens_to_sections_by_rule(table, byte_tokenizer, rule):
    rng = random.Random(10)

    def make_random_layout():
        return [
            (rng.choice(["a", "b", None]), rng.choice([None, -1, 0, 1, 1, 2, 3, 9]))
            for _ in range(40)
        ]

    long_words = "internationalization understanding " * 3
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_fuzz_text(seed, 60) for seed in range(30)],
        *[long_words] * 30,
    ]
    input_rows = [
        (doc_id, text, make_random_layout() if doc_id % 9 else None)
        for doc_id, text in enumerate(texts)
    ]
    counts = token_counts.attribute_tokens(
        table(input_rows, SECTIONED_DOCUMENTS_SCHEMA),
        col("sections"),
        byte_tokenizer,
        rule,
    )
    assert rows(counts) == [
        (doc_id, *reference_token_counts(text, sections, rule))
        for doc_id, text, sections in input_rows
    ]
    assert counts.filter("n_crossing > 0 AND n_unassigned > 0").count() > 10


def test_counts_tokens_per_field_in_concatenated_document(table, word_tokenizer):
    pages = table(
        [(1, "Two words", None, "and three more")],
        "doc_id bigint, title string, lead string, text string",
    )
    concatenated_df = token_counts.concat_fields(
        pages, ["title", "lead", "text"], separator=" | "
    )
    counts = token_counts.attribute_tokens(
        concatenated_df, col("sections"), word_tokenizer
    )
    actual = rows(counts, "n_unassigned", "sections.name", "sections.n_tokens")
    assert actual == [(2, ["title", "lead", "text"], [2, 0, 3])]


def test_sentence_sections_leave_no_tokens_unassigned(documents, byte_tokenizer):
    input_rows = [
        (None, "a"),
        *enumerate(EDGE_CASE_TEXTS),
        (99, f"{generate_prose(11, 500)} " * 700),
        *[(100, "One. Two?\nThree")] * 2,
    ]
    counts = token_counts.attribute_tokens(
        documents(input_rows), token_counts.sentence_sections(), byte_tokenizer
    )
    actual = rows(counts, "doc_id", "n_tokens", "n_unassigned", "sections.end")
    assert [row[:3] for row in actual] == [
        (doc_id, len(reference_token_ids(text, BYTE_TOKENIZER_FILE)), 0)
        for doc_id, text in input_rows
    ]
    assert actual[-1][3] == [5, 10, 15]


def test_handles_empty_input_and_rejects_unknown_rule(documents, byte_tokenizer):
    args = documents([]), token_counts.sentence_sections(), byte_tokenizer
    assert rows(token_counts.attribute_tokens(*args)) == []
    with pytest.raises(InvalidRequest, match="the rule must be"):
        token_counts.attribute_tokens(*args, rule="both")
