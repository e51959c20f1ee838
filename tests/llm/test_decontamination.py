"""Test suffix arrays and contamination detection against brute-force reference implementations."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shardwright.llm import decontamination
from shardwright.llm.suffix_array import NO_WORD, SuffixArray
from tests.comparison import sort_rows, explain_plan, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, DOCUMENTS_SCHEMA, generate_prose

ITEMS_SCHEMA = "item_id bigint, text string"


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def common_prefix_length(left, right):
    return next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]),
        min(len(left), len(right)),
    )


def reference_contamination(text, items, window):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        size = min(window, len(item := words(item)))
        ngrams = {
            tuple(item[i : i + size]) for i in range(len(item) - size + 1) if size
        }
        for i in range(len(doc_words)):
            if tuple(doc_words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


@pytest.fixture(scope="module")
def babble():
    """Generate a corpus and benchmark items from a tiny vocabulary so that matches of all lengths overlap."""
    rng = random.Random(6)

    def generate_text(word_limit):
        return "".join(
            rng.choice(["a ", "A, ", "b-", "b\n", "É ", "é "])
            for _ in range(rng.randrange(word_limit))
        )

    corpus = list(
        enumerate(
            [*[generate_text(60) for _ in range(80)], *EDGE_CASE_TEXTS, "a " * 300]
        )
    )
    items = [
        *enumerate(
            [*[generate_text(12) for _ in range(14)], None, "?!", "a " * 20, "漢字"]
        ),
        (None, "b é b"),
        (3, "é a a é"),
    ]
    return corpus, items + items[:2]


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(1, 2), min_size=2, max_size=60),
    st.lists(st.integers(1, 3), min_size=1, max_size=8),
)
def test_suffix_array_order_and_search_match_brute_force(word_ids, pattern):
    text = [*word_ids, 0]
    query = np.array([*pattern, NO_WORD])
    index = SuffixArray(np.array(text))
    start = np.array([0])
    assert index.order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])

    lengths = [common_prefix_length(text[i:], pattern) for i in range(len(text))]
    (length,), (offset,) = index.longest_matches(query, start)
    assert length == max(lengths) == lengths[offset]
    (first,), (count,) = index.occurrences(query, start, np.array([len(pattern)]))
    assert sorted(index.order[first : first + count]) == [
        i for i, size in enumerate(lengths) if size == len(pattern)
    ]


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 300, "block_bytes": 120}, {"block_bytes": 1}],
    ids=["whole", "in_pieces", "in_two_passes"],
)
def test_contamination_matches_sliding_window_reference(
    table, documents, babble, sizes
):
    corpus, items = babble
    report_df = decontamination.find_contamination(
        documents(corpus), table(items, ITEMS_SCHEMA), window=5, **sizes
    )
    actual = rows(report_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert actual == [
        (doc_id, *reference_contamination(text, items, 5)) for doc_id, text in corpus
    ]


@pytest.mark.parametrize("blocks, passes", [(1, 1), (16, 1), (17, 2)])
def test_batches_multiple_item_blocks_per_corpus_scan(table, documents, blocks, passes):
    items_df = table(
        [(item_id, f"item {item_id}") for item_id in range(blocks)], ITEMS_SCHEMA
    )
    report_df = decontamination.find_contamination(
        documents([(1, "text")]), items_df, block_bytes=1
    )
    assert explain_plan(report_df).count("MapInArrow") == passes


def test_finds_longest_match_per_suffix_across_shards(table, documents, babble):
    corpus = {doc_id: words(text) for doc_id, text in babble[0]}
    items = babble[1][:14]
    matches_df = decontamination.longest_matches(
        documents(babble[0]), table(items, ITEMS_SCHEMA), min_words=1, shard_bytes=300
    )
    suffixes = {
        (str(item_id), i): words(text)[i:]
        for item_id, text in items
        for i in range(len(words(text)))
    }
    assert [row[:2] for row in rows(matches_df)] == sorted(suffixes)
    for item_id, item_offset, length, doc_id, doc_offset in rows(matches_df):
        suffix = suffixes[item_id, item_offset]
        assert length == common_prefix_length(corpus[doc_id][doc_offset:], suffix)
        assert length == max(
            common_prefix_length(text[i:], suffix)
            for text in corpus.values()
            for i in range(len(text))
        )


def test_flags_five_percent_overlap_and_reports_match_offsets(table, documents):
    item_words = [f"q{i}" for i in range(30)]

    def make_text_with_overlap(overlap_words, total_words):
        return " ".join(
            ["own"] * 7
            + item_words[2 : 2 + overlap_words]
            + ["own"] * (total_words - 7 - overlap_words)
        ).upper()

    corpus_df = documents(
        [
            (1, make_text_with_overlap(13, 260)),
            (2, make_text_with_overlap(13, 261)),
            (3, make_text_with_overlap(12, 20)),
        ]
    )
    report_df = decontamination.find_contamination(
        corpus_df, table([(9, " ".join(item_words))], ITEMS_SCHEMA)
    )
    match = {"doc_offset": 7, "length": 13, "item_id": "9", "item_offset": 2}
    expected = [(1, True, [match], 13), (2, False, [match], 13), (3, False, [], 0)]
    assert (
        rows(report_df, "doc_id", "contaminated", "matches", "longest_match")
        == expected
    )


def test_finds_match_at_end_of_text_larger_than_shard(table, documents):
    item = generate_prose(7, 20, "x y z")
    corpus_df = documents([(1, f"{generate_prose(8, 900)} " * 800 + item)])
    report_df = decontamination.find_contamination(
        corpus_df, table([(1, item)], ITEMS_SCHEMA)
    )
    assert rows(report_df, "n_words", "n_hit") == [(720_020, 20)]


def test_remove_contaminated_preserves_clean_rows_and_columns(
    table, documents, either_join
):
    leaked_text = generate_prose(9, 30)
    clean_rows = [(1, "clean"), (2, None), (3, "twice"), (3, "twice"), (None, "no id")]
    corpus_df = documents(
        [
            *clean_rows,
            (1, leaked_text),
            (None, leaked_text),
            (4, leaked_text),
            (4, leaked_text),
        ]
    )
    clean_df = decontamination.remove_contaminated(
        corpus_df, table([(1, leaked_text)], ITEMS_SCHEMA)
    )
    assert clean_df.columns == corpus_df.columns and rows(
        clean_df, "doc_id", "text"
    ) == sort_rows(clean_rows)


def test_removing_few_documents_does_not_shuffle_text(
    spark, table, parquet_file, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    corpus_df = spark.read.parquet(
        parquet_file([(1, "clean"), (2, "a leak")], DOCUMENTS_SCHEMA)
    )
    clean_df = decontamination.remove_contaminated(
        corpus_df, table([(1, "a leak")], ITEMS_SCHEMA)
    )
    assert rows(clean_df) == [
        (1, "clean")
    ] and "Exchange hashpartitioning" not in explain_plan(clean_df)


def test_handles_empty_corpus_or_benchmark(table, documents):
    assert (
        rows(
            decontamination.find_contamination(
                documents([]), table([(1, "a")], ITEMS_SCHEMA)
            )
        )
        == []
    )
    report_df = decontamination.find_contamination(
        documents([(1, "a b"), (2, None)]), table([], ITEMS_SCHEMA)
    )
    assert rows(report_df, "doc_id", "n_words", "contaminated") == [
        (1, 2, False),
        (2, 0, False),
    ]
