"""Tests for postings, term dictionaries, exact-value indexing and stored fields."""

import random
from collections import Counter
from datetime import UTC, date, datetime

import pytest

from shardwright.index.build import apply_index_mapping
from shardwright.jobs.indices import exact, mapping, text, unindexed_field
from shardwright.operators import inversion
from tests import by_hand
from tests.comparison import rows


@pytest.fixture(scope="module")
def texts():
    """Return synthetic texts by ID: random Unicode and whitespace edge cases, a very long text, and blanks."""
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("aAbİΣ😀, \t\u00a0\u3000", k=rng.randrange(60)))
        for _ in range(100)
    ]
    long_text = " ".join(f"w{rng.randrange(900)}" for _ in range(30_000))
    return {
        str(n): text
        for n, text in enumerate(
            [*random_texts, long_text, "x" * 600, "one", "", " ", None]
        )
    }


def test_tokens_postings_and_terms_match_python_reference(table, texts):
    documents = table(texts.items(), "_id string, body string")
    text_mapping = mapping({"body": text()})
    tokens = [
        (doc_id, *token)
        for doc_id, body in texts.items()
        for token in enumerate(by_hand.tokens(body))
    ]
    assert rows(
        inversion.analyze_text(documents, text_mapping), "_id", "position", "term"
    ) == sorted(tokens)

    doc_lengths = Counter(doc_id for doc_id, _, _ in tokens)
    expected = [
        (doc_id, term, len(positions), positions, doc_lengths[doc_id])
        for doc_id, body in texts.items()
        for term, positions in by_hand.term_positions(body).items()
    ]
    postings = inversion.text_postings(documents, text_mapping)
    assert rows(postings, "_id", "term", "tf", "positions", "length") == sorted(
        expected
    )

    doc_freqs = Counter(posting[1] for posting in expected)
    term_freqs = Counter(term for _, _, term in tokens)
    terms = rows(
        inversion.build_term_dictionary(postings), "term", "doc_freq", "total_tf"
    )
    assert terms == sorted(
        (term, doc_freqs[term], term_freqs[term]) for term in doc_freqs
    )


def test_catch_all_concatenates_all_fields_except_id(table):
    documents = table(
        [("id", "A b", None, 7, date(2024, 1, 2))],
        "_id string, a string, b string, n int, day date",
    )
    postings = inversion.text_postings(documents, mapping({}, catch_all=True))
    assert rows(postings, "positions", "term") == [
        ([0], "a"),
        ([1], "b"),
        ([2], "7"),
        ([3], "2024-01-02"),
    ]


def test_exact_values_are_indexed_in_typed_columns(table):
    timestamp = datetime(1970, 1, 1, 0, 0, 2, tzinfo=UTC)
    documents = table(
        [
            (
                "id",
                " Two Words",
                "",
                None,
                0.5,
                True,
                date(1969, 12, 31),
                timestamp,
                [1],
                "words",
                "hidden",
            )
        ],
        """_id string, label string, empty string, absent int, share float, flag boolean, day date,
           moment timestamp, list array<int>, analyzed string, unsearchable string""",
    )
    values = inversion.exact_value_index(
        documents,
        mapping({"analyzed": text(), "unsearchable": unindexed_field("string")}),
    )
    assert rows(values.drop("_id")) == [
        ("day", -86_400_000, None, None),
        ("empty", None, None, ""),
        ("flag", 1, None, None),
        ("label", None, None, " Two Words"),
        ("list", 1, None, None),
        ("moment", 2000, None, None),
        ("share", None, 0.5, None),
    ]


@pytest.mark.parametrize(
    ("source", "retrieved"), [(False, ("id", 7)), (True, ("id", 7, "8.5"))]
)
def test_unstored_fields_are_retrievable_only_from_source(table, source, retrieved):
    index_mapping = mapping(
        {"stored": exact("integer", store=True), "unstored": exact("integer")},
        source=source,
    )
    documents = apply_index_mapping(
        table([("id", "7.5", "8.5")], "_id string, stored string, unstored string"),
        index_mapping,
    )
    stored = inversion.stored_fields(documents, index_mapping)
    assert rows(inversion.retrievable_fields(stored)) == [retrieved]
    assert ("unstored" in stored.schema.simpleString()) == source
