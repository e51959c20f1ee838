"""Tests for near-duplicate detection against a brute-force pairwise Jaccard reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shardwright import InvalidRequest
from shardwright.llm import jaccard
from shardwright.llm.minhash import (
    MinMaxHash,
    drop_near_duplicates,
    near_duplicate_groups,
)
from shardwright.llm.tiles import into_tiles
from tests.comparison import sort_rows, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, connected_components, generate_prose


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_deduplication(corpus, width):
    shingles_by_id = {doc_id: shingle_set(text, width) for doc_id, text in corpus}
    pairs = combinations(shingles_by_id.items(), 2)
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in pairs
        if a and 5 * len(a & b) >= 4 * len(a | b)
    ]
    roots = connected_components(shingles_by_id, edges)
    return sorted(
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingles_by_id.items()
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_templated_text(variant_id, own_words):
    return " ".join(
        [generate_prose(11, 100), *[f"own{variant_id}-{i}" for i in range(own_words)]]
    )


@pytest.fixture(scope="module")
def corpus():
    """Synthetic texts above and below the threshold: a large cluster, an edit chain, templated texts and pairs."""
    rng = random.Random(12)
    base = generate_prose(12, 100)
    cluster = [base] * 40 + [
        apply_random_edits(base, rng.randrange(1, 10), rng) for _ in range(150)
    ]
    variants = [apply_random_edits(text, 2, rng) for text in cluster[-50:]]
    chain = [generate_prose(13, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    paired_texts = [
        apply_random_edits(generate_prose(seed // 2, 40), seed % 3, rng)
        for seed in range(40, 100)
    ]
    templated_texts = [
        make_templated_text(i // 2, own_words=6 + i % 23) for i in range(120)
    ]
    texts = [
        *cluster,
        *variants,
        *templated_texts,
        *chain,
        *paired_texts,
        *EDGE_CASE_TEXTS * 2,
        "Two\tWORDS",
        "two words",
        "É",
        "é",
    ]
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    "method",
    [
        MinMaxHash(2),
        MinMaxHash(2, block_documents=8, tile_documents=16),
        MinMaxHash(block_words=3000),
    ],
    ids=["usual_blocks", "few_documents_per_block", "few_words_per_block"],
)
def test_groups_match_pairwise_reference(documents, corpus, method):
    assert rows(
        near_duplicate_groups(documents(corpus), method)
    ) == reference_deduplication(corpus, method.shingle_words)


@pytest.fixture
def compared(monkeypatch):
    """Record the output row count of each `into_tiles` call."""
    counts = []

    def spy_into_tiles(*args, **kwargs):
        tiles = into_tiles(*args, **kwargs)
        counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(jaccard, "into_tiles", spy_into_tiles)
    return counts


@pytest.mark.parametrize(
    "own_words, groups", [(2, 1), (18, 2000)], ids=["near_copies", "one_template"]
)
def test_large_candidate_group_skips_cross_block_comparisons(
    documents, compared, own_words, groups
):
    corpus = documents(
        [(doc_id, make_templated_text(doc_id, own_words)) for doc_id in range(2000)]
    )
    assert near_duplicate_groups(corpus, MinMaxHash()).filter("kept").count() == groups
    assert compared == [0]


@pytest.mark.parametrize(
    "bridges, groups", [(0, 1001), (1, 1)], ids=["apart", "bridged_by_a_short_text"]
)
def test_variants_around_threshold_are_compared_only_with_short_texts(
    documents, compared, bridges, groups
):
    words = [f"w{i}" for i in range(101)]

    def with_unique_suffix(doc_id, suffix_length):
        return " ".join(
            [
                *words[:-suffix_length],
                *[f"own{doc_id}-{i}" for i in range(suffix_length)],
            ]
        )

    texts = [
        with_unique_suffix(doc_id, 15 if doc_id % 2 else 2) for doc_id in range(2000)
    ]
    corpus = documents(enumerate(texts + [" ".join(words[:86])] * bridges))
    assert (
        near_duplicate_groups(corpus, MinMaxHash(2, tile_documents=64))
        .filter("kept")
        .count()
        == groups
    )
    assert compared[0] < 2 * len(texts) * bridges + 1


def make_near_duplicate(cluster_id, doc_id):
    """Return a cluster's base text plus one unique word. Any two base texts share 85 of their 101 words."""
    words = [
        *[f"w{i}" for i in range(85)],
        *[f"edition{cluster_id}-{i}" for i in range(16)],
    ]
    return " ".join([*words, f"own{doc_id}"])


@pytest.mark.parametrize("families, bridges, groups", [(2, 0, 2), (3, 0, 3), (2, 1, 1)])
def test_similar_clusters_avoid_pairwise_comparison(
    documents, compared, families, bridges, groups
):
    texts = [make_near_duplicate(doc_id % families, doc_id) for doc_id in range(3000)]
    corpus = documents(enumerate(texts + [" ".join(texts[0].split()[:85])] * bridges))
    assert (
        near_duplicate_groups(corpus, MinMaxHash(2, tile_documents=64))
        .filter("kept")
        .count()
        == groups
    )
    assert sum(compared) <= 3 * len(texts) * bridges


@pytest.mark.parametrize("seed", [1, 2])
def test_multiple_passes_preserve_edges_between_overlapping_clusters(
    documents, compared, seed
):
    rng = random.Random(seed)

    def make_variant(doc_id):
        """Return a lightly edited near duplicate, occasionally with the next cluster's suffix."""
        words, next_words = (
            make_near_duplicate((doc_id + offset) % 3, doc_id).split()
            for offset in (0, 1)
        )
        split_index = rng.randrange(88, 102) if rng.random() < 0.03 else 102
        return apply_random_edits(
            " ".join(words[:split_index] + next_words[split_index:]),
            rng.randrange(4),
            rng,
        )

    corpus = [(doc_id, make_variant(doc_id)) for doc_id in range(600)]
    method = MinMaxHash(2, block_documents=8, tile_documents=16)
    assert rows(
        near_duplicate_groups(documents(corpus), method)
    ) == reference_deduplication(corpus, 2)
    assert len(compared) > 1


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(documents):
    words = [f"w{i}" for i in range(500_001)]
    lengths = {1: 6, 2: 5, 3: 100, 4: 80, 5: 500_001, 6: 400_001, 7: 319_000}
    corpus = documents(
        [(doc_id, " ".join(words[:length])) for doc_id, length in lengths.items()]
    )
    groups = near_duplicate_groups(corpus, MinMaxHash(shingle_words=2))
    assert rows(groups, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 5),
        (7, 7),
    ]


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    words = [f"w{i}" for i in range(100)]
    pair = pa.array([" ".join(words[:80]), " ".join(words[20:])])
    matches = []
    for seed in range(300):
        method = MinMaxHash(shingle_words=1, seed=seed)
        left, right = method.signatures(method.shingle_sets(pair)[0])
        matches.append(left == right)
    min_estimates, max_estimates = (
        half.mean(axis=1) for half in np.hsplit(np.array(matches), 2)
    )
    assert [min_estimates.mean(), max_estimates.mean()] == pytest.approx(
        [0.6, 0.6], abs=0.01
    )
    assert np.var((min_estimates + max_estimates) / 2) < 0.65 * np.var(min_estimates)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(documents):
    text = generate_prose(14, 200)
    other_text = generate_prose(15, 200)
    expected = [(2, text), (5, other_text), (7, None), (8, ""), (9, ""), (None, text)]
    corpus = documents(
        [
            *expected,
            (3, text.upper()),
            (4, f"{text} more"),
            (5, other_text),
            (6, other_text),
        ]
    )
    deduplicated_df = drop_near_duplicates(corpus)
    assert deduplicated_df.columns == corpus.columns and rows(
        deduplicated_df, "doc_id", "text"
    ) == sort_rows(expected)


def test_handles_empty_input_and_rejects_invalid_parameters(documents):
    assert rows(near_duplicate_groups(documents([]))) == []
    with pytest.raises(InvalidRequest):
        MinMaxHash(bands=3)
