"""Test the array and text helpers against pure-Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shardwright.llm.arrays import bounded_slices, connected_component_labels
from shardwright.llm.texts import NOT_WHITESPACE, Texts, hash_shingles

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
texts_strategy = st.lists(
    st.none() | st.text("ab\x00é \n", max_size=40), min_size=1, max_size=6
)


def words_of(text):
    return (text or "").encode().split()


@deterministic_settings
@given(texts_strategy)
def test_word_spans_do_not_cross_text_boundaries(strings):
    texts = Texts.of(pa.array(["sliced off", *strings], pa.string())[1:])
    spans = texts.runs(NOT_WHITESPACE)
    words = texts.slices(spans.starts, spans.ends).to_pylist()
    assert np.diff(spans.offsets).tolist() == [len(words_of(text)) for text in strings]
    assert words == [word.decode() for text in strings for word in words_of(text)]

    hashes = texts.hashes(spans).values.tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@deterministic_settings
@given(texts_strategy, st.integers(1, 5))
def test_distinct_shingle_counts_match_word_ngrams(strings, width):
    texts = Texts.of(pa.array(strings, pa.string()))
    actual = hash_shingles(texts.hashes(texts.runs(NOT_WHITESPACE)), width).distinct()
    expected = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(words_of, strings)
    ]
    assert actual.sizes.tolist() == list(map(len, expected))
    assert len(set(actual.values.tolist())) == len(set().union(*expected))


def test_slices_respect_limit_unless_single_item_exceeds_it():
    slices = bounded_slices(np.array([3, 3, 0, 9, 1, 5, 1]), limit=6)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


def test_labels_shuffled_chain_components_with_minimum_id():
    ids = np.random.default_rng(0).permutation(200) - 50
    src_indices = np.delete(np.arange(199), 119)
    roots = connected_component_labels(ids, src_indices, src_indices + 1)
    assert roots.tolist() == [ids[:120].min()] * 120 + [ids[120:].min()] * 80
