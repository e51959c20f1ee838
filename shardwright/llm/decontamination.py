"""Detect and remove training documents that overlap verbatim with test set items.

Each corpus partition is split into shards of a few megabytes, and a word-level suffix array is built
for each shard. Every suffix of every test item is binary-searched in every shard. No text is
shuffled, and words are compared as strings, so there are no false positives.

A word is a run of digits, letters and non-ASCII characters, with A-Z lowercased. The test set has
`item_id` and `text` columns and is searched in blocks of `block_bytes`. Each pass over the corpus
broadcasts `BLOCKS_PER_PASS` blocks (64 MB by default) and indexes each shard once for all of them.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    flatten,
    greatest,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from shardwright.functions.text import never_null
from shardwright.llm.arrays import (
    RaggedArray,
    bounded_slices,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from shardwright.llm.suffix_array import NO_WORD, SuffixArray
from shardwright.llm.tasks import (
    Columns,
    select_id_and_text,
    split_batches_by_bytes,
    map_partitions,
    whole_text,
)
from shardwright.llm.texts import Texts, byte_set
from shardwright.operators.lookup import Lookup

WINDOW_WORDS = 13
MIN_HIT_RATIO = 0.05
SHARD_BYTES = 4 * 1024 * 1024
TEST_BLOCK_BYTES = 4 * 1024 * 1024
BLOCKS_PER_PASS = 16

_WORD_BYTES = byte_set(
    [*(string.ascii_lowercase + string.digits).encode(), *range(0x80, 0x100)]
)
_MATCH_SCHEMA = (
    "struct<doc_offset: bigint, length: bigint, item_id: string, item_offset: bigint>"
)


def find_contamination(
    documents: DataFrame,
    test_set: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_ratio: float = MIN_HIT_RATIO,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = TEST_BLOCK_BYTES,
) -> DataFrame:
    """Report each document's overlap with the test set.

    A match is a maximal word sequence shared by a document and an item that has at least `window`
    words or covers the whole item. Offsets are zero-based word positions. Returns one row per document:

    - `doc_id`, `text_hash`, `n_words`
    - `matches`, in text order, and `longest_match`, the length of the longest match in words
    - `n_hit`, the number of words covered by any match, and `item_ids`, the matched ids as sorted strings
    - `contaminated`: whether `n_hit` is positive and at least `min_hit_ratio` of `n_words`

    Null and empty texts in either input have no words and match nothing. An item with a null id counts
    towards `n_hit` but is not listed, and a duplicate item is listed once. Rows with the same id and text
    count as one document, and a null `doc_id` is treated as a regular id. Extra columns are ignored.
    An empty corpus produces no rows, and an empty test set produces no matches.
    """
    docs_df = select_id_and_text(documents).withColumn("text_hash", xxhash64("text"))
    schema = f"doc_id bigint, text_hash bigint, n_words bigint, matches array<{_MATCH_SCHEMA}>"
    matches_df = _search(
        docs_df,
        test_set,
        partial(_matches_by_document, window),
        schema,
        shard_bytes,
        block_bytes,
    )
    ratio = Fraction(str(min_hit_ratio))
    n_hit, n_words = col("n_hit"), col("n_words")
    return (
        matches_df.groupBy("doc_id", "text_hash", "n_words")
        .agg(sort_array(flatten(collect_set("matches"))).alias("matches"))
        .withColumn("longest_match", coalesce(array_max("matches.length"), lit(0)))
        .withColumn("n_hit", _count_covered_words(col("matches")))
        .withColumn(
            "item_ids", sort_array(array_compact(array_distinct("matches.item_id")))
        )
        .withColumn(
            "contaminated",
            (n_hit > 0) & (n_hit * ratio.denominator >= n_words * ratio.numerator),
        )
    )


def remove_contaminated(
    documents: DataFrame, test_set: DataFrame, **options
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns.

    The contaminated keys are computed and sized first. If they are small enough to broadcast, no text is shuffled.
    """
    flagged_df = find_contamination(documents, test_set, **options).filter(
        "contaminated"
    )
    join_key = never_null(col("doc_id").cast("bigint").cast("string")).alias("key")
    keyed_df = documents.select(
        join_key, xxhash64(whole_text()).alias("text_hash"), struct("*").alias("row")
    )
    return (
        Lookup(flagged_df.select(join_key, "text_hash"))
        .join(keyed_df, ["key", "text_hash"], how="left_anti")
        .select("row.*")
    )


def longest_matches(
    documents: DataFrame,
    test_set: DataFrame,
    min_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = TEST_BLOCK_BYTES,
) -> DataFrame:
    """For each suffix of each test item, find its longest prefix in the corpus and one location where it occurs.

    Returns `item_id`, `item_offset`, `length`, `doc_id` and `doc_offset` for the suffixes that match
    at least `min_words` words. Edge cases are handled as in `find_contamination`.
    """
    schema = "item_id string, item_offset bigint, length bigint, doc_id bigint, doc_offset bigint"
    search_shard = partial(_longest_matches_by_suffix, max(min_words, 1))
    matches_df = _search(
        select_id_and_text(documents),
        test_set,
        search_shard,
        schema,
        shard_bytes,
        block_bytes,
    )
    best_match = F.max(struct("length", "doc_id", "doc_offset")).alias("best")
    return (
        matches_df.groupBy("item_id", "item_offset")
        .agg(best_match)
        .select("item_id", "item_offset", "best.*")
    )


@dataclass(frozen=True)
class _TokenizedTexts:
    """A batch of texts tokenized into words. In the word id sequence, each text is followed by one sentinel."""

    ids: pa.Array
    words: pa.DictionaryArray
    sizes: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, strings: pa.Array) -> _TokenizedTexts:
        texts = Texts.of(strings).lower_ascii()
        starts, ends, offsets = texts.runs(_WORD_BYTES)
        return cls(
            ids, texts.slices(starts, ends).dictionary_encode(), np.diff(offsets)
        )

    @property
    def offsets(self) -> np.ndarray:
        return sizes_to_offsets(self.sizes + 1)

    @property
    def places(self) -> np.ndarray:
        return concat_ranges(self.offsets[:-1], self.sizes)

    def sequence(self, word_ids: np.ndarray, sentinels: np.ndarray | int) -> np.ndarray:
        sequence = np.empty(self.offsets[-1], np.int32)
        sequence[self.places], sequence[self.offsets[1:] - 1] = word_ids, sentinels
        return sequence

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each sequence position to a text index and a word offset within that text."""
        text_indices = np.searchsorted(self.offsets, positions, "right") - 1
        return text_indices, positions - self.offsets[text_indices]


@dataclass(frozen=True)
class _SuffixArrayShard:
    """A shard's suffix array, with a block of test items encoded as a `query` using the same word ids."""

    rows: pa.RecordBatch
    documents: _TokenizedTexts
    index: SuffixArray
    items: _TokenizedTexts
    query: np.ndarray

    @classmethod
    def against(
        cls, rows: pa.RecordBatch, test_blocks: Iterable[_TokenizedTexts]
    ) -> Iterator[_SuffixArrayShard]:
        """Build the suffix array for `rows` once and yield it paired with each test block."""
        documents = _TokenizedTexts.of(rows["doc_id"], rows["text"])
        n_docs = len(rows)
        # Each document gets a unique sentinel so that comparisons never cross a document boundary.
        index = SuffixArray(
            documents.sequence(
                documents.words.indices.to_numpy() + n_docs, np.arange(n_docs)
            )
        )
        for items in test_blocks:
            vocab_ids = pc.add(
                pc.index_in(items.words.dictionary, documents.words.dictionary), n_docs
            )
            word_ids = vocab_ids.fill_null(NO_WORD).take(items.words.indices).to_numpy()
            yield cls(rows, documents, index, items, items.sequence(word_ids, NO_WORD))


def _search(
    docs_df: DataFrame,
    test_set: DataFrame,
    search_shard: Callable[[_SuffixArrayShard], Columns],
    schema: str,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    def search_partition(
        test_blocks: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        for documents in split_batches_by_bytes(batches, limit=shard_bytes):
            yield from map(
                search_shard, _SuffixArrayShard.against(documents, test_blocks.value)
            )

    broadcast = docs_df.sparkSession.sparkContext.broadcast
    passes = map(
        broadcast, batched(_iter_test_blocks(test_set, block_bytes), BLOCKS_PER_PASS)
    )
    return reduce(
        DataFrame.union,
        [
            map_partitions(docs_df, partial(search_partition, blocks), schema)
            for blocks in passes
        ],
    )


def _iter_test_blocks(
    test_set: DataFrame, block_bytes: int
) -> Iterator[_TokenizedTexts]:
    """Yield at least one block of test items, starting a new block when the next item would exceed `block_bytes`."""
    ids, texts, n_bytes = [], [], 0
    items_df = test_set.select(
        col("item_id").cast("string"), whole_text().cast("binary")
    ).distinct()
    for item_id, text in items_df.toLocalIterator():
        if texts and n_bytes + len(text) > block_bytes:
            yield _TokenizedTexts.of(
                pa.array(ids, pa.string()), pa.array(texts, pa.binary())
            )
            ids, texts, n_bytes = [], [], 0
        ids.append(item_id)
        texts.append(bytes(text))
        n_bytes += len(text) + len(item_id or "") + 1
    yield _TokenizedTexts.of(pa.array(ids, pa.string()), pa.array(texts, pa.binary()))


def _longest_matches_by_suffix(min_words: int, shard: _SuffixArrayShard) -> Columns:
    starts = shard.items.places
    lengths, positions = shard.index.longest_matches(shard.query, starts)
    is_match = lengths >= min_words
    item_indices, item_offsets = shard.items.locate(starts[is_match])
    doc_indices, doc_offsets = shard.documents.locate(positions[is_match])
    return (
        shard.items.ids.take(item_indices),
        item_offsets,
        lengths[is_match],
        shard.documents.ids.take(doc_indices),
        doc_offsets,
    )


def _matches_by_document(window: int, shard: _SuffixArrayShard) -> Columns:
    positions, lengths, starts = _maximal_matches(shard, window)
    doc_indices, doc_offsets = shard.documents.locate(positions)
    item_indices, item_offsets = shard.items.locate(starts)
    matches = pa.StructArray.from_arrays(
        [doc_offsets, lengths, shard.items.ids.take(item_indices), item_offsets],
        ["doc_offset", "length", "item_id", "item_offset"],
    )
    by_document = RaggedArray(
        matches, np.searchsorted(doc_indices, np.arange(len(shard.rows) + 1))
    )
    return (
        shard.rows["doc_id"],
        shard.rows["text_hash"],
        shard.documents.sizes,
        by_document.to_arrow(),
    )


def _maximal_matches(shard: _SuffixArrayShard, window: int) -> np.ndarray:
    """Return a (3, n) array of each maximal match's shard position, length and query start, sorted by position."""
    index = shard.index
    query = shard.query
    starts = shard.items.places
    min_lengths = np.repeat(np.minimum(shard.items.sizes, window), shard.items.sizes)
    is_match = index.longest_matches(query, starts)[0] >= min_lengths
    starts = starts[is_match]
    min_lengths = min_lengths[is_match]
    first_ranks, counts = index.occurrences(query, starts, min_lengths)

    match_batches = [np.zeros((3, 0), np.int64)]
    for batch_slice in bounded_slices(counts, len(index.words)):
        suffixes = batch_slice.start + parent_indices(counts[batch_slice])
        positions = index.order[
            concat_ranges(first_ranks[batch_slice], counts[batch_slice])
        ]
        # Skip occurrences whose preceding words also match: they are part of a match that starts earlier.
        is_start = index.words[positions - 1] != query[starts[suffixes] - 1]
        positions = positions[is_start]
        query_starts = starts[suffixes[is_start]]
        known_lengths = min_lengths[suffixes[is_start]]
        match_batches.append(
            np.array(
                [
                    positions,
                    index.common_lengths(
                        positions,
                        query,
                        query_starts,
                        known_lengths,
                        len(query) - query_starts,
                    ),
                    query_starts,
                ]
            )
        )
    matches = np.concatenate(match_batches, axis=1)
    return np.ascontiguousarray(matches[:, np.argsort(matches[0], kind="stable")])


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. `matches` must be sorted by document offset."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["doc_offset"] + match["length"])
        new_words = end - greatest(acc["end"], match["doc_offset"])
        return struct((acc["words"] + new_words).alias("words"), end.alias("end"))

    zero = lit(0).cast("bigint")
    return aggregate(
        matches, struct(zero.alias("words"), zero.alias("end")), merge_match
    )["words"]
