"""Document quality scoring using regularised quadratic discriminant analysis (QDA) on text statistics.

High-quality prose clusters tightly in feature space, while low-quality text deviates in many directions:
all caps, symbols, menus, repetition. A narrow density for the former and a wide one for the latter fit
better than a linear decision boundary. The model is fitted on all labelled rows using Spark aggregations.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shardwright.errors import InvalidRequest
from shardwright.llm.arrays import RaggedArray, run_start_mask
from shardwright.llm.discriminant import QuadraticDiscriminant
from shardwright.llm.tasks import (
    Columns,
    select_id_and_text,
    map_blocks,
    map_partitions,
    make_text_udf,
    whole_text,
)
from shardwright.llm.texts import NOT_WHITESPACE, Texts, byte_set, hash_shingles

MIN_SCORE = 0.3
POOLING = 0.3
SHRINKAGE = 0.1
# Additive smoothing: count this many extra typical words per text, so a single word cannot produce an extreme rate.
PRIOR_WORDS = 4
BYTES_PER_WORD = 6

# Line breaks and common punctuation are excluded because they vary between extractors, even for high-quality text.
STATISTICS = (
    "words",
    "word_length",
    "short_words",
    "capitals",
    "symbols",
    "doubled_words",
    "repeated_phrases",
)

_CAPITALS = byte_set(string.ascii_uppercase.encode())
_PUNCTUATION = b".,;:?'\"()-"
_SYMBOLS = byte_set(set(string.punctuation.encode()) - set(_PUNCTUATION))


def compute_text_statistics(strings: pa.Array) -> np.ndarray:
    """Compute `STATISTICS` over each full text. Sizes are log-transformed and per-word rates are square-rooted."""
    texts = Texts.of(strings)
    spans = texts.runs(NOT_WHITESPACE)
    word_hashes = texts.hashes(spans)
    shingles = hash_shingles(word_hashes, 3)
    smoothed_word_counts = word_hashes.sizes + PRIOR_WORDS
    repeats_previous = ~run_start_mask(word_hashes.values)
    repeats_previous[word_hashes.offsets[:-1][word_hashes.sizes > 0]] = False

    def count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    def smoothed_rate(counts: np.ndarray, prior_rate: float = 0) -> np.ndarray:
        return np.sqrt((counts + prior_rate * PRIOR_WORDS) / smoothed_word_counts)

    columns = {
        "words": np.log(smoothed_word_counts),
        "word_length": np.log(
            (texts.sizes + BYTES_PER_WORD * PRIOR_WORDS) / smoothed_word_counts
        ),
        "short_words": smoothed_rate(
            count_per_text(spans.ends - spans.starts <= 3, word_hashes.offsets), 0.4
        ),
        "capitals": smoothed_rate(count_per_text(texts.mask(_CAPITALS), texts.offsets)),
        "symbols": smoothed_rate(count_per_text(texts.mask(_SYMBOLS), texts.offsets)),
        "doubled_words": smoothed_rate(
            count_per_text(repeats_previous, word_hashes.offsets)
        ),
        "repeated_phrases": smoothed_rate(shingles.sizes - shingles.distinct().sizes),
    }
    return np.column_stack([columns[name] for name in STATISTICS])


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and a `statistics` array per row. Null text is treated as empty; other columns are ignored."""

    def compute_block_statistics(block: pa.RecordBatch) -> Columns:
        offsets = np.arange(len(block) + 1) * len(STATISTICS)
        return (
            block["doc_id"],
            RaggedArray(
                compute_text_statistics(block["text"]).ravel(), offsets
            ).to_arrow(),
        )

    return map_blocks(
        select_id_and_text(documents),
        compute_block_statistics,
        "doc_id bigint, statistics array<double>",
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> QuadraticDiscriminant:
    """Fit the model on all `compute_document_statistics` rows whose `quality` in `labels` is 0 or 1.

    Labels with a null id or any other value are skipped, and duplicate labels count once. If either class
    is empty, every document gets the same score: the smoothed fraction of positive labels (0.5 with no labels).
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise InvalidRequest("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    valid_labels = (
        labels.select("doc_id", col("quality").cast("int"))
        .filter("quality IN (0, 1)")
        .distinct()
    )
    factors = ["1D", *[f"statistics[{index}]" for index in range(len(STATISTICS))]]
    moment_exprs = [
        expr(f"sum({left} * {right})") for left in factors for right in factors
    ]
    moments = np.zeros((2, len(factors), len(factors)))
    for label, *sums in (
        statistics.join(valid_labels, "doc_id")
        .groupBy("quality")
        .agg(*moment_exprs)
        .collect()
    ):
        moments[label].flat = sums
    return QuadraticDiscriminant.from_moments(moments, pooling, shrinkage)


def score_quality(statistics: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """Return `doc_id` and `score`, the probability of high quality, for each `compute_document_statistics` row.

    Empty texts are also scored. Null and duplicate ids are preserved, and empty input produces empty output.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            features = (
                batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
            )
            yield batch["doc_id"], model.probability(features)

    return map_partitions(statistics, score_partition, "doc_id bigint, score double")


def drop_low_quality(
    documents: DataFrame, model: QuadraticDiscriminant, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose text scores at least `min_score`. Preserves all columns and does not shuffle."""
    score_udf = make_text_udf(
        documents.sparkSession,
        lambda texts: model.probability(compute_text_statistics(texts)),
        "double",
    )
    return documents.filter(score_udf(whole_text()) >= min_score)
