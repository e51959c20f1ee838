"""Language identification using a byte-level convolutional network over the full text.

Each text is split into fixed-length windows that cover all of it. The network classifies the windows
in batches, and their probabilities are averaged, weighted by each window's byte count.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    octet_length,
    sequence,
    substring,
    transform,
    xxhash64,
)

from shardwright.errors import InvalidRequest
from shardwright.llm.arrays import parent_indices, concat_ranges
from shardwright.llm.convnet import PADDING_BYTE, ByteConvNet
from shardwright.llm.tasks import select_id_and_text, map_blocks, whole_text
from shardwright.llm.texts import Texts, byte_set
from shardwright.sources.literals import create_local_df

UNDETERMINED = "und"
WINDOW_BYTES = 128
WINDOWS_PER_TEXT = 8
MAX_TRAINING_WINDOWS = 24_000
TRAINING_STEPS = 700
LETTER = r"\p{L}"

_DIGITS_AND_PUNCTUATION = (string.digits + string.punctuation.replace("'", "")).encode()


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: ByteConvNet | None

    def predict(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its probability."""
        predictions = np.full(len(strings), UNDETERMINED, object)
        scores = np.zeros(len(strings))
        if self.network is not None:
            valid_indices = np.flatnonzero(
                pc.match_substring_regex(strings, LETTER).fill_null(False)
            )
            windows, text_indices, weights = _split_into_windows(
                Texts.of(strings.take(valid_indices))
            )
            weighted_probs = self.network.probabilities(windows) * weights[:, None]
            text_probs = np.array(
                [
                    np.bincount(text_indices, probs, len(valid_indices))
                    for probs in weighted_probs.T
                ]
            )
            predictions[valid_indices] = np.array(self.languages, object)[
                text_probs.argmax(axis=0)
            ]
            scores[valid_indices] = np.minimum(text_probs.max(axis=0), 1)
        return predictions, scores


def train_language_model(
    training_df: DataFrame,
    max_windows: int = MAX_TRAINING_WINDOWS,
    steps: int = TRAINING_STEPS,
    seed: int = 1,
) -> LanguageModel:
    """Train a language classifier using only the `text` and `lang` columns.

    The network is fitted on a stratified sample of at most `max_windows` windows, with an equal number
    for each language that has enough. Windows are sampled by hash from across each text, so the model is
    independent of row order and partitioning. Rows with a null language or no letters are skipped, and
    duplicate texts count once. If no rows remain, the model predicts `und` for every text.
    """
    valid_df = training_df.select(
        col("lang").cast("string"), whole_text().alias("text")
    )
    valid_df = valid_df.filter(isnotnull("lang") & col("text").rlike(LETTER))
    sample = _sample_windows(valid_df, max_windows, seed).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("draw", "ascending")])
    if not len(sample):
        return LanguageModel([], None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteConvNet(len(languages), rng)
    windows, row_indices, _ = _split_into_windows(Texts.of(sample["window"]))
    network.fit(windows, labels[row_indices], rng, steps)
    return LanguageModel(languages.tolist(), network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` (0 to 1) for each input row, based only on its full `text`.

    Null texts and texts with no letters get `und` with a score of 0. Ties between languages are broken
    alphabetically. Null and duplicate ids pass through, extra columns are ignored, and empty input
    produces empty output.
    """
    return map_blocks(
        select_id_and_text(documents),
        lambda block: (block["doc_id"], *model.predict(block["text"])),
        "doc_id bigint, lang_pred string, score double",
    )


def _normalize_texts(texts: Texts) -> Texts:
    """Lowercase A-Z and strip the digits and punctuation common to all languages."""
    removed_positions = np.flatnonzero(texts.mask(byte_set(_DIGITS_AND_PUNCTUATION)))
    offsets = texts.offsets - np.searchsorted(removed_positions, texts.offsets)
    return Texts(texts.raw.lower().translate(None, _DIGITS_AND_PUNCTUATION), offsets)


def _split_into_windows(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the padded windows, each window's source text index, and the fraction of that text it covers."""
    texts = _normalize_texts(texts)
    window_counts = -(-texts.sizes // WINDOW_BYTES)
    text_indices = parent_indices(window_counts)
    starts = texts.offsets[text_indices] + WINDOW_BYTES * concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    lengths = np.minimum(texts.offsets[text_indices + 1] - starts, WINDOW_BYTES)
    padded_bytes = np.frombuffer(texts.raw + bytes(WINDOW_BYTES), np.uint8)
    windows = sliding_window_view(padded_bytes, WINDOW_BYTES)[starts]
    windows[np.arange(WINDOW_BYTES) >= lengths[:, None]] = PADDING_BYTE
    return windows, text_indices, lengths / texts.sizes[text_indices]


def _sample_windows(texts: DataFrame, max_windows: int, seed: int) -> DataFrame:
    """Sample the lowest-hashing windows of each language, returning `lang`, `window` and the scaled hash `draw`."""
    num_bytes = octet_length("text")
    num_windows = least(ceil(num_bytes / WINDOW_BYTES), lit(WINDOWS_PER_TEXT))
    # Deduplicate before counting so that a heavily duplicated text cannot skew the sampling rate.
    distinct_texts = texts.select(
        "lang", xxhash64("text"), num_windows.alias("offered")
    ).distinct()
    window_totals = (
        distinct_texts.groupBy("lang").sum("offered").limit(max_windows + 1).collect()
    )
    if len(window_totals) > max_windows:
        raise InvalidRequest(
            f"there are more languages than the {max_windows} training windows"
        )
    quota = max_windows // max(len(window_totals), 1)
    # Sample about twice the quota before the shuffle, so only a bounded number of windows is ranked.
    sampling_rates = [(lang, 2 * quota / total) for lang, total in window_totals]
    sampling_rates = create_local_df(
        texts.sparkSession, sampling_rates, "lang string, chance double"
    )

    def extract_window(index):
        start = floor(index * num_bytes / num_windows).cast("int") + 1
        return substring(col("text"), start, WINDOW_BYTES)

    windows = transform(
        sequence(lit(0).cast("bigint"), num_windows - 1), extract_window
    )
    return (
        texts.withColumn("text", col("text").cast("binary"))
        .select("lang", explode(windows).alias("window"))
        .withColumn("draw", xxhash64("window", lit(seed)) / 2.0**64 + 0.5)
        .join(broadcast(sampling_rates), "lang")
        .filter((col("draw") <= col("chance")) & whole_text("window").rlike(LETTER))
        .distinct()
        .withColumn(
            "place", expr("row_number() OVER (PARTITION BY lang ORDER BY draw)")
        )
        .filter(col("place") <= quota)
        .select("lang", "window", "draw")
    )
