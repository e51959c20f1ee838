"""Secret detection and redaction.

High-recall patterns generate candidates. A random forest trained on labelled findings then filters out
false positives using each candidate's length, character transitions, dictionary coverage, path and
neighbouring words. Scanning takes a single pass over the texts and does not shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from shardwright.errors import InvalidRequest
from shardwright.llm.forest import Forest
from shardwright.llm.secret_features import (
    FEATURES,
    RULES,
    FeatureExtractor,
    find_candidates,
    extract_context,
)
from shardwright.llm.tasks import Columns, map_partitions, make_text_udf, whole_text
from shardwright.llm.tokenizer import TokenizerFile
from shardwright.runtime import materialize

MIN_SCORE = 0.5
MASK = "[REDACTED]"

_FINDING_COLUMNS = ("path", "before", "value", "after")
_SCAN_SCHEMA = """struct<n_candidates: int, redacted: string,
                  findings: array<struct<start: int, end: int, rule: string, score: double>>>"""


@dataclass(frozen=True)
class SecretModel:
    dictionary: tuple[str, ...]
    forest: Forest


def extract_vocabulary_words(tokenizer: TokenizerFile) -> list[str]:
    """Return the whole words of at least four letters from a vocabulary that uses end-of-word markers."""
    return sorted(
        match[1]
        for token in tokenizer.vocabulary()
        if (match := re.fullmatch("([a-z]{4,})</w>", token))
    )


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str],
    n_trees: int = 40,
    max_depth: int = 10,
    seed: int = 1,
) -> SecretModel:
    """Train the model on all labelled findings: `path`, `before`, `value`, `after` and the label `is_secret`.

    Null strings are treated as empty and unlabelled findings are skipped. Raises `InvalidRequest` if none remain.
    """
    dictionary = tuple(dictionary)

    def extract_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for batch in batches:
            rows = zip(*[batch[name].to_pylist() for name in _FINDING_COLUMNS])
            yield list(_extract_features(dictionary, list(rows))), batch["label"]

    labelled_df = findings.filter("is_secret IS NOT NULL").select(
        *[whole_text(name).alias(name) for name in _FINDING_COLUMNS],
        col("is_secret").cast("double").alias("label"),
    )
    training_df = materialize(
        map_partitions(
            labelled_df,
            extract_partition_features,
            "features array<double>, label double",
        )
    )
    if training_df.isEmpty():
        raise InvalidRequest("there are no labelled findings to train on")
    return SecretModel(dictionary, Forest.train(training_df, n_trees, max_depth, seed))


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    path: str | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Scan each document's full `text` for secrets. `path` optionally names the column holding its source path.

    Returns one row per input row: `doc_id`, `n_candidates`, `n_secrets`, the `findings` that score at least
    `min_score` (character span, rule and score) and `redacted`, the text with those findings masked.
    Null text has no findings and stays null, and a null path is treated as empty. Null and duplicate ids
    are preserved, other columns are ignored, and empty input produces empty output.
    """
    scanned_df = documents.select(
        "doc_id", "text", _scan_column(documents, model, path, min_score).alias("scan")
    )
    return scanned_df.selectExpr(
        "doc_id",
        "scan.n_candidates",
        "size(scan.findings) AS n_secrets",
        "scan.findings",
        "coalesce(scan.redacted, text) AS redacted",
    )


def redact_secrets(
    documents: DataFrame,
    model: SecretModel,
    path: str | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Mask the secrets that `scan_secrets` detects in `text`, preserving all rows and columns."""
    return documents.withColumn(
        "text",
        coalesce(_scan_column(documents, model, path, min_score)["redacted"], "text"),
    )


_get_feature_extractor = lru_cache(maxsize=1)(FeatureExtractor)


def _extract_features(
    dictionary: tuple[str, ...], findings: list[tuple[str, str, str, str]]
) -> np.ndarray:
    extract = _get_feature_extractor(dictionary).describe
    return np.array([extract(*finding) for finding in findings], float).reshape(
        -1, len(FEATURES)
    )


def _scan_column(
    documents: DataFrame, model: SecretModel, path: str | None, min_score: float
) -> Column:
    """Build the scan result column. `redacted` is null for clean texts, to avoid sending them back to the JVM."""

    def scan_block(strings: pa.Array, paths: pa.Array) -> list[tuple]:
        # Prefilter with Arrow's regex engine, which skips texts without candidates much faster than Python.
        row_indices = np.flatnonzero(
            pc.match_substring_regex(strings, "|".join(RULES.values()))
        ).tolist()
        texts = dict(
            zip(
                row_indices, strings.take(pa.array(row_indices, pa.int64())).to_pylist()
            )
        )
        candidates = {row: find_candidates(text) for row, text in texts.items()}
        contexts = [
            (paths[row].as_py(), *extract_context(texts[row], candidate))
            for row in row_indices
            for candidate in candidates[row]
        ]
        scores = iter(
            model.forest.probability(
                _extract_features(model.dictionary, contexts)
            ).tolist()
        )

        results = [(0, None, [])] * len(strings)
        for row in row_indices:
            findings = [
                (*candidate, score)
                for candidate, score in zip(candidates[row], scores)
                if score >= min_score
            ]
            results[row] = (
                len(candidates[row]),
                _mask_findings(texts[row], findings) if findings else None,
                findings,
            )
        return results

    return make_text_udf(documents.sparkSession, scan_block, _SCAN_SCHEMA)(
        whole_text(), whole_text(path) if path else lit("")
    )


def _mask_findings(text: str, findings: list[tuple]) -> str:
    starts, ends, *_ = zip(*findings)
    return MASK.join(
        text[start:end] for start, end in zip((0, *ends), (*starts, len(text)))
    )
