"""Per-field and per-section token counts that sum to the document's token count.

Encoding each section separately produces different tokens from those a model will see. Instead, each
document is encoded once and its tokens are interval-joined to its sections on character spans.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    greatest,
    lit,
    split,
    struct,
    transform,
)

from shardwright.errors import InvalidRequest
from shardwright.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from shardwright.llm.tasks import Columns, map_blocks, whole_text
from shardwright.llm.texts import Texts
from shardwright.llm.tokenizer import TokenizerFile

AttributionRule = Literal["largest_overlap", "first", "last"]

_SECTION_FIELDS = ["name", "start", "end", "n_tokens", "n_crossing"]
_COUNTS_SCHEMA = """doc_id bigint, n_tokens bigint, n_crossing bigint, n_unassigned bigint,
             sections array<struct<name: string, start: bigint, end: bigint, n_tokens: bigint, n_crossing: bigint>>"""


def sentence_sections(text_column: str = "text") -> Column:
    """Return one section per sentence or line, including its trailing space or line break."""
    sentences = split(whole_text(text_column), r"(?<=[.!?] |\n)(?!\z)")
    return transform(
        sentences, lambda sentence: _make_section(lit("sentence"), F.length(sentence))
    )


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Return `doc_id`, `fields` concatenated as `text`, and their `sections`. Null fields are treated as empty."""
    gap = _make_section(lit(None), lit(len(separator)))
    sections = [
        section
        for name in fields
        for section in (gap, _make_section(lit(name), F.length(whole_text(name))))
    ]
    text = concat_ws(separator, *map(whole_text, fields))
    return df.select(
        "doc_id", text.alias("text"), array(*sections[1:]).alias("sections")
    )


def attribute_tokens(
    documents: DataFrame,
    sections: Column,
    tokenizer: TokenizerFile,
    rule: AttributionRule = "largest_overlap",
) -> DataFrame:
    """Count the tokens in each `text`, in total and per section.

    `sections` is an array of (`name`, `length` in characters) describing consecutive spans from the start
    of the text. Unnamed entries are gaps. A token that overlaps several sections is counted once, in the
    section chosen by `rule`: the one with the largest overlap (earliest on a tie), the first or the last.

    Returns one row per input row: `doc_id`, `n_tokens`, `n_crossing` (tokens in several sections),
    `n_unassigned` (tokens in none) and `sections`, each with its name, span and two counts. The
    sections' `n_tokens` plus `n_unassigned` sum to the document's `n_tokens`.

    Null texts and arrays are treated as empty, null or negative lengths count as 0, and sections are
    clipped to the end of the text. Null and duplicate ids pass through, extra columns are ignored, and
    empty input produces empty output.
    """
    if rule not in get_args(AttributionRule):
        raise InvalidRequest(
            f"the rule must be one of {get_args(AttributionRule)}, not {rule!r}"
        )
    layout = transform(
        sections,
        lambda section: _make_section(
            section["name"], greatest(section["length"], lit(0))
        ),
    )
    input_df = documents.select(
        col("doc_id").cast("bigint"), whole_text().alias("text"), layout.alias("layout")
    )
    return map_blocks(
        input_df, partial(_count_block_tokens, tokenizer, rule), _COUNTS_SCHEMA
    )


def _make_section(name: Column, length: Column) -> Column:
    return struct(
        name.cast("string").alias("name"), length.cast("bigint").alias("length")
    )


def _count_block_tokens(
    tokenizer: TokenizerFile, rule: AttributionRule, block: pa.RecordBatch
) -> Columns:
    tokens = tokenizer.encoder(with_spans=True).character_spans(Texts.of(block["text"]))
    text_lengths = pc.utf8_length(block["text"]).to_numpy()
    names, sections = _section_spans(block["layout"], text_lengths)

    def to_block_spans(spans: RaggedArray) -> np.ndarray:
        return (
            spans.values
            + np.repeat(sizes_to_offsets(text_lengths + 1)[:-1], spans.sizes)[:, None]
        )

    assignments, n_overlaps = _interval_join(
        to_block_spans(tokens), to_block_spans(sections), rule
    )
    section_counts = [
        np.bincount(assignments[n_overlaps >= threshold], minlength=len(names))
        for threshold in (1, 2)
    ]
    doc_counts = [
        np.diff(np.searchsorted(np.flatnonzero(mask), tokens.offsets))
        for mask in (n_overlaps > 1, n_overlaps == 0)
    ]
    section_structs = pa.StructArray.from_arrays(
        [names, *sections.values.T, *section_counts], _SECTION_FIELDS
    )
    return (
        block["doc_id"],
        tokens.sizes,
        *doc_counts,
        RaggedArray(section_structs, sections.offsets).to_arrow(),
    )


def _section_spans(
    layout: pa.ListArray, text_lengths: np.ndarray
) -> tuple[pa.Array, RaggedArray]:
    """Return the section names and, for each text, the sections' (start, end) spans."""
    entries = layout.flatten()
    sizes = layout.value_lengths().fill_null(0).to_numpy()
    bounds = sizes_to_offsets(entries.field("length").to_numpy())
    text_indices = parent_indices(sizes)
    spans = (
        np.column_stack([bounds[:-1], bounds[1:]])
        - bounds[sizes_to_offsets(sizes)[text_indices], None]
    )
    named_indices = np.flatnonzero(
        entries.field("name").is_valid().to_numpy(zero_copy_only=False)
    )
    spans = np.minimum(spans, text_lengths[text_indices, None])[named_indices]
    return entries.field("name").take(named_indices), RaggedArray(
        spans, np.searchsorted(named_indices, sizes_to_offsets(sizes))
    )


def _interval_join(
    tokens: np.ndarray, sections: np.ndarray, rule: AttributionRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's assigned section and how many sections it overlaps. Sections must be sorted and disjoint."""
    non_empty = np.flatnonzero(sections[:, 1] > sections[:, 0])
    section_starts = sections[non_empty, 0]
    section_ends = sections[non_empty, 1]
    starts = tokens[:, 0]
    ends = np.maximum(tokens[:, 1], tokens[:, 0] + 1)
    assignments = np.searchsorted(section_ends, starts, "right")
    n_overlaps = np.searchsorted(section_starts, ends) - assignments

    crossing = np.flatnonzero(n_overlaps > 1)
    if rule == "last":
        assignments[crossing] += n_overlaps[crossing] - 1
    elif rule == "largest_overlap":
        token_idx = np.repeat(crossing, n_overlaps[crossing])
        section_idx = concat_ranges(assignments[crossing], n_overlaps[crossing])
        overlap = np.minimum(ends[token_idx], section_ends[section_idx]) - np.maximum(
            starts[token_idx], section_starts[section_idx]
        )
        assignments[crossing] = section_idx[
            np.lexsort((section_idx, -overlap, token_idx))
        ][run_start_mask(token_idx)]
    return np.append(non_empty, 0)[assignments], n_overlaps
