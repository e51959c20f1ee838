"""Exact Jaccard verification within candidate groups (the `neighbourhood` column) of any size.

Each group is split into blocks of bounded size. A block compares its documents on their full shingle
sets and emits one link per document rather than every matching pair. The most central document, the
anchor, is replicated to every block, so documents connected to it are already connected across blocks.
The remaining documents are unanchored (`is_stray`).

Any cross-block link that is still missing has an endpoint in each of these sets:

- `loose`: short texts, and unanchored documents that could match longer ones. One endpoint is always
  unanchored, and if it has many exclusive shingles (found in no other document), it can only match a short text.
- `core`: documents with few exclusive shingles, since these can only lower the similarity. This excludes
  documents that merely share a template.
- `rim`, unless both endpoints are unanchored: unanchored documents that are similar to the anchor, and anchored
  documents that share many non-anchor shingles. A second cluster of duplicates falls outside this set.

Only the cheapest of the three sets is then compared with all other documents, which loses no links. If that
set is `rim`, the unanchored documents outside it are deferred to another pass, with one of them as the anchor.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from shardwright.errors import InvalidRequest
from shardwright.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    parent_indices,
    connected_component_labels,
    run_start_mask,
)
from shardwright.llm.tasks import Columns, split_batches_by_bytes, map_groups
from shardwright.llm.texts import NOT_WHITESPACE, Texts, hash_shingles
from shardwright.llm.tiles import TILE_COLUMNS, into_tiles
from shardwright.operators.skew import salted_join

MAX_MATRIX_CELLS = 1 << 22
ROW_BATCH_SIZE = 128
# An extra pass replicates a text about as many times as comparing it against this many tile sides.
SIDES_PER_PASS = 2

_ROW_KEY_COLUMNS = ["neighbourhood", "row_key"]
_STATS_COLUMNS = ["n_words", "blocks", "degree", "is_stray"]
_COMPONENTS_SCHEMA = """neighbourhood bigint, row_key bigint, doc_id bigint, root bigint,
                size bigint, in_anchor bigint, degree bigint, is_stray boolean"""

MaterializeFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking two texts when the Jaccard similarity of their shingle sets is at least `threshold`.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. The three size limits bound how
    much data a task holds at once and do not affect the result. Blocks are small because they are compared
    all-pairs. Tile sides are large because fewer tiles mean less replication of each text.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_words: int = 1 << 19
    block_documents: int = 64
    tile_documents: int = 1024

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise InvalidRequest(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )

    def shingle_sets(self, strings: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes, along with its word count."""
        texts = Texts.of(strings).lower_ascii()
        word_hashes = texts.hashes(texts.runs(NOT_WHITESPACE))
        return (
            hash_shingles(word_hashes, self.shingle_words).distinct(),
            word_hashes.sizes,
        )

    def is_reached(self, intersection, union):
        """Check `intersection / union >= threshold` using integer arithmetic. Accepts arrays or columns."""
        threshold = Fraction(str(self.threshold))
        return intersection * threshold.denominator >= union * threshold.numerator

    def surplus(self, overlap: Column, size: Column) -> Column:
        """Return how far `overlap` exceeds what a set of `size` must contribute to a link, scaled to an integer.

        The surpluses of two linked sets sum to at least 0, however their intersection is split between them.
        """
        threshold = Fraction(str(self.threshold))
        return (
            overlap * (threshold.numerator + threshold.denominator)
            - size * threshold.numerator
        )


def find_verified_links(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    """Return links (`doc_id`, `root`) with the same connected components as each candidate group's similar pairs.

    `members` has the columns `neighbourhood`, `doc_id`, `n_words` and `centrality`.
    """
    members = members.withColumn("degree", lit(0))
    link_dfs = []
    while True:
        member_texts = materialize_fn(_with_texts(members, texts, similarity))
        block_components = materialize_fn(
            _connect_groups(_assign_blocks(member_texts), ["block"], similarity)
        )
        link_dfs.append(block_components)
        multi_block_df = member_texts.filter("blocks > 1")
        if multi_block_df.isEmpty():
            break
        candidates = materialize_fn(
            _find_cross_block_candidates(multi_block_df, block_components, similarity)
        )
        pending_df = materialize_fn(
            multi_block_df.join(
                _assign_comparison_roles(
                    materialize_fn(_with_endpoint_flags(candidates)), similarity
                ),
                _ROW_KEY_COLUMNS,
            )
        )
        link_dfs.append(
            materialize_fn(
                _connect_groups(_assign_tiles(pending_df), TILE_COLUMNS, similarity)
            )
        )
        deferred_df = pending_df.filter("is_deferred")
        if deferred_df.isEmpty():
            break
        members = deferred_df.select(members.columns).distinct()
        texts = deferred_df.select("doc_id", "text")
    return reduce(DataFrame.union, link_dfs).select("doc_id", "root")


def _with_texts(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Join each member to its text and to its group's anchor, block count and tile side count."""
    group_plans = members.groupBy("neighbourhood").agg(
        _blocks_needed(similarity, similarity.block_documents).alias("blocks"),
        _blocks_needed(similarity, similarity.tile_documents).alias("sides"),
        max_by("doc_id", struct("degree", "centrality", "doc_id")).alias("anchor"),
    )
    return (
        salted_join(members.drop("degree"), group_plans, ["neighbourhood"], "doc_id")
        .join(texts, "doc_id")
        .withColumn("row_key", xxhash64("doc_id", "text"))
        .dropDuplicates(["doc_id", "neighbourhood", "row_key"])
    )


def _blocks_needed(
    similarity: SimilarityConfig, documents: int, condition: str = "true"
) -> Column:
    """Build an aggregate for how many blocks the matching rows need, given the `documents` and word limits."""
    block_fraction = greatest(
        col("n_words") / similarity.block_words, lit(1 / documents)
    )
    return ceil(F.sum(when(expr(condition), block_fraction).otherwise(0)))


def _assign_blocks(member_texts: DataFrame) -> DataFrame:
    all_blocks = expr("sequence(0L, blocks - 1)")
    hashed_block = array(pmod("row_key", "blocks"))
    return member_texts.withColumn(
        "block",
        explode(when(expr("doc_id = anchor"), all_blocks).otherwise(hashed_block)),
    )


def _connect_groups(
    rows: DataFrame, keys: list[str], similarity: SimilarityConfig
) -> DataFrame:
    rows = rows.select("neighbourhood", *keys, "anchor", "row_key", "doc_id", "text")
    return map_groups(
        rows,
        ["neighbourhood", *keys],
        partial(_find_block_components, similarity),
        _COMPONENTS_SCHEMA,
    )


def _find_cross_block_candidates(
    multi_block_df: DataFrame, block_components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the rows that may have a cross-block link, with `_STATS_COLUMNS`, `is_core`, `loose` and `rim`.

    The last two are surplus bounds: an unanchored document can match another only if its `offer` is at least
    the other's `need`. `loose` credits it with all shared shingles, and `rim` only with those in the anchor.
    """
    non_anchor_shingles = map_groups(
        _assign_blocks(multi_block_df),
        ["neighbourhood", "block"],
        partial(_non_anchor_shingles, similarity),
        "neighbourhood bigint, part bigint, shingles array<struct<hash: bigint, row_key: bigint, sole: boolean>>",
    )
    schema = "neighbourhood bigint, row_key bigint, private bigint"
    exclusive_counts = map_groups(
        non_anchor_shingles,
        ["neighbourhood", "part"],
        _count_exclusive_shingles,
        schema,
    )
    stats_df = (
        multi_block_df.filter("doc_id != anchor")
        .select(*_ROW_KEY_COLUMNS, "n_words", "blocks", lit(0).alias("private"))
        .unionByName(exclusive_counts, allowMissingColumns=True)
        .unionByName(block_components, allowMissingColumns=True)
        .groupBy(_ROW_KEY_COLUMNS)
        .agg(
            F.sum("private").alias("private"),
            *[
                F.max(name).alias(name)
                for name in ("size", "in_anchor", *_STATS_COLUMNS)
            ],
        )
        .filter("private IS NOT NULL")
    )
    size, num_exclusive, anchor_overlap, is_unanchored = map(
        col, ("size", "private", "in_anchor", "is_stray")
    )

    def build_bound(offer_overlap: Column, need_overlap: Column) -> Column:
        max_surplus = similarity.surplus(offer_overlap, size)
        required_surplus = -similarity.surplus(need_overlap, size)
        return struct(
            when(is_unanchored, max_surplus).alias("offer"),
            required_surplus.alias("need"),
        )

    # At best, all non-exclusive shingles are shared. If the match has as many exclusive ones, they add to the union.
    return stats_df.filter(similarity.is_reached(size - num_exclusive, size)).select(
        *_ROW_KEY_COLUMNS,
        *_STATS_COLUMNS,
        similarity.is_reached(size - num_exclusive, size + num_exclusive).alias(
            "is_core"
        ),
        build_bound(size - num_exclusive, lit(0)).alias("loose"),
        build_bound(
            anchor_overlap, when(~is_unanchored, size - num_exclusive - anchor_overlap)
        ).alias("rim"),
    )


def _with_endpoint_flags(candidates: DataFrame) -> DataFrame:
    """Convert the bounds to `is_loose` and `is_rim` flags, set when `need < cutoff` or `offer >= cutoff`."""
    cutoffs = _choose_surplus_cutoff(candidates, "loose").join(
        _choose_surplus_cutoff(candidates, "rim"), "neighbourhood"
    )
    flag_exprs = [
        f"({bound}.need < {bound}_border OR {bound}.offer >= {bound}_border) IS TRUE AS is_{bound}"
        for bound in ("loose", "rim")
    ]
    joined_df = salted_join(candidates, cutoffs, ["neighbourhood"], "row_key")
    return joined_df.selectExpr(
        *_ROW_KEY_COLUMNS, *_STATS_COLUMNS, "is_core", *flag_exprs
    )


def _choose_surplus_cutoff(candidates: DataFrame, bound: str) -> DataFrame:
    """Choose the cutoff that flags the fewest endpoints in each group. Any cutoff gives a correct result.

    The window has one row per distinct surplus, so its size is bounded by the longest text, not the document count.
    """
    deltas_expr = f"stack(3, {-(2**62)}L, 0, {bound}.need + 1, 1, {bound}.offer + 1, -1) AS (border, step)"
    return (
        candidates.selectExpr("neighbourhood", deltas_expr)
        .filter("border IS NOT NULL")
        .groupBy("neighbourhood", "border")
        .agg(F.sum("step").alias("step"))
        .withColumn(
            "ends", expr("sum(step) OVER (PARTITION BY neighbourhood ORDER BY border)")
        )
        .groupBy("neighbourhood")
        .agg(min_by("border", struct("ends", "border")).alias(f"{bound}_border"))
    )


def _assign_comparison_roles(
    flagged_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the rows that still need comparing, marking the cheapest endpoint set as `is_first`.

    That set fills `first_sides` tile sides. Unanchored documents may be deferred to a later pass.

    A document's in-block degree times the block count estimates how many documents it would connect as an anchor,
    and hence how many passes the unanchored ones need. Passes cannot run in parallel, so their cost is squared.
    """
    is_deferrable = expr("is_stray AND NOT is_rim")
    estimated_degree = coalesce(
        avg(when(is_deferrable, col("degree"))), lit(0)
    ) * F.max("blocks")
    estimated_passes = greatest(
        count_if(is_deferrable) / (1 + estimated_degree), lit(1)
    )
    extra_costs = {"loose": 0, "core": 0, "rim": SIDES_PER_PASS * estimated_passes**2}

    def build_plan(kind: str) -> Column:
        num_sides = _blocks_needed(similarity, similarity.tile_documents, f"is_{kind}")
        cost = (num_sides + extra_costs[kind]).cast("double")
        return struct(
            cost.alias("cost"), lit(kind).alias("kind"), num_sides.alias("first_sides")
        )

    group_plans = flagged_df.groupBy("neighbourhood").agg(
        least(*map(build_plan, extra_costs)).alias("plan")
    )
    roles = salted_join(flagged_df, group_plans, ["neighbourhood"], "row_key").select(
        *_ROW_KEY_COLUMNS,
        "degree",
        "plan.first_sides",
        expr(
            "CASE plan.kind WHEN 'loose' THEN is_loose WHEN 'core' THEN is_core ELSE is_rim END AS is_first"
        ),
        (is_deferrable & (col("plan.kind") == "rim")).alias("is_deferred"),
    )
    return roles.filter("first_sides > 0 OR is_deferred")


def _assign_tiles(pending_df: DataFrame) -> DataFrame:
    """Assign tiles so that `is_first` rows are compared with each other and with all remaining rows."""
    is_first = col("is_first")
    first_sides = col("first_sides")
    return into_tiles(
        pending_df.filter(first_sides > 0),
        block=when(is_first, pmod("row_key", first_sides)).otherwise(
            first_sides + pmod("row_key", "sides")
        ),
        partners=when(is_first, first_sides + col("sides")).otherwise(first_sides),
    )


def _block_shingle_sets(
    rows: pa.Table, similarity: SimilarityConfig
) -> tuple[RaggedArray, np.ndarray]:
    """Return the shingle sets of a block's documents and a mask of the anchor rows."""
    chunks = [
        similarity.shingle_sets(batch["text"])[0]
        for batch in split_batches_by_bytes(rows.to_batches())
    ]
    values, sizes = (
        np.concatenate(arrays)
        for arrays in zip(*[(chunk.values, chunk.sizes) for chunk in chunks])
    )
    return (
        RaggedArray(values, sizes_to_offsets(sizes)),
        rows["doc_id"].to_numpy() == rows["anchor"].to_numpy(),
    )


def _find_block_components(similarity: SimilarityConfig, rows: pa.Table) -> Columns:
    """Label each document with the smallest id in its connected component within the block, and its `degree`."""
    shingle_sets, is_anchor = _block_shingle_sets(rows, similarity)
    intersections = _intersection_sizes(shingle_sets)
    sizes = shingle_sets.sizes
    roots = rows["doc_id"].to_numpy()
    degrees = np.zeros_like(sizes)
    for start in range(0, len(sizes), ROW_BATCH_SIZE):
        batch = slice(start, start + ROW_BATCH_SIZE)
        overlap = intersections[batch].astype(np.int64)
        is_linked = similarity.is_reached(overlap, sizes[batch, None] + sizes - overlap)
        left, right = np.nonzero(is_linked)
        roots, degrees[batch] = connected_component_labels(
            roots, start + left, right
        ), is_linked.sum(axis=1)
    # If several texts share the anchor's id, break ties by row key so that every block uses the same one.
    anchor_overlap = intersections[
        np.lexsort((rows["row_key"].to_numpy(), ~is_anchor))[0]
    ]
    is_unanchored = ~np.isin(roots, roots[is_anchor])
    return (
        rows["neighbourhood"],
        rows["row_key"],
        rows["doc_id"],
        roots,
        sizes,
        anchor_overlap,
        degrees,
        is_unanchored,
    )


def _intersection_sizes(shingle_sets: RaggedArray) -> np.ndarray:
    """Compute pairwise intersection sizes as the incidence matrix times its transpose, with the diagonal zeroed."""
    order = np.argsort(shingle_sets.values)
    num_sets = len(shingle_sets.sizes)
    is_run_start = run_start_mask(shingle_sets.values[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = parent_indices(shingle_sets.sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    intersections = np.zeros((num_sets, num_sets), np.int32)
    chunk_width = max(1, MAX_MATRIX_CELLS // num_sets)
    for start in range(0, columns.max(initial=-1) + 1, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros((num_sets, columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(intersections, 0)
    return intersections


def _non_anchor_shingles(similarity: SimilarityConfig, rows: pa.Table) -> Columns:
    """Return a block's distinct shingles that are not in the anchor, split into hash partitions of bounded size.

    Each shingle carries the row key of a document containing it, and whether that is the only one in the block.
    """
    shingle_sets, is_anchor = _block_shingle_sets(rows, similarity)
    row_indices = parent_indices(shingle_sets.sizes)
    hashes, first_indices, counts = np.unique(
        shingle_sets.values.view(np.int64), return_index=True, return_counts=True
    )
    partition_ids = hashes % rows["sides"][0].as_py()
    non_anchor = np.flatnonzero(
        ~np.isin(hashes, shingle_sets.values.view(np.int64)[is_anchor[row_indices]])
    )
    non_anchor = non_anchor[np.argsort(partition_ids[non_anchor])]
    source_rows = row_indices[first_indices[non_anchor]]
    starts = np.flatnonzero(run_start_mask(partition_ids[non_anchor]))
    fields = (
        hashes[non_anchor],
        rows["row_key"].to_numpy()[source_rows],
        counts[non_anchor] == 1,
    )
    by_partition = RaggedArray(
        pa.StructArray.from_arrays(fields, ["hash", "row_key", "sole"]),
        np.append(starts, len(non_anchor)),
    )
    return (
        pa.repeat(rows["neighbourhood"][0], len(starts)),
        partition_ids[non_anchor][starts],
        by_partition.to_arrow(),
    )


def _count_exclusive_shingles(part: pa.Table) -> Columns:
    """Count, per document, the shingles in one hash partition that occur in no other document."""
    hashes, row_keys, is_unique_in_block = map(
        np.asarray, part["shingles"].combine_chunks().flatten().flatten()
    )
    _, first_indices, counts = np.unique(hashes, return_index=True, return_counts=True)
    row_keys, counts = np.unique(
        row_keys[first_indices[(counts == 1) & is_unique_in_block[first_indices]]],
        return_counts=True,
    )
    return pa.repeat(part["neighbourhood"][0], len(row_keys)), row_keys, counts
