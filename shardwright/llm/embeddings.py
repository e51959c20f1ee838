"""Near-duplicate vector detection by collision counting over sorted random projections.

Candidate generation follows Huang et al., "Query-Aware Locality-Sensitive Hashing" (VLDB 2015).
Vectors are sorted along each of many random projections. A vector collides with a query on a
projection if it falls in a window centred on the query. The window width and the minimum collision
count for a candidate are derived from the cosine threshold and the target recall.
Candidates are then verified in double precision, so there are no false positives.

A window contains a fixed fraction of all vectors, so collision counting alone would be quadratic.
Each label is therefore first partitioned into cells by random hyperplanes, repeated enough times to
reach the target recall. A cell that is still too large for one task is compared tile by tile. Tasks
return counts and one link per vector, never the full set of pairs.

Hyperplanes cannot split a large group of duplicates, which causes skew. Identical vectors are therefore
deduplicated, and near-identical ones form `cliques`, whose members are only compared with non-members.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    concat_ws,
    exists,
    expr,
    first,
    forall,
    isnotnull,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from shardwright.errors import InvalidRequest
from shardwright.llm.arrays import connected_component_labels
from shardwright.llm.cliques import NO_CLIQUE, assign_cliques, find_centres
from shardwright.llm.tasks import (
    Columns,
    map_groups,
    map_partitions,
    split_batches_by_size,
)
from shardwright.llm.tiles import TILE_COLUMNS, into_tiles
from shardwright.operators.components import connected_components
from shardwright.operators.skew import salted_join
from shardwright.runtime import materialize, scratch_tables

# Window half-width, as a multiple of the distance between two unit vectors at the threshold.
WINDOW_RADIUS = 1.5
MAX_CELL_BITS = 40
QUERY_BATCH_SIZE = 128
COMPONENTS_PER_BATCH = 1 << 20
# Smaller groups of sampled vectors may be close by chance.
MIN_CLIQUE_SAMPLES = 3

_BLOCKING_KEY = ["label", "dimension"]
_CELL_KEY = [*_BLOCKING_KEY, "repetition", "cell"]


@dataclass(frozen=True)
class CollisionCounting:
    """LSH parameters. A pair at `threshold` is found with probability at least `recall`, higher for closer pairs.

    Each task holds two blocks of `block_vectors` vectors. Centres of cliques large enough to fill a block
    are estimated from a sample of about `centre_sample` vectors. Missing a clique does not lose any links.
    """

    threshold: float = 0.93
    recall: float = 0.9999
    projections: int = 64
    block_vectors: int = 2048
    seed: int = 1
    centre_sample: int = 2048

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise InvalidRequest(
                "the threshold and the recall must lie between 0 and 1"
            )

    @property
    def radius(self) -> float:
        return WINDOW_RADIUS * math.sqrt(2 - 2 * self.threshold)

    @property
    def allowed_misses(self) -> float:
        """The false negative budget per stage: cell partitioning and collision counting each get half."""
        return (1 - self.recall) / 2

    @property
    def min_collisions(self) -> int:
        """The largest cutoff whose binomial miss probability for a pair at the threshold is within `allowed_misses`."""
        p_hit = math.erf(WINDOW_RADIUS / math.sqrt(2))
        n = self.projections
        pmf = (
            math.comb(n, count) * p_hit**count * (1 - p_hit) ** (n - count)
            for count in range(n)
        )
        return sum(cdf <= self.allowed_misses for cdf in accumulate(pmf))

    def repetitions(self, bits: int) -> int:
        """Return how many partitionings by `bits` hyperplanes a pair at the threshold needs to reliably share a cell."""
        p_same_cell = (1 - math.acos(self.threshold) / math.pi) ** bits
        return (
            math.ceil(math.log(self.allowed_misses) / math.log1p(-p_same_cell))
            if bits
            else 1
        )

    def cell_bits(self, n_vectors: int) -> int:
        """Return the number of hyperplanes that minimises the shuffled copies of each vector."""

        def estimate_replication(bits: int) -> int:
            return self.repetitions(bits) * math.ceil(
                n_vectors / 2**bits / self.block_vectors
            )

        return min(range(MAX_CELL_BITS + 1), key=estimate_replication)

    def cells(self, unit_vectors: np.ndarray, bits: int, repetition: int) -> np.ndarray:
        sign_bits = (
            unit_vectors
            @ _random_projections(
                self.seed, 1 + repetition, unit_vectors.shape[1], bits
            )
            > 0
        )
        return sign_bits @ (1 << np.arange(bits))

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Project the vectors onto random directions, returning one row per projection."""
        return (
            unit_vectors
            @ _random_projections(self.seed, 0, unit_vectors.shape[1], self.projections)
        ).T


def find_near_duplicate_vectors(
    vectors: DataFrame, method: CollisionCounting = CollisionCounting()
) -> DataFrame:
    """Link (`vec_id`, `embedding`, `label`) rows with the same label and cosine similarity at or above the threshold.

    Returns one row per input row: `vec_id`, `n_links` (the number of other rows directly linked to it),
    `component_id` (the smallest id in its connected component) and `kept` (whether that id is its own).

    A row has no links if its id, label or vector is null, or if the vector is empty, zero or contains
    a null or non-finite value. Vectors of different dimensions are not compared. Duplicate rows are
    linked to each other, and rows with the same id share a component. Extra columns are ignored, and
    empty input returns an empty DataFrame.
    """
    embedding = col("embedding")
    is_valid = (
        isnotnull("vec_id")
        & isnotnull("label")
        & forall(embedding, lambda value: F.abs(value) < math.inf)
        & exists(embedding, lambda value: value != 0)
    )
    digest = concat_ws(
        ":", *[F.hex(xxhash64(lit(seed), "label", embedding)) for seed in (0, 1)]
    )
    df = vectors.select(
        col("vec_id").cast("bigint"), col("label").cast("string"), "embedding"
    )
    df = df.withColumn("digest", when(is_valid, digest))
    with scratch_tables(vectors.sparkSession) as save:
        # Deduplicate identical vectors so each is compared once, weighted by its number of copies.
        distinct_df = save(
            df.filter("digest IS NOT NULL")
            .groupBy("digest", "label")
            .agg(
                F.min("vec_id").alias("vec_id"),
                F.count("*").alias("copies"),
                first("embedding").alias("embedding"),
            )
            .withColumn("dimension", size("embedding"))
        )
        cells_df = save(
            _assign_cells(
                distinct_df, method, _find_clique_centres(distinct_df, method, save)
            )
        )
        schema = "digest string, vec_id bigint, root bigint, n_links bigint"
        tile_links_df = map_groups(
            _assign_tiles(cells_df, method),
            [*_CELL_KEY, *TILE_COLUMNS],
            partial(_link_tile, method),
            schema,
        )
        links_df = save(tile_links_df.unionByName(_links_within_cliques(cells_df)))

        duplicate_links_df = distinct_df.selectExpr(
            "digest", "vec_id", "copies - 1 AS n_links"
        )
        totals_df = duplicate_links_df.union(links_df.drop("root")).groupBy("digest")
        totals_df = totals_df.agg(
            F.min("vec_id").alias("root"), F.sum("n_links").alias("n_links")
        )
        link_counts_df = save(
            salted_join(
                df.select("vec_id", "digest"), totals_df, ["digest"], "vec_id", "left"
            )
        )
        edges_df = link_counts_df.select("vec_id", "root").union(
            links_df.select("vec_id", "root")
        )
        components_df = connected_components(edges_df).toDF("vec_id", "smallest")
        return materialize(
            link_counts_df.join(components_df, "vec_id", "left").selectExpr(
                "vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(smallest, vec_id) AS component_id",
                "smallest IS NULL AS kept",
            )
        )


def collision_counts(
    queries: np.ndarray, targets: np.ndarray, radius: float
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield, per query batch, the number of projections on which each target is within `radius` of each query.

    Both arrays have one row per projection. Once a projection is sorted, a window is a range of ranks.
    """
    rank_type = np.min_scalar_type(targets.shape[1])
    order = np.argsort(targets, axis=1)
    sorted_rows = np.take_along_axis(targets, order, axis=1)
    ranks = np.argsort(order, axis=1).astype(rank_type)
    window_starts = np.array(
        [np.searchsorted(row, q - radius) for row, q in zip(sorted_rows, queries)],
        rank_type,
    )
    window_ends = np.array(
        [
            np.searchsorted(row, q + radius, "right")
            for row, q in zip(sorted_rows, queries)
        ],
        rank_type,
    )
    for start in range(0, queries.shape[1], QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + QUERY_BATCH_SIZE)
        counts = np.zeros(
            (len(queries[0, batch_slice]), targets.shape[1]),
            np.min_scalar_type(len(sorted_rows)),
        )
        for rank, low, high in zip(
            ranks,
            window_starts[:, batch_slice, None],
            window_ends[:, batch_slice, None],
        ):
            # Unsigned ranks below the window wrap around to values above it.
            counts += (rank - low < high - low).view(np.uint8)
        yield batch_slice, counts


@lru_cache(maxsize=256)
def _random_projections(
    seed: int, number: int, dimension: int, count: int
) -> np.ndarray:
    return np.random.default_rng([seed, number]).standard_normal((dimension, count))


def _normalize_embeddings(embeddings: pa.ListArray) -> np.ndarray:
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_clique_centres(
    distinct_df: DataFrame, method: CollisionCounting, save: Callable
) -> dict[int, np.ndarray]:
    """Find the centres of large cliques for each dimension, from a sample of at most `2 * centre_sample` vectors.

    Sampling is weighted by the size of a vector's first cell, i.e. by the comparisons it would cost.
    A clique is therefore only missed if it accounts for little of the work, however small its fraction of the rows.
    """
    cells_df = save(
        _assign_cells(distinct_df, method, {}, most_repetitions=1).select(
            "digest", *_CELL_KEY
        )
    )
    sizes_df = cells_df.groupBy(*_CELL_KEY).count()
    sample_rate = method.centre_sample / (
        sizes_df.agg(F.sum(col("count") ** 2)).first()[0] or 1
    )
    is_sampled = xxhash64("digest") / 2.0**64 + 0.5 < col("count") * sample_rate
    sampled_df = (
        salted_join(cells_df, sizes_df, _CELL_KEY, "digest")
        .filter(is_sampled)
        .select("digest")
        .limit(2 * method.centre_sample)
    )
    sample = (
        distinct_df.join(broadcast(sampled_df), "digest")
        .select("dimension", "embedding")
        .toArrow()
    )
    dimensions = sample["dimension"].to_numpy()
    embeddings = sample["embedding"].combine_chunks()
    min_size = max(
        int(method.block_vectors * min(method.block_vectors * sample_rate, 1)),
        MIN_CLIQUE_SAMPLES,
    )
    return {
        dimension: find_centres(
            _normalize_embeddings(embeddings.filter(dimensions == dimension)),
            method.threshold,
            min_size,
        )
        for dimension in set(dimensions.tolist())
    }


def _assign_cells(
    distinct_df: DataFrame,
    method: CollisionCounting,
    centres: dict[int, np.ndarray],
    most_repetitions: int | None = None,
) -> DataFrame:
    """Replicate each row once per repetition, adding its clique and its cell in that repetition."""
    input_schema = distinct_df.schema

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in split_batches_by_size(batches, "dimension", COMPONENTS_PER_BATCH):
            sizes, inverse = np.unique(block["count"].to_numpy(), return_inverse=True)
            shapes = np.column_stack(
                [
                    block["dimension"],
                    np.array([*map(method.cell_bits, sizes.tolist())])[inverse],
                ]
            )
            for dimension, bits in np.unique(shapes, axis=0).tolist():
                group = block.filter((shapes == (dimension, bits)).all(axis=1)).select(
                    input_schema.names
                )
                unit_vectors = _normalize_embeddings(group["embedding"])
                count = len(group)
                cliques = assign_cliques(
                    unit_vectors, centres.get(dimension, ()), method.threshold
                )
                for repetition in range(method.repetitions(bits))[:most_repetitions]:
                    cells = method.cells(unit_vectors, bits, repetition)
                    yield *group.columns, cliques, np.full(count, bits), np.full(
                        count, repetition
                    ), cells

    with_counts_df = salted_join(
        distinct_df,
        distinct_df.groupBy(*_BLOCKING_KEY).count(),
        _BLOCKING_KEY,
        "digest",
    )
    input_ddl = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in input_schema
    )
    return map_partitions(
        with_counts_df,
        process_partition,
        f"{input_ddl}, clique int, bits int, repetition int, cell bigint",
    )


def _assign_tiles(cells_df: DataFrame, method: CollisionCounting) -> DataFrame:
    """Assign rows to tiles. Each clique gets its own block range per cell, and its blocks are not compared together."""
    run = struct("clique", ceil(col("count") / method.block_vectors).alias("blocks"))
    layout_df = (
        cells_df.groupBy(*_CELL_KEY, "clique")
        .count()
        .groupBy(*_CELL_KEY)
        .agg(collect_list(run).alias("runs"))
    )

    def count_blocks(condition: str) -> Column:
        return expr(
            f"aggregate(runs, 0L, (total, run) -> total + if({condition}, run.blocks, 0))"
        )

    first_block = count_blocks("run.clique < clique")
    n_blocks = count_blocks("run.clique = clique")
    return into_tiles(
        salted_join(cells_df, layout_df, _CELL_KEY, "digest"),
        block=first_block + pmod(xxhash64("digest"), n_blocks),
        partners=count_blocks("true"),
        skipped=(first_block, when(col("clique") == NO_CLIQUE, 0).otherwise(n_blocks)),
    ).drop("runs", "clique")


def _links_within_cliques(cells_df: DataFrame) -> DataFrame:
    """Return, for each clique member, the smallest id in its clique and label, and the other members' row count."""
    keys = [*_BLOCKING_KEY, "clique"]
    members_df = cells_df.filter(f"repetition = 0 AND clique != {NO_CLIQUE}").select(
        *keys, "digest", "vec_id", "copies"
    )
    totals_df = members_df.groupBy(*keys).agg(
        F.min("vec_id").alias("root"), F.sum("copies").alias("size")
    )
    joined_df = salted_join(members_df, totals_df, keys, "digest")
    return joined_df.selectExpr("digest", "vec_id", "root", "size - copies AS n_links")


def _link_tile(method: CollisionCounting, tile: pa.Table) -> Columns:
    """Return, for each linked vector in a tile, the smallest id in its local component and its count of new links."""
    bits, repetition, low_block, high_block = (
        tile[name][0].as_py() for name in ("bits", "repetition", *TILE_COLUMNS)
    )
    ids, copies, blocks = (
        tile[name].to_numpy() for name in ("vec_id", "copies", "block")
    )
    unit_vectors = _normalize_embeddings(tile["embedding"].combine_chunks())
    queries = np.flatnonzero(blocks == low_block)
    targets = np.flatnonzero(blocks == high_block)
    projected = method.project(unit_vectors)
    min_collisions = method.min_collisions
    earlier_cells = [
        method.cells(unit_vectors, bits, earlier) for earlier in range(repetition)
    ]

    n_links, roots = np.zeros(len(ids), np.int64), ids
    for batch_slice, counts in collision_counts(
        projected[:, queries], projected[:, targets], method.radius
    ):
        candidates = counts >= min_collisions
        if low_block == high_block:
            candidates &= queries[batch_slice, None] < targets
        rows = candidates.any(axis=1)
        columns = candidates.any(axis=0)
        left = queries[batch_slice][rows]
        right = targets[columns]
        is_linked = candidates[np.ix_(rows, columns)] & (
            unit_vectors[left] @ unit_vectors[right].T >= method.threshold
        )
        # Count each pair only in the first repetition where it shares a cell.
        for cells in earlier_cells:
            is_linked &= cells[left, None] != cells[right]
        n_links[left] += is_linked @ copies[right]
        n_links[right] += copies[left] @ is_linked
        pairs = np.nonzero(is_linked)
        roots = connected_component_labels(roots, left[pairs[0]], right[pairs[1]])
    has_links = n_links > 0
    return (
        tile["digest"].filter(has_links),
        ids[has_links],
        roots[has_links],
        n_links[has_links],
    )
