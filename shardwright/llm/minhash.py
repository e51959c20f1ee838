"""Near-duplicate detection with min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

1. Each permutation of a document's shingles yields two signature values, the minimum and the maximum.
   Each matches between two documents with probability equal to their Jaccard similarity, so only half as
   many permutations are needed. The two are also negatively correlated, which lowers the variance.
2. Documents with identical shingle sets are deduplicated. The rest are bucketed by LSH signature band.
3. Buckets that share documents are merged into candidate groups (the `neighbourhood` column), so each
   text is shuffled about once instead of once per band.
4. Within each candidate group, `jaccard.find_verified_links` verifies the links on full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    explode,
    isnull,
    min_by,
    struct,
)

from shardwright.errors import InvalidRequest
from shardwright.llm.arrays import RaggedArray, splitmix64
from shardwright.llm.jaccard import MaterializeFn, SimilarityConfig, find_verified_links
from shardwright.llm.tasks import Columns, select_id_and_text, map_blocks
from shardwright.operators.components import connected_components
from shardwright.operators.skew import salted_join
from shardwright.runtime import materialize, scratch_tables


@dataclass(frozen=True)
class MinMaxHash(SimilarityConfig):
    """Similarity settings plus the LSH banding parameters used to generate candidates.

    With the default bands, the false negative rate is 2e-5 at similarity 0.8 and 4e-8 at 0.85.
    """

    bands: int = 36
    band_values: int = 6
    seed: int = 1

    def __post_init__(self):
        super().__post_init__()
        if self.bands % 2 or min(self.bands, self.band_values) < 1:
            raise InvalidRequest(
                "the bands must be even in number, and each must have a value"
            )

    def signatures(self, shingle_sets: RaggedArray) -> np.ndarray:
        """Return one signature row per set: the minima of all permutations, followed by the maxima."""
        num_perms = self.bands * self.band_values // 2
        multipliers, increments = np.random.default_rng(self.seed).integers(
            2**32, size=(2, num_perms), dtype=np.uint32
        )
        hashes = splitmix64(shingle_sets.values).astype(np.uint32)
        non_empty = np.flatnonzero(shingle_sets.sizes)
        signatures = np.zeros((2 * num_perms, len(shingle_sets.sizes)), np.uint32)
        permuted = np.empty_like(hashes)
        for i, (multiplier, increment) in enumerate(zip(multipliers | 1, increments)):
            np.add(
                np.multiply(hashes, multiplier, out=permuted), increment, out=permuted
            )
            signatures[i, non_empty] = np.minimum.reduceat(
                permuted, shingle_sets.offsets[non_empty]
            )
            signatures[num_perms + i, non_empty] = np.maximum.reduceat(
                permuted, shingle_sets.offsets[non_empty]
            )
        return signatures.T

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one bucket key per band. No band contains both the minimum and maximum of a permutation."""
        bucket_keys = splitmix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for values in signatures.reshape(-1, self.bands, self.band_values).transpose(
            2, 0, 1
        ):
            bucket_keys = splitmix64(bucket_keys + values)
        return bucket_keys.view(np.int64)


def near_duplicate_groups(
    documents: DataFrame, method: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= `method.threshold`.

    Returns one row per input row: `doc_id`, `n_shingles` (its shingle set size), `component_id` (the
    smallest id in its component) and `kept` (whether that id is its own).

    A text shorter than one shingle is treated as a single shingle. Null and blank texts have no shingles
    and are never linked. Rows with a null id are never linked, have a null component and are kept. Rows
    that share an id count as one document, linked through any of their texts. Extra columns are ignored,
    and empty input produces empty output.
    """
    texts = select_id_and_text(documents)
    with scratch_tables(documents.sparkSession) as materialize_fn:
        schema = "doc_id bigint, n_words bigint, n_shingles bigint, digest binary, buckets array<bigint>"
        signatures = materialize_fn(
            map_blocks(texts, partial(_compute_signatures, method), schema)
        )
        representatives = materialize_fn(
            signatures.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                min_by(struct("doc_id", "n_words", "buckets"), "doc_id").alias("first")
            )
            .select("digest", "first.*")
        )
        members = materialize_fn(
            _build_candidate_groups(representatives, materialize_fn)
        )
        links = find_verified_links(members, texts, method, materialize_fn)
        exact_matches = salted_join(
            signatures.select("digest", "doc_id"),
            representatives.selectExpr("digest", "doc_id AS root"),
            ["digest"],
            "doc_id",
        )
        roots = connected_components(
            links.union(exact_matches.select("doc_id", "root"))
        ).toDF("doc_id", "root")
        component_id = coalesce("root", "doc_id").alias("component_id")
        is_kept = isnull("root").alias("kept")
        return materialize(
            signatures.join(roots, "doc_id", "left").select(
                "doc_id", "n_shingles", component_id, is_kept
            )
        )


def drop_near_duplicates(
    documents: DataFrame, method: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows with the same id and text are also deduplicated.
    """
    duplicate_ids = (
        near_duplicate_groups(documents, method).filter("NOT kept").select("doc_id")
    )
    return (
        documents.join(duplicate_ids, "doc_id", "left_anti")
        .dropDuplicates(["doc_id", "text"])
        .to(documents.schema)
    )


def _compute_signatures(method: MinMaxHash, block: pa.RecordBatch) -> Columns:
    shingle_sets, n_words = method.shingle_sets(block["text"])
    digests = [
        xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) and has_id else None
        for shingles, has_id in zip(
            shingle_sets.lists(), block["doc_id"].is_valid().to_pylist()
        )
    ]
    buckets = RaggedArray(
        method.buckets(method.signatures(shingle_sets)).ravel(),
        np.arange(len(block) + 1) * method.bands,
    )
    return block["doc_id"], n_words, shingle_sets.sizes, digests, buckets.to_arrow()


def _build_candidate_groups(
    representatives: DataFrame, materialize_fn: MaterializeFn
) -> DataFrame:
    """Build candidate groups so that any two documents sharing a bucket also share at least one group.

    Each whole bucket is assigned to the smallest id found in any bucket of any of its documents. `centrality`
    counts a document's bucket collisions, and is highest for the text that the others were copied from.
    """
    doc_buckets = representatives.select(
        "doc_id", "n_words", explode("buckets").alias("bucket")
    )
    shared_buckets = (
        doc_buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), count("*").alias("size"))
        .filter("size > 1")
    )
    candidates = materialize_fn(
        salted_join(doc_buckets, shared_buckets, ["bucket"], "doc_id")
        .groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            F.sum("size").alias("centrality"),
            F.min("leader").alias("leader"),
            collect_list("bucket").alias("buckets"),
        )
    )
    collisions = candidates.withColumn("bucket", explode("buckets")).drop("buckets")
    bucket_groups = collisions.groupBy("bucket").agg(
        F.min("leader").alias("neighbourhood")
    )
    members = salted_join(collisions, bucket_groups, ["bucket"], "doc_id")
    return members.select("neighbourhood", "doc_id", "n_words", "centrality").distinct()
