"""Topic-based sharding, which concentrates the hits of most queries in a few shards.

See Kulkarni and Callan, "Selective Search" (ACM TOIS, 2015).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, IDFModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit, size, unwrap_udt

from shardwright.functions.hashing import shard_for_key
from shardwright.names import ID, SHARD
from shardwright.runtime import materialize
from shardwright.sources.files import Folder

# Model size is independent of the vocabulary: one weight per topic and hash feature. Every term hashes to a feature.
NUM_HASH_FEATURES = 1 << 16
TOPICS_PER_SHARD = 3

# How large a shard may grow, relative to the mean, to colocate related topics.
SHARD_CAPACITY_FACTOR = 1.25

# A minimum weight avoids zero vectors for documents with no discriminative terms.
MIN_TERM_WEIGHT = 0.01


def compute_term_vectors(documents: DataFrame) -> DataFrame:
    """Convert (`_id`, `tokens`) rows to materialized (`_id`, `terms`) rows of hashed term frequencies."""
    hashing_tf = HashingTF(
        numFeatures=NUM_HASH_FEATURES, inputCol="tokens", outputCol="terms"
    )
    return materialize(hashing_tf.transform(documents).select(ID, "terms"))


@dataclass(frozen=True)
class TopicalSharding:
    """A fitted model that assigns documents to shards, given the output of `compute_term_vectors`.

    Documents are clustered by the cosine similarity of their TF-IDF vectors. Topic sizes are skewed,
    so there are more topics than shards, and related topics share a shard up to its capacity.
    """

    shard_count: int
    weighting: ElementwiseProduct | None = None
    topics: KMeansModel | None = None
    shard_of_topic: tuple[int, ...] = ()

    @classmethod
    def learn(
        cls, vectors: DataFrame, shard_count: int, seed: int = 0
    ) -> TopicalSharding:
        """Fit the model on all documents. If no document has any terms, the model has no topics."""
        non_empty_vectors = vectors.filter(_has_terms())
        if non_empty_vectors.isEmpty():
            return cls(shard_count)
        weights = _compute_idf_weights(IDF(inputCol="terms").fit(non_empty_vectors))
        weighting = ElementwiseProduct(
            scalingVec=Vectors.dense(weights), inputCol="terms", outputCol="features"
        )
        kmeans = KMeans(
            k=TOPICS_PER_SHARD * shard_count,
            distanceMeasure="cosine",
            predictionCol="topic",
            seed=seed,
        )
        model = kmeans.fit(weighting.transform(non_empty_vectors))
        # K-means can return fewer than k clusters when there are few distinct documents.
        centroids = model.clusterCenters()
        shard_of_topic = assign_topics_to_shards(
            centroids, model.summary.clusterSizes[: len(centroids)], shard_count
        )
        return cls(shard_count, weighting, model, shard_of_topic)

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Assign each document a `_shard` and `topic`. Those with no terms get a null topic and are hashed by id."""
        fallback_cols = [
            ID,
            shard_for_key(col(ID), self.shard_count).alias(SHARD),
            expr("int(NULL) AS topic"),
        ]
        if self.topics is None:
            return vectors.select(fallback_cols)
        shard = get(lit(list(self.shard_of_topic)), "topic").alias(SHARD)
        predictions = self.topics.transform(
            self.weighting.transform(vectors.filter(_has_terms()))
        )
        return predictions.select(ID, shard, "topic").unionByName(
            vectors.filter(~_has_terms()).select(fallback_cols)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that later deliveries can be sharded consistently."""
        if self.topics is not None:
            self.weighting.save(f"{path}/weighting")
            self.topics.save(f"{path}/topics")
        layout = {
            "shard_count": self.shard_count,
            "shard_of_topic": self.shard_of_topic,
        }
        Folder(spark, path).create("layout.json", layout)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicalSharding:
        layout = Folder(spark, path).read("layout.json")
        if not layout["shard_of_topic"]:
            return cls(layout["shard_count"])
        models = ElementwiseProduct.load(f"{path}/weighting"), KMeansModel.load(
            f"{path}/topics"
        )
        return cls(layout["shard_count"], *models, tuple(layout["shard_of_topic"]))


def assign_topics_to_shards(
    centroids: Sequence[np.ndarray], sizes: Sequence[int], shard_count: int
) -> tuple[int, ...]:
    """Return the shard for each topic, given the topics' unit-length centroids and document counts.

    Uses agglomerative clustering, starting with one group per topic. Each step merges the two most
    similar groups that fit in one shard, or else the two smallest, until there is one group per shard.
    """
    capacity = SHARD_CAPACITY_FACTOR * sum(sizes) / shard_count
    similarity = np.inner(centroids, centroids)
    group_sizes = np.array(sizes)
    topic_to_group = np.arange(len(sizes))
    while len(groups := np.unique(topic_to_group)) > shard_count:
        left, right = (groups[indices] for indices in np.triu_indices(len(groups), 1))
        merged_sizes = group_sizes[left] + group_sizes[right]
        best = np.where(
            merged_sizes <= capacity, similarity[left, right], -merged_sizes
        ).argmax()
        pair = [left[best], right[best]]
        similarity[pair[0]] = similarity[:, pair[0]] = (
            group_sizes[pair] @ similarity[pair] / max(merged_sizes[best], 1)
        )
        group_sizes[pair[0]] = merged_sizes[best]
        topic_to_group[topic_to_group == pair[1]] = pair[0]
    return tuple(np.searchsorted(groups, topic_to_group).tolist())


def _compute_idf_weights(idf_model: IDFModel) -> np.ndarray:
    """Compute IDF weights, downweighting terms that occur in most documents or are too rare to help clustering."""
    idf = idf_model.idf.toArray()
    doc_freq = (idf_model.numDocs + 1) * np.exp(-idf) - 1
    return (
        np.maximum(idf - np.log(2), 0) * np.square(1 - 1 / np.maximum(doc_freq, 1))
        + MIN_TERM_WEIGHT
    )


def _has_terms() -> Column:
    return size(unwrap_udt("terms")["values"]) > 0
