"""A random forest trained with Spark ML and flattened into NumPy arrays for inference inside a scan task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from shardwright.runtime import scratch_path


@dataclass(frozen=True)
class Forest:
    """A forest stored as per-node arrays. `roots` indexes each tree's root, and a leaf's children point to itself."""

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    positive_shares: np.ndarray

    @classmethod
    def train(
        cls, training_df: DataFrame, num_trees: int, max_depth: int, seed: int
    ) -> Forest:
        """Train on all rows, using the `features` array column and the binary (0 or 1) `label` column."""
        classifier = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="onethird",
            seed=seed,
        )
        model = classifier.fit(
            training_df.select(array_to_vector("features").alias("features"), "label")
        )
        return cls.of(training_df.sparkSession, model)

    @classmethod
    def of(cls, spark: SparkSession, model: RandomForestClassificationModel) -> Forest:
        """Convert a model by saving it and collecting its nodes. Tree count and depth bound the number of nodes."""
        with scratch_path(spark) as temp_dir:
            model.save(f"{temp_dir}/model")
            nodes = spark.read.parquet(f"{temp_dir}/model/data").selectExpr(
                "treeID",
                "nodeData.id",
                "nodeData.leftChild",
                "nodeData.rightChild",
                "greatest(nodeData.split.featureIndex, 0)",
                "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0)",
                "1 - nodeData.impurityStats[0] / greatest(aggregate(nodeData.impurityStats, 0D, (a, b) -> a + b), 1)",
            )
            nodes = nodes.toArrow().sort_by(
                [("treeID", "ascending"), ("id", "ascending")]
            )
        tree_ids, node_ids, left, right, features, thresholds, positive_shares = (
            column.to_numpy() for column in nodes.columns
        )
        roots = np.flatnonzero(node_ids == 0)
        children = np.column_stack([left, right])
        children = roots[tree_ids, None] + np.where(
            children < 0, node_ids[:, None], children
        )
        return cls(roots, features, thresholds, children, positive_shares)

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's positive-class probability: its leaf's positive fraction, averaged over all trees."""
        nodes = np.tile(self.roots, (len(samples), 1))
        row_indices = np.arange(len(samples))[:, None]
        while True:
            goes_right = (
                samples[row_indices, self.features[nodes]] > self.thresholds[nodes]
            )
            next_nodes = self.children[nodes, goes_right.astype(np.intp)]
            if np.array_equal(next_nodes, nodes):
                return self.positive_shares[nodes].mean(axis=1)
            nodes = next_nodes
