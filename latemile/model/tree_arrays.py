"""Flat array representation of a fitted MLlib forest, for batch scoring at multiple depths in one traversal."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col, get, zeroifnull

from latemile.shipping import ship_library
from latemile.sources.scratch import scratch_folder


class _ForestNodes(NamedTuple):
    """The nodes of all trees as flat arrays, with the node indices per level. A leaf's children point to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    class_weights: np.ndarray
    levels: list[np.ndarray]


def late_probabilities(
    spark: SparkSession, forest: RandomForestClassificationModel, depths: Sequence[int]
) -> Column:
    """Score `features` with the forest truncated at each depth, returning an array of late probabilities.

    Trees are grown level by level, so with the same seed a shallower forest is a truncation of a deeper one.
    """
    ship_library(spark)
    nodes = _read_nodes(spark, forest)
    broadcast_forest = spark.sparkContext.broadcast(
        (
            nodes,
            np.stack(
                [_class_probabilities_at_depth(nodes, depth) for depth in depths],
                axis=1,
            ),
        )
    )

    @arrow_udf("array<double>")
    def score(features: pa.Array) -> pa.Array:
        (feature, threshold, children, _, levels), class_probs = broadcast_forest.value
        values = features.flatten().to_numpy()
        offsets = features.offsets.to_numpy().astype(int)
        row_starts = offsets[:-1] - offsets[0]
        prob_sums = 0
        for root in levels[0]:
            node = np.full(len(row_starts), root)
            for _ in levels[1:]:
                node = children.take(
                    2 * node
                    + (
                        values.take(row_starts + feature.take(node))
                        > threshold.take(node)
                    )
                )
            prob_sums = prob_sums + class_probs.take(node, axis=0)
        total = prob_sums.sum(axis=2)
        p_late = prob_sums[:, :, 1] / np.where(total > 0, total, 1)
        return pa.ListArray.from_arrays(
            np.arange(len(p_late) + 1, dtype=np.int32) * p_late.shape[1], p_late.ravel()
        )

    return score(vector_to_array(col("features")))


def _read_nodes(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> _ForestNodes:
    """Save the forest and read its nodes back from Parquet, since the Python API does not expose them."""
    folder = scratch_folder(spark)
    forest.save(f"{folder.path}/forest")
    nodes = spark.read.parquet(f"{folder.path}/forest/data").select(
        "treeID", "nodeData.*"
    )
    threshold = zeroifnull(get("split.leftCategoriesOrThreshold", 0)).alias("threshold")
    table = nodes.select(
        "treeID",
        "id",
        "leftChild",
        "rightChild",
        "split.featureIndex",
        threshold,
        "impurityStats",
    )
    table = table.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    folder.remove()

    _, node_ids, left, right, feature, thresholds, weights = (
        column.to_numpy() for column in table.columns
    )
    indices = np.arange(len(table))
    is_internal = left >= 0
    children = np.stack(
        [
            np.where(is_internal, indices - node_ids + child, indices)
            for child in (left, right)
        ],
        axis=1,
    )
    levels = [indices[node_ids == 0]]
    while len(parents := levels[-1][is_internal[levels[-1]]]):
        levels.append(children[parents].ravel())
    return _ForestNodes(
        np.maximum(feature, 0).astype(int),
        thresholds,
        children,
        np.stack(weights),
        levels,
    )


def _class_probabilities_at_depth(nodes: _ForestNodes, depth: int) -> np.ndarray:
    """Return, for each leaf, the class probabilities of the leaf it maps to when the tree is truncated at `depth`.

    MLlib merges sibling leaves that predict the same class, so the truncated trees are pruned in the same way.
    """
    predicted = nodes.class_weights.argmax(axis=1)
    totals = nodes.class_weights.sum(axis=1, keepdims=True)
    is_leaf = nodes.children[:, 0] == np.arange(len(predicted))
    for level, indices in reversed(list(enumerate(nodes.levels))):
        left, right = nodes.children[indices].T
        is_leaf[indices] |= (level >= depth) | (
            is_leaf[left] & is_leaf[right] & (predicted[left] == predicted[right])
        )
    class_probs = nodes.class_weights / np.where(totals > 0, totals, 1)
    for indices in nodes.levels:
        leaves = indices[is_leaf[indices]]
        class_probs[nodes.children[leaves]] = class_probs[leaves, None]
    return class_probs
