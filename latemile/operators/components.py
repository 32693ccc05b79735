"""Connected components by randomised contraction (after Boegeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from latemile.operators.hot_groups import join_skewed_groups
from latemile.shipping import ship_library
from latemile.sources.scratch import ScratchTable, materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with its `component` (minimum node ID) and the component's `size`."""
    labels = component_representatives(edges, edges_per_task)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_skewed_groups(labels, components, "leader", "size").drop("leader")


def component_representatives(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with its component's representative node, `leader`.

    Each iteration merges every node into the locally reachable node with the lowest hash and drops edges within
    the merged groups. The graph shrinks by a constant factor each time, so a chain of n nodes takes about log n
    iterations and the total cost is a small multiple of the first. Adjacency lists are never collected.
    """
    ship_library(edges.sparkSession)
    graph = ScratchTable(_distinct_edges(edges))
    mappings = []
    while not mappings or graph.measured["rows"]:
        with graph as current:
            num_tasks = current.measured["rows"] // edges_per_task + 1
            leaders = ScratchTable(
                _choose_representatives(
                    current.frame.coalesce(num_tasks), len(mappings), edges_per_task
                )
            )
            graph = ScratchTable(_contract_edges(current.frame, leaders.for_join()))
        mappings.append(leaders.frame)

    # Propagate labels back from the smallest graph so that each iteration's mapping is joined only once.
    labels = mappings.pop()
    for leaders in reversed(mappings):
        joined = leaders.join(labels.toDF("leader", "final"), "leader", "left")
        labels = materialize(
            joined.select("node", coalesce("final", "leader").alias("leader"))
        )
    return labels


def min_reachable_nodes(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Find each node's minimum reachable node within one task. `edges` is a 2 x E array of zero-based node IDs."""
    root = np.arange(num_nodes)
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return root


def _distinct_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.where(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_representatives(
    edges: DataFrame, salt: int, edges_per_task: int
) -> DataFrame:
    """Map each node to the node with the lowest hash reachable within any single batch of edges.

    The candidates always include the node and its neighbours. As the graph shrinks, each batch covers more of it,
    which avoids a long tail of iterations over very little data.
    """

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch(batches, edges_per_task):
            endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
            hashes = np.empty(len(endpoints.dictionary), np.int64)
            hashes[endpoints.indices] = np.concatenate(
                [batch["a_draw"], batch["b_draw"]]
            )
            hash_order = np.argsort(hashes)
            root = min_reachable_nodes(
                np.argsort(hash_order)[endpoints.indices].reshape(2, -1), len(hashes)
            )
            nodes = endpoints.dictionary.take(hash_order)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "draw": hashes[hash_order][root],
                    "leader": nodes.take(root),
                }
            )

    node_type = edges.schema["a"].dataType.simpleString()
    hashed_edges = edges.withColumns(
        {f"{endpoint}_draw": xxhash64(lit(salt), endpoint) for endpoint in "ab"}
    )
    candidates = hashed_edges.mapInArrow(
        find_candidates, f"node {node_type}, draw bigint, leader {node_type}"
    )
    return candidates.groupBy("node").agg(min_by("leader", "draw").alias("leader"))


def _rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Combine record batches into batches of approximately `batch_size` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= batch_size:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = (
            edges.join(leaders.toDF(endpoint, "leader"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    return _distinct_edges(edges)
