"""Exact Jaccard verification of links within candidate groups of any size.

A group that fits in one block is verified by a single task. In an oversized group, three exact techniques resolve most
pairs without comparing them: prefix filtering, grouping by signature and the triangle inequality around a centroid. The
remaining pairs are verified in tiles (pairs of blocks), and a node is sent only to tiles where it could have a match,
so the cost of a long chain of edits scales with its local links. No link is missed, and pairs are never stored as rows.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from latemile.llm.batches import Ragged
from latemile.llm.minhash import pairwise_intersection_sizes
from latemile.operators.components import connected_components, min_reachable_nodes
from latemile.operators.hot_groups import join_skewed_groups
from latemile.sources.scratch import ScratchTable, as_lookup, materialize


@dataclass(frozen=True)
class SimilarityVerifier:
    """Links n-gram sets whose Jaccard similarity is at least `threshold`.

    `block_texts` and `block_ngrams` are approximate limits on the number of texts and n-grams per block.
    """

    threshold: float
    block_texts: int
    block_ngrams: int

    def links(self, nodes: DataFrame) -> DataFrame:
        """Verify candidates, given materialized rows of node, copies, grams, size and leader (the candidate group id).

        Returns rows of node, links and anchor. `links` is a partial sum of the copies of the node's matches, and
        `anchor` is a node in the same connected component.
        """
        block_counts = nodes.groupBy("leader").agg(
            self._blocks(lit(True)).alias("blocks")
        )
        oversized_groups = ScratchTable(
            block_counts.where("blocks > 1").select("leader")
        )
        single_block = nodes.join(oversized_groups.for_join(), "leader", "left_anti")
        single_block = single_block.withColumns({"block": lit(0), "other": lit(0)})
        if not oversized_groups.measured["rows"]:
            return self._in_tiles(single_block)

        members = self._by_shape(nodes.join(oversized_groups.for_join(), "leader"))
        proxies = members.where("node = proxy").selectExpr(
            "node",
            "shape.leader",
            "shape.size",
            "weight AS copies",
            "texts",
            "neighbours",
            "peers",
        )
        node_ngrams = nodes.select("node", "grams")
        central_nodes = self._near_the_centre(
            node_ngrams.join(as_lookup(proxies.drop("peers")), "node")
        )
        assigned = materialize(self._in_blocks(proxies, central_nodes))
        unresolved = node_ngrams.join(as_lookup(self._visits(assigned)), "node").select(
            single_block.columns
        )
        clique_links = assigned.where("central").selectExpr(
            "node", "clique_copies - copies AS links", "anchor"
        )
        verified = materialize(
            self._in_tiles(single_block.union(unresolved)).union(clique_links)
        )
        return verified.union(self._through_proxies(members, verified)).where(
            "links > 0"
        )

    def _by_shape(self, nodes: DataFrame) -> DataFrame:
        """Drop nodes that cannot match, and give the rest a signature (`shape`) with its proxy, weight and texts.

        Two similar sets must share one of their rarest n-grams (prefix filtering). Regrouping on those splits an
        oversized group that is connected only by boilerplate. N-grams unique to a node affect only its size, so nodes
        with the same size and shared n-grams have the same matches, and one proxy can represent them all.

        `peers` holds the minimum node id for each of a node's prefix n-grams, so linked nodes always share a peer.
        """
        ngrams = nodes.select("node", "copies", "size", explode("grams").alias("gram"))
        doc_freqs = ngrams.groupBy("gram").agg(
            count("*").alias("holders"), F.min("node").alias("first")
        )
        rarest_first = sort_array(collect_list(struct("holders", "gram", "first")))
        profiles = (
            join_skewed_groups(
                ngrams, doc_freqs.where("holders > 1"), "gram", "holders"
            )
            .groupBy("node", "copies", "size")
            .agg(
                count("*").alias("shared"),
                bit_xor("gram").alias("checksum"),
                rarest_first.alias("grams"),
            )
            .where(self._reached(col("shared"), col("size")))
        )
        prefix = F.filter(
            "grams", lambda _, index: self._reached(col("shared") - index, col("size"))
        )
        profiles = materialize(
            profiles.withColumn("peers", array_distinct(prefix["first"])).drop("grams")
        )
        components = connected_components(
            profiles.select(col("node").alias("a"), explode("peers").alias("b"))
        )
        members = profiles.join(
            components.toDF("node", "leader", "neighbours"), "node"
        ).select(
            "node",
            "copies",
            "neighbours",
            "peers",
            struct("leader", "size", "shared", "checksum").alias("shape"),
        )
        signatures = members.groupBy("shape").agg(
            F.min("node").alias("proxy"),
            F.sum("copies").alias("weight"),
            count("*").alias("texts"),
        )
        return materialize(join_skewed_groups(members, signatures, "shape", "texts"))

    def _near_the_centre(self, proxies: DataFrame) -> DataFrame:
        """Return the nodes within half the maximum Jaccard distance of their group's centroid.

        The centroid is the set of n-grams found in most of the group's texts. By the triangle inequality, every pair of
        these nodes is linked, which resolves a large group of edits of one text without pairwise comparison.
        """
        ngrams = proxies.withColumn("gram", explode("grams")).drop("grams")
        ngrams = ngrams.withColumn("gram", struct("leader", "gram"))
        doc_freqs = ngrams.groupBy("gram", "neighbours").agg(
            F.sum("texts").alias("held"), count("*").alias("rows")
        )
        centroids = doc_freqs.where("2 * held > neighbours").select(
            "gram",
            "rows",
            count("*").over(Window.partitionBy("gram.leader")).alias("centre_size"),
        )
        overlaps = (
            join_skewed_groups(ngrams, centroids, "gram", "rows")
            .groupBy("node", "size", "centre_size")
            .count()
        )
        intersection = col("count")
        union = col("size") + col("centre_size") - col("count")
        return overlaps.where(self._reached(2 * intersection - union, union)).select(
            "node"
        )

    def _in_blocks(self, proxies: DataFrame, central_nodes: DataFrame) -> DataFrame:
        """Hash each node to a `block` within its group, using separate blocks for `central` nodes."""
        central_flags = as_lookup(central_nodes.withColumn("central", lit(True)))
        flagged = proxies.join(central_flags, "node", "left").fillna(False, "central")
        is_central = col("central")
        group_stats = flagged.groupBy("leader").agg(
            self._blocks(~is_central).alias("outer"),
            self._blocks(is_central).alias("inner"),
            F.sum(when(is_central, col("copies"))).alias("clique_copies"),
            F.min(when(is_central, col("node"))).alias("anchor"),
            count("*").alias("rows"),
        )
        num_outer = col("outer")
        node_hash = F.hash("node")
        block = when(is_central, num_outer + pmod(node_hash, "inner")).otherwise(
            pmod(node_hash, num_outer)
        )
        return join_skewed_groups(flagged, group_stats, "leader", "rows").withColumn(
            "block", block
        )

    def _visits(self, assigned: DataFrame) -> DataFrame:
        """Replicate each node for every `other` block that shares a peer with it, skipping central-to-central pairs."""
        by_peer = assigned.withColumn("peer", explode("peers"))
        allowed = when(col("central"), lit([False])).otherwise(lit([False, True]))
        targets = by_peer.select(
            "peer", col("block").alias("other"), explode(allowed).alias("central")
        ).distinct()
        replicated = by_peer.join(as_lookup(targets), ["peer", "central"])
        return replicated.select(
            "node", "leader", "size", "copies", "block", "other"
        ).distinct()

    def _in_tiles(self, candidates: DataFrame) -> DataFrame:
        """Verify candidates in one tile per unordered (`block`, `other`) pair, so no node pair is verified twice."""

        def verify_tile(tile: pa.Table) -> pa.Table:
            sets = Ragged.from_arrow(tile["grams"].combine_chunks())
            intersections = pairwise_intersection_sizes(sets)
            adjacency = self._reached(
                intersections, np.add.outer(sets.lengths, sets.lengths) - intersections
            )
            adjacency &= np.equal.outer(
                tile["other"].to_numpy(), tile["block"].to_numpy()
            )
            link_counts = adjacency @ tile["copies"].to_numpy()
            anchors = tile["node"].take(
                min_reachable_nodes(np.stack(np.nonzero(np.triu(adjacency))), len(tile))
            )
            return pa.table(
                {"node": tile["node"], "links": link_counts, "anchor": anchors}
            ).filter(link_counts > 0)

        tiles = candidates.withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        node_type = candidates.schema["node"].dataType.simpleString()
        schema = f"node {node_type}, links bigint, anchor {node_type}"
        return tiles.groupBy("leader", "low", "high").applyInArrow(verify_tile, schema)

    def _through_proxies(self, members: DataFrame, verified: DataFrame) -> DataFrame:
        """Propagate link counts from each proxy to the nodes it represents.

        A node inherits its proxy's links to other signatures. Within its own signature it links to all nodes or none.
        """
        proxy_links = verified.groupBy(col("node").alias("proxy")).agg(
            F.sum("links").alias("outward")
        )
        proxy_links = (
            members.where("node = proxy")
            .select("proxy", "texts")
            .join(proxy_links, "proxy", "left")
        )
        shared = col("shape.shared")
        size = col("shape.size")
        internal = when(
            self._reached(shared, 2 * size - shared), col("weight") - col("copies")
        ).otherwise(0)
        inherited = when(col("node") != col("proxy"), zeroifnull("outward")).otherwise(
            0
        )
        return join_skewed_groups(
            members.drop("texts"), proxy_links, "proxy", "texts"
        ).select(
            "node", (internal + inherited).alias("links"), col("proxy").alias("anchor")
        )

    def _blocks(self, condition: Column) -> Column:
        """Return an aggregate expression for the number of blocks needed by the nodes matching `condition`."""
        texts = count_if(condition)
        ngrams = F.sum(when(condition, col("size")))
        return least(
            ceil(greatest(texts / self.block_texts, ngrams / self.block_ngrams)), texts
        ).cast("int")

    def _reached(
        self, intersection: Column | np.ndarray, union: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check whether intersection / union meets the threshold, using integer arithmetic so that ties are exact."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * threshold.denominator >= union * threshold.numerator
