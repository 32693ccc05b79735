"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Documents with the same n-gram set collapse into one node, so a duplicate group costs the same as a single text.
2. Nodes are shuffled by band hash. Nodes connected through shared buckets form a candidate group, which contains every
   candidate pair of its members. A bucket adds one edge per member rather than one per pair.
3. The pairs in each candidate group are verified against their full n-gram sets (see `link_verification`).
4. Near-duplicate clusters are the connected components of the verified links.
"""

from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, coalesce, col, count, explode, zeroifnull

from latemile.llm.batches import map_chunks
from latemile.llm.documents import dedupe_by_doc_id
from latemile.llm.link_verification import SimilarityVerifier
from latemile.llm.minhash import Banding, ngram_sets
from latemile.operators.components import (
    component_representatives,
    connected_components,
)
from latemile.operators.hot_groups import join_skewed_groups
from latemile.sources.scratch import as_lookup, keeps_only_its_result, materialize


@dataclass(frozen=True)
class JoinSettings:
    """Settings for `jaccard_join`.

    `recall` is the probability of finding a pair exactly at `threshold`; more similar pairs have higher recall.
    A block is capped at roughly `block_texts` texts and `block_ngrams` n-grams, and each task verifies two blocks.
    """

    ngram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 300
    seed: int = 0
    block_texts: int = 512
    block_ngrams: int = 1_000_000

    @property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


@keeps_only_its_result
def jaccard_join(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster near-duplicates and return one row per document: doc_id, class_id, n_links and kept.

    Two documents are linked if their similarity is at or above the threshold. `n_links` counts the documents linked
    to each one, including exact duplicates. A cluster is a connected component of the links. Its `class_id` is its
    lowest doc_id, and that document is marked `kept`.

    A text shorter than an n-gram counts as one n-gram, so null and empty texts are duplicates of each other. Texts are
    never truncated. Rows with a null doc_id are dropped, and duplicate ids count once (see `dedupe_by_doc_id`).
    Other columns are ignored. Empty input produces empty output.
    """
    documents = dedupe_by_doc_id(documents.select("doc_id", "text"))
    signatures = materialize(_compute_signatures(documents, settings))
    nodes = materialize(
        signatures.groupBy("digest").agg(
            F.min("doc_id").alias("node"),
            count("*").alias("copies"),
            any_value("bands").alias("bands"),
        )
    )
    verifier = SimilarityVerifier(
        settings.threshold, settings.block_texts, settings.block_ngrams
    )
    verified_links = materialize(
        verifier.links(_candidates(documents, nodes, settings))
    )
    components = connected_components(
        verified_links.select(col("node").alias("a"), col("anchor").alias("b"))
    )
    links = (
        verified_links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components.drop("size"), "node")
    )
    duplicate_nodes = (
        nodes.drop("bands").join(links, "node", "left").where("copies > 1 OR links > 0")
    )
    class_id = coalesce("component", "node", "doc_id")
    return join_skewed_groups(
        signatures.drop("bands"), duplicate_nodes, "digest", "copies", "left"
    ).select(
        "doc_id",
        class_id.alias("class_id"),
        (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links"),
        (class_id == col("doc_id")).alias("kept"),
    )


def _compute_signatures(documents: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each doc_id with a `digest` of its n-gram set and its LSH band hashes (`bands`)."""
    banding = settings.banding

    def hash_chunk(chunk: pa.RecordBatch) -> dict:
        ngrams = ngram_sets(chunk["text"], settings.ngram_words)
        return {
            "digest": [
                xxhash.xxh3_128_digest(ngrams[row]) for row in range(len(ngrams))
            ],
            "bands": banding.band_hashes(ngrams, settings.seed).to_arrow(),
        }

    return map_chunks(documents, hash_chunk, "digest binary, bands array<bigint>")


def _candidates(
    documents: DataFrame, nodes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return nodes that share a band hash with another: node, copies, group representative, grams and size."""

    def compute_ngram_sets(chunk: pa.RecordBatch) -> dict:
        ngrams = ngram_sets(chunk["text"], settings.ngram_words)
        return {"grams": ngrams.to_arrow(), "size": ngrams.lengths}

    node_bands = nodes.select(explode("bands").alias("band"), col("node").alias("a"))
    buckets = (
        node_bands.groupBy("band")
        .agg(F.min("a").alias("b"), count("*").alias("texts"))
        .where("texts > 1")
    )
    candidate_groups = component_representatives(
        join_skewed_groups(node_bands, buckets, "band", "texts")
    )
    candidate_nodes = as_lookup(
        candidate_groups.join(nodes.select("node", "copies"), "node")
    )
    texts = documents.withColumnRenamed("doc_id", "node").join(candidate_nodes, "node")
    return materialize(
        map_chunks(texts, compute_ngram_sets, "grams array<bigint>, size bigint")
    )
