"""Incremental exact deduplication of a corpus, checking each batch against immutable snapshots of earlier batches.

Texts are duplicates if they match after collapsing whitespace to single spaces. Within a batch they are grouped by
SHA-256. The batch's digests are then probed against each snapshot's binary fuse filters, and only the positives are
joined to the stored texts in their digest bucket for a byte-for-byte comparison.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    explode,
    isnull,
    lit,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    substring,
)

from latemile.llm.documents import WHITESPACE_CHARS, dedupe_by_doc_id, text_or_empty
from latemile.llm.fuse_filter import FuseFilter
from latemile.operators.hot_groups import join_skewed_groups
from latemile.shipping import ship_library
from latemile.sources.parquet import write_parquet
from latemile.sources.scratch import (
    ScratchTable,
    as_lookup,
    keeps_only_its_result,
    materialize,
    prefilter_by_keys,
    scratch_folder,
)

KEYS_PER_FILTER = 100_000
_FILTER_SCHEMA = "shard bigint, seed int, segment_length int, cells binary"


@dataclass(frozen=True)
class Snapshot:
    """Distinct texts in `entries` (bucket, doc_id, text), with one fuse filter per shard of buckets in `filters`."""

    entries: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Snapshot":
        """Load a snapshot. The filters are written last, so a partially written snapshot cannot be read."""
        filters = spark.read.parquet(f"{folder}/filters")
        return cls(
            spark.read.parquet(f"{folder}/entries"),
            filters,
            filters.agg(F.max("shards")).first()[0] or 1,
        )

    def screen(self, texts: ScratchTable) -> DataFrame:
        """Return the bucket and first_id of texts that may be in the snapshot.

        Each task probes one filter with its share of the digests. Filters are replicated if the batch is larger
        than the snapshot.
        """
        replicas = texts.measured["rows"] // (self.shards * KEYS_PER_FILTER) + 1
        tasks = self.shards * replicas
        digests = texts.frame.select(
            pmod("bucket", lit(tasks)).alias("task"), "bucket", "first_id"
        )
        filters = self.filters.withColumn(
            "task", explode(sequence("shard", lit(tasks - 1), lit(self.shards)))
        )
        cogrouped = digests.groupBy("task").cogroup(filters.groupBy("task"))
        return cogrouped.applyInArrow(_probe_filter, digests.schema).drop("task")


@dataclass(frozen=True)
class DedupBatch:
    """A batch's `documents`, their `digests`, and its distinct `texts` with copies, first_id and nullable stored_id."""

    documents: DataFrame
    digests: DataFrame
    texts: DataFrame

    def seal(self, folder: str) -> Snapshot:
        """Write the previously unseen texts as a new snapshot. `folder` must not already contain one."""
        unseen = self.texts.where(isnull("stored_id")).select(
            "bucket", col("first_id").alias("doc_id")
        )
        entries = self.documents.join(as_lookup(unseen), "doc_id").select(
            "bucket", "doc_id", normalized_text()
        )
        shards = (
            write_parquet(entries, f"{folder}/entries")["rows"] // KEYS_PER_FILTER + 1
        )
        spark = entries.sparkSession
        keys = spark.read.parquet(f"{folder}/entries").select(
            pmod("bucket", lit(shards)).alias("shard"), "bucket"
        )
        filters = keys.groupBy("shard").applyInArrow(_build_filter, _FILTER_SCHEMA)
        filters.withColumn("shards", lit(shards)).write.parquet(f"{folder}/filters")
        return Snapshot.read(spark, folder)


def normalized_text() -> Column:
    # The pattern skips single spaces, which make up nearly all whitespace and need no replacement.
    return regexp_replace(
        text_or_empty(), rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " "
    ).alias("text")


def find_batch_duplicates(
    documents: DataFrame, snapshots: Sequence[Snapshot] = ()
) -> DedupBatch:
    """Find duplicates within a batch and against existing snapshots. See `deduplicate` for edge cases."""
    return _find_duplicates(
        dedupe_by_doc_id(documents.select("doc_id", "text")), snapshots
    )


def resolve_duplicates(*batches: DedupBatch) -> DataFrame:
    """Return one row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Each duplicate group keeps the document already stored in a snapshot, or else the first batch's lowest id.
    `group_size` counts only rows in the given batches.
    """
    texts = reduce(DataFrame.unionByName, (batch.texts for batch in batches))
    digests = reduce(DataFrame.unionByName, (batch.digests for batch in batches))
    groups = texts.groupBy("text_sha256").agg(
        F.min(coalesce("stored_id", "first_id")).alias("keep_id"),
        F.sum("copies").alias("group_size"),
        count("stored_id").alias("stored"),
    )
    duplicate_groups = groups.where("group_size > 1 OR stored > 0").drop("stored")
    keep_id = coalesce("keep_id", "doc_id")
    return join_skewed_groups(
        digests, duplicate_groups, "text_sha256", "group_size", "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "text_sha256",
    )


@keeps_only_its_result
def deduplicate(documents: DataFrame, batches: int = 2) -> DataFrame:
    """Run `resolve_duplicates` on a whole table, batched by ascending id so that each text's lowest id is kept.

    Null text is treated as empty, and texts are never truncated. Rows with a null doc_id are dropped, and duplicate
    ids count once (see `dedupe_by_doc_id`). Other columns are ignored. Empty input produces empty output.
    """
    documents = dedupe_by_doc_id(documents.select("doc_id", "text"))
    boundaries = sorted(
        set(
            documents.approxQuantile(
                "doc_id", [i / batches for i in range(1, batches)], 0.01
            )
        )
    )
    folder = scratch_folder(documents.sparkSession)
    results, snapshots = [], []
    for low, high in pairwise([None, *map(int, boundaries), None]):
        batch = documents if low is None else documents.where(col("doc_id") >= low)
        results.append(
            _find_duplicates(
                batch if high is None else batch.where(col("doc_id") < high), snapshots
            )
        )
        if high is not None:
            snapshots.append(
                results[-1].seal(f"{folder.path}/snapshot-{len(snapshots)}")
            )
    folder.remove()
    return resolve_duplicates(*results)


def _find_duplicates(documents: DataFrame, snapshots: Sequence[Snapshot]) -> DedupBatch:
    ship_library(documents.sparkSession)
    digests = materialize(
        documents.select("doc_id", sha2(normalized_text(), 256).alias("text_sha256"))
    )
    grouped = digests.groupBy("text_sha256").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    texts = ScratchTable(
        grouped.withColumn("bucket", _digest_bucket(col("text_sha256")))
    )
    if not snapshots:
        null_id = lit(None).cast(documents.schema["doc_id"].dataType)
        return DedupBatch(
            documents, digests, texts.frame.withColumn("stored_id", null_id)
        )

    filter_hits = reduce(
        DataFrame.unionByName, (snapshot.screen(texts) for snapshot in snapshots)
    )
    entries = reduce(
        DataFrame.unionByName, (snapshot.entries for snapshot in snapshots)
    )
    with ScratchTable(filter_hits) as candidates:
        incoming = documents.withColumnRenamed("doc_id", "first_id").join(
            candidates.for_join(), "first_id"
        )
        stored = prefilter_by_keys(entries, candidates, "bucket")
        matches = incoming.withColumn("text", normalized_text()).join(
            stored, ["bucket", "text"]
        )
        stored_ids = as_lookup(
            matches.groupBy("first_id").agg(F.min("doc_id").alias("stored_id"))
        )
    return DedupBatch(
        documents, digests, texts.frame.join(stored_ids, "first_id", "left")
    )


def _digest_bucket(digest: Column) -> Column:
    """Return the digest's first 60 bits as its bucket. Different texts may collide."""
    return conv(substring(digest, 1, 15), 16, 10).cast("long")


def _build_filter(keys: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(keys["bucket"].to_numpy())
    return pa.table(
        {
            "shard": keys["shard"][:1],
            "seed": pa.array([fuse_filter.seed], pa.int32()),
            "segment_length": pa.array([fuse_filter.segment_length], pa.int32()),
            "cells": [fuse_filter.cells.tobytes()],
        }
    )


def _probe_filter(digests: pa.Table, filters: pa.Table) -> pa.Table:
    if not len(filters):
        return digests.slice(0, 0)
    (row,) = filters.to_pylist()
    fuse_filter = FuseFilter(
        row["seed"], row["segment_length"], np.frombuffer(row["cells"], np.uint8)
    )
    return digests.filter(fuse_filter.contains(digests["bucket"].to_numpy()))
