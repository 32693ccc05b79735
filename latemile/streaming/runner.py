"""Shared streaming utilities: a file source, checkpointing and idempotent micro-batch processing.

No job sets a watermark. Corrections and earlier reviews must be applied however late they arrive, so state is
retained indefinitely and stored on executor disks (RocksDB) rather than on the heap.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from latemile.schema import Table
from latemile.sources.files import Location
from latemile.sources.scratch import ScratchTable, scratch_scope
from latemile.sources.warehouse import Warehouse

# Batch n writes version n + 1 of its tables, so this version is reserved for the initial snapshot.
INITIAL_VERSION = 0

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = threading.Lock()

BatchHandler = Callable[[DataFrame, int], None]


def read_stream(
    source: Warehouse, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read `<table>.parquet` as a stream, either a single file or a directory of existing and incoming files."""
    reader = source.spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    relative_path = f"{table.name}.parquet"
    if Location(source.spark, source.path(relative_path)).is_file():
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        relative_path = f"{{{relative_path}}}"
    return reader.parquet(source.path(relative_path))


def upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    key: Sequence[str],
    target: Warehouse,
    table_name: str,
    every: str | None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into `table_name`, writing only the groups updated by each micro-batch."""
    table = target.table(table_name)

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        if table.has_reached(version):
            # Spark commits state while evaluating a batch, so a replayed batch must still be evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.merge(batch_df, key, version)

    return _start_query(aggregate_df, upsert_batch, target, table_name, every)


def process_batches(
    stream_df: DataFrame,
    handler: BatchHandler,
    target: Warehouse,
    table_name: str,
    every: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Call `handler(batch_df, version)` for each micro-batch. It must write that version and read only earlier ones.

    Each batch is materialized and read back in the main session. This avoids recomputing it on reuse,
    gives the optimizer size statistics, and restores adaptive query execution, which Spark disables
    in the session of a stateful stream.
    """

    def process_batch(batch_df: DataFrame, version: int) -> None:
        with scratch_scope():
            handler(
                ScratchTable(batch_df, partition_by=partition_by).read(target.spark),
                version,
            )

    return _start_query(stream_df, process_batch, target, table_name, every)


def _start_query(
    stream_df: DataFrame,
    handler: BatchHandler,
    target: Warehouse,
    table_name: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query with trigger interval `every`, e.g. "1 minute". If unset, process the available data and stop."""
    checkpoint_path = target.path(f"_checkpoints/{table_name}")
    if (
        target.table(table_name).has_reached(INITIAL_VERSION + 1)
        and not Location(target.spark, checkpoint_path).exists()
    ):
        # Batch IDs would restart at zero, so new batches would be mistaken for replays.
        raise RuntimeError(
            f"{table_name} has outlived its checkpoint {checkpoint_path}. Start afresh in a new folder."
        )
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(
            lambda batch_df, batch_id: handler(batch_df, INITIAL_VERSION + batch_id + 1)
        )
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _default_state_store(stream_df.sparkSession):
        return writer.start()


@contextmanager
def _default_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies the session config at startup."""
    with _SETTINGS_LOCK:
        unset_keys = [
            key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
