"""Streaming ingestion of raw CSV records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from latemile.ingest.records import ERROR_CODES
from latemile.ingest.verdicts import (
    ACCEPTED,
    split_outputs,
    route_records,
    classify_records,
)
from latemile.session import run_concurrently
from latemile.sources.warehouse import Warehouse
from latemile.streaming.runner import process_batches

INGESTED_PREFIX = "ingested_"
BATCH_COUNTS_TABLE = "ingested_counts"


def ingest_records(
    records: DataFrame, target: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append valid records to `ingested_<table>` as typed rows, and invalid records to `ingested_quarantine`.

    Validation is row-level only. Primary and foreign keys are not checked, because a parent row may arrive later.
    """

    def append_batch(batch_df: DataFrame, version: int) -> None:
        tables = {
            INGESTED_PREFIX + name: df for name, df in split_outputs(batch_df).items()
        }
        tables[BATCH_COUNTS_TABLE] = batch_df.groupBy(
            "table_name", "file_name", "verdict"
        ).count()
        run_concurrently(
            target.spark,
            lambda name: target.table(name).append(tables[name], version),
            tables,
        )

    routed_df = route_records(classify_records(records))
    return process_batches(
        routed_df,
        append_batch,
        target,
        BATCH_COUNTS_TABLE,
        every,
        partition_by=["output"],
    )


def ingest_summary(target: Warehouse) -> DataFrame:
    """Return cumulative record counts per table and file: total, accepted, and by error code."""
    status_counts = [
        F.sum(when(col("verdict") == status, col("count")).otherwise(0)).alias(status)
        for status in (ACCEPTED, *ERROR_CODES)
    ]
    grouped_by_file = target.read(BATCH_COUNTS_TABLE).groupBy("table_name", "file_name")
    return grouped_by_file.agg(F.sum("count").alias("record_count"), *status_counts)
