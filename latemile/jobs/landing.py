"""Split a batch of raw CSV records into typed rows and quarantined records."""

import logging

from pyspark.sql import DataFrame

from latemile.ingest.verdicts import (
    classify_with_key_checks,
    split_outputs,
    route_records,
)
from latemile.sources.scratch import ScratchTable, scratch_scope
from latemile.sources.warehouse import TableStore, replace_all

logger = logging.getLogger(__name__)

LANDED_PREFIX = "landed_"
VERDICTS_TABLE = "landed_verdicts"


@scratch_scope()
def sort_delivery(
    records: DataFrame, source: TableStore, target: TableStore
) -> dict[str, int]:
    """Overwrite `landed_<table>` for each source table, as well as `landed_quarantine` and `landed_verdicts`.

    The landed rows satisfy every constraint once they are added to the tables in `source`. All other
    records are quarantined with their raw text and one rejection reason. Returns the row count of each output.
    """
    classified_records = classify_with_key_checks(records, source)
    # Partition by output so the batch is scanned once in total instead of once per table.
    with ScratchTable(
        route_records(classified_records), partition_by=["output"]
    ) as staged:
        outputs = {
            LANDED_PREFIX + name: df for name, df in split_outputs(staged.frame).items()
        }
        outputs[VERDICTS_TABLE] = staged.frame.select(
            "record_id", "table_name", "verdict"
        )
        row_counts = replace_all(target, outputs)
    logger.info("Sorted the delivery into %s", row_counts)
    return row_counts
