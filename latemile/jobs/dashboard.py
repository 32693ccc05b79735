"""Publish the dashboard metrics as three small tables that any BI tool can read."""

import logging

from latemile.jobs.mart import refresh_mart
from latemile.marts.deliveries import MART_TABLE
from latemile.reports.dashboard import (
    delay_histogram,
    headline_figures,
    score_by_lateness,
)
from latemile.sources.warehouse import TableStore, replace_all

logger = logging.getLogger(__name__)

KPI_TABLE = "delivery_kpis"
DASHBOARD_TABLES = {
    KPI_TABLE: headline_figures,
    "score_by_lateness": score_by_lateness,
    "delay_histogram": delay_histogram,
}


def refresh_dashboard(
    source: TableStore, target: TableStore, mart_table: str = MART_TABLE
) -> dict[str, int]:
    """Rebuild the dashboard tables from the mart in `target`, first building the mart from `source` if missing."""
    if not target.exists(mart_table):
        refresh_mart(source, target, mart_table)
    mart = target.read(mart_table)
    row_counts = replace_all(
        target,
        {name: build_report(mart) for name, build_report in DASHBOARD_TABLES.items()},
    )
    logger.info("Replaced the dashboard tables: %s", row_counts)
    return row_counts
