"""Resumable end-to-end pipeline that builds the tables, mart, model and dashboard from CSV files."""

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from latemile.jobs.dashboard import DASHBOARD_TABLES, refresh_dashboard
from latemile.jobs.load import load_tables
from latemile.jobs.mart import refresh_mart
from latemile.jobs.model import PREDICTIONS_TABLE, train_model
from latemile.marts.deliveries import MART_TABLE
from latemile.marts.features import FEATURES_TABLE
from latemile.model.forest import ForestSettings
from latemile.operators.combine import literal_frame
from latemile.schema import SOURCE_TABLES
from latemile.session import run_concurrently
from latemile.sources.commits import CommitLog
from latemile.sources.csv_files import csv_path
from latemile.sources.files import Location
from latemile.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

STAGE_OUTPUTS = {
    "load": [table.name for table in SOURCE_TABLES],
    "mart": [MART_TABLE],
    "model": [FEATURES_TABLE, PREDICTIONS_TABLE],
    "dashboard": list(DASHBOARD_TABLES),
}
REPORT_SCHEMA = "output_name string, stage string, status string, row_count bigint"


def full_refresh(
    spark: SparkSession,
    csv_folder: str,
    output_folder: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run every stage that has not finished for these CSV files, and report each output's row count.

    Within `output_folder`, source tables are written to `tables`, the model to `model`, and derived tables
    under their own names. A load with invalid rows changes nothing and blocks downstream stages. New or
    modified CSV files, or different settings, restart the pipeline from the first stage.
    """
    tables_folder = f"{output_folder}/tables"
    outputs = [
        (name, stage) for stage, names in STAGE_OUTPUTS.items() for name in names
    ]
    progress = _StageTracker(
        spark, f"{output_folder}/_progress", _run_id(spark, csv_folder, settings)
    )
    if "load" not in progress.finished:
        if not load_tables(spark, csv_folder, tables_folder).published:
            return literal_frame(
                spark, [(*output, "blocked", None) for output in outputs], REPORT_SCHEMA
            )
        progress.record("load")

    source = Warehouse(spark, tables_folder)
    derived = Warehouse(spark, output_folder)
    stages = {
        "mart": lambda: refresh_mart(source, derived),
        "model": lambda: train_model(
            source, derived, f"{output_folder}/model", settings
        ),
        "dashboard": lambda: refresh_dashboard(source, derived),
    }

    def run_stages(stage_names: list[str]) -> None:
        for stage in stage_names:
            if stage not in progress.finished:
                stages[stage]()
                progress.record(stage)

    def build_report_row(output: tuple[str, str]) -> tuple:
        name, stage = output
        return (
            name,
            stage,
            "written",
            (source if stage == "load" else derived).read(name).count(),
        )

    run_concurrently(spark, run_stages, [["mart", "dashboard"], ["model"]])
    return literal_frame(
        spark, run_concurrently(spark, build_report_row, outputs), REPORT_SCHEMA
    )


class _StageTracker:
    """Tracks a run's finished stages. Progress resets whenever a different run starts."""

    def __init__(self, spark: SparkSession, folder: str, run_id: str):
        self._log = CommitLog(spark, folder)
        self._run_id = run_id
        self.finished = set()
        for commit in self._log.commits():
            commit_run_id, _, stage = commit.label.partition("-")
            self.finished = (
                self.finished | {stage} if commit_run_id == run_id else set()
            )
        if not self.finished:
            self.record("start")

    def record(self, stage: str) -> None:
        self._log.publish(self._log.prepare(f"{self._run_id}-{stage}"))
        logger.info("Run %s passed: %s", self._run_id, stage)


def _run_id(spark: SparkSession, csv_folder: str, settings: ForestSettings) -> str:
    """Return a hash of the settings and the CSV files' names, sizes and timestamps."""
    paths = [csv_path(csv_folder, table) for table in SOURCE_TABLES]
    inputs = [(path, Location(spark, path).files()) for path in paths]
    return hashlib.sha256(repr((inputs, settings)).encode()).hexdigest()[:16]
