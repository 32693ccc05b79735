"""Command-line interface: `python -m latemile <command>`.

A SOURCE or TARGET is a folder of Parquet tables, `catalog:<namespace>`, or `database` for the SQL database
configured by the DB_* environment variables.
"""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from latemile.jobs import (
    dashboard,
    delivery,
    landing,
    load,
    mart,
    merge,
    model,
    refresh,
)
from latemile.marts.deliveries import MART_TABLE
from latemile.marts.marketplace import Marketplace
from latemile.model.experiments import CANDIDATE_DEPTHS
from latemile.model.forest import ForestSettings
from latemile.plans import discover_queries
from latemile.reports.dashboard import status_summary
from latemile.schema import GEOLOCATION, LANDING_RECORDS, ORDER_UPDATES, ORDERS, REVIEWS
from latemile.session import build_session
from latemile.sources.catalog import Catalog
from latemile.sources.database import Database
from latemile.sources.warehouse import TableStore, Warehouse
from latemile.streaming import aggregates, alerts
from latemile.streaming.landing import ingest_records
from latemile.streaming.mart import maintain_headline_figures, maintain_mart
from latemile.streaming.runner import read_stream

# Maps each streaming job name to its function and the tables it reads as streams.
STREAMING_JOBS = {
    "ingest": (ingest_records, [LANDING_RECORDS]),
    "orders": (aggregates.maintain_order_state, [ORDER_UPDATES]),
    "reviews": (aggregates.maintain_unique_reviews, [REVIEWS]),
    "late-rate": (aggregates.maintain_daily_late_rate, [ORDERS]),
    "zips": (aggregates.maintain_zip_centroids, [GEOLOCATION]),
    "mart": (maintain_mart, [ORDERS, REVIEWS]),
    "kpis": (maintain_headline_figures, [ORDER_UPDATES]),
    "overdue": (alerts.maintain_overdue_orders, [ORDER_UPDATES]),
    "risk": (alerts.score_arriving_orders, [ORDERS]),
}
MERGE_JOBS = {
    "orders": (merge.merge_orders, ORDER_UPDATES),
    "items": (merge.merge_items, LANDING_RECORDS),
    "reviews": (merge.merge_reviews, LANDING_RECORDS),
    "delivery": (delivery.merge_delivery, LANDING_RECORDS),
}
FOREST_OPTIONS = {
    "trees": "the number of trees",
    "max_depth": "up to 30",
    "min_leaf_share": "the least share of the training weight in a leaf; 0 for no bound",
    "min_leaf_orders": "the fewest orders in a leaf",
    "seed": "for both the split and the forest",
}
EXIT_BLOCKED = 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a load found invalid rows."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("latemile").setLevel(logging.INFO)
    return options.run(build_session(f"latemile {options.command}"), options) or 0


def open_store(spark: SparkSession, location: str) -> TableStore:
    if location == "database":
        return Database.from_environment(spark)
    if location.startswith("catalog:"):
        return Catalog(spark, location.removeprefix("catalog:"))
    return Warehouse(spark, location)


def _run_refresh(spark: SparkSession, options: Namespace) -> int:
    """Run the full pipeline from CSV files to tables, mart, model and dashboard."""
    report = refresh.full_refresh(
        spark, options.csv_folder, options.output_folder, _settings(options)
    )
    report.show(truncate=False)
    return EXIT_BLOCKED if report.first()["status"] == "blocked" else 0


def _run_load(spark: SparkSession, options: Namespace) -> int:
    """Load and validate the nine CSV sources, and publish them if all rows are valid."""
    target = open_store(spark, options.target)
    if isinstance(target, Warehouse):
        report = load.load_tables(spark, options.csv_folder, options.target)
    else:
        report = load.load_into(target, options.csv_folder)
    report.to_frame(spark).show(truncate=False)
    return 0 if report.published else EXIT_BLOCKED


def _run_land(spark: SparkSession, options: Namespace) -> None:
    """Split a batch of raw records into typed rows and quarantined records."""
    source, target = _open_stores(spark, options)
    landing.sort_delivery(source.read(LANDING_RECORDS.name), source, target)


def _run_merge(spark: SparkSession, options: Namespace) -> None:
    """Merge the change log or the landing records into the working copy of one table, or of all nine."""
    job, input_table = MERGE_JOBS[options.table]
    source = open_store(spark, options.source)
    job(source.read(input_table.name), source, Warehouse(spark, options.output_folder))


def _run_mart(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the delivery mart and print a summary of it."""
    source, target = _open_stores(spark, options)
    mart.refresh_mart(source, target, options.table)
    status_summary(target.read(options.table)).show()


def _run_update_mart(spark: SparkSession, options: Namespace) -> None:
    """Apply the order change log to the stored mart."""
    marketplace = Marketplace(open_store(spark, options.source))
    mart.update_mart(
        marketplace.order_updates,
        marketplace.store,
        Warehouse(spark, options.output_folder),
        options.table,
    )


def _run_backfill(spark: SparkSession, options: Namespace) -> None:
    """Rebuild one month of the month-partitioned mart."""
    marketplace = Marketplace(open_store(spark, options.source))
    target = Warehouse(spark, options.output_folder)
    mart.backfill_month(
        marketplace.order_updates, marketplace.store, target, options.month
    ).where("rebuilt").show()


def _run_dashboard(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the dashboard tables and print the KPIs."""
    source, target = _open_stores(spark, options)
    dashboard.refresh_dashboard(source, target, options.table)
    target.read(dashboard.KPI_TABLE).show(vertical=True)


def _run_train(spark: SparkSession, options: Namespace) -> None:
    """Train, save and evaluate the late delivery model."""
    source, target = _open_stores(spark, options)
    model.train_model(source, target, options.model_folder, _settings(options))
    for name in model.EVALUATION_TABLES:
        target.read(name).show(truncate=False)


def _run_tune(spark: SparkSession, options: Namespace) -> None:
    """Tune the random forest's max depth by cross-validation, and save a model with the selected depth."""
    model.tune_model(
        *_open_stores(spark, options),
        options.model_folder,
        options.depths,
        _settings(options),
    )


def _run_score(spark: SparkSession, options: Namespace) -> None:
    """Flag unshipped orders that a saved model predicts will be late."""
    model.score_unshipped(*_open_stores(spark, options), options.model_folder)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder's tables."""
    job, tables = STREAMING_JOBS[options.job]
    source = Warehouse(spark, options.data_folder)
    target = Warehouse(spark, options.output_folder)
    if options.job == "risk" and not options.model_folder:
        raise SystemExit("The risk stream needs --model-folder.")
    job_kwargs = {
        "kpis": {"source": source},
        "risk": {"source": source, "model_folder": options.model_folder},
    }
    streams = [read_stream(source, table, options.files_per_batch) for table in tables]
    job(
        *streams, target=target, every=options.every, **job_kwargs.get(options.job, {})
    ).awaitTermination()


def _run_compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a table's merged changes into one snapshot, and list the superseded paths."""
    table = Warehouse(spark, options.folder).table(options.table)
    table.compact()
    print(*table.superseded(), sep="\n")


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query."""
    result = discover_queries()[options.name](spark, options.data_folder)
    if options.target:
        open_store(spark, options.target).replace(options.name, result)
    else:
        result.show(options.rows)


def _run_sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL statement with table names in braces, such as {shop_orders}."""
    Marketplace(open_store(spark, options.source)).sql(options.statement).show(
        options.rows
    )


def _open_stores(
    spark: SparkSession, options: Namespace
) -> tuple[TableStore, TableStore]:
    return open_store(spark, options.source), open_store(spark, options.target)


def _settings(options: Namespace) -> ForestSettings:
    return ForestSettings(
        **{
            name: value
            for name, value in vars(options).items()
            if name in FOREST_OPTIONS
        }
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="latemile", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, /, *positionals: str, **choices: Sequence[str]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.set_defaults(run=handler)
        for argument, allowed in choices.items():
            subparser.add_argument(
                argument,
                choices=allowed,
                metavar=argument.upper(),
                help=", ".join(allowed),
            )
        for argument in positionals:
            subparser.add_argument(argument, metavar=argument.upper())
        return subparser

    refresh_parser = add_command("refresh", _run_refresh, "csv_folder", "output_folder")
    add_command("load", _run_load, "csv_folder", "target")
    add_command("land", _run_land, "source", "target")
    add_command("merge", _run_merge, "source", "output_folder", table=list(MERGE_JOBS))
    for mart_parser in (
        add_command("mart", _run_mart, "source", "target"),
        add_command("update-mart", _run_update_mart, "source", "output_folder"),
        add_command("dashboard", _run_dashboard, "source", "target"),
    ):
        mart_parser.add_argument(
            "--table", default=MART_TABLE, help="the name of the mart"
        )
    backfill_parser = add_command("backfill", _run_backfill, "source", "output_folder")
    backfill_parser.add_argument(
        "--month", help="YYYY-MM; by default the latest month of purchase"
    )

    train_parser = add_command("train", _run_train, "source", "target", "model_folder")
    tune_parser = add_command("tune", _run_tune, "source", "target", "model_folder")
    for name, help_text in FOREST_OPTIONS.items():
        default = getattr(ForestSettings, name)
        for model_parser in (
            (refresh_parser, train_parser)
            if name == "max_depth"
            else (refresh_parser, train_parser, tune_parser)
        ):
            model_parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=type(default),
                default=default,
                help=help_text,
            )
    tune_parser.add_argument("--depths", type=int, nargs="+", default=CANDIDATE_DEPTHS)
    add_command("score", _run_score, "source", "target", "model_folder")

    stream_parser = add_command(
        "stream", _run_stream, "data_folder", "output_folder", job=list(STREAMING_JOBS)
    )
    stream_parser.add_argument(
        "--every", help='keep running with a batch this often, such as "1 minute"'
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--model-folder", help="the saved model, for the risk stream"
    )
    add_command("compact", _run_compact, "folder", "table")

    query_parser = add_command(
        "query", _run_query, "data_folder", name=sorted(discover_queries())
    )
    query_parser.add_argument(
        "--target", help="store the result there under the query's name"
    )
    for display_parser in (
        query_parser,
        add_command("sql", _run_sql, "source", "statement"),
    ):
        display_parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
    return parser
