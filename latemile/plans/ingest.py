"""Queries that validate, repair and merge incoming data."""

from pyspark.sql import DataFrame, SparkSession

from latemile.ingest import audit, checks, repairs
from latemile.ingest.records import cast_records
from latemile.jobs import merge
from latemile.jobs.delivery import merge_delivery
from latemile.jobs.landing import VERDICTS_TABLE, sort_delivery
from latemile.marts import reviews
from latemile.marts.marketplace import Marketplace
from latemile.schema import REVIEWS
from latemile.sources.warehouse import Warehouse


def csv_load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw review records to the reviews schema, preserving quoted multi-line comments."""
    return cast_records(Marketplace.at(spark, data_dir).landing_records, REVIEWS)


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landing values that fail to parse or exceed their length or precision, per column."""
    return checks.check_types(Marketplace.at(spark, data_dir).landing_records)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landing records with a missing value, per required column."""
    return checks.check_not_null(Marketplace.at(spark, data_dir).landing_records)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate primary keys in the landing batch."""
    return checks.check_primary_key(Marketplace.at(spark, data_dir).landing_records)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys in the landing batch with no parent in either the stored tables or the batch."""
    marketplace = Marketplace.at(spark, data_dir)
    return checks.check_foreign_key(marketplace.landing_records, marketplace.store)


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route landing records to typed tables or quarantine, and return each record's validation result."""
    marketplace = Marketplace.at(spark, data_dir)
    target = Warehouse.scratch(spark)
    sort_delivery(marketplace.landing_records, marketplace.store, target)
    return target.read(VERDICTS_TABLE)


def repair_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products, with untranslated categories set to null."""
    marketplace = Marketplace.at(spark, data_dir)
    return repairs.repair_product_categories(
        marketplace.products, marketplace.translations
    )


def dedupe_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews, keeping the earliest row per review id."""
    return reviews.dedupe_review_ids(Marketplace.at(spark, data_dir).reviews)


def shared_review_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders connected by shared review ids, and identify those left with no review by deduplication."""
    return repairs.shared_review_groups(Marketplace.at(spark, data_dir).reviews)


def stored_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the violations of each primary and foreign key in the stored tables."""
    return audit.key_audit(Warehouse(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payment total does not match their item prices plus freight."""
    marketplace = Marketplace.at(spark, data_dir)
    return audit.reconcile_payments(
        marketplace.orders, marketplace.items, marketplace.payments
    )


def merge_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders table after merging the change log into it."""
    marketplace = Marketplace.at(spark, data_dir)
    return merge.merge_orders(
        marketplace.order_updates, marketplace.store, Warehouse.scratch(spark)
    ).read()


def upsert_landing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order items table after upserting the valid item records from the landing batch."""
    marketplace = Marketplace.at(spark, data_dir)
    return merge.merge_items(
        marketplace.landing_records, marketplace.store, Warehouse.scratch(spark)
    ).read()


def merge_landing_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews table after merging the landing batch, keeping the earliest row per review id."""
    marketplace = Marketplace.at(spark, data_dir)
    return merge.merge_reviews(
        marketplace.landing_records, marketplace.store, Warehouse.scratch(spark)
    ).read()


def merge_landing_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full landing batch into all nine tables at once, and summarize the changes per table."""
    marketplace = Marketplace.at(spark, data_dir)
    return merge_delivery(
        marketplace.landing_records, marketplace.store, Warehouse.scratch(spark)
    )
