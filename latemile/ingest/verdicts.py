"""Classify each record in a batch as loadable or rejected, with the rejection reason."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from latemile.ingest.checks import read_parent_keys
from latemile.ingest.records import (
    explode_fields,
    validate_records,
    primary_key_string,
    typed_columns,
)
from latemile.operators.combine import union_all
from latemile.operators.dedupe import first_per_key
from latemile.schema import PARENT_TABLES, PRODUCTS, REVIEWS, SOURCE_TABLES, TIME, Table
from latemile.sources.scratch import as_lookup, materialize
from latemile.sources.warehouse import TableStore

ORPHAN = "orphan"
DUPLICATE = "duplicate"
REPAIRED = "repaired"
ACCEPTED = "accepted"

QUARANTINE = "quarantine"
QUARANTINE_COLUMNS = ("record_id", "table_name", "file_name", "csv_text", "verdict")


def classify_records(records: DataFrame) -> DataFrame:
    """Add `fields` and a `verdict` based only on record-level validation: the error code, or `accepted`."""
    return (
        validate_records(records)
        .withColumn("verdict", coalesce("fault", lit(ACCEPTED)))
        .drop("fault")
    )


def classify_with_key_checks(
    records: DataFrame, store: TableStore, tables: Sequence[Table] = SOURCE_TABLES
) -> DataFrame:
    """Add `fields` and a `verdict` based on record-level validation plus primary and foreign key checks.

    A valid record is an `orphan` if a parent is neither stored nor loadable from the same batch. Otherwise it is
    a `duplicate` if another valid, non-orphan record with the same key sorts first. A product with an unknown
    category is `repaired` instead of rejected. Only the parent tables in `tables` are read from the store.

    Orphans and duplicate keys are computed on narrow projections and joined back as lookups, so the full
    records are shuffled only if the lookups are too large to broadcast.
    """
    validated = materialize(
        validate_records(records).withColumn("key", primary_key_string())
    )
    valid_records = validated.where(isnull("fault") & isnotnull("key"))
    orphans = _find_orphan_records(
        valid_records, store, [table for table in PARENT_TABLES if table in tables]
    )
    is_product = col("table_name") == PRODUCTS.name
    candidates = valid_records.join(
        orphans.where(~is_product), "record_id", "left_anti"
    )
    verdict = (
        when(isnotnull("fault"), col("fault"))
        .when(col("dangles") & ~is_product, ORPHAN)
        .when(col("record_id") != col("first_record_id"), DUPLICATE)
        .when(col("dangles"), REPAIRED)
        .otherwise(ACCEPTED)
    )
    # Salt null join keys (e.g. all geolocation rows) to avoid skew. An accidental match cannot change their verdict.
    salted = validated.withColumn(
        "key", coalesce("key", col("record_id").cast("string"))
    )
    return (
        salted.join(
            orphans.select("record_id", lit(True).alias("dangles")), "record_id", "left"
        )
        .join(_find_duplicate_keys(candidates), ["table_name", "key"], "left")
        .select(*records.columns, "fields", verdict.alias("verdict"))
    )


def is_loadable() -> Column:
    return col("verdict").isin(ACCEPTED, REPAIRED)


def record_key() -> Column:
    """Return a record's idempotency key. Record ids alone are not unique because they restart in every batch."""
    return sha2(
        to_json(struct("file_name", "record_id", "table_name", "csv_text")), 256
    )


def route_records(classified_records: DataFrame) -> DataFrame:
    """Add `output`, the target table or quarantine. Keep `fields` for loadable records and `csv_text` for the rest."""
    return classified_records.withColumns(
        {
            "csv_text": when(~is_loadable(), col("csv_text")),
            "fields": when(is_loadable(), col("fields")),
            "output": when(is_loadable(), col("table_name")).otherwise(QUARANTINE),
        }
    )


def split_outputs(
    routed_records: DataFrame, tables: Sequence[Table] = SOURCE_TABLES
) -> dict[str, DataFrame]:
    """Return each table's typed rows and the quarantined records, keyed by output name."""
    outputs = {
        QUARANTINE: routed_records.where(col("output") == QUARANTINE).select(
            *QUARANTINE_COLUMNS
        )
    }
    for table in tables:
        df = routed_records.where(col("output") == table.name).select(
            *typed_columns(table), "verdict"
        )
        if table is PRODUCTS:
            category = when(col("verdict") != REPAIRED, col("product_category_name"))
            df = df.withColumn("product_category_name", category)
        outputs[table.name] = df.drop("verdict")
    return outputs


def _find_orphan_records(
    valid_records: DataFrame, store: TableStore, parent_tables: Sequence[Table]
) -> DataFrame:
    """Return a (`record_id`, `table_name`) lookup of records with a foreign key that matches no parent.

    Parent tables whose records are never rejected as orphans are resolved first, so that rejections cascade.
    """
    field_values = explode_fields(valid_records).where(isnotnull("text"))
    root_tables = [
        table for table in parent_tables if not table.foreign_keys or table is PRODUCTS
    ]
    dependent_tables = [table for table in parent_tables if table not in root_tables]
    orphans = valid_records.select("record_id", "table_name").limit(0)
    for level_tables in filter(None, (root_tables, dependent_tables)):
        table_names = [table.name for table in level_tables]
        incoming_parents = valid_records.where(
            col("table_name").isin(table_names)
        ).join(orphans, "record_id", "left_anti")
        parent_keys = read_parent_keys(store, level_tables).union(
            incoming_parents.select("table_name", "key").distinct()
        )
        unmatched = field_values.where(col("parent_table").isin(table_names)).join(
            parent_keys, parent_keys.columns, "left_anti"
        )
        orphans = as_lookup(
            union_all([orphans, unmatched.select(orphans.columns)]).distinct()
        )
    return orphans


def _find_duplicate_keys(candidates: DataFrame) -> DataFrame:
    """Return a lookup of duplicate keys with their `first_record_id`. Reviews are ranked by date, then record id."""
    review_dates = {
        name: when(
            col("table_name") == REVIEWS.name,
            get("fields", REVIEWS.columns.index(name)).try_cast(TIME),
        )
        for name in ("review_creation_date", "review_answer_timestamp")
    }
    keyed_records = candidates.withColumns(review_dates).select(
        "table_name", "key", *review_dates, "record_id"
    )
    first_records = first_per_key(
        keyed_records,
        ["table_name", "key"],
        [*review_dates, "record_id"],
        claims=count("*"),
    )
    duplicate_keys = first_records.where(col("claims") > 1)
    return as_lookup(
        duplicate_keys.select(
            "table_name", "key", col("record_id").alias("first_record_id")
        )
    )
