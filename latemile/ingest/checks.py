"""Report type, not-null, primary key and foreign key violations in a batch of raw CSV records."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    sha2,
    unhex,
    when,
)

from latemile.ingest.records import explode_fields, primary_key_string, parse_records
from latemile.operators.combine import literal_frame, union_all
from latemile.schema import PARENT_TABLES, SOURCE_TABLES, Table
from latemile.sources.scratch import materialize
from latemile.sources.warehouse import TableStore


def check_types(records: DataFrame) -> DataFrame:
    """Report the non-null value count, type violation count and first failing record for each declared column."""
    values = explode_fields(parse_records(records)).where(isnotnull("text"))
    violation_counts = _count_violations(
        values, ~col("fits"), lambda table: table.columns
    )
    return violation_counts.toDF(
        "table_name",
        "column_name",
        "values_checked",
        "bad_values",
        "first_bad_record_id",
    )


def check_not_null(records: DataFrame) -> DataFrame:
    """Report the well-formed record count, null count and first failing record for each required column."""
    values = explode_fields(parse_records(_filter_keyed_records(records))).where(
        "required"
    )
    violation_counts = _count_violations(
        values, isnull("text"), lambda table: table.required_columns
    )
    return violation_counts.toDF(
        "table_name",
        "column_name",
        "records_checked",
        "missing_values",
        "first_missing_record_id",
    )


def check_primary_key(records: DataFrame) -> DataFrame:
    """Report duplicate primary keys in the batch, with the number of distinct record versions for each."""
    # Compare versions by hash to avoid shuffling the raw CSV text.
    version_hash = unhex(sha2("csv_text", 256)).alias("version")
    keyed_records = parse_records(_filter_keyed_records(records)).select(
        "table_name",
        explode_outer(array(primary_key_string())).alias("key_text"),
        "record_id",
        version_hash,
    )
    return (
        keyed_records.where(isnotnull("key_text"))
        .groupBy("table_name", "key_text")
        .agg(
            count("*").alias("record_count"),
            count_distinct("version").alias("version_count"),
            F.min("record_id").alias("first_record_id"),
            F.max("record_id").alias("last_record_id"),
        )
        .where(col("record_count") > 1)
    )


def check_foreign_key(records: DataFrame, store: TableStore) -> DataFrame:
    """Report foreign keys that match neither a stored parent row nor a well-formed parent record in the batch."""
    parent_key_columns = [f"{table.name}.{table.key[0]}" for table in PARENT_TABLES]
    is_parent_key = concat_ws(".", "table_name", "column_name").isin(parent_key_columns)
    is_foreign_key = isnotnull("parent_table")
    values = materialize(
        explode_fields(parse_records(_filter_keyed_records(records)))
        .where(isnotnull("text") & (is_foreign_key | is_parent_key))
        .select("record_id", "column_name", "table_name", "parent_table", "text")
    )
    parent_keys = read_parent_keys(store, PARENT_TABLES).union(
        values.where(~is_foreign_key).select("table_name", "text").distinct()
    )
    return (
        values.where(is_foreign_key)
        .join(parent_keys, ["parent_table", "text"], "left_anti")
        .select(*values.columns)
        .withColumnRenamed("text", "missing_value")
    )


def read_parent_keys(store: TableStore, parent_tables: Iterable[Table]) -> DataFrame:
    """Read the stored primary keys of the given tables as (`parent_table`, `text`) rows."""
    return union_all(
        store.read(table.name).select(
            lit(table.name).alias("parent_table"), col(table.key[0]).alias("text")
        )
        for table in parent_tables
    )


def _filter_keyed_records(records: DataFrame) -> DataFrame:
    return records.where(
        col("table_name").isin([table.name for table in SOURCE_TABLES if table.key])
    )


def _count_violations(
    values: DataFrame, is_violation: Column, get_columns: Callable[[Table], list[str]]
) -> DataFrame:
    """Return the value count, violation count and first failing record per column, including columns with no data."""
    counts = values.groupBy("table_name", "column_name").agg(
        count("*").alias("checked"),
        count_if(is_violation).alias("bad"),
        F.min(when(is_violation, col("record_id"))),
    )
    table_column_pairs = [
        (table.name, name) for table in SOURCE_TABLES for name in get_columns(table)
    ]
    expected = literal_frame(
        values.sparkSession, table_column_pairs, "table_name string, column_name string"
    )
    return expected.join(counts, expected.columns, "left").fillna(0, ["checked", "bad"])
