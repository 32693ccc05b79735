"""Parse and validate raw CSV records against the declared table schemas.

A batch contains records for all tables. The schemas are embedded in the query plan as a constant map, so a
single scan with one small expression handles them all, regardless of the number of tables and columns.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    transform,
    try_element_at,
    when,
    zip_with,
)

from latemile.functions.csv_fields import fits, split_record, typed, unquote
from latemile.schema import SOURCE_TABLES, Table

# Record-level validation errors, in order of precedence. Only the first that applies is reported.
ERROR_CODES = UNKNOWN_TABLE, MALFORMED, BAD_VALUE, MISSING_VALUE = (
    "unknown_table",
    "malformed",
    "bad_value",
    "missing_value",
)

COLUMN_SPEC_SCHEMA = "struct<column_name string, type string, max_length int, required boolean, parent_table string>"


def parse_records(records: DataFrame) -> DataFrame:
    """Add `fields`, the record's values as strings, or null if the record is malformed or its table is unknown."""
    field_count_matches = array_size("fields") == array_size(_column_specs())
    tokenized = records.withColumn("fields", split_record(col("csv_text")))
    return tokenized.withColumn(
        "fields", when(field_count_matches, transform("fields", unquote))
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Add `fields` and `fault`, which is one of `ERROR_CODES`, or null if record-level validation passes."""
    field_errors = zip_with(
        "fields",
        _column_specs(),
        lambda text, column_spec: when(
            ~_matches_declared_type(text, column_spec), BAD_VALUE
        ).when(text.isNull() & column_spec.required, MISSING_VALUE),
    )
    # Field error codes sort alphabetically in order of precedence, so `array_min` picks the one to report.
    error_code = (
        when(_column_specs().isNull(), UNKNOWN_TABLE)
        .when(isnull("fields"), MALFORMED)
        .otherwise(array_min(field_errors))
    )
    return parse_records(records).withColumn("fault", error_code)


def explode_fields(parsed: DataFrame) -> DataFrame:
    """Explode well-formed records into one row per field, with its `text`, column spec and `fits` type check."""
    fields = arrays_zip(col("fields").alias("text"), _column_specs().alias("column"))
    # A non-outer explode would add a filter on `fields`, duplicating the parsing expression in the plan.
    return (
        parsed.select("record_id", "table_name", inline_outer(fields))
        .where(isnotnull("column"))
        .select(
            "record_id",
            "table_name",
            "text",
            "column.*",
            _matches_declared_type(col("text"), col("column")).alias("fits"),
        )
    )


def primary_key_string() -> Column:
    """Return a parsed record's primary key as a slash-separated string, with numbers normalized.

    The result is null if the table has no primary key, or if a key field is missing or fails its type check.
    """
    key_exprs = []
    for table in SOURCE_TABLES:
        key_parts = []
        for index, field in enumerate(table.fields):
            if field.name in table.key:
                text = get("fields", index)
                value = when(
                    fits(text, field.type, field.max_length), typed(text, field.type)
                )
                key_parts += [lit("/"), value.cast("string")]
        if key_parts:
            key_exprs.append(
                when(col("table_name") == table.name, concat(*key_parts[1:]))
            )
    return coalesce(*key_exprs)


def typed_columns(table: Table) -> list[Column]:
    """Cast a parsed record's `fields` to the columns of `table`. The values must already have passed type checks."""
    return [
        get("fields", index).try_cast(field.type).alias(field.name)
        for index, field in enumerate(table.fields)
    ]


def cast_records(records: DataFrame, table: Table) -> DataFrame:
    """Return each record for `table` with a `parsed` flag and its typed columns, which are null if parsing failed.

    A record parses if it is well-formed and all its values pass type checks. Required columns may be null.
    """
    validated = validate_records(records.where(col("table_name") == table.name))
    is_parsed = isnull("fault") | (col("fault") == MISSING_VALUE)
    parse_results = validated.select(
        "record_id",
        is_parsed.alias("parsed"),
        when(is_parsed, col("fields")).alias("fields"),
    )
    return parse_results.select("record_id", "parsed", *typed_columns(table))


def _column_specs() -> Column:
    """Return the column specs for the record's table, or null if the table is unknown."""
    specs_by_table = {
        table.name: [
            {
                "column_name": field.name,
                "type": field.type.simpleString(),
                "max_length": field.max_length,
                "required": field.name in table.required_columns,
                "parent_table": field.parent,
            }
            for field in table.fields
        ]
        for table in SOURCE_TABLES
    }
    return try_element_at(
        from_json(
            lit(json.dumps(specs_by_table)), f"map<string, array<{COLUMN_SPEC_SCHEMA}>>"
        ),
        "table_name",
    )


def _matches_declared_type(text: Column, column_spec: Column) -> Column:
    types_by_name = {
        field.type.simpleString(): field.type
        for table in SOURCE_TABLES
        for field in table.fields
    }
    return coalesce(
        *(
            when(
                column_spec.type == name,
                fits(text, types_by_name[name], column_spec.max_length),
            )
            for name in types_by_name
        )
    )
