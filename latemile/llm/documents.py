"""Spark expressions and helpers for documents and tokenization, shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    size,
    split,
    struct,
)

from latemile.sources.scratch import ScratchTable, as_lookup

# For use in a regex character class. Java tests listed characters with one table lookup, but each range separately.
WHITESPACE_CHARS = r" \t\n\x0B\f\r"


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split the text on whitespace, dropping empty tokens."""
    return array_remove(split(text, f"[{WHITESPACE_CHARS}]"), "")


def word_count(text: Column) -> Column:
    return size(split_on_whitespace(text)).cast("long")


def non_blank_lines(text: Column) -> Column:
    """Return the lines that contain a non-whitespace character."""
    return F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns like `withColumns`, with an optimizer barrier so that no column is recomputed downstream.

    The optimizer inlines a projected expression into the filters and lambdas that use it, where it would run once
    per use or even per array element. It does not inline across a generator, so a single-row one is the barrier. The
    generator only passes values through, because it would interpret expressions that a projection compiles.
    """
    return df.withColumns(columns).select(inline(array(struct("*"))))


def dedupe_by_doc_id(documents: DataFrame) -> DataFrame:
    """Return one row per doc_id, for operators whose results reference other documents by id.

    Rows with a null id cannot be referenced and are dropped. Among rows with the same id, the one whose text
    sorts first is kept, with the other columns as tiebreakers. Only texts with duplicate ids are shuffled.
    """
    with_id = documents.where(col("doc_id").isNotNull())
    duplicate_ids = ScratchTable(
        with_id.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if not duplicate_ids.measured["rows"]:
        return with_id
    first_row = min_by(
        struct("*"), struct(text_or_empty(), struct("*").cast("string"))
    ).alias("row")
    deduped = (
        with_id.join(duplicate_ids.for_join(), "doc_id")
        .groupBy("doc_id")
        .agg(first_row)
        .select("row.*")
    )
    return _exclude_doc_ids(with_id, duplicate_ids.for_join()).unionByName(deduped)


def drop_rejected_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Deduplicate by doc_id and drop documents whose `kept` flag in `decisions` is false, preserving all columns."""
    return _exclude_doc_ids(
        dedupe_by_doc_id(documents),
        as_lookup(decisions.where(~col("kept")).select("doc_id")),
    )


def _exclude_doc_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    return documents.join(ids, documents["doc_id"] == ids["doc_id"], "left_anti")
