"""Deduplicate reviews to one row per review id, then to one review per order."""

from pyspark.sql import Column, DataFrame

from latemile.operators.dedupe import first_per_key
from latemile.sources.scratch import ScratchTable, prefilter_by_keys

# Earliest first. The later columns are tiebreakers, so that the result never depends on row order.
REVIEW_SORT_COLUMNS = (
    "review_creation_date",
    "review_answer_timestamp",
    "review_id",
    "order_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
)


def drop_comments(reviews: DataFrame) -> DataFrame:
    """Drop the text columns, the bulk of the table. They are the last sort keys, so the same scores are selected."""
    return reviews.drop("review_comment_title", "review_comment_message")


def dedupe_review_ids(reviews: DataFrame, **aggregations: Column) -> DataFrame:
    """Return the earliest row for each review id, with optional aggregations over all rows with that id."""
    return first_per_key(
        reviews, ["review_id"], _get_sort_columns(reviews), **aggregations
    )


def first_review_per_order(unique_reviews: DataFrame) -> DataFrame:
    """Return each order's earliest review, even if its score is null."""
    return first_per_key(
        unique_reviews, ["order_id"], _get_sort_columns(unique_reviews)
    )


def first_reviews(reviews: DataFrame) -> DataFrame:
    """Return each order's earliest review, after deduplicating each review id to its earliest row."""
    return first_review_per_order(dedupe_review_ids(reviews))


def get_candidate_reviews(reviews: DataFrame, orders: ScratchTable) -> DataFrame:
    """Return at least the rows that determine the first reviews of `orders`: all rows with any of their review ids."""
    if not orders.is_small():
        return reviews
    review_ids = ScratchTable(
        prefilter_by_keys(reviews, orders, "order_id").select("review_id").distinct()
    )
    return prefilter_by_keys(reviews, review_ids, "review_id")


def _get_sort_columns(reviews: DataFrame) -> list[str]:
    return [name for name in REVIEW_SORT_COLUMNS if name in reviews.columns]
