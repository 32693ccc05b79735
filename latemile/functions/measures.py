"""Ratio and aggregate expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, floor, lit, rint, try_divide, when

FIXED_POINT_SCALE = 2.0**42


def percent(numerator: str, denominator: str) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is zero or null."""
    return try_divide(col(numerator) * 100.0, denominator)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return numerator / denominator, or 0 if undefined, as is conventional for classification metrics."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def deterministic_sum(column: Column) -> Column:
    """Sum a column of doubles so that the result does not depend on row order.

    Integer and fixed-point fractional parts are summed as integers, with an error of at most about 1e-13 per value.
    """
    integer_part = floor(column)
    scaled_fraction = rint((column - integer_part) * FIXED_POINT_SCALE).cast("bigint")
    return (
        F.sum(integer_part)
        + F.sum(scaled_fraction.cast("decimal(20,0)")).cast("double")
        / FIXED_POINT_SCALE
    )


def mean_review_score(late: bool) -> Column:
    """Average the review scores of late or on-time orders, excluding rows where `is_late` is null."""
    return avg(when(col("is_late") == late, col("review_score")))


def review_score_gap() -> Column:
    """Return the mean review score of on-time orders minus that of late orders."""
    return mean_review_score(late=False) - mean_review_score(late=True)
