"""Scalar column expressions for the marketplace's business rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"
VALID_SCORES = ("1", "2", "3", "4", "5")
MIN_SATISFIED_SCORE = 4


def parse_score(text: Column) -> Column:
    """Parse a review score as an integer. Malformed records can put other text in this column, which becomes null."""
    return F.when(text.isin(*VALID_SCORES), text.try_cast("int"))


def satisfaction_label(score: Column, threshold: int = MIN_SATISFIED_SCORE) -> Column:
    """Return 1 if the review score is at least ``threshold``, or 0 if it is lower or null."""
    return F.when(score >= threshold, 1).otherwise(0)


def category_or_unknown(column_name: str) -> Column:
    """Cast a categorical column to string, replacing nulls with 'unknown'."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(UNKNOWN))


def year_month(timestamp: Column) -> Column:
    """Format a timezone-naive timestamp as a month like '2018-03', regardless of the session time zone."""
    return F.substring_index(timestamp.cast("date").cast("string"), "-", 2)
