"""Helpers for monetary amounts, stored as doubles with at most two decimal places."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_sum(amount_col: str) -> Column:
    """Sum a monetary column, ignoring nulls.

    Summing whole cents avoids floating-point error, so the total doesn't depend on row order. This keeps
    thresholds, ties and any models trained on these totals reproducible across runs.
    """
    return F.sum(F.rint(F.col(amount_col) * 100)) / 100
