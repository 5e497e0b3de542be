"""Job reporting. Jobs log counts and small summary tables to the ``tillsight`` logger at INFO level."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("tillsight")

MAX_REPORT_ROWS = 100


def log_summary(title: str, summary_df: DataFrame) -> None:
    """Log a summary table, one line per row."""
    rows = summary_df.limit(MAX_REPORT_ROWS + 1).collect()
    lines = [
        ", ".join(
            f"{name}={_format_value(value)}" for name, value in row.asDict().items()
        )
        for row in rows
    ]
    if len(lines) > MAX_REPORT_ROWS:
        lines[-1] = "(further rows are not shown)"
    log.info("%s:\n  %s", title, "\n  ".join(lines) or "(no rows)")


def _format_value(value: object) -> str:
    return f"{value:.4f}" if isinstance(value, float) else str(value)
