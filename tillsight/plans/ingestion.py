"""Ingest the marketplace's CSV exports into typed Parquet tables in a data folder."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillsight.concurrency import map_concurrently
from tillsight.reporting import log
from tillsight.sources.catalog import table_path
from tillsight.sources.files import join_path, publish
from tillsight.sources.literals import create_literal_df
from tillsight.sources.schemas import COLUMNS, SOURCE_TABLES
from tillsight.sources.text_files import (
    CORRUPT_RECORD_COLUMN,
    read_csv_by_name,
    write_json,
)
from tillsight.sources.workspace import resolve_output_folder

_SUMMARY_SCHEMA = "table_name string, row_count bigint, column_count int, null_cells bigint, text_length bigint"


def load_source_csvs(
    spark: SparkSession,
    csv_dir: str,
    *,
    output_dir: str | None = None,
    file_names: Mapping[str, str] | None = None,
    multi_line_tables: Sequence[str] = ("order_reviews",),
) -> DataFrame:
    """Validate the nine CSV exports, write them as typed tables and return a load summary.

    A table's file is ``<table>.csv`` unless overridden in ``file_names``. Only the ``multi_line_tables`` may have
    line breaks inside fields; split large ones into multiple files. Nothing is written if a file or column is missing
    or a file would be parsed incorrectly. Records that don't match their schema are excluded, counted and quarantined
    in the ``misfits`` folder.
    """
    folder = resolve_output_folder(
        spark, output_dir, *[f"{table}.parquet" for table in SOURCE_TABLES]
    )

    def read_table(table: str) -> DataFrame:
        file_name = (file_names or {}).get(table, f"{table}.csv")
        return read_csv_by_name(
            spark,
            join_path(csv_dir, file_name),
            COLUMNS[table],
            table in multi_line_tables,
        )

    source_dfs = dict(
        zip(SOURCE_TABLES, map_concurrently(spark, read_table, SOURCE_TABLES))
    )
    summaries = map_concurrently(
        spark, lambda table: _store(source_dfs[table], table, folder), SOURCE_TABLES
    )
    log.info("Wrote the source tables to %s", folder)
    return create_literal_df(spark, summaries, _SUMMARY_SCHEMA)


def _store(df: DataFrame, table: str, folder: str) -> tuple:
    """Write valid records and collect metrics in one pass; the file is reread only to quarantine corrupt records."""
    columns = COLUMNS[table]
    is_valid = F.col(CORRUPT_RECORD_COLUMN).isNull()
    observation = Observation()
    null_count = sum(F.col(name).isNull().cast("long") for name in columns)
    text_length = sum(
        F.zeroifnull(F.length(name)).cast("long")
        for name, dtype in columns.items()
        if dtype == "string"
    )
    observed_df = df.observe(
        observation,
        F.count_if(is_valid).alias("rows"),
        F.count_if(~is_valid).alias("misfits"),
        F.sum(F.regexp_count(CORRUPT_RECORD_COLUMN, F.lit(r"\n(?!\z)")) + 1).alias(
            "misfit_lines"
        ),
        F.sum(F.when(is_valid, null_count)).alias("nulls"),
        F.sum(F.when(is_valid, text_length)).alias("length"),
    )
    publish(
        df.sparkSession,
        table_path(folder, table),
        observed_df.filter(is_valid).drop(CORRUPT_RECORD_COLUMN).write.parquet,
    )

    metrics = observation.get
    if metrics["misfits"]:
        corrupt_counts = metrics["misfits"], metrics["misfit_lines"]
        log.warning(
            "%s: %d records don't fit the schema; their %d lines were left out",
            table,
            *corrupt_counts,
        )
        write_json(df.filter(~is_valid), join_path(folder, "misfits", f"{table}.json"))
    else:
        log.info("%s: all %d records fit the schema", table, metrics["rows"])
    return (
        table,
        metrics["rows"],
        len(columns),
        metrics["nulls"] or 0,
        metrics["length"] or 0,
    )
