"""CSV and JSON I/O. Each output is a folder of part files, one per task, that is visible only once complete.

The caller specifies whether CSV fields may contain line breaks. In single-line mode, files of any size are splittable;
in multi-line mode, each part file is read by one task. Files that the chosen mode would misparse are rejected.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.reporting import log
from tillsight.sources.files import exists, publish
from tillsight.sources.schemas import to_ddl

CORRUPT_RECORD_COLUMN = "misfit_record"

# RFC 4180: quotes are escaped by doubling; backslashes, NUL characters and surrounding whitespace are literal.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_UNCLOSED_QUOTED_FIELD_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header. Data round-trips through :func:`read_csv`, except that empty strings become null."""
    writer = df.write.options(
        **_CSV_DIALECT, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    publish(df.sparkSession, path, writer.csv)
    log.info("Wrote %s", path)


def write_json(df: DataFrame, path: str) -> None:
    """Write one JSON object per line."""
    publish(df.sparkSession, path, df.write.json)
    log.info("Wrote %s", path)


def read_csv(
    spark: SparkSession, path: str, schema: str, multi_line: bool = True
) -> DataFrame:
    """Read CSV whose header has exactly the columns of ``schema``, failing on any malformed record."""
    return _create_validating_reader(spark, path, multi_line).csv(
        path, schema=schema, mode="FAILFAST"
    )


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file."""
    _require_file(spark, path)
    return spark.read.options(**_CSV_DIALECT).csv(path).columns


def read_csv_by_name(
    spark: SparkSession, path: str, columns: Mapping[str, str], multi_line: bool = True
) -> DataFrame:
    """Read the typed ``columns`` from CSV by header name, ignoring column order and extra columns.

    The added ``CORRUPT_RECORD_COLUMN`` holds the raw text of malformed records and is null otherwise.
    Whitespace-only lines are skipped.
    """
    header = read_csv_header(spark, path)
    if missing := [name for name in columns if name not in header]:
        raise ValueError(f"the CSV file {path} lacks the columns {', '.join(missing)}")
    schema = to_ddl(
        {
            **{name: columns.get(name, "string") for name in header},
            CORRUPT_RECORD_COLUMN: "string",
        }
    )
    reader = _create_validating_reader(spark, path, multi_line).option(
        "columnPruning", False
    )
    records_df = reader.csv(
        path, schema=schema, columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN
    ).select(*columns, CORRUPT_RECORD_COLUMN)
    return records_df.filter(
        F.col(CORRUPT_RECORD_COLUMN).isNull()
        | F.col(CORRUPT_RECORD_COLUMN).rlike(r"\S")
    )


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines, failing on any record that doesn't match ``schema``."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def _require_file(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"the CSV file {path} is missing")


def _create_validating_reader(
    spark: SparkSession, path: str, multi_line: bool
) -> DataFrameReader:
    """Check the input for the chosen mode and return a reader that validates each file's header against the schema."""
    _require_file(spark, path)
    if multi_line and _has_mixed_line_endings(spark, path):
        raise ValueError(
            f"the CSV file {path} ends some records with CRLF and others with LF; use one throughout"
        )
    if not multi_line and (
        line := spark.read.text(path)
        .filter(F.col("value").rlike(_UNCLOSED_QUOTED_FIELD_PATTERN))
        .first()
    ):
        raise ValueError(
            f"the CSV file {path} isn't declared multi-line, but a quote stays open in {line[0][:200]!r}"
        )
    return spark.read.options(**_CSV_DIALECT, multiLine=multi_line, enforceSchema=False)


def _has_mixed_line_endings(spark: SparkSession, path: str) -> bool:
    """Return whether any part file mixes CRLF and LF record terminators, ignoring line breaks inside quotes.

    Spark's multi-line parser assumes a file's first line ending is used throughout.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("place"),
        F.regexp_count("value", F.lit('"')).alias("quotes"),
        F.col("value").endswith("\r").alias("is_crlf"),
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start", "place")
    # The last line may have no line terminator.
    has_ending = F.col("is_crlf") | F.lead("place").over(file_window).isNotNull()
    endings_df = lines_df.withColumn(
        "ends_record", has_ending & (F.sum("quotes").over(file_window) % 2 == 0)
    ).filter("ends_record")
    is_mixed = F.min("is_crlf") != F.max("is_crlf")
    return (
        not endings_df.groupBy("file_path")
        .agg(is_mixed.alias("is_mixed"))
        .filter("is_mixed")
        .isEmpty()
    )
