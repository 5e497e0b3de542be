"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(quoted_col(name).cast("string"), F.lit(""))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a null-safe key for joining results back to documents. It distinguishes texts that share an id."""
    return F.struct(
        quoted_col(id_col).alias("id"),
        F.xxhash64(quoted_col(text_col).cast("string")).alias("text_hash"),
    )


def to_keyed_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the join ``key`` and nest all columns in a ``row`` struct to avoid clashes with temporary columns."""
    return docs.select(
        row_key(id_col, text_col).alias("key"), F.struct("*").alias("row")
    )


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any with the same names. The struct is evaluated once per row."""
    expanded = F.inline(F.array(fields))
    field_names = {name.lower() for name in df.select(expanded).columns}
    return df.select(
        *[quoted_col(name) for name in df.columns if name.lower() not in field_names],
        expanded
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def assign_fold(id_col: str, num_folds: int) -> Column:
    """Return a row's cross-validation fold: the CRC-32 of its id string, modulo ``num_folds``. Null for a null id."""
    return F.crc32(quoted_col(id_col).cast("string").cast("binary")) % num_folds
