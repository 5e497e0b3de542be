"""Catalog for looking up input tables by name."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.sources.files import join_path
from tillsight.sources.schemas import get_table_schema


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or folder under ``data_dir``."""
    return join_path(data_dir, f"{table}.parquet")


@dataclass(frozen=True)
class Catalog:
    """The tables in a data folder; ``catalog["sellers"]`` reads that table with its declared schema."""

    spark: SparkSession
    data_dir: str
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, table: str) -> DataFrame:
        if table in self.overrides:
            return self.overrides[table]
        return self.spark.read.schema(get_table_schema(table)).parquet(
            table_path(self.data_dir, table)
        )

    def files(self, *tables: str) -> DataFrame:
        """List the ``path`` and metadata fingerprint (``stamp``) of each file in the tables, without opening any."""
        paths = [table_path(self.data_dir, table) for table in tables]
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        fingerprint = F.sha2(
            F.concat_ws(" ", "path", "length", F.unix_millis("modificationTime")), 256
        )
        return files_df.select("path", fingerprint.alias("stamp"))

    def signature(self, *tables: str) -> int:
        """Return a hash that changes when any file in the tables is added, replaced, moved or removed."""
        return (
            self.files(*tables)
            .agg(F.zeroifnull(F.bit_xor(F.xxhash64("stamp"))))
            .first()[0]
        )

    def with_tables(self, **tables: DataFrame) -> "Catalog":
        """Return a copy of the catalog with the given tables overridden, for example by a batch of new rows."""
        return replace(self, overrides={**self.overrides, **tables})
