"""Parquet folders hash-partitioned by key, so that batch key lookups can use partition pruning."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.sources.catalog import Catalog
from tillsight.sources.files import (
    join_path,
    list_names,
    publish,
    read_json_document,
    write_json_document,
)
from tillsight.sources.key_filter import KeyBloomFilter
from tillsight.sources.schemas import get_table_schema

BUCKET_COLUMN = "key_bucket"
_LAYOUT_FILE = "_layout.json"
# Each task writes one file per bucket. A shuffle is cheaper than the small-file overhead only above this threshold.
_MAX_FILES_PER_TASK = 32


@dataclass(frozen=True)
class BucketedFolder:
    """A dataset hashed by ``key`` into ``buckets`` partitions. ``sources`` holds its source files' fingerprints."""

    spark: SparkSession
    path: str
    key: str
    buckets: int
    schema: str
    sources: Sequence[str]

    @classmethod
    def write(
        cls,
        rows: DataFrame,
        path: str,
        key: str,
        buckets: int | None = None,
        sources: Sequence[str] = (),
    ) -> "BucketedFolder":
        """Publish ``rows`` to ``path``, which must not exist. ``buckets`` defaults to Spark's default parallelism."""
        spark = rows.sparkSession
        buckets = buckets or spark.sparkContext.defaultParallelism
        layout = {
            "key": key,
            "buckets": buckets,
            "schema": rows.schema.json(),
            "sources": list(sources),
        }
        folder = cls(spark, path, **layout)

        def write_to_staging(staging_path: str) -> None:
            bucketed_df = rows.withColumn(BUCKET_COLUMN, folder.bucket())
            if buckets > _MAX_FILES_PER_TASK:
                bucketed_df = bucketed_df.hint("rebalance", BUCKET_COLUMN)
            bucketed_df.write.parquet(staging_path, partitionBy=BUCKET_COLUMN)
            write_json_document(spark, join_path(staging_path, _LAYOUT_FILE), layout)

        publish(spark, path, write_to_staging)
        return folder

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "BucketedFolder":
        """Open the dataset that :meth:`write` published to ``path``."""
        return cls(
            spark, path, **read_json_document(spark, join_path(path, _LAYOUT_FILE))
        )

    def bucket(self) -> Column:
        """Return the bucket ID expression. The key is cast to string so equal int and bigint values hash the same."""
        return F.pmod(
            F.xxhash64(F.col(self.key).cast("string")), F.lit(self.buckets)
        ).cast("int")

    def buckets_of(self, keys: DataFrame) -> set[int]:
        """Return the IDs of the buckets that ``keys`` hash to."""
        return {
            bucket_id
            for (bucket_id,) in keys.select(self.bucket()).distinct().collect()
        }

    def filled_buckets(self) -> set[int]:
        """Return the IDs of the non-empty buckets."""
        names = list_names(self.spark, self.path)
        return {
            int(name.removeprefix(f"{BUCKET_COLUMN}="))
            for name in names
            if name.startswith(BUCKET_COLUMN)
        }

    def read(self, buckets: set[int] | None = None) -> DataFrame:
        """Read the given buckets, or all buckets by default."""
        schema = StructType.fromJson(json.loads(self.schema)).add(
            BUCKET_COLUMN, "integer"
        )
        rows = self.spark.read.schema(schema).parquet(self.path)
        return (
            rows
            if buckets is None
            else rows.filter(F.col(BUCKET_COLUMN).isin(sorted(buckets)))
        ).drop(BUCKET_COLUMN)


def read_rows_by_keys(
    catalog: Catalog, table: str, key: str, wanted: DataFrame, copies_dir: str
) -> DataFrame:
    """Read the input table rows whose ``key`` is in ``wanted``, using a bucketed copy under ``copies_dir``.

    Each source file is copied on first use, and again if it or any file copied with it is modified or removed.
    A table overridden in the catalog has no files and is filtered directly.
    """
    key_filter = KeyBloomFilter(wanted, key)
    copies = (
        []
        if table in catalog.overrides
        else _refresh_bucketed_copy(catalog, table, key, join_path(copies_dir, table))
    )
    if not copies:
        return key_filter.matching(catalog[table])
    buckets = copies[0].buckets_of(wanted)
    return key_filter.matching(
        reduce(DataFrame.unionByName, [copy.read(buckets) for copy in copies])
    )


def _refresh_bucketed_copy(
    catalog: Catalog, table: str, key: str, folder: str
) -> list[BucketedFolder]:
    spark = catalog.spark
    pending_files = dict(catalog.files(table).select("stamp", "path").collect())
    valid_copies = []
    names = [name for name in list_names(spark, folder) if name.startswith("copy-")]
    existing_copies = [
        BucketedFolder.open(spark, join_path(folder, name)) for name in names
    ]
    for copy in existing_copies:
        if pending_files.keys() >= set(copy.sources):
            valid_copies.append(copy)
            for fingerprint in copy.sources:
                del pending_files[fingerprint]
    if pending_files:
        pending_df = spark.read.schema(get_table_schema(table)).parquet(
            *pending_files.values()
        )
        path = join_path(folder, f"copy-{uuid.uuid4().hex}")
        buckets = existing_copies[0].buckets if existing_copies else None
        valid_copies.append(
            BucketedFolder.write(pending_df, path, key, buckets, list(pending_files))
        )
    return valid_copies
