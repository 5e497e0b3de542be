"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir`` so they outlive any executor.

A scratch table belongs to the :func:`scratch_scope` in which it was made, or else to the application, and is
removed when its owner ends.
"""

import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsight.sources.files import (
    ScratchFolder,
    is_within,
    join_path,
    require_path_absent,
)

_scratch_scope: ContextVar[list[ScratchFolder]] = ContextVar("scratch_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors and ensure the SparkContext writes its checkpoints there.

    If the session has no checkpoint directory, fall back to ``$TILLSIGHT_SCRATCH_DIR``, then to a folder in the
    warehouse directory. On a cluster, the fallback must not be on a local filesystem.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        folder = os.getenv("TILLSIGHT_SCRATCH_DIR") or join_path(
            spark.conf.get("spark.sql.warehouse.dir"), "scratch"
        )
        if (
            urlparse(folder).scheme in ("", "file")
            and sc.master.partition("[")[0] != "local"
        ):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
    if checkpoint_dir is None or not is_within(spark, checkpoint_dir, folder):
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, under the application ID so that old runs are easy to clean up."""
    return join_path(_get_application_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, *output_names: str
) -> str:
    """Return ``output_dir``, or a new scratch path if it is None.

    ``output_names`` are the files the job will create. Fail fast if any of them already exists.
    """
    if output_dir is None:
        return new_scratch_path(spark, "output")
    for name in output_names:
        require_path_absent(spark, join_path(output_dir, name))
    return str(output_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables created in the block on exit. DataFrames that read them must be consumed before then."""
    folders: list[ScratchFolder] = []
    token = _scratch_scope.set(folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in folders:
            folder.release()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield the path of a temporary folder on shared storage and delete it on exit."""
    folder = ScratchFolder(spark, _get_application_folder(spark))
    try:
        yield folder.path
    finally:
        folder.release()


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that later actions see the same rows, partitioning and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table. Unlike a checkpoint, it has accurate size statistics for join planning."""
    return materialize_union(df.sparkSession, [df], df.schema)


def materialize_union(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: StructType
) -> DataFrame:
    """Append ``dfs`` sequentially to a single scratch table and return it as a DataFrame."""
    folder = ScratchFolder(spark, _get_application_folder(spark))
    _scratch_scope.get([]).append(folder)
    for df in dfs:
        df.write.mode("append").parquet(folder.path)
    return spark.read.schema(schema).parquet(folder.path)


def _get_application_folder(spark: SparkSession) -> str:
    return join_path(
        get_shared_folder(spark), "tillsight", spark.sparkContext.applicationId
    )
