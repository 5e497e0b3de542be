"""Versioned model storage. Each save publishes a new latest version without modifying earlier ones."""

import re
from collections.abc import Callable

from pyspark.sql import SparkSession

from tillsight.sources.files import join_path, list_names, publish

_VERSION_NAME_PATTERN = re.compile(r"v(\d+)")


def publish_version(
    spark: SparkSession, folder: str, write: Callable[[str], None]
) -> None:
    """Publish the next version using the ``write`` callback. If it fails, the previous version remains the latest."""
    next_version = max(_list_version_numbers(spark, folder), default=0) + 1
    publish(spark, _version_path(folder, next_version), write)


def has_version(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a published version."""
    return bool(_list_version_numbers(spark, folder))


def get_latest_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published version."""
    versions = _list_version_numbers(spark, folder)
    if not versions:
        raise FileNotFoundError(f"nothing has been saved in {folder}")
    return _version_path(folder, max(versions))


def _list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    return [
        int(match[1])
        for match in map(_VERSION_NAME_PATTERN.fullmatch, list_names(spark, folder))
        if match
    ]


def _version_path(folder: str, version: int) -> str:
    return join_path(folder, f"v{version:06d}")
