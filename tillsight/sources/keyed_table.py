"""A merge-on-read Parquet table with one row per key and atomic, idempotent upserts.

Rewriting a large table for every small batch is too expensive, so each upsert writes only its own rows to a new
folder (a layer), and reads merge the layers by key. Compaction is tiered: every ``COMPACTION_INTERVAL`` layers in a
tier are compacted into one layer of the next, so read and write amplification grow only logarithmically.
Layers are bucketed by key, so key lookups read only the relevant buckets. Concurrent writers are not supported.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.sources.buckets import BucketedFolder
from tillsight.sources.files import join_path, list_names
from tillsight.sources.key_filter import KeyBloomFilter

COMPACTION_INTERVAL = 8
VERSION_COLUMN = "_version"
_LAYER_NAME_PATTERN = re.compile(r"(\d+)-(\d+)")


class _Layer(NamedTuple):
    """A layer covering versions ``first`` to ``last``, inclusive."""

    first: int
    last: int


@dataclass(frozen=True)
class KeyedTable:
    """A table stored at ``path`` with the non-null primary key ``key``.

    ``combine`` maps a column to the aggregate that merges its values per key, such as a sum. The aggregate must be
    associative and may reference ``VERSION_COLUMN``. All other columns take their value from the latest row.
    """

    spark: SparkSession
    path: str
    key: str
    combine: Mapping[str, Column] = field(default_factory=dict)

    def version(self) -> int | None:
        """Return the latest committed version, or None if nothing has been written."""
        return max((layer.last for layer in self._layers()), default=None)

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert ``rows``, which must have unique keys.

        Streaming callers pass the batch ID as ``version``. Repeating the latest committed version is a no-op, so a
        batch replayed after a restart is applied only once.
        """
        next_version = self._next_version()
        version = next_version if version is None else version
        if version < next_version - 1:
            raise ValueError(
                f"{self.path} is past version {version}; was the stream's checkpoint lost?"
            )
        if version >= next_version:
            self._write(_Layer(version, version), rows)
            self._fold_due_layers(version)

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows`` as a new version."""
        self._write(_Layer(0, self._next_version()), rows)

    def read(
        self, as_of: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot at version ``as_of``, optionally filtered to ``keys``.

        Later upserts don't change the result.
        """
        layers = self._live_layers(as_of)
        if not layers:
            raise FileNotFoundError(f"no table is stored in {self.path}")
        if keys is None:
            return self._merged(layers)
        buckets = self._open(layers[0]).buckets_of(keys)
        return KeyBloomFilter(keys, self.key).matching(self._merged(layers, buckets))

    def superseded_paths(self) -> list[str]:
        """List the paths of layers needed only to read earlier versions. Cleanup is left to the caller."""
        return [
            self._path(layer)
            for layer in sorted(set(self._layers()) - set(self._live_layers()))
        ]

    def _next_version(self) -> int:
        current = self.version()
        return 0 if current is None else current + 1

    def _layers(self) -> list[_Layer]:
        matches = map(_LAYER_NAME_PATTERN.fullmatch, list_names(self.spark, self.path))
        return [_Layer(int(match[1]), int(match[2])) for match in matches if match]

    def _live_layers(self, as_of: int | None = None) -> list[_Layer]:
        live: list[_Layer] = []
        for layer in sorted(
            self._layers(), key=lambda layer: (layer.first, -layer.last)
        ):
            if (as_of is None or layer.last <= as_of) and (
                not live or layer.first > live[-1].last
            ):
                live.append(layer)
        return live

    def _fold_due_layers(self, version: int) -> None:
        version_span = 1
        while (version + 1) % (version_span * COMPACTION_INTERVAL) == 0:
            version_span *= COMPACTION_INTERVAL
        layers_to_compact = [
            layer
            for layer in self._live_layers()
            if layer.first > version - version_span
        ]
        if len(layers_to_compact) > 1:
            self._write(
                _Layer(layers_to_compact[0].first, version),
                self._merged(layers_to_compact),
            )

    def _merged(
        self, layers: list[_Layer], buckets: set[int] | None = None
    ) -> DataFrame:
        """Merge layers by key, reading each file once. Base rows are aggregated only if they may have changed."""
        base, *deltas = map(self._open, layers)
        if not deltas:
            return base.read(buckets)
        versions = [F.lit(layer.last) for layer in layers]
        changes_df = reduce(
            DataFrame.unionByName,
            [
                delta.read(buckets).withColumn(VERSION_COLUMN, version)
                for delta, version in zip(deltas, versions[1:])
            ],
        )
        if not self.combine:
            unchanged_df = base.read(buckets).join(
                changes_df.select(self.key), self.key, "left_anti"
            )
            return self._one_row_per_key(changes_df).unionByName(unchanged_df)
        requested_buckets = set(range(base.buckets)) if buckets is None else buckets
        changed_buckets = requested_buckets & set().union(
            *(delta.filled_buckets() for delta in deltas)
        )
        affected_df = (
            base.read(changed_buckets)
            .withColumn(VERSION_COLUMN, versions[0])
            .unionByName(changes_df)
        )
        return self._one_row_per_key(affected_df).unionByName(
            base.read(requested_buckets - changed_buckets)
        )

    def _one_row_per_key(self, rows: DataFrame) -> DataFrame:
        columns = [name for name in rows.columns if name != VERSION_COLUMN]
        agg_exprs = [
            self.combine.get(name, F.max_by(name, VERSION_COLUMN)).alias(name)
            for name in columns
            if name != self.key
        ]
        return rows.groupBy(self.key).agg(*agg_exprs).select(columns)

    def _write(self, layer: _Layer, rows: DataFrame) -> None:
        """Write a layer, reusing the live layers' bucket count unless it replaces them all."""
        live_layers = self._live_layers() if layer.first else []
        BucketedFolder.write(
            rows,
            self._path(layer),
            self.key,
            self._open(live_layers[0]).buckets if live_layers else None,
        )

    def _open(self, layer: _Layer) -> BucketedFolder:
        return BucketedFolder.open(self.spark, self._path(layer))

    def _path(self, layer: _Layer) -> str:
        return join_path(self.path, f"{layer.first:09d}-{layer.last:09d}")
