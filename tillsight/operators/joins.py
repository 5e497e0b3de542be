"""Skew-aware joins that salt hot keys.

Tables larger than ``spark.sql.autoBroadcastJoinThreshold`` are never broadcast.
"""

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 1000
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
# Size each hot-key split at a quarter of an average shuffle partition, so colliding splits don't overload a partition.
_SPLITS_PER_PARTITION = 4
_SALT_COL = "_salt"


class HotKeySample:
    """Detects hot keys by sampling a DataFrame's key columns. All columns are sampled in one pass, on first use."""

    def __init__(self, df: DataFrame, *keys: str) -> None:
        self._frame = df
        self._types = dict(df.select(*keys).dtypes)

    def key_hash(self, key: str) -> Column:
        """Hash the key's name and value, casting to the sampled type since equal ints and bigints hash differently."""
        return F.xxhash64(F.lit(key), F.col(key).try_cast(self._types[key]))

    @cached_property
    def salts(self) -> dict[int, int]:
        """The number of salt buckets by key hash, for keys that need more than one, most frequent first.

        Bucket counts are proportional to sampled frequency, so total replication is roughly the number of splits.
        """
        num_keys = len(self._types)
        hashes = F.array(*map(self.key_hash, self._types))
        sample = self._frame.select(hashes.alias("hashes")).sample(
            _SAMPLE_FRACTION, seed=0
        )
        counts_df = (
            sample.select(F.explode("hashes").alias("key_hash"))
            .rollup("key_hash")
            .count()
        )
        # The rollup's grand total has a null hash and the highest count, so it sorts first.
        counts = (
            counts_df.orderBy(F.desc("count"), "key_hash")
            .limit(num_keys * MAX_HOT_KEYS + 1)
            .collect()
        )
        if not counts:
            return {}
        num_splits = _SPLITS_PER_PARTITION * int(
            self._frame.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        split_size = max(counts[0]["count"] / num_keys / num_splits, _MIN_SAMPLED_ROWS)
        return {
            key_hash: math.ceil(count / split_size)
            for key_hash, count in counts[1:]
            if count > split_size
        }


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold."""
    return int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) <= _get_broadcast_threshold(df)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    *,
    spread_by: str,
    how: str = "left",
    keys_like: DataFrame | HotKeySample | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` on ``key``, handling skew; ``how`` must be "left" or "inner".

    Spark broadcasts ``table`` automatically if it is small enough. Otherwise, rows with a hot key (which may be null)
    are salted by the high-cardinality column ``spread_by``, and the matching ``table`` rows are replicated to every
    salt bucket. Either way, the result is the same as a regular join.

    If given, ``keys_like`` is sampled for hot keys instead of ``rows``. It should have the same key distribution and
    be cheaper to scan. Pass a :class:`HotKeySample` to share one sample across lookups on several keys of a table.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a lookup is 'left' or 'inner', not {how!r}")
    if fits_broadcast(table):
        return rows.join(table, key, how)
    if not isinstance(keys_like, HotKeySample):
        keys_like = HotKeySample(rows if keys_like is None else keys_like, key)
    key_hash = keys_like.key_hash(key)
    hot_keys = keys_like.salts
    if not hot_keys:
        return rows.join(table, key, how)

    salts_by_hash = F.map_from_arrays(
        F.lit(list(hot_keys)).cast("array<bigint>"), F.lit(list(hot_keys.values()))
    )
    num_salts = F.when(key_hash.isin(*hot_keys), salts_by_hash[key_hash]).otherwise(1)
    salted = rows.withColumn(
        _SALT_COL, F.pmod(F.xxhash64(spread_by), num_salts).cast("int")
    )
    replicated = table.withColumn(
        _SALT_COL, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, _SALT_COL], how).drop(_SALT_COL)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
