"""Deterministic pseudo-random values hashed from a key and a seed, stable across retries and repartitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
_HASH_BUCKETS = 2**53


def uniform_draw(key: str, salt: str, seed: int = SEED) -> Column:
    """Hash the ``key`` column to a uniform value in [0, 1). Different salts give independent draws."""
    return F.pmod(
        F.xxhash64(F.lit(f"{salt}:{seed}"), key), F.lit(_HASH_BUCKETS)
    ) / float(_HASH_BUCKETS)
