"""Reproduce MLlib's random forest sampling, so that a seed gives the same forest with either implementation."""

import json
import math
from collections.abc import Collection, Sequence
from threading import Lock

import numpy as np
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.sql import SparkSession

from tillsight.sources.workspace import get_shared_folder

_HASH_SEED = 0x3C074A61
_DRAWS_PER_ARRAY = 50_000


class BootstrapSampler:
    """Cache of bootstrap counts shared by all forests fitted to ``row_count`` rows, or to folds of them.

    A partition's sequence of counts depends only on its index and the seed. It is sampled once, and a forest with
    fewer trees or rows reads a shorter prefix.
    """

    def __init__(self, spark: SparkSession, row_count: int) -> None:
        self._spark = spark
        self._row_count = row_count
        self._lock = Lock()
        self._drawn: dict[tuple[int, int], tuple[np.ndarray, RDD]] = {}

    def covering(self, partition_sizes: Sequence[int], trees: int, seed: int) -> RDD:
        """Return a checkpointed :func:`resample_counts` RDD with enough counts for ``partition_sizes``."""
        cache_key = (len(partition_sizes), seed)
        row_counts = np.array(partition_sizes)
        with self._lock:
            if (
                cache_key not in self._drawn
                or (self._drawn[cache_key][0] < row_counts * trees).any()
            ):
                if row_counts.sum() < self._row_count:
                    # Estimate the partition sizes with all folds included, plus a margin for sampling variation.
                    row_counts = row_counts * (self._row_count / row_counts.sum())
                    row_counts += 4 * np.sqrt(row_counts)
                self._drawn[cache_key] = row_counts * trees, self._checkpointed(
                    resample_counts(self._spark, row_counts * trees, seed)
                )
            return self._drawn[cache_key][1]

    def _checkpointed(self, counts_rdd: RDD) -> RDD:
        get_shared_folder(self._spark)
        counts_rdd.persist(StorageLevel.DISK_ONLY).checkpoint()
        try:
            counts_rdd.count()
        finally:
            counts_rdd.unpersist()
        return counts_rdd


def resample_counts(spark: SparkSession, lengths: Sequence[float], seed: int) -> RDD:
    """Sample arrays of bootstrap counts in (row, tree) order, with at least ``lengths[i]`` counts in partition i."""
    mllib = SparkContext._jvm.org.apache.spark.mllib
    arrays_per_partition = [math.ceil(size / _DRAWS_PER_ARRAY) for size in lengths]
    poisson = mllib.random.PoissonGenerator(1.0)
    sc = spark._jsc.sc()
    random_rdd = mllib.random.RandomRDDs.randomVectorRDD(
        sc,
        poisson,
        sum(arrays_per_partition),
        _DRAWS_PER_ARRAY,
        len(arrays_per_partition),
        seed,
    )
    # MLlib forests seed each partition by its index, which randomVectorRDD has no parameter for.
    partitions = random_rdd.partitions()
    for partition_id, size in enumerate(arrays_per_partition):
        partitions[partition_id] = mllib.rdd.RandomRDDPartition(
            partition_id, size, poisson, seed + partition_id + 1
        )
    vectors = RDD(
        mllib.api.python.SerDe.javaToPython(random_rdd.toJavaRDD()), spark.sparkContext
    )
    return vectors.map(lambda vector: vector.toArray().astype(np.uint8))


def sample_feature_subsets(
    num_nodes: int, num_features: int, size: int, seed: int
) -> np.ndarray:
    """Reservoir-sample ``size`` feature indices for each of the first ``num_nodes`` nodes in processing order."""
    util = SparkContext._jvm.java.util
    states = _hash_seeds(
        json.loads(util.Arrays.toString(util.Random(seed).longs(num_nodes).toArray()))
    )
    subsets = np.tile(np.arange(size, dtype=np.int32), (num_nodes, 1))
    for feature in range(size, num_features):
        uniform = ((_next_bits(states, 26) << 27) + _next_bits(states, 27)) / 2**53
        slots = (uniform * (feature + 1)).astype(int)
        subsets[slots < size, slots[slots < size]] = feature
    return subsets


def next_level_tree_order(trees: Collection[int]) -> list[int]:
    """Return the order in which the trees grown at one level sample their features at the next."""
    scala_map = SparkContext._jvm.PythonUtils.toScalaMap(
        dict.fromkeys(sorted(trees), 0)
    )
    return json.loads(scala_map.keys().mkString("[", ",", "]"))[::-1]


def _next_bits(states: np.ndarray, bits: int) -> np.ndarray:
    """Advance an array of xorshift generator states in place and return the low ``bits`` bits of each."""
    states ^= states << 21
    states ^= states >> 35
    states ^= states << 4
    return states & (2**bits - 1)


def _hash_seeds(seeds: Sequence[int]) -> np.ndarray:
    words = np.array(seeds, ">i8").view("<u4").reshape(-1, 2).T
    low = _murmur_hash(words, np.full(len(seeds), _HASH_SEED, np.uint32))
    return _murmur_hash(words, low).astype(np.uint64) << 32 | low


def _murmur_hash(words: np.ndarray, state: np.ndarray) -> np.ndarray:
    for word in words * 0xCC9E2D51:
        state = state ^ (word << 15 | word >> 17) * 0x1B873593
        state = (state << 13 | state >> 19) * 5 + 0xE6546B64
    state = state ^ 4 * len(words)
    state = (state ^ state >> 16) * 0x85EBCA6B
    state = (state ^ state >> 13) * 0xC2B2AE35
    return state ^ state >> 16
