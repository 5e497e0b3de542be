"""Deterministic splits and samples. Each row's random draw depends only on its key and the seed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.draws import SEED, uniform_draw

TEST_FRACTION = 0.2


def with_test_flag(
    df: DataFrame, key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``, assigning each key to the test set with probability ``test_fraction``."""
    return df.withColumn("is_test", uniform_draw(key, "test", seed) < test_fraction)


def fold_number(key: str, num_folds: int, seed: int = SEED) -> Column:
    """Assign each key uniformly to one of ``num_folds`` 0-based folds, independently of the test flag."""
    return F.floor(uniform_draw(key, "fold", seed) * num_folds).cast("int")


def sample_exactly(df: DataFrame, key: str, n: int, seed: int = SEED) -> DataFrame:
    """Sample ``n`` rows uniformly, or all rows if there are fewer. Each task emits only its ``n`` lowest draws."""
    return df.orderBy(uniform_draw(key, "sample", seed), key).limit(n)
