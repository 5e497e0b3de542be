"""Test that lookups match a plain join and keep partitions balanced when the join key is skewed."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan
from tillsight.operators.joins import HotKeySample, fits_broadcast, lookup
from tillsight.sources.workspace import materialize

ROWS = 90_000


def make_skewed_df(spark):
    """Build a DataFrame in which a third of the rows have the hot key 7 and another third have a null key."""
    remainder = F.col("id") % 3
    return spark.range(ROWS).withColumn(
        "key", F.when(remainder == 0, 7).when(remainder == 1, F.col("id") % 1500)
    )


def names(spark):
    return spark.range(1000).select(
        F.col("id").cast("int").alias("key"), F.hex("id").alias("name")
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_plain_join(spark_without_broadcasts, how):
    df = make_skewed_df(spark_without_broadcasts)
    lookup_df = names(spark_without_broadcasts)
    joined_df = lookup(df, lookup_df, "key", spread_by="id", how=how)
    assert "_salt" in get_physical_plan(joined_df)
    assert_same_rows(joined_df.toArrow(), df.join(lookup_df, "key", how).toArrow())


def test_salted_lookup_supports_array_keys(spark_without_broadcasts):
    df = make_skewed_df(spark_without_broadcasts).withColumn(
        "key", F.array(F.zeroifnull("key"))
    )
    lookup_df = materialize(
        names(spark_without_broadcasts).withColumn("key", F.array("key"))
    )
    joined_df = lookup(df, lookup_df, "key", spread_by="id")
    assert "_salt" in get_physical_plan(joined_df)
    assert_same_rows(joined_df.toArrow(), df.join(lookup_df, "key", "left").toArrow())


def test_lookups_by_two_keys_share_one_sampling_pass(spark_without_broadcasts):
    spark = spark_without_broadcasts
    df = make_skewed_df(spark).withColumn(
        "other", F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id"))
    )
    lookup_df = names(spark)
    other_lookup_df = names(spark).toDF("other", "other_name")
    sample = HotKeySample(df, "key", "other")
    joined_df = lookup(df, lookup_df, "key", spread_by="id", keys_like=sample)
    with patch.object(type(df), "collect", side_effect=AssertionError("sampled again")):
        joined_df = lookup(
            joined_df, other_lookup_df, "other", spread_by="id", keys_like=sample
        )
    # Of 32 salt buckets, the hot value of "other" gets half, and the two hot values of "key" get a third each.
    assert list(sample.salts.values()) == pytest.approx([16, 11, 11], abs=2)
    assert_same_rows(
        joined_df.toArrow(),
        df.join(lookup_df, "key", "left")
        .join(other_lookup_df, "other", "left")
        .toArrow(),
    )


def test_hot_and_null_keys_are_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    joined_df = lookup(make_skewed_df(session), names(session), "key", spread_by="id")
    max_partition_rows = (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 3 * ROWS / 24


def test_broadcasts_only_tables_within_threshold(spark):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(make_skewed_df(spark), names(spark), "key", spread_by="id")
    )
    assert not fits_broadcast(spark.range(10**9))


def test_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="full"):
        lookup(make_skewed_df(spark), names(spark), "key", spread_by="id", how="full")
